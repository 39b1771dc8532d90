"""Links between similar members of groups, found without emitting all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root

# Members compared in one go; larger groups are cut into blocks that meet pairwise.
BLOCK_ROWS = 4096
# Gives the positions of linked rows among those of one group.
Find = Callable[[pd.DataFrame], list[tuple[int, int]]]


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the members 0..n-1 exactly as all links between similar ones would.

    ``similar(i, others)`` tells which of the members ``others`` are similar to
    ``i``.  At most n - 1 links come back.
    """
    links, left = [], np.arange(1, n)
    reached = [0]
    while left.size:
        if not reached:
            reached.append(int(left[0]))
            left = left[1:]
            continue
        i = reached.pop()
        near = similar(i, left)
        if near.any():
            new = left[near].tolist()
            links.extend((i, j) for j in new)
            reached.extend(new)
            left = left[~near]
    return links


def _links_of(rows: pd.DataFrame, find: Find) -> list[tuple[int, int, int]]:
    """grp and the two items of each link in the rows of one group."""
    pairs = find(rows)
    if not pairs:
        return []
    grp, items = int(rows["grp"].iloc[0]), rows["item"].tolist()
    return [(grp, items[i], items[k]) for i, k in pairs]


def _combined(large: list[pd.DataFrame], links: list[tuple[int, int, int]],
              columns: Iterable[str]) -> Iterator[pd.DataFrame]:
    """One frame with the rows of large groups and the links of all others; none if there are neither."""
    frames = list(large)
    if links:
        empty = {c: None for c in columns if c not in ("grp", "item")}
        frames.append(pd.DataFrame(links, columns=["grp", "item", "other"]).assign(**empty))
    if frames:
        out = pd.concat(frames, ignore_index=True)
        out["other"] = out["other"].astype("Int64")
        yield out


def search_groups(batches: Iterator[pd.DataFrame], find: Find, limit: float) -> Iterator[pd.DataFrame]:
    """Links within the groups of rows sorted by grp: item and other.

    Groups of more than ``limit`` rows are passed on as they are, without other.
    """
    held, large = None, None
    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        grp = batch["grp"].to_numpy()
        cuts = np.flatnonzero(grp[1:] != grp[:-1]) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(grp)]
        out, links = [], []
        for s, e in zip(starts[:-1], ends[:-1]):
            if grp[s] == large or e - s > limit:
                out.append(batch.iloc[s:e].assign(other=None))
            elif e - s > 1:
                links += _links_of(batch.iloc[s:e], find)
        held = batch.iloc[starts[-1]:]
        if grp[-1] == large or len(held) > limit:
            large = grp[-1]
            out.append(held.assign(other=None))
            held = None
        yield from _combined(out, links, batch.columns)
    if held is not None and len(held) > 1:
        yield from _combined([], _links_of(held, find), held.columns)


def links_in_groups(members: DataFrame, find: Find,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (src, dst) between similar members of each group.

    ``members`` has bigint columns ``grp`` and ``item`` and what ``find`` needs;
    an item comes once in a group.  ``find`` gets the rows of one group and
    returns the positions of linked rows.  Groups are read as sorted streams.  A
    task keeps at most ``block_rows`` rows of a group: those of larger groups
    are passed on, cut into blocks, and every two blocks meet in a task.
    """
    checkpoint_root(members.sparkSession)
    kept = [c for c in members.columns if c not in ("grp", "item")]
    members = members.select("grp", "item", *kept)
    schema = members.select("*", F.lit(0).cast("bigint").alias("other")).schema
    for field in schema:
        field.nullable = True

    found = (members.repartition("grp").sortWithinPartitions("grp")
             .mapInPandas(lambda batches: search_groups(batches, find, block_rows), schema).checkpoint(eager=True))
    links = found.where(F.col("other").isNotNull()).select(
        F.col("item").alias("src"), F.col("other").alias("dst"))
    large = found.where(F.col("other").isNull()).drop("other")
    if large.isEmpty():
        return links
    blocks = (large.groupBy("grp").count()
              .select("grp", F.ceil(F.col("count") * 2 / block_rows).alias("n_blocks")))
    own = F.pmod(F.xxhash64("item"), F.col("n_blocks"))
    met = (large.join(blocks, "grp").withColumn("own", own)
           .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
           .withColumn("grp", F.xxhash64("grp", F.least("own", "met"), F.greatest("own", "met")))
           .select("grp", "item", *kept))
    again = (met.repartition("grp").sortWithinPartitions("grp")
             .mapInPandas(lambda batches: search_groups(batches, find, float("inf")), schema))
    return links.union(again.select(F.col("item").alias("src"), F.col("other").alias("dst")))
