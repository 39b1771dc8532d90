"""Iterative graph algorithms as DataFrame plans: PageRank, connected components and shortest routes.

The trip graph is first reduced to weighted edges (one row per distinct
pickup/dropoff pair, pre-aggregated on every task), so the iterations run
over a table whose size is bounded by the zone-id domain, not by the number
of trips.  Each iteration is a join of the edge table with the current node
values and a grouped sum; the node table is broadcast when its counted size
allows, otherwise shuffled.  Lineage is cut with ``checkpoint()`` into the
session's checkpoint folder, so a lost executor never replays the whole loop.
Each iteration sends one row of convergence figures to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import DEFAULT_BROADCAST_ROW_LIMIT, bounded_broadcast, checkpoint_root

CHECKPOINT_EVERY = 5


def weighted_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """(src, dst, weight) with weight the number of rows linking them; NULL ids dropped."""
    return (df.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def _small(df: DataFrame, n: int, limit: int) -> DataFrame:
    """Broadcast ``df`` when its row count ``n`` (counted by the caller) is within ``limit``."""
    return F.broadcast(df) if n <= limit else df


# Edges per partition of the iteration tables: small graphs iterate in few tasks.
EDGES_PER_PARTITION = 100_000


def _partitions_for(spark, n_edges: int) -> int:
    return max(1, min(spark.sparkContext.defaultParallelism,
                      -(-int(n_edges) // EDGES_PER_PARTITION)))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 1000, broadcast_limit: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight).

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) w(u,v)/out(u)
    + dangling mass / N), iterated from the uniform vector until the L1
    change falls below ``tol``.  Ranks sum to 1.  Returns (node, rank).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    # Keep the edge table once computed: it feeds the out-weights, the transition
    # table and the node list, and would otherwise be recomputed from the trips.
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).cache()
    parts = _partitions_for(spark, e.count())
    out = e.groupBy("src").agg(F.sum("weight").alias("out_w"))
    trans = (e.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
             .repartition(parts, "dst").checkpoint(eager=True))
    ids = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = ids.join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                     "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")).coalesce(
        parts).checkpoint(eager=True)
    n = nodes.count()
    e.unpersist()
    if n == 0:
        return spark.createDataFrame([], "node bigint, rank double")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    step = None
    for i in range(max_iter):
        sent = trans.join(_small(ranks.select(F.col("node").alias("src"), "rank"), n, broadcast_limit),
                          "src")
        contrib = sent.groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        new = ranks.join(_small(contrib, n, broadcast_limit), ranks["node"] == contrib["dst"],
                         "left").select(
            "node", "has_out", F.col("rank").alias("old"),
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))
             ).alias("rank"))
        new = new.checkpoint(eager=True) if (i + 1) % CHECKPOINT_EVERY == 0 else new.cache()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        if step is not None:
            step.unpersist()
        step = new
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` has (src, dst); direction is ignored, a self link only names its
    node.  Rows with a NULL end are skipped.  Distributed union-find: each round
    first hangs every node's larger neighbours below its smallest neighbour,
    then flattens the resulting trees, which takes about log(diameter) rounds
    whatever the shape of the graph.  A node with a large share of all links is
    reduced by partial aggregation and joined by a splittable shuffle join.
    Raises RuntimeError if the links still change after ``max_rounds``.
    Returns (node, label).
    """
    checkpoint_root(edges.sparkSession)
    found = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("up"))
             .distinct().checkpoint(eager=True))
    links = found.where(F.col("node") != F.col("up"))
    before = _link_state(links)
    for _ in range(max_rounds):
        if not before["n"]:
            break
        links = _flatten(_hang_below_smallest(links)).checkpoint(eager=True)
        now = _link_state(links)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    own = found.select("node").union(found.select("up")).select("node", F.col("node").alias("label"))
    return (links.select("node", F.col("up").alias("label")).union(own)
            .groupBy("node").agg(F.min("label").alias("label")))


def _link_state(links: DataFrame):
    """Number and combined hash of the links: equal in two rounds once nothing changes."""
    return links.agg(F.count(F.lit(1)).alias("n"),
                     F.bit_xor(F.xxhash64("node", "up")).alias("hash")).first()


def _hang_below_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("up").alias("node"), F.col("node").alias("up")))
    least = both.groupBy("node").agg(F.min("up").alias("m")).select(
        "node", F.least("node", "m").alias("m"))
    return (both.where(F.col("up") > F.col("node")).join(least, "node")
            .select(F.col("up").alias("node"), F.col("m").alias("up")).distinct())


def _flatten(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("up").alias("m"))
    moved = (links.join(least, "node").where(F.col("up") != F.col("m"))
             .select(F.col("up").alias("node"), F.col("m").alias("up")))
    return moved.union(least.select("node", F.col("m").alias("up"))).distinct()


def least_cost_routes(links: DataFrame) -> DataFrame:
    """The cheapest chain of links from each node to each other node that it reaches.

    ``links`` has src, dst and a positive whole cost, one row per pair of different
    nodes.  Each round adds a link to the routes that the last one found or made
    cheaper.  A round makes up to (routes) x (links per node) rows, merged on the
    task that makes them; it suits graphs of up to some thousand nodes.  Returns
    src, dst, cost, n_links (the fewest of any chain of this cost) and direct_cost
    (of the pair's own link, or NULL).
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    links = links.select("src", "dst", F.col("cost").alias("direct_cost")).checkpoint()
    # A cheapest chain has fewer links than there are nodes, so one number can order by cost, then links.
    unit = links.select("src").union(links.select("dst")).distinct().count() + 1
    rank = F.col("direct_cost") * unit + 1
    onward = bounded_broadcast(links.select(F.col("src").alias("via"), F.col("dst").alias("end"), rank.alias("more")))
    parts = spark.sparkContext.defaultParallelism
    routes = links.select("src", "dst", rank.alias("rank"), F.lit(True).alias("is_new"))
    while routes.where("is_new").limit(1).count():
        # All routes from a node stay on one task, so what they are extended to isn't moved.
        own = routes.repartition(parts, "src")
        longer = (own.where("is_new").join(onward, (F.col("dst") == F.col("via")) & (F.col("src") != F.col("end")))
                  .groupBy("src", F.col("end").alias("dst")).agg(F.min(F.col("rank") + F.col("more")).alias("longer")))
        cheaper = F.col("longer").isNotNull() & (F.col("rank").isNull() | (F.col("longer") < F.col("rank")))
        routes = own.join(longer, ["src", "dst"], "full").select(
            "src", "dst", F.least("rank", "longer").alias("rank"), cheaper.alias("is_new")).checkpoint()
    n_links = F.col("rank") % unit
    return routes.join(links, ["src", "dst"], "left").select(
        "src", "dst", F.expr(f"rank div {unit}").alias("cost"), n_links.alias("n_links"), "direct_cost")
