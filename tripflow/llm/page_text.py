"""Main text of web pages by wrappers that are inferred for each host.

A page is read as a stream of block tags and text slots.  Repeated neighbours
become a repeated group.  The streams of a host are then aligned one after
another: text that is equal on all pages is the template, other text a slot, and
what only some pages have becomes an optional group, so that the result, a regular
expression without alternatives, covers all pages of the host.  A page's article
is the text in the slots that the page fills, without side blocks.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import bounded_broadcast, checkpoint_root
from tripflow.sources.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?"
                   r"(?:</\1\s*>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|[^<]+|<",
                   re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr br".split())
# Blocks that hold text; all others can hold articles.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary hr".split())
ARTICLES = frozenset(("article", "main"))
SIDE_BLOCKS = frozenset("nav footer aside form button dialog menu header".split())
# Words of a class, id or role that mark menus, notices, adverts and forms.
SIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar "
                       "navigation menu breadcrumb breadcrumbs sidebar footer cookie cookies consent notice newsletter "
                       "subscribe signup login share sharing social popup modal".split())
# These mark articles of others: reader comments and links to further pages.
OTHERS_WORDS = frozenset("related comment comments replies disqus".split())
# Words that may stand beside them in a name.  In others, as category-social or
# has-sidebar, they tell what an article is about or how the page is laid out.
NAME_FORMS = frozenset("site page main top bottom left right primary secondary mobile global sticky inner outer wrapper wrap "
                       "container content section block box bar area panel widget list item items links buttons icons "
                       "form thread header message overlay slot unit post posts article articles user reader".split())
STREAMS_PER_STEP = 64


class Container:
    """An open block: its tag, whether it is a side block, and the block around it."""

    __slots__ = ("tag", "side", "fixed", "around", "n_chars", "path")

    def __init__(self, tag: str, names: str, around: Container | None, inside: bool):
        self.tag, self.around, self.n_chars, self.path = tag, around, 0, None
        self.side = tag in SIDE_BLOCKS and not (tag == "header" and inside)
        # Whether it stays a side block even if it holds the longest article.
        self.fixed = self.side
        if not self.side and tag not in ("html", "body", *ARTICLES):
            self.fixed = is_named(names, OTHERS_WORDS)
            self.side = self.fixed or is_named(names, SIDE_WORDS)


def is_named(names: str, wanted: frozenset[str]) -> bool:
    """Whether a whole class, id or role is made of wanted words, with words of form at most beside them."""
    parts = [set(re.split("[-_]+", name)) - {""} for name in names.lower().split()]
    return any(p & wanted and p <= wanted | NAME_FORMS for p in parts)


def blocks_of(page: str) -> list[tuple[str, str]]:
    """(path, text) of each text block in page order; the path names the open containers."""
    open_blocks: list[Container] = []
    articles: list[Container] = []
    found: list[tuple[Container | None, str]] = []
    text: list[str] = []

    def flush() -> None:
        whole = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if whole:
            found.append((open_blocks[-1] if open_blocks else None, whole))
            article = next((x for x in reversed(open_blocks) if x.tag in ARTICLES), None)
            if article:
                article.n_chars += len(whole)

    for m in TOKEN.finditer(page):
        tag = (m[3] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
        elif tag in INLINE:
            if tag == "br":
                text.append(" ")
        else:
            flush()
            if tag in TEXT_BLOCKS or tag == "head":
                continue
            if m[2]:
                at = next((i for i in reversed(range(len(open_blocks))) if open_blocks[i].tag == tag), None)
                if at is not None:
                    del open_blocks[at:]
            elif not m[4].endswith("/") and tag not in ("meta", "link", "input", "source", "col", "base"):
                names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4]))
                open_blocks.append(Container(tag, names, open_blocks[-1] if open_blocks else None,
                                             any(x.tag in ARTICLES for x in open_blocks)))
                if tag in ARTICLES:
                    articles.append(open_blocks[-1])
    flush()

    def around(block: Container | None) -> Iterator[Container]:
        while block:
            yield block
            block = block.around

    own = [x for x in articles if not any(y.fixed for y in around(x))]
    for block in around(max(own, key=lambda x: x.n_chars, default=None)):
        block.side = False

    def path(block: Container | None) -> str:
        if block and block.path is None:
            block.path = "/".join(f"{x.tag}-side" if x.side else x.tag for x in reversed([*around(block)]))
        return block.path if block else ""

    return [(path(block), whole) for block, whole in found]


def text_key(path: str, text: str) -> int:
    """Hash of a text and its place; 0 for side blocks, whose text is never wanted."""
    if "-side" in path:
        return 0
    return int.from_bytes(blake2b(f"{path}\n{text}".encode(errors="replace"), digest_size=8).digest(), signed=True)


def fold(stream: list) -> list:
    """A stream in which equal neighbours, single or in runs of up to eight, are one repeated group."""
    for width in range(1, 9):
        out: list = []
        for item in stream:
            out.append(item)
            last = tuple(out[-width:])
            before = out[-width - 1] if len(out) > width else None
            if before == ("+", last) or (width == 1 and before == last[0] and before[0] == "+"):
                del out[-width:]
            elif len(out) >= 2 * width and tuple(out[-2 * width:-width]) == last:
                out[-2 * width:] = [("+", last)]
        stream = out
    return stream


def align(wrapper: list, stream: list) -> list:
    """The wrapper widened to cover a further stream: what only one of them has is optional."""
    def optional(items: list) -> list:
        groups = [x for x in items if x[0] == "?"]
        return groups if len(groups) == len(items) else [("?", tuple(items))]

    def core(item):
        while item[0] in ("?", "+") and len(item[1]) == 1:
            item = item[1][0]
        return item

    a, b = [core(x) for x in wrapper], [core(x) for x in stream]
    out: list = []
    for kind, i, k, j, n in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            # Of a single and a repeated item, the repeated one covers both.
            out.extend(max(x, y, key=lambda item: (item[0] == "?", item[0] == "+")) for x, y in zip(wrapper[i:k], stream[j:n]))
        else:
            out.extend(optional(wrapper[i:k]) if k > i else [])
            out.extend(optional(stream[j:n]) if n > j else [])
    return fold(out)


def _tuples(x):
    return tuple(map(_tuples, x)) if isinstance(x, list) else x


def slots(wrapper) -> set[str]:
    """The paths of a wrapper's text slots."""
    return {p for kind, inner in wrapper if kind != "=" for p in ([inner] if kind == "#" else slots(inner))}


def template_keys(wrapper) -> set[int]:
    """Keys of the texts that a wrapper has on every page."""
    return {k for kind, inner in wrapper if kind in "=+" for k in ([inner] if kind == "=" else template_keys(inner))}


def article_texts(page: str, template: set[int]) -> list[str]:
    """Texts of a page's article, without side blocks.

    What stands in article or main is all of it.  A page without them has its
    article where it fills slots of its host's wrapper: from the first to the last
    text that isn't of the template.  Headings in between that all pages share are
    part of it.
    """
    own = [(p, t) for p, t in blocks_of(page) if "-side" not in p]
    marked = [t for p, t in own if ARTICLES & set(p.split("/"))]
    if marked:
        return marked
    filled = [i for i, (p, t) in enumerate(own) if not template or text_key(p, t) not in template]
    return [t for _, t in own[filled[0]:filled[-1] + 1]] if filled else []


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))


def common_texts(streams: DataFrame) -> DataFrame:
    """host and the keys of the texts that all its pages, two or more, have in the same place."""
    n_pages = streams.groupBy("host").agg(F.count("*").alias("n_pages")).where("n_pages > 1")
    found = (streams.select("host", F.explode(F.array_distinct("keys")).alias("key")).where("key != 0")
             .groupBy("host", "key").agg(F.count("*").alias("n")))
    return (found.join(n_pages, "host").where("n = n_pages")
            .groupBy("host").agg(F.sort_array(F.collect_list("key")).alias("common")))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """host, wrapper (JSON) and template (text keys), inferred from all pages of each host.

    A text that all pages have is marked as such, all others are slots.  Equal
    streams are then combined.  A host's streams are aligned in parts of about
    ``STREAMS_PER_STEP``, and the parts' wrappers with one another; marked texts that pages have in another
    order become optional and with that slots.  Pages that are mostly the same
    are copies of one another, from which no template can be told.
    """
    @F.pandas_udf("paths array<string>, keys array<bigint>")
    def blocks(texts: pd.Series) -> pd.DataFrame:
        found = [blocks_of(t) for t in texts]
        return pd.DataFrame({"paths": [[p for p, _ in x] for x in found],
                             "keys": [[text_key(p, t) for p, t in x] for x in found]})

    @F.pandas_udf("string")
    def stream(paths: pd.Series, keys: pd.Series, common: pd.Series) -> pd.Series:
        return pd.Series([json.dumps(fold([("=", int(k)) if k in same else ("#", p) for p, k in zip(ps, ks)]))
                          for ps, ks, same in zip(paths, keys, map(set, common))], dtype=object)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list = []
        for i, text in enumerate(sorted(rows["stream"])):
            found = list(_tuples(json.loads(text)))
            wrapper = align(wrapper, found) if i else found
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "stream": [json.dumps(wrapper)],
                             "template": [sorted(template_keys(wrapper))]})

    schema = "host string, stream string, template array<bigint>"
    parsed = pages.select(host_of(F.col("url")).alias("host"),
                          blocks(F.coalesce(F.col("html"), F.lit(""))).alias("found")).select(
        "host", "found.*").where(F.size("paths") > 0).checkpoint()
    common = common_texts(parsed).checkpoint()
    own = F.size(F.filter("keys", lambda k: k != 0))
    same = F.size(F.filter("keys", lambda k: F.array_contains("common", k)))
    varied = (parsed.join(bounded_broadcast(common), "host").groupBy("host")
              .agg(F.max(2 * (own - same) >= same).alias("varied"), F.first("common").alias("common"))
              .where("varied").select("host", "common").checkpoint())
    streams = parsed.join(bounded_broadcast(varied), "host", "left").select(
        "host", stream("paths", "keys", F.coalesce("common", F.array().cast("array<bigint>"))).alias("stream")).distinct()
    # Few streams meet in a task, and their wrappers again, until each host has one.
    streams = streams.withColumn("template", F.array().cast("array<bigint>")).checkpoint()
    while True:
        n_parts = streams.groupBy("host").agg(F.ceil(F.count("*") / STREAMS_PER_STEP).alias("n_parts"))
        most = n_parts.agg(F.max("n_parts")).first()[0] or 0
        streams = (streams.join(n_parts, "host").withColumn("part", F.pmod(F.xxhash64("stream"), F.col("n_parts")))
                   .groupBy("host", "part").applyInPandas(merged, schema).checkpoint())
        if most <= 1:
            return streams.withColumnRenamed("stream", "wrapper")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row.

    Blocks are in page order with two line ends between them.  Text around an
    article that all pages of a host share is left out.  NULL and empty pages, and pages without
    an article, have an empty text.  Pages without a host share one wrapper.
    """
    @F.pandas_udf("string")
    def text(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series(["\n\n".join(article_texts(page, template))
                          for page, template in zip(pages, map(set, templates))], dtype=object)

    checkpoint_root(pages.sparkSession)
    wrappers = bounded_broadcast(host_wrappers(pages).select("host", "template").where(F.size("template") > 0).checkpoint())
    return pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).alias("html"),
                        host_of(F.col("url")).alias("host")).join(wrappers, "host", "left").select(
        "page_id", "url", text("html", F.coalesce("template", F.array().cast("array<bigint>"))).alias("text")).withColumn(
            "n_chars", F.length("text").cast("long"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the pages table."""
    return main_text(read_table(spark, tables_dir, "pages"))
