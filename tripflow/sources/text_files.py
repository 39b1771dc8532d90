"""A folder of text files as a table of (name, content).

Uses Spark's binary-file source: the listing and the name filter run before
any content is read (filters on ``path`` are pushed into the source), and
each file's bytes are decoded as UTF-8 inside the JVM.  Like every Spark
file source it skips empty files and names starting with ``.`` or ``_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def directory_text_scan(spark: SparkSession, folder: str,
                        exclude: tuple[str, ...] = ("list_files.py",)) -> DataFrame:
    """Name and UTF-8 text of each file directly inside ``folder``, minus excluded names."""
    base = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
             .select("path", "content"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    top_level = _path_part(parent) == _path_part(F.lit(base))
    return files.where(top_level & ~name.isin(list(exclude))).select(
        name.alias("name"), F.decode("content", "UTF-8").alias("content"))


def _path_part(uri: F.Column) -> F.Column:
    """The path of a file URI or plain path: scheme and authority removed, one leading slash."""
    no_scheme = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.regexp_replace(no_scheme, r"^/+", "/")
