"""Download the files a release listing names to storage all workers share.

The download runs on the executors (``mapInPandas``): the distinct URLs are
spread over tasks, each task streams its files to a temporary name in the
destination folder and renames them into place, so a retried or speculative
task never exposes a partly written file and a rerun yields the same copies.
A failed download is recorded (``ok = false``) instead of failing the job.
What was downloaded is kept as a checkpoint, so using the result again
downloads nothing.

``mirror`` maps URL prefixes to other base addresses (an internal mirror of
the release host, a ``file://`` folder in tests).
"""

from __future__ import annotations

import hashlib
import shutil
import urllib.request
import uuid
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root
from tripflow.sources.storage import storage_of

FETCH_SCHEMA = "url string, file_name string, ok boolean, n_bytes bigint, path string"


def _target_path(dest_dir: str, url: str, file_name: str) -> str:
    digest = hashlib.sha256(url.encode("utf-8")).hexdigest()[:16]
    return f"{dest_dir}/{digest}/{file_name}"


def _resolve(url: str, mirror: Mapping[str, str]) -> str:
    for prefix, base in mirror.items():
        if url.startswith(prefix):
            return base + url[len(prefix):]
    return url


def _download(url: str, target: str, timeout: float) -> int:
    storage, final = storage_of(target)
    storage.create_dir(final.rpartition("/")[0])
    part = f"{final}.part-{uuid.uuid4().hex}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as src, storage.open_output_stream(part) as out:
            shutil.copyfileobj(src, out, length=1 << 20)
        storage.move(part, final)
    except Exception:
        if storage.get_file_info(part).is_file:
            storage.delete_file(part)
        raise
    return storage.get_file_info(final).size


def fetch_remote_files(listing: DataFrame, dest_dir: str, mirror: Mapping[str, str] | None = None,
                       timeout: float = 60.0, tasks: int | None = None) -> DataFrame:
    """Copy every distinct ``url`` of ``listing`` (columns url, file_name) into ``dest_dir``.

    Returns one row per url: url, file_name, ok, n_bytes (NULL on failure) and
    the copy's path.  ``dest_dir`` is a folder that every executor can write, given
    as a plain path or a URI (see :func:`tripflow.sources.storage.storage_of`).
    """
    mirror = dict(mirror or {})
    dest_dir = dest_dir.rstrip("/")
    spark = listing.sparkSession
    checkpoint_root(spark)
    n = tasks or spark.sparkContext.defaultParallelism
    urls = listing.groupBy("url").agg(F.min("file_name").alias("file_name")).repartition(n, "url")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url, name in zip(pdf["url"], pdf["file_name"]):
                target = _target_path(dest_dir, url, name)
                try:
                    size = _download(_resolve(url, mirror), target, timeout)
                    rows.append((url, name, True, size, target))
                except Exception:
                    rows.append((url, name, False, None, None))
            yield pd.DataFrame(rows, columns=["url", "file_name", "ok", "n_bytes", "path"]).astype(
                {"n_bytes": "Int64"})

    return urls.mapInPandas(fetch, FETCH_SCHEMA).checkpoint()
