"""Files on any storage that executors share, opened from Python code in tasks."""

from __future__ import annotations

import pyarrow.fs as pafs


def storage_of(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a plain path or URI (``file:``, ``hdfs://``, ``s3://``, ``gs://``), and its path there.

    ``s3a://``, the name that Spark's connector uses, means ``s3://``.
    """
    if path.startswith("s3a://"):
        path = "s3" + path[3:]
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file:")
