"""Putting finished folders in place of older ones.

A folder that readers open by its path is never written to.  Its new content is
written beside it, under a name that Spark's readers skip, and then takes its
place; what stood there before moves to ``_replaced`` and is not deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def beside(path: str) -> str:
    """A new folder next to ``path`` that Spark's readers skip."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_writing-{name}-{uuid.uuid4().hex[:12]}"


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Moves the folder ``written`` to ``path``; readers of ``path`` see its old or its new files, never both."""
    new, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (written, path))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        kept = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_replaced/{target.getName()}-{uuid.uuid4().hex[:12]}")
        files.mkdirs(kept.getParent())
        _move(files, target, kept)
    _move(files, new, target)


def _move(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"could not move {source} to {target}")
