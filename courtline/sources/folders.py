"""Replacing a dataset's folder in one step, and finding the newest of several, on any file system that Spark writes to."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    """The path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    found, files = _path(spark, path)
    return files.exists(found)


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str | None:
    """Have `write` fill a new folder beside `path`, and put it in the place of `path` once it is complete.

    If writing fails, what lay at `path` is untouched. What the new folder replaces is kept under the name returned, so
    that running readers can end; whoever looks after the storage deletes it.
    """
    staged = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    write(staged)
    new, files = _path(spark, staged)
    place = _path(spark, path)[0]
    replaced = None
    if files.exists(place):
        replaced = staged.replace(".new-", ".replaced-")
        if not files.rename(place, _path(spark, replaced)[0]):
            raise OSError(f"cannot move {path} aside; the new data is in {staged}")
    if not files.rename(new, place):
        raise OSError(f"cannot move {staged} to {path}" + (f"; the data before it is in {replaced}" if replaced else ""))
    return replaced


def newest_folder(spark: SparkSession, parent: str, below: str | None = None) -> str | None:
    """The last complete dataset by name in a folder, of those whose names come before `below`."""
    found, files = _path(spark, parent)
    if not files.exists(found):
        return None
    names = sorted((s.getPath().getName() for s in files.listStatus(found) if s.isDirectory()), reverse=True)
    return next((f"{parent}/{n}" for n in names if (below is None or n < below) and folder_exists(spark, f"{parent}/{n}/_SUCCESS")), None)
