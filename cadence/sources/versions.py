"""Versions of a stored table: one folder per complete write.

A write that replaces something goes to a new folder beside the older ones.  Spark
marks a folder as complete when the write has succeeded, and readers take the newest
complete one.  So a write that fails leaves the older contents current, and whoever
still reads an older version can finish.  Nothing is removed here; how long older
versions stay is for the storage's own retention rules.

Several tables become current together when they are written in one run: the run's
number is part of the names of their versions, which count only once an empty file
with that number exists beside the tables.  Creating it is one step on any storage.
"""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_NAME = re.compile(r"version_(\d{8})_[0-9a-f]{8}(?:_run_([0-9a-f]{12}))?(?:_changes)?")


def _path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """A path of Hadoop's file interface and the file system it lies on."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, fs = _path(spark, path)
    return fs.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    target, fs = _path(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of all files and folders directly under ``folder``, sorted."""
    target, fs = _path(spark, folder)
    if not fs.exists(target):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(target))


def new_run() -> str:
    return uuid.uuid4().hex[:12]


def _marker(root: str, run: str) -> str:
    return f"{root}/_runs/{run}"


def finish_run(spark: SparkSession, root: str, run: str) -> None:
    """Make everything that ``run`` wrote to tables under ``root`` current, in one step."""
    target, fs = _path(spark, _marker(root, run))
    fs.create(target, False).close()


def run_finished(spark: SparkSession, root: str, run: str) -> bool:
    return exists(spark, _marker(root, run))


def versions(spark: SparkSession, folder: str) -> list[str]:
    """All versions under ``folder`` that count, oldest first."""
    root = folder.rstrip("/").rsplit("/", 1)[0]

    def counts(name: str) -> bool:
        run = _NAME.fullmatch(name)[2]
        return exists(spark, f"{folder}/{name}/_SUCCESS") and (run is None or run_finished(spark, root, run))

    return [n for n in names_in(spark, folder) if _NAME.fullmatch(n) and counts(n)]


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The name of the newest version under ``folder`` that counts, or None."""
    found = versions(spark, folder)
    return found[-1] if found else None


def new_version(spark: SparkSession, folder: str, run: str | None = None, changes: bool = False) -> str:
    """A name for the next version under ``folder``, never used before.

    One with ``changes`` holds only what differs from the versions before it.
    """
    numbers = [int(m[1]) for m in map(_NAME.fullmatch, names_in(spark, folder)) if m]
    name = f"version_{max(numbers, default=0) + 1:08d}_{uuid.uuid4().hex[:8]}"
    return name + (f"_run_{run}" if run else "") + ("_changes" if changes else "")


def holds_all(version: str) -> bool:
    """False for a version that only holds changes."""
    return not version.endswith("_changes")


def make_folder(spark: SparkSession, path: str) -> None:
    target, fs = _path(spark, path)
    fs.mkdirs(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run and no longer needs."""
    target, fs = _path(spark, path)
    fs.delete(target, True)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move the file ``source`` to ``target``; an older file there is replaced in the same step."""
    jvm = spark.sparkContext._jvm
    old, _ = _path(spark, source)
    new, _ = _path(spark, target)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(old, new, options)
