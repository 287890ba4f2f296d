"""Helpers shared by the text operators: inputs, stored intermediate tables, files.

Intermediate results are written as Parquet tables under the shared folder named
by ``spark.checkpoint.dir``, so a lost executor costs a re-read, not a replay of
earlier steps, and a table that is read several times is computed once.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import checkpoint_root, new_run_folder

# A word is a maximal run of characters other than the six ASCII white-space ones.
SPACES = r"[\x20\x09-\x0D]+"

# Whether Spark removes a query's shuffle files as soon as the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's tables and files, shared by all executors."""
    return new_run_folder(checkpoint_root(spark), purpose)


def stored(df: DataFrame, path: str, codec: str = "zstd") -> DataFrame:
    """``df`` written as Parquet to the new folder ``path`` and read back.

    Nothing needs the shuffle files of ``df`` after that, so they go at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Removes a work table that this run wrote and no longer reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def draw(*columns: str) -> Column:
    """A number from 0 to 1 that depends on a row's ``columns`` alone, to pick rows by chance."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / F.lit(float(1 << 53))


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path behind ``path`` (a local path or a URI)."""
    if re.match(r"file:|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)
