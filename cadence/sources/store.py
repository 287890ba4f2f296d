"""Stored tables: named Parquet tables under one root location.

A ``TableStore`` keeps each table under ``<root>/<name>``, one folder per version, and
registers the current version as a view in a database of the session catalog.  Three
write modes are offered, matching what a batch refresh needs:

* ``replace``: the new rows become the whole table once they are all written; if the
  write fails, the older table stays, and its readers are never disturbed;
* ``append``: rows are added, matched to the table's columns by name; columns
  the new rows lack are padded with NULL and the table keeps its schema;
* ``fail``: the table is written only if the name is not in use yet, and an
  existing table is left untouched.

A table can be bucketed (hash-partitioned into a fixed number of sorted
buckets) on a key: two tables bucketed the same way on their join key are
then joined without shuffling either side.

``TableStore.run`` starts a run that replaces several tables and reports together: all
of them when it is finished, none if it fails before.

A table can also be stored in parts by a whole-number column.  ``replace_parts`` then
rewrites single parts; the others keep their files, and queries on the part column read
only the parts they need.

The root should be a shared location every executor can reach, such as the
session's warehouse directory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources import files
from cadence.sources.versions import (
    current_version, finish_run, holds_all, make_folder, names_in, new_run, new_version, remove_folder, run_finished,
    versions,
)

MODES = ("replace", "append", "fail")

# Stored tables hold every row several times over, raw, typed and published, so their size counts.
COMPRESSION = "zstd"

Buckets = tuple[int, Sequence[str]]


class TableExistsError(RuntimeError):
    """Raised when a table is written in ``fail`` mode under a name already in use."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "store_" + hashlib.sha1(self.root.encode()).hexdigest()[:16]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _version_table(self, name: str, version: str) -> str:
        return self.qualified(f"{name}_{version}")

    def exists(self, name: str) -> bool:
        """True when a readable table is stored under ``name``."""
        if current_version(self.spark, self.location(name)):
            return True
        try:
            self.spark.read.parquet(self.location(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """The whole stored table, with the types (and bucketing) it was stored with.

        A table that other jobs fill folder by folder has no versions and is read
        from its location.
        """
        version = current_version(self.spark, self.location(name))
        if version:
            return self._read_version(name, version)
        # The names of such folders are no columns of the table.
        return self.spark.read.option("recursiveFileLookup", True).parquet(self.location(name))

    def _read_version(self, name: str, version: str) -> DataFrame:
        table = self._version_table(name, version)
        if not self.spark.catalog.tableExists(table):
            parts = self._parts(name)
            if not parts:
                return self.spark.read.parquet(f"{self.location(name)}/{version}")
            self._register_parts(name, version, parts)
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def _save(self, df: DataFrame, name: str, version: str, mode: str, buckets: Buckets | None) -> None:
        if buckets:
            count, cols = buckets
            # Hash-partitioning on the bucket key into exactly ``count``
            # partitions puts each bucket in one task, so every bucket is one
            # file instead of one file per task and bucket.
            df = df.repartition(count, *cols)
        writer = df.write.format("parquet").option("compression", COMPRESSION).option("path", f"{self.location(name)}/{version}")
        if buckets:
            writer = writer.bucketBy(count, *cols).sortBy(*cols)
        writer.mode(mode).saveAsTable(self._version_table(name, version))

    def _show(self, name: str, version: str) -> None:
        """Let the table's name in the catalog stand for ``version``."""
        table = self._version_table(name, version)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM {table}")

    def show_folder(self, name: str, hidden: str | None = None) -> DataFrame:
        """Enter a table that other jobs fill folder by folder in the catalog, without the column ``hidden``."""
        columns = f"* EXCEPT (`{hidden}`)" if hidden else "*"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT {columns} FROM parquet.`{self.location(name)}`")
        return self.read(name)

    def run(self) -> "StoreRun":
        """A run whose tables and reports become current together."""
        return StoreRun(self)

    def _parts(self, name: str) -> dict[str, str]:
        """The folder of each part of a table stored in parts, from the newest version that wrote it."""
        found: dict[str, str] = {}
        for version in reversed(versions(self.spark, self.location(name))):
            folder = f"{self.location(name)}/{version}"
            found = {n: f"{folder}/{n}" for n in names_in(self.spark, folder) if "=" in n} | found
            if holds_all(version):
                break
        return found

    def _register_parts(self, name: str, version: str, parts: dict[str, str]) -> None:
        """Enter a table in the catalog whose parts lie in folders of several versions."""
        column = next(iter(parts)).split("=")[0]
        schema = self.spark.read.parquet(*parts.values()).schema
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != column)
        table = self._version_table(name, version)
        self.spark.sql(
            f"CREATE TABLE {table} ({fields}, `{column}` bigint) USING parquet PARTITIONED BY (`{column}`) "
            f"LOCATION '{self.location(name)}/{version}'"
        )
        added = (f"PARTITION (`{column}`={part.split('=')[1]}) LOCATION '{folder}'" for part, folder in parts.items())
        self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")

    def write(
        self, df: DataFrame, name: str, mode: str = "replace", buckets: Buckets | None = None
    ) -> DataFrame:
        """Store ``df`` under ``name`` and return the stored table read back."""
        if mode not in MODES:
            raise ValueError(f"unknown write mode {mode!r}; expected one of {MODES}")
        folder = self.location(name)
        if mode == "fail" and self.exists(name):
            raise TableExistsError(f"table {name} already exists")
        version = current_version(self.spark, folder) if mode == "append" else None
        if version:
            table = self._version_table(name, version)
            if not self.spark.catalog.tableExists(table):
                self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}/{version}'")
            self._save(df.select(*self._aligned(df, name)), name, version, "append", buckets)
        else:
            version = new_version(self.spark, folder)
            self._save(df, name, version, "errorifexists", buckets)
        self._show(name, version)
        return self.read(name)

    def write_parts(self, df: DataFrame, name: str, column: str, changed: Sequence[int] | None = None) -> DataFrame:
        """Store ``df`` in parts, one for each value of its whole-number column ``column``.

        With ``changed``, only these parts are replaced by the rows of ``df``, which may
        leave some of them empty; ``df`` may be made from the table itself.
        """
        folder, run = self.location(name), new_run()
        version = new_version(self.spark, folder, run, changes=changed is not None)
        # Rebalancing gives each part few files and splits a very large one among tasks.
        df.hint("rebalance", column).write.partitionBy(column).parquet(f"{folder}/{version}", compression=COMPRESSION)
        for part in changed or ():
            make_folder(self.spark, f"{folder}/{version}/{column}={part}")
        finish_run(self.spark, self.root, run)
        stored = self._read_version(name, version)
        self._show(name, version)
        return stored

    def _aligned(self, df: DataFrame, name: str) -> list:
        """Columns of ``df`` in the stored table's order and types, NULL where absent."""
        target = self.read(name).schema
        have = {c.lower(): c for c in df.columns}
        extra = set(have) - {f.name.lower() for f in target.fields}
        if extra:
            raise ValueError(f"cannot append to {name}: unknown columns {sorted(extra)}")
        cols = []
        for f in target.fields:
            src = have.get(f.name.lower())
            c = F.col(f"`{src}`") if src else F.lit(None)
            cols.append(c.cast(f.dataType).alias(f.name))
        return cols


class StoreRun:
    """Tables and reports that become current together when ``finish`` is called.

    Until then, and for good if the run fails, readers see what was there before.
    """

    def __init__(self, store: TableStore):
        self.store, self.name = store, new_run()
        self.tables: dict[str, str] = {}
        self.reports: list[str] = []

    def write(self, df: DataFrame, name: str, buckets: Buckets | None = None) -> DataFrame:
        """Write the next contents of the table ``name`` and return them read back."""
        version = new_version(self.store.spark, self.store.location(name), self.name)
        self.store._save(df, name, version, "errorifexists", buckets)
        self.tables[name] = version
        return self.store._read_version(name, version)

    def export(self, df: DataFrame, path: str) -> None:
        """Write the next contents of the small report under ``path``."""
        files.stage_report(df, path, self.name)
        self.reports.append(path)

    def finish(self) -> None:
        """Make everything written in this run current."""
        finish_run(self.store.spark, self.store.root, self.name)
        for path in self.reports:
            files.show_report(self.store.spark, path, self.name)
            remove_folder(self.store.spark, f"{path}/_next_{self.name}")
        for name, version in self.tables.items():
            self.store._show(name, version)


def show_finished_reports(store: TableStore, paths: Sequence[str]) -> None:
    """Complete the last finished run, should its program have ended before it could show its reports."""
    for path in paths:
        for run in files.staged_runs(store.spark, path):
            if run_finished(store.spark, store.root, run):
                files.show_report(store.spark, path, run)
