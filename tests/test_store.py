"""Stored tables: replace, append with padding, and fail-if-exists."""

from __future__ import annotations

import contextlib
import io
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadence.sources.store import TableExistsError, TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="cadence-store-"))


def test_replace_replaces(spark, store):
    store.write(spark.range(5), "t", "replace")
    assert store.write(spark.range(3), "t", "replace").count() == 3


def test_failed_replace_leaves_the_older_table(spark, store):
    store.write(spark.range(5), "t", "replace")
    with pytest.raises(Exception, match="made-up failure"):
        store.write(spark.range(3).select(F.raise_error(F.lit("made-up failure")).alias("id")), "t", "replace")
    assert store.read("t").count() == 5
    assert spark.table(store.qualified("t")).count() == 5


def test_older_contents_can_be_read_after_a_replace(spark, store):
    older = store.write(spark.range(5), "t", "replace")
    store.write(spark.range(3).selectExpr("id AS other"), "t", "replace")
    assert older.count() == 5 and spark.table(store.qualified("t")).columns == ["other"]


def test_a_new_session_finds_stored_tables(spark, store):
    store.write(spark.range(5), "t", "replace")
    assert TableStore(spark, store.root, "another_catalog").read("t").count() == 5


def test_append_pads_missing_columns_and_keeps_schema(spark, store):
    first = spark.createDataFrame([(1, "a", "x")], "id bigint, name string, note string")
    store.write(first, "t", "replace")
    later = spark.createDataFrame([("b", 2)], "name string, id int")
    out = store.write(later, "t", "append")
    assert out.columns == ["id", "name", "note"]
    assert dict(out.dtypes)["id"] == "bigint"
    assert sorted(map(tuple, out.collect())) == [(1, "a", "x"), (2, "b", None)]


def test_append_rejects_unknown_columns(spark, store):
    store.write(spark.range(1), "t", "replace")
    with pytest.raises(ValueError):
        store.write(spark.range(1).withColumn("extra", F.lit(1)), "t", "append")


def test_fail_mode_leaves_table_unchanged(spark, store):
    store.write(spark.range(4), "t", "fail")
    with pytest.raises(TableExistsError):
        store.write(spark.range(10), "t", "fail")
    assert store.read("t").count() == 4


def test_tables_are_registered_in_the_catalog(spark, store):
    store.write(spark.range(2), "catalogued", "replace")
    assert spark.table(store.qualified("catalogued")).count() == 2


def test_stores_do_not_shadow_each_other(spark, store):
    other = TableStore(spark, tempfile.mkdtemp(prefix="cadence-store-"))
    store.write(spark.range(2), "same_name", "replace")
    other.write(spark.range(7), "same_name", "replace")
    assert store.read("same_name").count() == 2


def test_bucketed_tables_join_without_shuffle(spark, store):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = store.write(spark.range(1000).selectExpr("id % 97 AS k", "id AS v"), "a", buckets=(4, ["k"]))
        b = store.write(spark.range(500).selectExpr("id AS k", "id AS w"), "b", buckets=(4, ["k"]))
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            a.join(b, "k").explain()
        assert "Exchange" not in out.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_csv_scan_infers_types_from_all_values(spark):
    import os

    from cadence.sources.files import csv_scan

    folder = tempfile.mkdtemp(prefix="cadence-csv-")
    path = os.path.join(folder, "t.csv")
    # Made-up rows: the last row turns the integer column into a decimal one,
    # a quoted field holds a comma and a doubled quote, and NA is missing.
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,amount,flag,note,code\n1,10,True,"a, ""b""",007\n2,NA,false,x,008\n3,2.5,TRUE,,009\n')
    df = csv_scan(spark, path, keep_text=["code"])
    assert dict(df.dtypes) == {
        "id": "bigint", "amount": "double", "flag": "boolean", "note": "string", "code": "string",
    }
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert [r.amount for r in rows] == [10.0, None, 2.5]
    assert [r.flag for r in rows] == [True, False, True]
    assert rows[0].note == 'a, "b"' and rows[2].note is None
    assert [r.code for r in rows] == ["007", "008", "009"]


def codecs(folder):
    return {pq.read_metadata(f).row_group(0).column(0).compression for f in Path(folder).rglob("*.parquet")}


def test_tables_are_stored_compactly(spark, store):
    store.write(spark.range(5), "whole")
    assert codecs(store.location("whole")) == {"ZSTD"}


def test_tables_in_parts_are_stored_compactly(spark, store):
    store.write_parts(spark.range(5).selectExpr("id", "id % 2 AS part"), "parted", "part")
    assert codecs(store.location("parted")) == {"ZSTD"}
