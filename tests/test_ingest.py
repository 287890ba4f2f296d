"""Incremental refresh from landed batches equals a full refresh, across two runs."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from cadence.plans.sales import SalesTables
from cadence.sources.store import TableStore
from cadence.streaming.ingest import incremental_refresh

from compare import assert_same_rows
from tables import data_dir

NAMES = ("products", "sales_order_header", "sales_order_detail")


def _land(folder: str, landing: str, months: list[str]) -> None:
    # Monthly batch files cut from the given files by the month of ModifiedDate.
    for name in NAMES:
        table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        month = pc.strftime(table.column("ModifiedDate"), format="%Y-%m")
        os.makedirs(os.path.join(landing, name), exist_ok=True)
        for m in months:
            part = table.filter(pc.equal(month, m))
            if part.num_rows:
                pq.write_table(part, os.path.join(landing, name, f"{m}.parquet"))


def test_two_waves_equal_a_full_refresh(spark):
    folder = data_dir("odd")
    months = sorted({
        m
        for n in NAMES
        for m in pc.strftime(
            pq.read_table(os.path.join(folder, f"{n}.parquet"), columns=["ModifiedDate"]).column("ModifiedDate"),
            format="%Y-%m",
        ).to_pylist()
    })
    root = tempfile.mkdtemp(prefix="cadence-ingest-")
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    store = TableStore(spark, os.path.join(root, "tables"))
    half = len(months) // 2
    _land(folder, landing, months[:half])
    first = dict(map(tuple, incremental_refresh(spark, landing, store, os.path.join(root, "r"), ckpt, 6).collect()))
    _land(folder, landing, months[half:])
    counts = dict(map(tuple, incremental_refresh(spark, landing, store, os.path.join(root, "r"), ckpt, 6).collect()))
    # A third run with nothing new repeats nothing.
    again = dict(map(tuple, incremental_refresh(spark, landing, store, os.path.join(root, "r"), ckpt, 6).collect()))

    full = SalesTables.read(spark, folder)
    assert first["raw_sales_order_detail"] < counts["raw_sales_order_detail"]
    assert counts == again
    assert counts["raw_sales_order_detail"] == full.raw_sales_order_detail.count()
    published = [tuple(r) for r in store.read("publish_orders").collect()]
    assert_same_rows(published, [tuple(r) for r in full.publish_orders.collect()])
    # Every table reads by name as a full refresh stores it.
    for name in ("raw_products", "store_sales_order_header"):
        table = spark.table(store.qualified(name))
        assert table.dtypes == getattr(full, name).dtypes and store.read(name).columns == table.columns
        assert table.count() == getattr(full, name).count()
        stored = [f for f in glob.glob(f"{store.location(name)}/**/*.parquet", recursive=True) if pq.read_metadata(f).num_rows]
        assert {pq.read_metadata(f).row_group(0).column(0).compression for f in stored} == {"ZSTD"}
