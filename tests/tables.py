"""Where the test tables lie, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

RAW_NAMES = ("products", "sales_order_header", "sales_order_detail")


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw files of ``folder`` as views."""
    con = duckdb.connect()
    for name in RAW_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
