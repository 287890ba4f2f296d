"""Category rules, colour fill and business days."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.functions import expressions as ex

RULE_CASES = [
    ("Gloves", "Clothing"), ("Shorts", "Clothing"), ("Socks", "Clothing"), ("Tights", "Clothing"),
    ("Vests", "Clothing"), ("Locks", "Accessories"), ("Lights", "Accessories"),
    ("Headsets", "Accessories"), ("Helmets", "Accessories"), ("Pedals", "Accessories"),
    ("Pumps", "Accessories"), ("Road Frames", "Components"), ("Kids Frames", "Components"),
    ("Wheels", "Components"), ("Saddles", "Components"), ("Caps", "Clothing"),
    ("Jerseys", "Clothing"), ("Bib-Shorts", "Clothing"), ("Panniers", "Accessories"),
    ("Bottles and Cages", "Accessories"), ("Bike Racks", "Accessories"),
    ("Cleaners", "Accessories"), ("Bike Stands", "Accessories"),
    ("Hydration Packs", "Accessories"), ("Fenders", "Accessories"), ("Forks", "Components"),
    ("Derailleurs", "Components"), ("Brakes", "Components"), ("Cranksets", "Components"),
    ("Chains", "Components"), ("Bottom Brackets", "Components"),
    ("Tires and Tubes", "Components"), ("road frames", None), ("Helmets ", None),
    ("Road Bikes", None), ("Handlebars", None), (None, None),
]


def test_category_rules(spark):
    df = spark.createDataFrame([(s,) for s, _ in RULE_CASES], "sub string")
    got = [r[0] for r in df.select(ex.category_from_subcategory("sub")).collect()]
    assert got == [c for _, c in RULE_CASES]


def test_given_category_is_kept(spark):
    df = spark.createDataFrame([("Bikes", "Gloves"), (None, "Gloves"), (None, None)], "cat string, sub string")
    assert [r[0] for r in df.select(ex.derive_category("cat", "sub")).collect()] == [
        "Bikes", "Clothing", None,
    ]


def test_fill_missing(spark):
    df = spark.createDataFrame([("Red",), (None,), ("",)], "c string")
    assert [r[0] for r in df.select(ex.fill_missing("c")).collect()] == ["Red", "N/A", ""]


BUSINESS_DAY_CASES = [
    ("2024-01-01", "2024-01-01", 0), ("2024-01-01", "2024-01-08", 5),
    ("2024-01-05", "2024-01-06", 1), ("2024-01-06", "2024-01-08", 0),
    ("2024-01-08", "2024-01-06", -1), ("2024-01-06", "2024-01-05", 0),
    ("2023-12-25", "2024-01-02", 6), ("2024-02-28", "2024-03-01", 2),
    ("1969-12-29", "1970-01-05", 5), (None, "2024-01-01", None),
]


def test_business_day_cases(spark):
    df = spark.createDataFrame(
        [(s, e) for s, e, _ in BUSINESS_DAY_CASES], "s string, e string"
    ).select(F.col("s").cast("timestamp_ntz").alias("s"), F.col("e").cast("timestamp_ntz").alias("e"))
    got = [r[0] for r in df.select(ex.business_days_between("s", "e")).collect()]
    assert got == [None if x is None else float(x) for _, _, x in BUSINESS_DAY_CASES]


def test_business_days_match_numpy_busday_count(spark):
    rng = np.random.default_rng(7)
    base = np.datetime64("1960-01-01")
    starts = base + rng.integers(0, 30000, 3000).astype("timedelta64[D]")
    ends = starts + rng.integers(-40, 40, 3000).astype("timedelta64[D]")
    rows = [(s.astype(dt.date), e.astype(dt.date)) for s, e in zip(starts, ends)]
    df = spark.createDataFrame(rows, "s date, e date")
    got = [r[0] for r in df.select(ex.business_days_between("s", "e")).collect()]
    want = np.busday_count(starts, ends).astype(float).tolist()
    assert got == want


def test_time_of_day_is_ignored(spark):
    df = spark.createDataFrame([("2024-01-05 23:59:00", "2024-01-08 00:01:00")], "s string, e string")
    df = df.select(*[F.col(c).cast("timestamp_ntz").alias(c) for c in ("s", "e")])
    assert df.select(ex.business_days_between("s", "e")).first()[0] == 1.0


@pytest.mark.parametrize("value,name", [("2024-01-01", "Monday"), ("2024-01-07", "Sunday"), (None, None)])
def test_weekday_name(spark, value, name):
    df = spark.createDataFrame([(value,)], "d string").select(F.col("d").cast("date").alias("d"))
    assert df.select(ex.weekday_name("d")).first()[0] == name
