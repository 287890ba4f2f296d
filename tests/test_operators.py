"""Relational operators on small hand-built inputs, checked against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cadence.operators import lookup, relational, sequence
from cadence.operators.pairs import top_pairs
from cadence.plans.sales import publish_orders


def test_repeated_header_rows_multiply_lines_and_clashes_get_suffix(spark):
    detail = spark.createDataFrame(
        [(1, 10, 2, None, "d1", 1), (1, 11, 1, None, "d2", 1), (2, 12, 1, None, "d3", 2), (9, 13, 1, None, "d4", 2)],
        "SalesOrderID bigint, SalesOrderDetailID bigint, OrderQty bigint, UnitPrice decimal(19,4), Note string, ProductID bigint",
    ).withColumn("UnitPriceDiscount", F.lit(0).cast("decimal(19,4)"))
    header = spark.createDataFrame(
        [(1, "2024-01-01", "2024-01-03", "h1", 5.0), (1, "2024-01-01", "2024-01-04", "h1b", 6.0), (2, None, None, "h2", None)],
        "SalesOrderID bigint, OrderDate string, ShipDate string, Note string, Freight double",
    ).select(
        "SalesOrderID", F.col("OrderDate").cast("timestamp_ntz").alias("OrderDate"),
        F.col("ShipDate").cast("timestamp_ntz").alias("ShipDate"), "Note", "Freight",
    )
    out = publish_orders(detail, header)
    assert out.columns[:7] == ["SalesOrderID", "SalesOrderDetailID", "OrderQty", "UnitPrice", "Note", "ProductID", "UnitPriceDiscount"]
    assert "Note_header" in out.columns and "TotalOrderFreight" in out.columns
    assert out.columns[-2:] == ["LeadTimeInBusinessDays", "TotalLineExtendedPrice"]
    per_line = Counter(r.SalesOrderDetailID for r in out.collect())
    assert per_line == {10: 2, 11: 2, 12: 1, 13: 1}
    orphan = out.where("SalesOrderDetailID = 13").first()
    assert orphan.Note_header is None and orphan.LeadTimeInBusinessDays is None


def test_empty_inputs(spark):
    detail = spark.createDataFrame([], "SalesOrderID bigint, SalesOrderDetailID bigint, OrderQty bigint, UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4)")
    header = spark.createDataFrame([], "SalesOrderID bigint, OrderDate timestamp_ntz, ShipDate timestamp_ntz")
    assert publish_orders(detail, header).count() == 0


def test_latest_version_keeps_one_row_per_key(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 3, "c"), (1, 2, "b"), (2, 5, None), (2, 5, None)]
    df = spark.createDataFrame(rows, "k bigint, v bigint, x string")
    got = sorted(map(tuple, relational.latest_version(df, ["k"], "v").collect()))
    assert got == [(1, 3, "c"), (2, 5, None)]


def test_rollup_via_lookup_equals_joining_every_fact(spark):
    rng = random.Random(3)
    facts = [(rng.choice([2021, 2022, None]), rng.choice([1, 2, 3, 4, 7, 7, 7, 7]), rng.choice([None, 1.5, 2.0, -1.0])) for _ in range(400)]
    dims = [(1, "red"), (2, None), (3, "blue"), (3, "blue"), (7, "red"), (7, "green")]
    f = spark.createDataFrame(facts, "year int, ProductID bigint, price double")
    d = spark.createDataFrame(dims, "ProductID bigint, Color string")
    got = lookup.rollup_via_lookup(f, ["year"], d, "ProductID", ["Color"], {"s": F.col("price"), "n": F.lit(1)})
    brute = f.join(d, "ProductID", "left").groupBy("year", "Color").agg(F.sum("price").alias("s"), F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_previous_in_group_matches_a_plain_window(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        customer = 1 if i % 3 == 0 else rng.randint(2, 40)   # customer 1 is hot
        rows.append((customer, i, rng.randint(0, 400)))
    df = spark.createDataFrame(rows, "c bigint, id bigint, d int").withColumn("day", F.date_add(F.lit("2021-01-01").cast("date"), F.col("d")))
    got = sequence.previous_in_group(
        df, "c", ["day", "id"], ["id"], bucket=F.trunc("day", "month"), prefix="prev_"
    )
    expected = {}
    by_customer = defaultdict(list)
    for c, i, d in rows:
        by_customer[c].append((d, i))
    for c, items in by_customer.items():
        items.sort()
        for (d, i), prev in zip(items, [None] + items[:-1]):
            expected[i] = None if prev is None else prev[1]
    assert {r.id: r.prev_id for r in got.collect()} == expected


def test_top_pairs_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for order in range(300):
        size = 40 if order == 0 else rng.randint(1, 6)        # order 0 is a hot group
        for item in rng.sample(range(60), size):
            rows.append((order, item))
            if rng.random() < 0.1:
                rows.append((order, item))                    # repeated line
    inc = spark.createDataFrame(rows, "g bigint, v bigint")
    got = [(r.rank, r.v_a, r.v_b, r.together) for r in top_pairs(inc, "g", "v", top=25, seed_items=8).collect()]
    groups = defaultdict(set)
    for g, v in rows:
        groups[g].add(v)
    counts = Counter(p for items in groups.values() for p in itertools.combinations(sorted(items), 2))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:25]
    assert got == [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(ranked)]


def test_histogram_median_and_quantiles_match_sorting(spark):
    import math

    rng = random.Random(9)
    values = defaultdict(list)
    rows = []
    for group in ("a", "b", None):
        for _ in range(rng.randint(150, 400)):
            v = rng.choice([None, -2.0, 0.0, 1.0, 1.0, 3.0, 5.0, 8.0])   # NULLs and repeats
            rows.append((group, v))
            if v is not None:
                values[group].append(v)
    rows.append(("empty", None))                                          # a group with no value
    df = spark.createDataFrame(rows, "g string, v double")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))

    med = {r.g: (r.median, r.n) for r in relational.histogram_median(hist, ["g"], "v", "w").collect()}
    for g, vs in values.items():
        s = sorted(vs)
        n = len(s)
        want = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
        assert med[g] == (want, n)
    assert med["empty"] == (None, 0)

    qs = (0.5, 0.9, 0.99)
    got = {(r.g, r.q): r.v for r in relational.histogram_quantiles(hist, ["g"], "v", "w", qs).collect()}
    assert {g for g, _ in got} == set(values)
    for g, vs in values.items():
        s = sorted(vs)
        for q in qs:
            assert got[(g, q)] == s[max(1, math.ceil(q * len(s))) - 1]
