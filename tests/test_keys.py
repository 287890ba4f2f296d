"""Primary and foreign keys against a search that compares everything with everything."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from cadence import jobs
from cadence.operators import keys
from tables import data_dir


def searched_keys(columns, rows):
    rows, found = set(rows), []
    usable = [i for i in range(len(columns)) if all(r[i] is not None for r in rows)]
    for size in range(1, len(usable) + 1):
        for chosen in combinations(usable, size):
            if not any(set(k) <= set(chosen) for k in found) and len({tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                found.append(chosen)
    return {tuple(columns[i] for i in k) for k in found}


def searched_links(tables):
    found = set()
    values = {(t, f.name): (f.dataType, Counter(r[f.name] for r in rows if r[f.name] is not None))
              for t, (schema, rows) in tables.items() for f in schema.fields}
    for (table, column), (kind, own) in values.items():
        for (ref_table, ref_column), (ref_kind, ref) in values.items():
            both = own.keys() & ref.keys()
            if table != ref_table and kind == ref_kind and both:
                missing = sum(n for v, n in own.items() if v not in ref)
                found.add((table, column, ref_table, ref_column, len(own), len(both), missing))
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_keys_and_links_of_the_sales_tables(spark, folder):
    typed = {n: (df.schema, df.collect()) for n, df in jobs._typed(spark, data_dir(folder)).items()}
    expected = {(n, ",".join(k), len(k)) for n, (s, rows) in typed.items() for k in searched_keys(s.names, map(tuple, rows))}
    got = [tuple(r) for r in jobs.table_keys(spark, data_dir(folder)).collect()]
    assert set(got) == expected and len(got) == len(expected)
    links = [tuple(r) for r in jobs.foreign_keys(spark, data_dir(folder)).collect()]
    assert set(links) == searched_links(typed) and len(links) == len(set(links))


def test_keys_that_only_later_rows_rule_out(spark, monkeypatch):
    monkeypatch.setattr(keys, "FIRST_ROWS", 2)
    long = "x" * 100
    rows = [(i % 7, i % 5, i % 3, long + str(i % 2), None if i == 4 else i) for i in range(105)] * 2
    df = spark.createDataFrame(rows, "a int, `b.c` int, d int, e string, f int")
    assert {tuple(k) for k in keys.minimal_keys(df)} == searched_keys(df.columns, rows) == {("a", "b.c", "d")}


def test_tables_without_keys_or_rows(spark):
    same = spark.createDataFrame([(1, None), (1, 2)], "a int, b int")
    assert keys.minimal_keys(same) == [] and keys.minimal_keys(same.where("b = 2")) == [["a"], ["b"]]
    assert keys.minimal_keys(same.where("a = 0")) == [["a"], ["b"]]
    assert keys.shared_values({"one": same, "two": same.where("a = 0")}).count() == 0
    assert keys.shared_values({"one": same, "two": same.selectExpr("'1' as a")}).count() == 0
