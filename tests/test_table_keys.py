"""Keys of tables against a search that groups by every set of columns."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from salesmart.operators import table_keys
from salesmart.plans import jobs
from salesmart.sources.tables import read_table


def _brute_force(columns, rows, width=3):
    rows, keys = set(rows), []
    for size in range(1, width + 1):
        for s in combinations(range(len(columns)), size):
            if not any(set(k) <= set(s) for k in keys) and len({tuple(r[c] for c in s) for r in rows}) == len(rows):
                keys.append(s)
    return {tuple(columns[c] for c in k) for k in keys}


@pytest.mark.parametrize("few_rows", [100, 1000, 100_000])
@pytest.mark.parametrize("seed", range(3))
def test_keys_equal_brute_force(spark, monkeypatch, seed, few_rows):
    monkeypatch.setattr(table_keys, "SETS_PER_PASS", 9)
    monkeypatch.setattr(table_keys, "FEW_ROWS", few_rows)
    draw = random.Random(seed)
    sizes = [2, 3, 5, 9, 14, 30]
    rows = [tuple(draw.choice([None, *range(n)]) for n in sizes) for _ in range(60)]
    rows += rows[:10]
    columns = list("abcdef")
    table = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    assert set(table_keys.minimal_keys(table)) == _brute_force(columns, rows)


def test_few_rows_rule_out_most_sets_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(table_keys, "FEW_ROWS", 50)
    tested = []

    def counted(rows, sets, share, test=table_keys._agreements):
        tested.append((rows.count(), len(sets)))
        return test(rows, sets, share)

    monkeypatch.setattr(table_keys, "_agreements", counted)
    draw = random.Random(4)
    rows = [(n // 20, n % 20, *(draw.randrange(k) for k in (2, 3, 4, 5))) for n in range(400)]
    columns = list("abcdef")
    table = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    assert set(table_keys.minimal_keys(table)) == _brute_force(columns, rows)
    whole = sum(n for size, n in tested if size == 400)
    assert 0 < whole < sum(n for size, n in tested if size < 400)


def test_first_rows_rule_out_sets_before_any_pass(spark, monkeypatch):
    tested = []

    def noted(rows, sets, share, test=table_keys._agreements):
        tested.extend(sets)
        return test(rows, sets, share)

    monkeypatch.setattr(table_keys, "_agreements", noted)
    numbers = spark.range(3000).selectExpr("id % 3 a", "id % 4 b", "if(id % 5 = 0, null, id % 5) c", "id d")
    assert table_keys.minimal_keys(numbers.union(numbers.limit(50))) == [("d",)]
    assert set(tested) == {(3,)}
    tested.clear()
    assert table_keys.minimal_keys(numbers.limit(1000)) == [("d",)]
    assert not tested


def test_small_tables_nulls_and_types(spark):
    table = spark.createDataFrame([("x", None, 1.5), (None, "x", 1.5), ("x", None, 1.5)], "a string, b string, c double")
    keys = table_keys.table_keys({"t": table, "one": table.limit(1), "none": table.limit(0)})
    assert {tuple(r) for r in keys.collect()} == {
        ("t", "a", 1, True), ("t", "b", 1, True), ("one", "a", 1, False), ("one", "b", 1, True), ("one", "c", 1, False),
        *[("none", c, 1, False) for c in "abc"]}


def test_keys_of_stored_dimensions(spark, odd):
    found = {(r.table_name, r.key_columns) for r in jobs.table_key_search(spark, odd).collect()}
    for name in ("dim_store", "dim_supplier", "dim_seller"):
        table = read_table(spark, odd, name)
        columns = table.columns[1:]
        expected = _brute_force(columns, [tuple(r) for r in table.select(*columns).collect()])
        assert {tuple(k.split(",")) for t, k in found if t == name} == expected
