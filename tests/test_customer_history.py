"""The customer dimension with history: one build, several loads and stopped loads."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from salesmart.operators.history import CUSTOMER_VERSIONS_SQL, VERSION_COLUMNS, customer_versions, dated_customer_lines
from salesmart.plans import customer_history
from salesmart.plans.customer_history import load_history, read_history
from tests.compare import as_bag, duck, spark_rows, sql_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = dated_customer_lines(spark.read.parquet(f"{tables}/order_lines.parquet"))
    assert as_bag(spark_rows(customer_versions(lines).select(*VERSION_COLUMNS))) == \
        as_bag(sql_rows(duck(tables), CUSTOMER_VERSIONS_SQL))


def _lines(spark, rows):
    """Made-up order lines: (line_id, day of 2021 or None, email, country, postal code)."""
    start = datetime.date(2021, 1, 1)
    return spark.createDataFrame(
        [(i, None if d is None else start + datetime.timedelta(d), e, "A", "B", 30, c, p, "cat", "Tom", None)
         for i, d, e, c, p in rows],
        "line_id long, sale_date date, customer_email string, customer_first_name string, customer_last_name string, "
        "customer_age int, customer_country string, customer_postal_code string, customer_pet_type string, "
        "customer_pet_name string, customer_pet_breed string")


def test_a_late_line_splits_and_rejoins_versions(spark, scratch):
    first = [(1, 0, "a@example.com", "FR", "1"), (2, 9, "a@example.com", "FR", "1"), (3, 20, "a@example.com", "DE", None),
             (4, 3, "b@example.com", "IT", None), (5, None, "b@example.com", "NO", None), (6, 3, None, "NO", None)]
    late = [(7, 5, "a@example.com", "DE", None), (8, 5, "a@example.com", "FR", "1"), (9, 20, "a@example.com", "FR", "1")]
    load_history(spark, _lines(spark, first), scratch, "one")
    before = {(r.customer_email, r.version_no): r for r in read_history(spark, scratch).collect()}
    assert len(before) == 3 and before["a@example.com", 1].valid_to == datetime.date(2021, 1, 21)
    load_history(spark, _lines(spark, late), scratch, "two")
    after = {(r.customer_email, r.version_no): r for r in read_history(spark, scratch).collect()}
    days = [(r.country, r.valid_from.day, r.valid_to and r.valid_to.day) for (e, _), r in sorted(after.items()) if e[0] == "a"]
    assert days == [("FR", 1, 6), ("DE", 6, 6), ("FR", 6, 21), ("DE", 21, 21), ("FR", 21, None)]
    assert after["b@example.com", 1] == before["b@example.com", 1]
    assert after["a@example.com", 1].customer_id == before["a@example.com", 1].customer_id
    assert after["a@example.com", 4].customer_id == before["a@example.com", 2].customer_id
    assert len({r.customer_id for r in after.values()}) == len(after)


def test_batches_in_any_order_give_one_history_and_stops_leave_none(spark, sf0001, scratch, monkeypatch):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    whole = as_bag(spark_rows(customer_versions(dated_customer_lines(lines)).select(*VERSION_COLUMNS)))
    parts = [lines.where(F.pmod(F.xxhash64("line_id"), F.lit(3)) == n) for n in range(3)]
    for n, part in enumerate(parts):
        with monkeypatch.context() as stopped:
            stopped.setattr(customer_history.commit_log, "commit", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                load_history(spark, part, scratch, str(n))
        load_history(spark, part, scratch, str(n))
        load_history(spark, part, scratch, str(n))
    assert as_bag(spark_rows(read_history(spark, scratch).select(*VERSION_COLUMNS))) == whole


def test_no_lines(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_history(spark, scratch)
    load_history(spark, _lines(spark, []), scratch, "none")
    assert read_history(spark, scratch).count() == 0
