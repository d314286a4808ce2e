"""Reports updated batch by batch against reports over all sales."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import report_increments
from salesmart.plans.refresh import SALES_REPORTS
from salesmart.plans.report_increments import (
    read_reports, read_reports_after_each, update_reports, update_reports_in_turn,
)
from tests.compare import as_bag, spark_rows


def _by_report(rows, columns):
    return {name: as_bag([r[c] for c in columns[name]] for r in rows if r.report_name == name) for name in columns}


def _check(spark, target, sales, rows=None):
    whole = {name: report(sales) for name, report, _ in SALES_REPORTS}
    rows = read_reports(spark, target).collect() if rows is None else rows
    assert _by_report(rows, {name: df.columns for name, df in whole.items()}) == {
        name: as_bag(spark_rows(df)) for name, df in whole.items()}


@pytest.mark.parametrize("order, merge_after", [([0, 1, 2, 3], 20), ([3, 1, 0, 2], 2)])
def test_reports_equal_a_full_recomputation(spark, odd, scratch, monkeypatch, order, merge_after):
    sales = spark.read.parquet(f"{odd}/sale_records.parquet")
    batches = [sales.where(F.pmod(F.xxhash64("id", "sale_date"), F.lit(4)) == n) for n in range(3)] + [sales.limit(100)]
    seen = None
    for n in order:
        with monkeypatch.context() as stopped:
            stopped.setattr(report_increments.commit_log, "commit", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                update_reports(spark, batches[n], scratch, str(n), merge_after)
        update_reports(spark, batches[n], scratch, str(n), merge_after)
        update_reports(spark, batches[n], scratch, str(n), merge_after)
        seen = batches[n] if seen is None else seen.unionByName(batches[n])
    _check(spark, scratch, seen)


def test_an_empty_batch_changes_nothing(spark, sf0001, scratch):
    sales = spark.read.parquet(f"{sf0001}/sale_records.parquet")
    with pytest.raises(FileNotFoundError):
        read_reports(spark, scratch)
    update_reports(spark, sales.limit(0), scratch, "nothing")
    assert read_reports(spark, scratch).count() == 0
    update_reports(spark, sales, scratch, "sales")
    update_reports(spark, sales.limit(0), scratch, "nothing more")
    _check(spark, scratch, sales)


@pytest.mark.parametrize("stored", [True, False])
def test_waiting_batches_leave_the_reports_of_each(spark, odd, scratch, monkeypatch, stored):
    number = F.pmod(F.xxhash64("id", "sale_date"), F.lit(5))
    sales = spark.read.parquet(f"{odd}/sale_records.parquet").withColumn("batch_name", F.concat(F.lit("b"), number))
    old, new = sales.where("batch_name = 'b0'"), sales.where("batch_name > 'b0'")
    if stored:
        update_reports(spark, old.drop("batch_name"), scratch, "b0")
    with monkeypatch.context() as stopped:
        stopped.setattr(report_increments.commit_log, "commit_together", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_reports_in_turn(spark, new, scratch, "batch_name", at_once=3)
    for _ in range(2):
        update_reports_in_turn(spark, new, scratch, "batch_name", at_once=3)
    rows = read_reports_after_each(spark, scratch).collect()
    assert {r.batch_id for r in rows} == {"b1", "b2", "b3", "b4"}
    for name in ("b1", "b2", "b4"):
        seen = (sales if stored else new).where(F.col("batch_name") <= name).drop("batch_name")
        _check(spark, scratch, seen, [r for r in rows if r.batch_id == name])
    _check(spark, scratch, (sales if stored else new).drop("batch_name"))


def test_earlier_summaries_are_merged_once(spark, sf0001, scratch, monkeypatch):
    sales = spark.read.parquet(f"{sf0001}/sale_records.parquet").limit(200)
    update_reports(spark, sales, scratch, "stored")
    merged = []

    def counted(summaries, merge=report_increments.merge_summaries):
        merged.append(summaries)
        return merge(summaries)

    monkeypatch.setattr(report_increments, "merge_summaries", counted)
    update_reports_in_turn(spark, sales.withColumn("batch_name", F.lit("again")), scratch, "batch_name")
    assert len(merged) == 1
    _check(spark, scratch, sales.unionByName(sales))
