"""Every job on an empty wide table, and invariants that tie reports together."""

from __future__ import annotations

from decimal import Decimal

import pytest
from salesmart.operators import marts, quality, star
from salesmart.schemas import WIDE_SCHEMA
from salesmart.sources.tables import read_wide
from tests.fixtures import built_facts

# Reports that always have one row per listed anomaly kind.
FIXED_ROWS = {"sale_anomalies": len(quality.ANOMALIES)}

ONE_ROW = {"profile_row_count", "profile_distinct_ids", "profile_cardinalities",
           "approx_profile_cardinalities", "profile_id_bounds", "wide_star_reconciliation",
           "rating_sales_correlation", "wide_duplicate_summary"}


def test_audit_accounts_for_every_row(spark, odd):
    wide = read_wide(spark, odd)
    audit = star.fact_match_audit(wide).collect()
    assert sum(r.sales_count for r in audit) == wide.count()
    assert sum(r.match_count * r.sales_count for r in audit) == built_facts(wide).count()


def test_duplicate_summary_counts_exact_repeats(spark, odd):
    wide = read_wide(spark, odd)
    fast = marts.wide_duplicate_summary(wide).first()
    groups = wide.groupBy(*wide.columns).count()
    full = (wide.count(), groups.count(), groups.where("count > 1").count(), wide.count() - groups.count())
    assert tuple(fast) == full
    assert fast.repeated_groups > 0 and fast.surplus_rows > 0


def test_writing_jobs_on_an_empty_table(spark, scratch):
    from salesmart.plans import refresh, star_load
    empty = spark.createDataFrame([], WIDE_SCHEMA)
    counts = {r.table_name: r.row_count
              for r in star_load.star_build(spark, empty, f"{scratch}/star").collect()}
    assert set(counts.values()) == {0} and len(counts) == 6
    status = refresh.report_refresh(spark, empty, f"{scratch}/reports").collect()
    assert len(status) == 12 and all(r.status == "written" for r in status)
    marts_written = {r.report_name: r.row_count
                     for r in refresh.mart_refresh_all(spark, empty, f"{scratch}/marts").collect()}
    assert marts_written["rating_sales_correlation"] == 1
    assert marts_written["top_stores"] == 0
