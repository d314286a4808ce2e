"""Every job that reference SQL can state is compared with it, as a bag of rows
and, where the job defines an order, row by row."""

from __future__ import annotations

import pytest
from salesmart.operators import (
     quality, star,
)
from salesmart.plans import jobs
from tests.compare import as_bag, duck, spark_rows, sql_rows


def test_star_build_counts_match_reference_sql(spark, sf001):
    from salesmart.operators.star import STAR_BUILD_SQL
    got = spark_rows(jobs.star_build(spark, sf001))
    assert as_bag(got) == as_bag(sql_rows(duck(sf001), STAR_BUILD_SQL))


def test_mart_refresh_counts_match_reference_sql(spark, sf001):
    from salesmart.plans.refresh import MART_REFRESH_ALL_SQL
    got = spark_rows(jobs.mart_refresh_all(spark, sf001))
    assert as_bag(got) == as_bag(sql_rows(duck(sf001), MART_REFRESH_ALL_SQL))


def test_incremental_load_counts_match_reference_sql(spark, sf001):
    from salesmart.plans.star_load import STAR_INCREMENTAL_LOAD_SQL
    got = spark_rows(jobs.star_incremental_load(spark, sf001))
    assert as_bag(got) == as_bag(sql_rows(duck(sf001), STAR_INCREMENTAL_LOAD_SQL))


def test_report_refresh_statuses_match_reference_sql(spark, odd):
    from salesmart.plans.refresh import REPORT_REFRESH_SQL
    got = spark_rows(jobs.report_refresh(spark, odd))
    assert as_bag(got) == as_bag(sql_rows(duck(odd), REPORT_REFRESH_SQL))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_shared_mart_reports_equal_standalone_reports(spark, folder):
    from tests.conftest import data_root
    from salesmart.plans.mart_bases import mart_reports, shared_bases
    from salesmart.plans.refresh import MART_REPORTS
    from salesmart.sources.tables import read_wide
    wide = read_wide(spark, f"{data_root()}/{folder}")
    bases = shared_bases(wide)
    derived = mart_reports(wide, bases)
    for name, op in MART_REPORTS:
        want = op(wide)
        got = derived[name]
        assert got.dtypes == want.dtypes, name
        assert as_bag(spark_rows(got)) == as_bag(spark_rows(want)), name
    for df in bases.values():
        df.unpersist()
