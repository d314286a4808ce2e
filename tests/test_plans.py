"""Physical-plan checks: built-in expressions only, no single-partition window over
sale rows, and Parquet scans pruned to the columns a job uses."""

from __future__ import annotations

import re

import pytest

from salesmart.plans import jobs

READ_ONLY_JOBS = [
    "top_products", "revenue_by_category", "product_ratings", "top_customers",
    "customers_by_country", "customers_by_known_country", "monthly_trends",
    "top_products_by_quantity", "product_rating_summary", "customer_avg_check", "yearly_trends",
    "period_revenue_comparison", "monthly_avg_order", "monthly_seasonality_index", "top_stores",
    "sales_by_store_location", "store_avg_check", "top_suppliers", "supplier_avg_price",
    "sales_by_supplier_country", "product_rating_extremes", "rating_sales_correlation",
    "most_reviewed_products", "customer_summary", "product_summary", "supplier_summary",
    "store_summary", "profile_row_count", "profile_distinct_ids", "profile_cardinalities",
    "approx_profile_cardinalities", "profile_value_domains", "profile_id_bounds",
    "profile_highest_ids", "profile_id_blocks", "profile_lowest_ids", "profile_id_histogram",
    "profile_key_conflicts", 
    "fact_match_audit",
    "wide_star_reconciliation", "star_row_counts", "star_top_stores", "star_top_customers",
    "star_category_sales", "star_pet_type_sales", "star_unique_key_violations",
    "star_orphan_keys", "approx_customers_by_country", "approx_check_quantiles_by_store",
    "customer_email_variants", "product_match_collisions", "seller_summary", "sale_anomalies",
    "customer_rfm_segments", "monthly_revenue_forecast", "id_email_components",
    "customer_kmeans_segments",
]

# Windows without a partition are allowed only over one row per calendar month.
MONTHLY_WINDOWS = {"period_revenue_comparison", "monthly_revenue_forecast"}

# Jobs that need every column of the wide table.
ALL_COLUMNS = {"profile_preview", "wide_duplicate_summary"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_check_sees_single_partition_exchanges(spark, sf0001):
    plan = plan_text(jobs.period_revenue_comparison(spark, sf0001))
    assert "Exchange SinglePartition" in plan


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Moving everything into one task is fine only for one row per task
            # (a partial aggregate), one row per range partition (key numbering)
            # or the per-month series.
            child = lines[i + 1] if i + 1 < len(lines) else ""
            bounded = "partial_" in child or "keys=[_part#" in child
            assert bounded or name in MONTHLY_WINDOWS, f"{name}: {child.strip()}"
    for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan):
        if "customer_first_name" in schema or "product_description" in schema:
            assert schema.count(":") < 50 or name in ALL_COLUMNS, name
