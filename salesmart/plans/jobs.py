"""Named jobs: each reads the warehouse tables under ``tables_dir`` and returns the
DataFrame of one report, profile, star query or check. Nothing runs until the
caller acts on the result, so Catalyst sees the whole plan from the scan on and
prunes each Parquet scan to the columns the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import components, customers, forecast, recommendations
from salesmart.operators import (
    approximate, marts, orders, profiling, quality, reports, star, star_checks, star_queries, table_keys,
)
from salesmart.plans import refresh, star_load
from salesmart.plans.warehouse import current_star
from salesmart.schemas import CUSTOMER, DIMENSIONS, PRODUCT, SELLER, STORE, SUPPLIER
from salesmart.session import scratch_path
from salesmart.sources import sinks
from salesmart.sources.tables import WIDE_TABLE, read_star, read_table, read_wide


def _wide_job(op):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return op(read_wide(spark, tables_dir))
    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


def _star_job(op):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return op(current_star(spark, tables_dir))
    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


# Reports of the report job.
top_products = _wide_job(reports.top_products)
revenue_by_category = _wide_job(reports.revenue_by_category)
product_ratings = _wide_job(reports.product_ratings)
top_customers = _wide_job(reports.top_customers)
customers_by_country = _wide_job(reports.customers_by_country)
customers_by_known_country = _wide_job(reports.customers_by_known_country)
monthly_trends = _wide_job(reports.monthly_trends)

# Mart reports.
top_products_by_quantity = _wide_job(marts.top_products_by_quantity)
product_rating_summary = _wide_job(marts.product_rating_summary)
customer_avg_check = _wide_job(marts.customer_avg_check)
yearly_trends = _wide_job(marts.yearly_trends)
period_revenue_comparison = _wide_job(marts.period_revenue_comparison)
monthly_avg_order = _wide_job(marts.monthly_avg_order)
monthly_seasonality_index = _wide_job(marts.monthly_seasonality_index)
top_stores = _wide_job(marts.top_stores)
sales_by_store_location = _wide_job(marts.sales_by_store_location)
store_avg_check = _wide_job(marts.store_avg_check)
top_suppliers = _wide_job(marts.top_suppliers)
supplier_avg_price = _wide_job(marts.supplier_avg_price)
sales_by_supplier_country = _wide_job(marts.sales_by_supplier_country)
product_rating_extremes = _wide_job(marts.product_rating_extremes)
rating_sales_correlation = _wide_job(marts.rating_sales_correlation)
most_reviewed_products = _wide_job(marts.most_reviewed_products)
customer_summary = _wide_job(marts.customer_summary)
product_summary = _wide_job(marts.product_summary)
supplier_summary = _wide_job(marts.supplier_summary)
store_summary = _wide_job(marts.store_summary)
seller_summary = _wide_job(marts.seller_summary)
wide_duplicate_summary = _wide_job(marts.wide_duplicate_summary)

# Profiling of the wide table.
profile_preview = _wide_job(profiling.profile_preview)
profile_row_count = _wide_job(profiling.profile_row_count)
profile_distinct_ids = _wide_job(profiling.profile_distinct_ids)
profile_cardinalities = _wide_job(profiling.profile_cardinalities)
approx_profile_cardinalities = _wide_job(profiling.approx_profile_cardinalities)
profile_value_domains = _wide_job(profiling.profile_value_domains)
profile_id_bounds = _wide_job(profiling.profile_id_bounds)
profile_highest_ids = _wide_job(profiling.profile_highest_ids)
profile_id_blocks = _wide_job(profiling.profile_id_blocks)
profile_lowest_ids = _wide_job(profiling.profile_lowest_ids)
profile_id_histogram = _wide_job(profiling.profile_id_histogram)
profile_key_conflicts = _wide_job(profiling.profile_key_conflicts)

# How the fact load treats the wide rows.
fact_match_audit = _wide_job(star.fact_match_audit)
wide_star_reconciliation = _wide_job(star.wide_star_reconciliation)

# Questions and checks on the stored star.
star_row_counts = _star_job(star_queries.star_row_counts)
star_top_stores = _star_job(star_queries.star_top_stores)
star_top_customers = _star_job(star_queries.star_top_customers)
star_category_sales = _star_job(star_queries.star_category_sales)
star_pet_type_sales = _star_job(star_queries.star_pet_type_sales)
star_unique_key_violations = _star_job(star_checks.star_unique_key_violations)
star_orphan_keys = _star_job(star_checks.star_orphan_keys)


# Jobs that write. Each writes into a fresh folder under the shared checkpoint
# folder of the session and returns what it wrote or a status per table.
def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star from the wide table, write and commit it; row count per table."""
    return star_load.star_build(spark, read_wide(spark, tables_dir), scratch_path(spark, "star"))


def dim_customer_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer dimension: one tuple per email, every distinct tuple without one."""
    return star_load.dimension_build(read_wide(spark, tables_dir), CUSTOMER, scratch_path(spark, "dimensions"))


def dim_seller_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seller dimension: one tuple per email, every distinct tuple without one."""
    return star_load.dimension_build(read_wide(spark, tables_dir), SELLER, scratch_path(spark, "dimensions"))


def dim_product_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the product dimension: every distinct tuple of the eight product attributes."""
    return star_load.dimension_build(read_wide(spark, tables_dir), PRODUCT, scratch_path(spark, "dimensions"))


def dim_store_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store dimension: one tuple per name, every distinct tuple without one."""
    return star_load.dimension_build(read_wide(spark, tables_dir), STORE, scratch_path(spark, "dimensions"))


def dim_supplier_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the supplier dimension: one tuple per name, every distinct tuple without one."""
    return star_load.dimension_build(read_wide(spark, tables_dir), SUPPLIER, scratch_path(spark, "dimensions"))


def fact_sales_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star with its fact table; the facts with what they matched."""
    return star_load.fact_sales_build(spark, read_wide(spark, tables_dir), scratch_path(spark, "star"))


def customer_dim_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored customers plus the absent customers of the wide rows, written anew."""
    stored = read_table(spark, tables_dir, "dim_customer")
    target = scratch_path(spark, "customers")
    return star_load.customer_dim_merge(spark, stored, read_wide(spark, tables_dir), target)


def star_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the wide rows as one batch into the stored star; rows before and inserted."""
    target = scratch_path(spark, "star-loads")
    return star_load.star_incremental_load(
        spark, read_star(spark, tables_dir), read_wide(spark, tables_dir), target,
        batch_id=f"{tables_dir}/sale_records")


def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the six sales reports as tables and CSV; one status row per sink."""
    target = scratch_path(spark, "reports")
    return refresh.report_refresh(spark, read_wide(spark, tables_dir), target)


def report_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the top-products report, then read back up to 10 rows of its table."""
    target = scratch_path(spark, "reports")
    top = reports.top_products(read_wide(spark, tables_dir))
    sinks.publish_table(top, f"{target}/tables/top_products", ["total_revenue"], allow_nulls=True)
    return sinks.read_back(spark, f"{target}/tables/top_products", 10,
                           order=["total_revenue", "product_name", "product_category"])


def mart_refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every mart report as its own table; rows per report."""
    target = scratch_path(spark, "marts")
    return refresh.mart_refresh_all(spark, read_wide(spark, tables_dir), target)


# Approximate dashboards and customer analytics.
def approx_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per customer country (HyperLogLog++)."""
    return approximate.approx_customers_by_country(read_wide(spark, tables_dir))


def approx_check_quantiles_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: priced sales count, approximate median and 90th percentile check."""
    return approximate.approx_check_quantiles_by_store(read_wide(spark, tables_dir))


def customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer, scored 1-5, with the RFM segment."""
    return customers.customer_rfm_segments(read_wide(spark, tables_dir))


def customer_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour clusters of customers from recency, frequency and spend (k-means)."""
    return customers.customer_kmeans_segments(read_wide(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue forecast with a 95% band for the twelve months after the history."""
    return forecast.monthly_revenue_forecast(read_wide(spark, tables_dir))


def id_email_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer email with the component of emails tied to it by shared source ids."""
    return components.email_components(read_wide(spark, tables_dir))


# Data-quality findings behind the star load's losses and repeats.
def customer_email_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails written in several ways (case, surrounding blanks), per normalized email."""
    return quality.customer_email_variants(read_wide(spark, tables_dir))


def product_match_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product match keys with several weight or material versions, and their sales."""
    return quality.product_match_collisions(read_wide(spark, tables_dir))


def sale_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue of suspicious sale lines, one row per kind."""
    return quality.sale_anomalies(read_wide(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by month of first purchase: how many return in later months, and spend."""
    return customers.customer_cohort_retention(read_wide(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet, learned from all purchases."""
    return recommendations.product_recommendations(read_wide(spark, tables_dir))


# Reports on order lines.
def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines by the days they arrived late, and what a watermark there would drop."""
    return orders.late_arrival_profile(read_table(spark, tables_dir, "order_lines"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share orders, with confidence and lift."""
    return orders.products_bought_together(read_table(spark, tables_dir, "order_lines"))


def order_check_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write order counts and average checks by customer, store and month; all rows."""
    return refresh.order_check_marts(read_table(spark, tables_dir, "order_lines"), scratch_path(spark, "order-marts"))


def table_key_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal keys of up to three columns of the wide table and of each stored dimension.

    They show which columns can join the star. Dimensions are searched without their
    surrogate id, which is a key by design.
    """
    wide = read_table(spark, tables_dir, WIDE_TABLE)
    dims = {d.table: read_table(spark, tables_dir, d.table) for d in DIMENSIONS}
    return table_keys.table_keys({WIDE_TABLE: wide, **{name: dim.drop(dim.columns[0]) for name, dim in dims.items()}})
