"""Report publication: the six sales reports to typed tables and CSV, and every
mart report to its own table.

Each report is computed once and kept in memory for its sinks (reports are
aggregates, so they are small); the wide table is read through one DataFrame, so
all reports see the same file listing. Independent writes run concurrently as
separate Spark jobs so a large cluster is not left idle between small reports.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import marts, orders, reports
from salesmart.plans.mart_bases import mart_reports, shared_bases
from salesmart.session import stored
from salesmart.sources.catalog import register_tables
from salesmart.sources.sinks import export_csv, publish_table

LOG = logging.getLogger(__name__)

STATUS_SCHEMA = T.StructType([
    T.StructField("report_name", T.StringType(), False),
    T.StructField("sink", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])

# The six reports of the report job with their table sort keys.
SALES_REPORTS = [
    ("top_products", reports.top_products, ["total_revenue"]),
    ("revenue_by_category", reports.revenue_by_category, ["total_revenue"]),
    ("product_ratings", reports.product_ratings, ["product_rating"]),
    ("top_customers", reports.top_customers, ["total_spent"]),
    ("customers_by_country", reports.customers_by_country, ["customer_count"]),
    ("monthly_trends", reports.monthly_trends, ["year", "month"]),
]

# The mart reports, each published as its own table.
MART_REPORTS = [
    ("top_products_by_quantity", marts.top_products_by_quantity),
    ("revenue_by_category", reports.revenue_by_category),
    ("product_rating_summary", marts.product_rating_summary),
    ("top_customers", reports.top_customers),
    ("customers_by_country", reports.customers_by_country),
    ("customer_avg_check", marts.customer_avg_check),
    ("monthly_trends", reports.monthly_trends),
    ("yearly_trends", marts.yearly_trends),
    ("period_revenue_comparison", marts.period_revenue_comparison),
    ("monthly_avg_order", marts.monthly_avg_order),
    ("top_stores", marts.top_stores),
    ("sales_by_store_location", marts.sales_by_store_location),
    ("store_avg_check", marts.store_avg_check),
    ("top_suppliers", marts.top_suppliers),
    ("supplier_avg_price", marts.supplier_avg_price),
    ("sales_by_supplier_country", marts.sales_by_supplier_country),
    ("product_rating_extremes", marts.product_rating_extremes),
    ("rating_sales_correlation", marts.rating_sales_correlation),
    ("most_reviewed_products", marts.most_reviewed_products),
]


def _own_table(name: str, fmt: str, options: dict[str, str] | None) -> dict[str, str] | None:
    """Sink options of one report; a database table is named for it."""
    if fmt != "jdbc":
        return options
    return {**(options or {}), "dbtable": (options or {}).get("dbtable", "") + name}


def _run_all(tasks, parallelism: int):
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda t: t(), tasks))


def report_refresh(spark: SparkSession, wide: DataFrame, target_dir: str,
                   parallelism: int = 4, database: str | None = None,
                   table_format: str = "parquet",
                   table_options: dict[str, str] | None = None) -> DataFrame:
    """Publish the six reports as tables and CSV exports; one status row per sink.

    The table copy of customers_by_country leaves out null and empty countries.
    A sink that fails does not stop the others; the status rows report it. With
    ``database``, the report tables are registered in the catalog under it.
    ``table_format`` and ``table_options`` name any Spark data source for the
    table sink (Parquet by default). In a database every report has a table of its
    own name, after the ``dbtable`` of the options if they have one as a prefix.
    """
    computed = []
    for name, op, key in SALES_REPORTS:
        df = op(wide).persist(StorageLevel.MEMORY_AND_DISK)
        computed.append((name, df, key))

    def table_task(name, df, key):
        def run():
            src = reports.known_countries(df) if name == "customers_by_country" else df
            try:
                status, n = publish_table(src, f"{target_dir}/tables/{name}", key,
                                          fmt=table_format, options=_own_table(name, table_format, table_options))
            except Exception:
                LOG.exception("report %s was not published", name)
                status, n = "failed", 0
            return (name, "table", status, n)
        return run

    def csv_task(name, df):
        def run():
            try:
                status, n = export_csv(df, f"{target_dir}/csv/{name}")
            except Exception:
                LOG.exception("report %s was not exported", name)
                status, n = "failed", 0
            return (name, "csv", status, n)
        return run

    tasks = [table_task(n, d, k) for n, d, k in computed] + [csv_task(n, d) for n, d, _ in computed]
    try:
        rows = _run_all(tasks, parallelism)
    finally:
        for _, df, _ in computed:
            df.unpersist()
    if database:
        register_tables(spark, database,
                        {n: f"{target_dir}/tables/{n}" for n, _, _ in SALES_REPORTS},
                        location=f"{target_dir}/{database}.db", fmt=table_format)
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def mart_refresh_all(spark: SparkSession, wide: DataFrame, target_dir: str,
                     parallelism: int = 4) -> DataFrame:
    """Write every mart report as its own table, replacing earlier tables.

    All reports come from one read of the sale rows: five shared aggregates (month,
    product and rating pair, store, supplier and product price, customer) feed
    sixteen of them, and three more need their own pass. Returns (report_name,
    row_count) with the rows now stored for each report.
    """
    bases = shared_bases(wide)
    derived = mart_reports(wide, bases)

    def task(name):
        def run():
            path = f"{target_dir}/{name}"
            derived[name].write.mode("overwrite").parquet(path)
            return (name, spark.read.parquet(path).count())
        return run

    try:
        rows = _run_all([task(n) for n, _ in MART_REPORTS], parallelism)
    finally:
        for df in bases.values():
            df.unpersist()
    schema = T.StructType([T.StructField("report_name", T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


def order_check_marts(lines: DataFrame, target_dir: str) -> DataFrame:
    """Write the customer, store and month reports on whole orders, each as its own table.

    Replaces earlier tables and returns all stored rows; ``report`` names the table,
    and the columns of the other reports are null.
    """
    spark = lines.sparkSession
    found = orders.order_checks(stored(orders.whole_orders(lines), "orders"))
    rows = []
    for name, report in found.items():
        path = f"{target_dir}/{name}"
        report.write.mode("overwrite").parquet(path)
        rows.append(spark.read.schema(report.schema).parquet(path).withColumn("report", F.lit(name)))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return every.select("report", "customer_email", "store_name", "year", "month",
                        "orders_count", "avg_check", "avg_units")


def _mart_sql() -> str:
    m, r = marts, reports
    sql = {"top_products_by_quantity": m.TOP_PRODUCTS_BY_QUANTITY_SQL,
           "revenue_by_category": r.REVENUE_BY_CATEGORY_SQL,
           "product_rating_summary": m.PRODUCT_RATING_SUMMARY_SQL,
           "top_customers": r.TOP_CUSTOMERS_SQL,
           "customers_by_country": r.CUSTOMERS_BY_COUNTRY_SQL,
           "customer_avg_check": m.CUSTOMER_AVG_CHECK_SQL,
           "monthly_trends": r.MONTHLY_TRENDS_SQL,
           "yearly_trends": m.YEARLY_TRENDS_SQL,
           "period_revenue_comparison": m.PERIOD_REVENUE_COMPARISON_SQL,
           "monthly_avg_order": m.MONTHLY_AVG_ORDER_SQL,
           "top_stores": m.TOP_STORES_SQL,
           "sales_by_store_location": m.SALES_BY_STORE_LOCATION_SQL,
           "store_avg_check": m.STORE_AVG_CHECK_SQL,
           "top_suppliers": m.TOP_SUPPLIERS_SQL,
           "supplier_avg_price": m.SUPPLIER_AVG_PRICE_SQL,
           "sales_by_supplier_country": m.SALES_BY_SUPPLIER_COUNTRY_SQL,
           "product_rating_extremes": m.PRODUCT_RATING_EXTREMES_SQL,
           "rating_sales_correlation": m.RATING_SALES_CORRELATION_SQL,
           "most_reviewed_products": m.MOST_REVIEWED_PRODUCTS_SQL}
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({q.strip()})"
        for name, q in sql.items())


# Reference SQL (DuckDB dialect): the rows each mart report holds once published.
MART_REFRESH_ALL_SQL = _mart_sql()


def _report_refresh_sql() -> str:
    r = reports
    cols = {
        "top_products": ["product_name", "product_category", "total_quantity", "total_revenue"],
        "revenue_by_category": ["product_category", "total_revenue"],
        "product_ratings": ["product_name", "product_rating", "product_reviews"],
        "top_customers": ["customer_email", "customer_first_name", "customer_last_name",
                          "total_spent", "purchase_count"],
        "customers_by_country": ["customer_country", "customer_count"],
        "monthly_trends": ["year", "month", "total_revenue", "total_quantity", "order_count"],
    }
    sql = {"top_products": r.TOP_PRODUCTS_SQL, "revenue_by_category": r.REVENUE_BY_CATEGORY_SQL,
           "product_ratings": r.PRODUCT_RATINGS_SQL, "top_customers": r.TOP_CUSTOMERS_SQL,
           "customers_by_country": r.CUSTOMERS_BY_COUNTRY_SQL,
           "monthly_trends": r.MONTHLY_TRENDS_SQL}
    parts = []
    for name, csv_sql in sql.items():
        table_sql = (r.CUSTOMERS_BY_KNOWN_COUNTRY_SQL if name == "customers_by_country"
                     else csv_sql).strip()
        has_null = " OR ".join(f"{c} IS NULL" for c in cols[name])
        parts.append(f"""SELECT '{name}' AS report_name, 'table' AS sink,
       CASE WHEN (SELECT count(*) FROM ({table_sql}) WHERE {has_null}) = 0
            THEN 'written' ELSE 'failed' END AS status,
       CASE WHEN (SELECT count(*) FROM ({table_sql}) WHERE {has_null}) = 0
            THEN (SELECT count(*) FROM ({table_sql})) ELSE 0 END AS row_count""")
        parts.append(f"""SELECT '{name}', 'csv', 'written', (SELECT count(*) FROM ({csv_sql.strip()}))""")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect): the status and stored rows of every report sink.
REPORT_REFRESH_SQL = _report_refresh_sql()
