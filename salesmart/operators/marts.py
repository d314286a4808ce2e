"""Mart reports on products, customers, time, stores, suppliers and product quality.

All read the wide sale table. A *product* is a (product_name, product_category)
pair; its rating and review figures are taken over the product's distinct
(rating, reviews) pairs, so repeat sales do not multiply reviews. That is done as
a two-level aggregation - first per (product, rating, reviews), then per product -
which needs no self-join and aggregates partially at both levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import stored

from salesmart.functions.columns import (
    mean, revenue, sale_month, sale_year, sales_totals, tie_break, top_k,
)
from salesmart.schemas import WIDE_NAMES

PRODUCT = ["product_name", "product_category"]


def _product_pairs(wide: DataFrame) -> DataFrame:
    """One row per (product, rating, reviews) with that slice's sales totals."""
    return wide.groupBy(*PRODUCT, "product_rating", "product_reviews").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("sale_quantity").alias("_q"),
        F.sum("sale_total_price").alias("_r"),
    )


def product_summary(wide: DataFrame) -> DataFrame:
    """Per product: sales, units, revenue, average rating and total reviews."""
    return _product_pairs(wide).groupBy(*PRODUCT).agg(
        F.sum("_n").cast("bigint").alias("sales_count"),
        F.sum("_q").cast("bigint").alias("total_quantity"),
        F.sum("_r").cast("decimal(20,2)").alias("total_revenue"),
        mean("product_rating").alias("avg_rating"),
        F.sum("product_reviews").cast("bigint").alias("total_reviews"),
    )


def product_rating_summary(wide: DataFrame) -> DataFrame:
    """Per product: mean rating and summed reviews over its distinct (rating, reviews) pairs."""
    pairs = wide.select(*PRODUCT, "product_rating", "product_reviews").distinct()
    return pairs.groupBy(*PRODUCT).agg(
        mean("product_rating").alias("avg_rating"),
        F.sum("product_reviews").cast("bigint").alias("total_reviews"),
    )


def top_products_by_quantity(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units sold, with sales count and revenue."""
    grouped = wide.groupBy(*PRODUCT).agg(*sales_totals())
    return top_k(grouped, k, [F.col("total_quantity").desc_nulls_last(), *tie_break(PRODUCT)])


def product_rating_extremes(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k highest and k lowest rated products by average rating."""
    rated = product_rating_summary(wide).where(F.col("avg_rating").isNotNull())
    cols = [*PRODUCT, "avg_rating"]
    high = top_k(rated, k, [F.col("avg_rating").desc(), *tie_break(PRODUCT)]).select(
        F.lit("highest").alias("extreme"), *cols)
    low = top_k(rated, k, [F.col("avg_rating").asc(), *tie_break(PRODUCT)]).select(
        F.lit("lowest").alias("extreme"), *cols)
    return high.unionByName(low)


def most_reviewed_products(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most reviews."""
    return top_k(product_rating_summary(wide), k,
                 [F.col("total_reviews").desc_nulls_last(), *tie_break(PRODUCT)]
                 ).select(*PRODUCT, "total_reviews")


def _pearson(x: str, y: str):
    """Pearson correlation over complete (x, y) pairs; null for < 2 pairs or a constant side.

    ``corr`` raises on a constant column in ANSI mode, so the ratio is taken with
    try_divide over population moments restricted to the complete pairs. The
    moments are merged across tasks in partition order, which moves the last
    binary digits, so the result is rounded to 10 decimal places to be stable.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x))
    ys = F.when(both, F.col(y))
    return F.round(F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys)), 10)


def rating_sales_correlation(wide: DataFrame) -> DataFrame:
    """Correlation across products of average rating with units and with revenue."""
    per_product = product_summary(wide).select(
        "avg_rating",
        F.col("total_quantity").cast("double").alias("q"),
        F.col("total_revenue").cast("double").alias("r"),
    )
    return per_product.agg(
        F.count("avg_rating").alias("product_count"),
        _pearson("avg_rating", "q").alias("corr_quantity"),
        _pearson("avg_rating", "r").alias("corr_revenue"),
    )


def customer_avg_check(wide: DataFrame) -> DataFrame:
    """Per customer email (null is a group): sales count and mean check."""
    return wide.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("sales_count"),
        mean("sale_total_price").alias("avg_check"),
    )


def customer_summary(wide: DataFrame) -> DataFrame:
    """Per non-null customer email: spend, purchases, mean check, activity span, countries."""
    country = F.col("customer_country")
    return (wide.where(F.col("customer_email").isNotNull())
            .groupBy("customer_email").agg(
                F.count(F.lit(1)).alias("sales_count"),
                revenue("sale_total_price").alias("total_spent"),
                mean("sale_total_price").alias("avg_check"),
                F.min("sale_date").alias("first_sale"),
                F.max("sale_date").alias("last_sale"),
                F.count_distinct(F.when(country != "", country)).alias("countries"),
            ))


def seller_summary(wide: DataFrame) -> DataFrame:
    """Per seller email (null is a group): sales, revenue, mean check, distinct
    customers and the first and last sale date."""
    return wide.groupBy("seller_email").agg(
        F.count(F.lit(1)).alias("sales_count"),
        revenue("sale_total_price").alias("total_revenue"),
        mean("sale_total_price").alias("avg_check"),
        F.count_distinct("customer_email").alias("customers"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def yearly_trends(wide: DataFrame) -> DataFrame:
    """Sales count, units and revenue per calendar year, in year order."""
    return (wide.groupBy(sale_year().alias("year")).agg(*sales_totals())
            .orderBy(F.col("year").asc_nulls_first()))


def monthly_revenue(wide: DataFrame) -> DataFrame:
    """Revenue per calendar (year, month) of the dated rows, with a month index."""
    return (wide.where(F.col("sale_date").isNotNull())
            .groupBy(sale_year().alias("year"), sale_month().alias("month"))
            .agg(revenue("sale_total_price").alias("total_revenue"))
            .withColumn("month_index", F.col("year") * 12 + F.col("month") - 1))


def period_revenue_comparison(wide: DataFrame) -> DataFrame:
    """Monthly revenue against the previous month and the same month a year earlier.

    Range frames over the month index find the exact calendar month, so a missing
    month gives null rather than the nearest earlier month. The window sees one row
    per month, so running it unpartitioned is cheap at any data size.
    """
    by_index = Window.orderBy("month_index")

    def months_back(k: int):
        return F.sum("total_revenue").over(by_index.rangeBetween(-k, -k))

    def growth(cur: str, prev: str):
        return F.try_divide(F.col(cur).cast("double"), F.col(prev).cast("double")) - F.lit(1.0)

    return (monthly_revenue(wide)
            .withColumn("prev_month_revenue", months_back(1).cast("decimal(20,2)"))
            .withColumn("prev_year_revenue", months_back(12).cast("decimal(20,2)"))
            .select("year", "month", "total_revenue", "prev_month_revenue", "prev_year_revenue",
                    growth("total_revenue", "prev_month_revenue").alias("mom_growth"),
                    growth("total_revenue", "prev_year_revenue").alias("yoy_growth"))
            .orderBy("year", "month"))


def monthly_avg_order(wide: DataFrame) -> DataFrame:
    """Mean check and mean units per order for each month (null dates are one group)."""
    return (wide.groupBy(sale_year().alias("year"), sale_month().alias("month"))
            .agg(mean("sale_total_price").alias("avg_check"),
                 mean("sale_quantity").alias("avg_quantity"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()))


def monthly_seasonality_index(wide: DataFrame) -> DataFrame:
    """Each calendar month's mean revenue relative to the mean month."""
    monthly = monthly_revenue(wide).where(F.col("total_revenue").isNotNull())
    overall = monthly.agg(
        F.try_divide(F.sum("total_revenue").cast("double"), F.count(F.lit(1))).alias("_overall"))
    per_month = monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("years_count"),
        mean("total_revenue").alias("avg_month_revenue"),
    )
    # ``overall`` is a single row, so broadcasting it is bounded regardless of data size.
    return (per_month.crossJoin(F.broadcast(overall))
            .select("month", "years_count", "avg_month_revenue",
                    F.try_divide(F.col("avg_month_revenue"), F.col("_overall"))
                    .alias("seasonal_index"))
            .orderBy("month"))


def top_stores(wide: DataFrame, k: int = 5) -> DataFrame:
    """The k stores with the highest revenue, with sales count and units."""
    grouped = wide.groupBy("store_name").agg(*sales_totals())
    return top_k(grouped, k, [F.col("total_revenue").desc_nulls_last(),
                              *tie_break(["store_name"])])


def sales_by_store_location(wide: DataFrame) -> DataFrame:
    """Totals per (store country, store city) and per store country.

    One grouping-sets aggregation: each input row is expanded once per level and
    aggregated partially, so the country subtotals need no second scan.
    """
    g = wide.groupingSets([["store_country", "store_city"], ["store_country"]],
                          "store_country", "store_city")
    return g.agg(*sales_totals(), F.grouping_id().alias("_gid")).select(
        "store_country", "store_city",
        F.when(F.col("_gid") == 0, "city").otherwise("country").alias("grouping_level"),
        "sales_count", "total_quantity", "total_revenue",
    )


def store_avg_check(wide: DataFrame) -> DataFrame:
    """Per store name (null is a store): sales count and mean check."""
    return wide.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("sales_count"),
        mean("sale_total_price").alias("avg_check"),
    )


def store_summary(wide: DataFrame) -> DataFrame:
    """Per store: sales, revenue, mean check, distinct customers and distinct cities."""
    return wide.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("sales_count"),
        revenue("sale_total_price").alias("total_revenue"),
        mean("sale_total_price").alias("avg_check"),
        F.count_distinct("customer_email").alias("customers"),
        F.count_distinct("store_city").alias("cities"),
    )


def top_suppliers(wide: DataFrame, k: int = 5) -> DataFrame:
    """The k suppliers with the highest revenue, with sales count and units."""
    grouped = wide.groupBy("supplier_name").agg(*sales_totals())
    return top_k(grouped, k, [F.col("total_revenue").desc_nulls_last(),
                              *tie_break(["supplier_name"])])


def supplier_avg_price(wide: DataFrame) -> DataFrame:
    """Per supplier: mean catalogue price over its distinct (product, price) triples."""
    triples = wide.select("supplier_name", *PRODUCT, "product_price").distinct()
    return triples.groupBy("supplier_name").agg(mean("product_price").alias("avg_price"))


def sales_by_supplier_country(wide: DataFrame) -> DataFrame:
    """Totals per supplier country as recorded on each sale."""
    return wide.groupBy("supplier_country").agg(*sales_totals())


def supplier_summary(wide: DataFrame) -> DataFrame:
    """Per supplier: sales totals, distinct products and mean catalogue price.

    Three aggregation levels - (supplier, product, price), (supplier, product),
    supplier - give the distinct counts and the unweighted mean without joins.
    """
    lvl1 = wide.groupBy("supplier_name", *PRODUCT, "product_price").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sale_quantity").alias("_q"),
        F.sum("sale_total_price").alias("_r"))
    lvl2 = lvl1.groupBy("supplier_name", *PRODUCT).agg(
        F.sum("_n").alias("_n"), F.sum("_q").alias("_q"), F.sum("_r").alias("_r"),
        F.sum("product_price").alias("_ps"), F.count("product_price").alias("_pc"))
    return lvl2.groupBy("supplier_name").agg(
        F.sum("_n").cast("bigint").alias("sales_count"),
        F.sum("_q").cast("bigint").alias("total_quantity"),
        F.sum("_r").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("product_count"),
        F.try_divide(F.sum("_ps").cast("double"), F.sum("_pc")).alias("avg_price"),
    )


def wide_duplicate_summary(wide: DataFrame) -> DataFrame:
    """Exact repeated rows over all columns (nulls equal): counts of rows and groups.

    Grouping by every column would shuffle every full row. Instead rows are first
    grouped by a 96-bit hash of the whole row (xxhash64 and murmur3), which moves
    about twenty bytes per row. Equal rows have equal hashes, so a row whose hash
    occurs once is unique; only rows sharing a hash are grouped exactly.
    """
    cols = [F.col(c) for c in wide.columns]
    hashed = wide.withColumn("_h1", F.xxhash64(*cols)).withColumn("_h2", F.hash(*cols))
    hashes = stored(hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_c")), "row-hashes")
    shared = stored(hashes.where("_c > 1").select("_h1", "_h2"), "repeated-hashes")
    exact = (hashed.join(shared, ["_h1", "_h2"], "left_semi")
             .groupBy(*wide.columns).agg(F.count(F.lit(1)).alias("_c")))
    single = hashes.where("_c = 1").agg(F.count(F.lit(1)).alias("single"))
    repeated = exact.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("groups"),
                         F.count(F.when(F.col("_c") > 1, 1)).alias("repeated_groups"))
    return single.crossJoin(repeated).select(
        (F.col("single") + F.col("rows")).alias("row_count"),
        (F.col("single") + F.col("groups")).alias("distinct_rows"), "repeated_groups",
        (F.col("rows") - F.col("groups")).alias("surplus_rows"))


# Reference SQL (DuckDB dialect) stating what each mart report returns.
_PAIRS = """(SELECT DISTINCT product_name, product_category, product_rating, product_reviews
             FROM sale_records)"""
_RATING = """(SELECT product_name, product_category,
              CAST(sum(product_rating) AS DOUBLE) / NULLIF(count(product_rating), 0) AS avg_rating,
              CAST(sum(product_reviews) AS BIGINT) AS total_reviews
              FROM """ + _PAIRS + """ GROUP BY product_name, product_category)"""
_TOTALS = """count(*) AS sales_count, CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
             CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue"""
_MEAN_CHECK = "CAST(sum(sale_total_price) AS DOUBLE) / NULLIF(count(sale_total_price), 0)"
_MONTHLY = """(SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
               CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
               FROM sale_records WHERE sale_date IS NOT NULL GROUP BY 1, 2)"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT product_name, product_category, {_TOTALS}
FROM sale_records GROUP BY product_name, product_category
ORDER BY total_quantity DESC NULLS LAST, product_name NULLS LAST, product_category NULLS LAST
LIMIT 10
"""

PRODUCT_RATING_SUMMARY_SQL = f"SELECT * FROM {_RATING}"

CUSTOMER_AVG_CHECK_SQL = f"""
SELECT customer_email, count(*) AS sales_count, {_MEAN_CHECK} AS avg_check
FROM sale_records GROUP BY customer_email
"""

YEARLY_TRENDS_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, {_TOTALS}
FROM sale_records GROUP BY 1 ORDER BY year NULLS FIRST
"""

PERIOD_REVENUE_COMPARISON_SQL = f"""
SELECT m.year, m.month, m.total_revenue,
       p.total_revenue AS prev_month_revenue, y.total_revenue AS prev_year_revenue,
       CAST(m.total_revenue AS DOUBLE) / NULLIF(CAST(p.total_revenue AS DOUBLE), 0) - 1 AS mom_growth,
       CAST(m.total_revenue AS DOUBLE) / NULLIF(CAST(y.total_revenue AS DOUBLE), 0) - 1 AS yoy_growth
FROM {_MONTHLY} m
LEFT JOIN {_MONTHLY} p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
LEFT JOIN {_MONTHLY} y ON y.year * 12 + y.month = m.year * 12 + m.month - 12
ORDER BY m.year, m.month
"""

MONTHLY_AVG_ORDER_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       {_MEAN_CHECK} AS avg_check,
       CAST(sum(sale_quantity) AS DOUBLE) / NULLIF(count(sale_quantity), 0) AS avg_quantity
FROM sale_records GROUP BY 1, 2 ORDER BY year NULLS FIRST, month NULLS FIRST
"""

MONTHLY_SEASONALITY_INDEX_SQL = f"""
WITH m AS (SELECT * FROM {_MONTHLY} WHERE total_revenue IS NOT NULL),
     o AS (SELECT CAST(sum(total_revenue) AS DOUBLE) / count(*) AS overall FROM m)
SELECT month, count(*) AS years_count,
       CAST(sum(total_revenue) AS DOUBLE) / count(*) AS avg_month_revenue,
       (CAST(sum(total_revenue) AS DOUBLE) / count(*)) / any_value(o.overall) AS seasonal_index
FROM m, o GROUP BY month ORDER BY month
"""

TOP_STORES_SQL = f"""
SELECT store_name, {_TOTALS} FROM sale_records GROUP BY store_name
ORDER BY total_revenue DESC NULLS LAST, store_name NULLS LAST LIMIT 5
"""

SALES_BY_STORE_LOCATION_SQL = f"""
SELECT store_country, store_city, 'city' AS grouping_level, {_TOTALS}
FROM sale_records GROUP BY store_country, store_city
UNION ALL
SELECT store_country, NULL AS store_city, 'country' AS grouping_level, {_TOTALS}
FROM sale_records GROUP BY store_country
"""

STORE_AVG_CHECK_SQL = f"""
SELECT store_name, count(*) AS sales_count, {_MEAN_CHECK} AS avg_check
FROM sale_records GROUP BY store_name
"""

TOP_SUPPLIERS_SQL = f"""
SELECT supplier_name, {_TOTALS} FROM sale_records GROUP BY supplier_name
ORDER BY total_revenue DESC NULLS LAST, supplier_name NULLS LAST LIMIT 5
"""

SUPPLIER_AVG_PRICE_SQL = """
SELECT supplier_name,
       CAST(sum(product_price) AS DOUBLE) / NULLIF(count(product_price), 0) AS avg_price
FROM (SELECT DISTINCT supplier_name, product_name, product_category, product_price FROM sale_records)
GROUP BY supplier_name
"""

SALES_BY_SUPPLIER_COUNTRY_SQL = f"""
SELECT supplier_country, {_TOTALS} FROM sale_records GROUP BY supplier_country
"""

PRODUCT_RATING_EXTREMES_SQL = f"""
(SELECT 'highest' AS extreme, product_name, product_category, avg_rating FROM {_RATING}
 WHERE avg_rating IS NOT NULL
 ORDER BY avg_rating DESC, product_name NULLS LAST, product_category NULLS LAST LIMIT 10)
UNION ALL
(SELECT 'lowest' AS extreme, product_name, product_category, avg_rating FROM {_RATING}
 WHERE avg_rating IS NOT NULL
 ORDER BY avg_rating ASC, product_name NULLS LAST, product_category NULLS LAST LIMIT 10)
"""

RATING_SALES_CORRELATION_SQL = f"""
WITH s AS (SELECT product_name, product_category,
                  CAST(sum(sale_quantity) AS DOUBLE) AS q, CAST(sum(sale_total_price) AS DOUBLE) AS r
           FROM sale_records GROUP BY product_name, product_category),
     p AS (SELECT a.avg_rating AS x, s.q, s.r FROM {_RATING} a JOIN s
           ON a.product_name IS NOT DISTINCT FROM s.product_name
          AND a.product_category IS NOT DISTINCT FROM s.product_category)
SELECT count(x) AS product_count,
       round(covar_pop(x, q) / NULLIF(stddev_pop(CASE WHEN q IS NOT NULL THEN x END)
                                * stddev_pop(CASE WHEN x IS NOT NULL THEN q END), 0), 10) AS corr_quantity,
       round(covar_pop(x, r) / NULLIF(stddev_pop(CASE WHEN r IS NOT NULL THEN x END)
                                * stddev_pop(CASE WHEN x IS NOT NULL THEN r END), 0), 10) AS corr_revenue
FROM p
"""

MOST_REVIEWED_PRODUCTS_SQL = f"""
SELECT product_name, product_category, total_reviews FROM {_RATING}
ORDER BY total_reviews DESC NULLS LAST, product_name NULLS LAST, product_category NULLS LAST
LIMIT 10
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_email, count(*) AS sales_count,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_spent, {_MEAN_CHECK} AS avg_check,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       count(DISTINCT CASE WHEN customer_country <> '' THEN customer_country END) AS countries
FROM sale_records WHERE customer_email IS NOT NULL GROUP BY customer_email
"""

PRODUCT_SUMMARY_SQL = f"""
SELECT s.product_name, s.product_category, s.sales_count, s.total_quantity, s.total_revenue,
       a.avg_rating, a.total_reviews
FROM (SELECT product_name, product_category, {_TOTALS} FROM sale_records
      GROUP BY product_name, product_category) s
JOIN {_RATING} a ON a.product_name IS NOT DISTINCT FROM s.product_name
                AND a.product_category IS NOT DISTINCT FROM s.product_category
"""

SUPPLIER_SUMMARY_SQL = f"""
SELECT s.supplier_name, s.sales_count, s.total_quantity, s.total_revenue, p.product_count, a.avg_price
FROM (SELECT supplier_name, {_TOTALS} FROM sale_records GROUP BY supplier_name) s
JOIN (SELECT supplier_name, count(*) AS product_count
      FROM (SELECT DISTINCT supplier_name, product_name, product_category FROM sale_records)
      GROUP BY supplier_name) p ON p.supplier_name IS NOT DISTINCT FROM s.supplier_name
JOIN ({SUPPLIER_AVG_PRICE_SQL}) a ON a.supplier_name IS NOT DISTINCT FROM s.supplier_name
"""

STORE_SUMMARY_SQL = f"""
SELECT store_name, count(*) AS sales_count,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue, {_MEAN_CHECK} AS avg_check,
       count(DISTINCT customer_email) AS customers, count(DISTINCT store_city) AS cities
FROM sale_records GROUP BY store_name
"""

WIDE_DUPLICATE_SUMMARY_SQL = f"""
WITH g AS (SELECT count(*) AS c FROM sale_records GROUP BY {", ".join(WIDE_NAMES)})
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       count(*) FILTER (WHERE c > 1) AS repeated_groups,
       CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS surplus_rows
FROM g
"""

SELLER_SUMMARY_SQL = f"""
SELECT seller_email, count(*) AS sales_count,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue, {_MEAN_CHECK} AS avg_check,
       count(DISTINCT customer_email) AS customers, min(sale_date) AS first_sale,
       max(sale_date) AS last_sale
FROM sale_records GROUP BY seller_email
"""
