"""Reports on order lines: lateness of arrival, average checks and baskets.

Lines of one order share an ``order_id``; a smaller ``line_id`` arrived earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import PLACEHOLDER_DATES

# Arrivals are taken in blocks of so many ids, hence at most as many lines.
BLOCK_IDS = 100_000


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Sale lines by the days they arrived late, to choose a streaming watermark.

    A line is late by the days between its sale date and the newest date seen before
    it, at least 0. ``later_count`` is what a watermark of that many days would drop.
    Lines without a known date share one row, with null ``days_late``.

    The newest date so far is the newest of all earlier blocks of arrivals or of the
    earlier lines in the same block, so no task has to see all lines in order.
    """
    dated = lines.select("line_id", F.floor(F.col("line_id") / BLOCK_IDS).alias("block"),
                         F.when(~F.col("sale_date").isin(*PLACEHOLDER_DATES), F.col("sale_date")).alias("day"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (dated.groupBy("block").agg(F.max("day").alias("newest"))
              .select("block", F.max("newest").over(before).alias("earlier")))
    within = Window.partitionBy("block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("earlier", F.max("day").over(within))
    late = F.when(F.col("day").isNotNull(), F.greatest(F.coalesce(F.datediff(newest, "day"), F.lit(0)), F.lit(0)))
    counts = dated.join(blocks, "block").select(late.alias("days_late")).groupBy("days_late").agg(
        F.count(F.lit(1)).alias("sales_count"))
    later = Window.orderBy(F.desc_nulls_last("days_late")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("later_count", F.when(
        F.col("days_late").isNotNull(), F.coalesce(F.sum("sales_count").over(later), F.lit(0))))


def whole_orders(lines: DataFrame) -> DataFrame:
    """One row per order: customer, store and date of its first line, value and units.

    A line without an order id is an order by itself.
    """
    head = F.struct("customer_email", "store_name", "sale_date")
    sums = [F.sum("sale_total_price").alias("value"), F.sum("sale_quantity").alias("units")]
    known = (lines.where("order_id is not null").groupBy("order_id")
             .agg(F.min_by(head, "line_id").alias("head"), *sums).select("head.*", "value", "units"))
    single = lines.where("order_id is null").select(
        "customer_email", "store_name", "sale_date",
        F.col("sale_total_price").cast("decimal(20,2)").alias("value"), F.col("sale_quantity").cast("bigint").alias("units"))
    return known.unionByName(single)


def _mean(col: str) -> Column:
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def order_checks(orders: DataFrame) -> dict[str, DataFrame]:
    """Orders, average check and average units by customer, by store and by month."""
    groups = {"customer": {"customer_email": F.col("customer_email")},
              "store": {"store_name": F.col("store_name")},
              "month": {"year": F.year("sale_date"), "month": F.month("sale_date")}}
    return {report: orders.groupBy(*[c.alias(name) for name, c in by.items()]).agg(
        F.count(F.lit(1)).alias("orders_count"), _mean("value").alias("avg_check"), _mean("units").alias("avg_units"))
        for report, by in groups.items()}


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, in both directions, with confidence and lift.

    Each product counts once per order, so the pairs grow with the number of different
    products in an order and not with its lines.
    """
    product = F.struct("product_name", "product_category").alias("product")
    baskets = (lines.dropna(subset=["order_id", "product_name", "product_category"])
               .select("order_id", product).distinct())
    other = baskets.withColumnRenamed("product", "other")
    pairs = (baskets.join(other, "order_id").where("product <> other")
             .groupBy("product", "other").agg(F.count(F.lit(1)).alias("together")))
    orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("order_id").alias("total"))
    return (pairs.join(orders, "product").join(orders.toDF("other", "other_orders"), "other").crossJoin(total)
            .select("product.*", F.col("other.product_name").alias("other_name"),
                    F.col("other.product_category").alias("other_category"), F.col("together").alias("orders_together"),
                    (F.col("together") / F.col("orders")).alias("confidence"),
                    _lift().alias("lift")))


def _lift() -> Column:
    """Orders with both products against those expected by chance; in doubles, which cannot overflow."""
    return (F.col("together").cast("double") * F.col("total")
            / (F.col("orders").cast("double") * F.col("other_orders")))


# Reference SQL (DuckDB dialect).
LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (SELECT line_id, CASE WHEN sale_date NOT IN (DATE '1970-01-01', DATE '2099-12-31')
                                THEN sale_date END AS d FROM order_lines),
r AS (SELECT d, max(d) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM l),
g AS (SELECT CAST(CASE WHEN d IS NOT NULL THEN greatest(0, coalesce(newest - d, 0)) END AS INTEGER) AS days_late,
             count(*) AS sales_count FROM r GROUP BY 1)
SELECT days_late, sales_count,
       CAST(CASE WHEN days_late IS NOT NULL THEN
         (SELECT coalesce(sum(sales_count), 0) FROM g h WHERE h.days_late > g.days_late) END AS BIGINT) AS later_count
FROM g
"""

ORDER_CHECK_MARTS_SQL = """
WITH o AS (SELECT arg_min(struct_pack(e := customer_email, s := store_name, d := sale_date), line_id) AS h,
                  sum(sale_total_price) AS v, sum(sale_quantity) AS u
           FROM order_lines GROUP BY order_id, CASE WHEN order_id IS NULL THEN line_id END),
r AS (SELECT 'customer' AS report, h.e AS customer_email, NULL AS store_name, NULL AS year, NULL AS month, v, u FROM o
      UNION ALL SELECT 'store', NULL, h.s, NULL, NULL, v, u FROM o
      UNION ALL SELECT 'month', NULL, NULL, year(h.d), month(h.d), v, u FROM o)
SELECT report, customer_email, store_name, year, month, count(*) AS orders_count,
       CAST(sum(v) AS DOUBLE) / nullif(count(v), 0) AS avg_check,
       CAST(sum(u) AS DOUBLE) / nullif(count(u), 0) AS avg_units
FROM r GROUP BY report, customer_email, store_name, year, month
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_name AS n, product_category AS c FROM order_lines
           WHERE order_id IS NOT NULL AND product_name IS NOT NULL AND product_category IS NOT NULL),
p AS (SELECT n, c, count(*) AS orders FROM b GROUP BY n, c),
t AS (SELECT a.n, a.c, b.n AS n2, b.c AS c2, count(*) AS together
      FROM b a JOIN b ON a.order_id = b.order_id AND (a.n <> b.n OR a.c <> b.c) GROUP BY ALL)
SELECT t.n, t.c, t.n2, t.c2, together, together / x.orders AS confidence,
       together * (SELECT count(DISTINCT order_id) FROM b) / (x.orders * y.orders) AS lift
FROM t JOIN p x ON x.n = t.n AND x.c = t.c JOIN p y ON y.n = t.n2 AND y.c = t.c2
"""
