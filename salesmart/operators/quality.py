"""Data-quality findings that explain star-load losses and repeats.

Both are aggregations with partial combine, so a hot key costs one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import KEYED_DIMENSIONS, PRODUCT_MATCH_COLS


def customer_email_variants(wide: DataFrame) -> DataFrame:
    """Emails that differ only in letter case or surrounding blanks.

    One row per normalized email (lower-cased, trimmed) written in more than one
    way: how many spellings, how many rows carry it, and the smallest spelling.
    Each spelling becomes its own customer in the star, so these split a customer.
    """
    email = F.col("customer_email")
    return (wide.where(email.isNotNull())
            .groupBy(F.lower(F.trim(email)).alias("normalized_email"))
            .agg(F.count_distinct(email).alias("variants"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min(email).alias("first_variant"))
            .where(F.col("variants") > 1))


def product_match_collisions(wide: DataFrame) -> DataFrame:
    """Product match keys that carry several (weight, material) versions.

    A sale matches products on six attributes, so each extra version of a key
    repeats every sale of that key in the fact. One row per such key: versions,
    the sales that will repeat, and their revenue. Sales without one of the other
    natural keys never reach the fact, so they do not count.
    """
    keyed = wide.where(F.greatest(*[F.col(c).isNull() for c in PRODUCT_MATCH_COLS]) == F.lit(False))
    versions = (keyed.select(*PRODUCT_MATCH_COLS, "product_weight", "product_material").distinct()
                .groupBy(*PRODUCT_MATCH_COLS).agg(F.count(F.lit(1)).alias("versions"))
                .where(F.col("versions") > 1))
    loaded = keyed.dropna(subset=[s.key for s in KEYED_DIMENSIONS])
    sales = loaded.groupBy(*PRODUCT_MATCH_COLS).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"))
    return versions.join(sales, PRODUCT_MATCH_COLS)


# Row conditions counted by ``sale_anomalies``, in report order.
ANOMALIES = [
    ("null_sale_date", "sale_date IS NULL"),
    ("null_customer_email", "customer_email IS NULL"),
    ("null_seller_email", "seller_email IS NULL"),
    ("null_store_name", "store_name IS NULL"),
    ("null_supplier_name", "supplier_name IS NULL"),
    ("null_total_price", "sale_total_price IS NULL"),
    ("null_quantity", "sale_quantity IS NULL"),
    ("zero_quantity", "sale_quantity = 0"),
    ("negative_quantity", "sale_quantity < 0"),
    ("null_product_price", "product_price IS NULL"),
    ("negative_total_price", "sale_total_price < 0"),
]


def sale_anomalies(wide: DataFrame) -> DataFrame:
    """Rows and revenue per kind of suspicious sale row, all kinds in one pass.

    One aggregation counts every condition at once (a row can count under several
    kinds); the single result row is then unpivoted into one row per kind.
    """
    aggs = []
    for name, cond in ANOMALIES:
        hit = F.expr(cond)
        aggs += [F.count(F.when(hit, 1)).alias(f"{name}__rows"),
                 F.sum(F.when(hit, F.col("sale_total_price"))).cast("decimal(20,2)")
                 .alias(f"{name}__revenue")]
    one = wide.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(name).alias("anomaly"),
                 F.col(f"{name}__rows").alias("rows"), F.col(f"{name}__revenue").alias("revenue"))
        for i, (name, _) in enumerate(ANOMALIES)])).alias("_a")).select(
        "_a.anomaly", "_a.rows", "_a.revenue")


# Reference SQL (DuckDB dialect).
SALE_ANOMALIES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS anomaly, count(*) FILTER (WHERE {cond}) AS rows,
       CAST(sum(sale_total_price) FILTER (WHERE {cond}) AS DECIMAL(20,2)) AS revenue
FROM sale_records""" for name, cond in ANOMALIES)

CUSTOMER_EMAIL_VARIANTS_SQL = """
SELECT lower(trim(customer_email)) AS normalized_email, count(DISTINCT customer_email) AS variants,
       count(*) AS rows, min(customer_email) AS first_variant
FROM sale_records WHERE customer_email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_email) > 1
"""

PRODUCT_MATCH_COLLISIONS_SQL = """
WITH k AS (SELECT * FROM sale_records
           WHERE product_name IS NOT NULL AND product_brand IS NOT NULL
             AND product_price IS NOT NULL AND product_category IS NOT NULL
             AND product_color IS NOT NULL AND product_size IS NOT NULL),
v AS (SELECT product_name, product_brand, product_price, product_category, product_color,
             product_size, count(*) AS versions
      FROM (SELECT DISTINCT product_name, product_brand, product_price, product_category,
                   product_color, product_size, product_weight, product_material FROM k)
      GROUP BY ALL HAVING count(*) > 1),
s AS (SELECT product_name, product_brand, product_price, product_category, product_color,
             product_size, count(*) AS sales, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue
      FROM k WHERE customer_email IS NOT NULL AND seller_email IS NOT NULL
               AND store_name IS NOT NULL AND supplier_name IS NOT NULL GROUP BY ALL)
SELECT v.*, s.sales, s.revenue FROM v JOIN s USING (product_name, product_brand, product_price,
                                                 product_category, product_color, product_size)
"""
