"""Questions answered on the stored star.

The fact is aggregated by its foreign key *before* it meets the dimension: the
partial aggregation runs in every task on the fact's own partitions, and the join
then sees one row per dimension key instead of one per sale. Ordered outputs put
null totals first, as the source database does when sorting descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import tie_break, top_k
from salesmart.schemas import FACT_TABLE


def _fact_by(fact: DataFrame, fk: str, with_quantity: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amt")]
    if with_quantity:
        aggs.append(F.sum("quantity").alias("_qty"))
    return fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(*aggs)


def star_row_counts(star: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the six tables in one row."""
    names = [("customers_count", "dim_customer"), ("sellers_count", "dim_seller"),
             ("products_count", "dim_product"), ("stores_count", "dim_store"),
             ("suppliers_count", "dim_supplier"), ("sales_count", FACT_TABLE)]
    out = None
    for alias, table in names:
        one = star[table].agg(F.count(F.lit(1)).alias(alias))
        out = one if out is None else out.crossJoin(one)
    return out


def star_top_stores(star: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Top k store names by revenue (null totals first), with sales counts."""
    per_store = _fact_by(star[FACT_TABLE], "store_id").join(
        star["dim_store"].select("store_id", "store_name"), "store_id")
    grouped = per_store.groupBy("store_name").agg(
        F.sum("_n").cast("bigint").alias("sales_count"),
        F.sum("_amt").cast("decimal(20,2)").alias("total_revenue"))
    return top_k(grouped, k, [F.col("total_revenue").desc_nulls_first(),
                              *tie_break(["store_name"])])


def star_top_customers(star: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Top k customers (one per customer_id) by spend, with full name and purchases."""
    per_customer = _fact_by(star[FACT_TABLE], "customer_id").join(
        star["dim_customer"].select("customer_id", "customer_email", "first_name", "last_name"),
        "customer_id")
    shaped = per_customer.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "customer_email",
        F.col("_n").cast("bigint").alias("purchases_count"),
        F.col("_amt").cast("decimal(20,2)").alias("total_spent"))
    best = top_k(shaped, k, [F.col("total_spent").desc_nulls_first(),
                             *tie_break(["customer_name", "customer_email", "customer_id"])])
    return best.select("customer_name", "customer_email", "purchases_count", "total_spent")


def star_category_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Sales, units and revenue per product category, highest revenue first (null first)."""
    per_product = _fact_by(star[FACT_TABLE], "product_id", with_quantity=True).join(
        star["dim_product"].select("product_id", "product_category"), "product_id")
    return (per_product.groupBy("product_category").agg(
        F.sum("_n").cast("bigint").alias("sales_count"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.sum("_amt").cast("decimal(20,2)").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), *tie_break(["product_category"])))


def star_pet_type_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Customers with purchases, purchases and revenue per customer pet type."""
    per_customer = _fact_by(star[FACT_TABLE], "customer_id").join(
        star["dim_customer"].select("customer_id", "pet_type"), "customer_id")
    # After the pre-aggregation each customer_id is one row, and ids are unique in
    # the dimension, so counting rows counts distinct customers.
    return (per_customer.groupBy("pet_type").agg(
        F.count(F.lit(1)).alias("customers_count"),
        F.sum("_n").cast("bigint").alias("purchases_count"),
        F.sum("_amt").cast("decimal(20,2)").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), *tie_break(["pet_type"])))


# Reference SQL (DuckDB dialect) over the stored star.
STAR_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM dim_customer) AS customers_count,
       (SELECT count(*) FROM dim_seller) AS sellers_count,
       (SELECT count(*) FROM dim_product) AS products_count,
       (SELECT count(*) FROM dim_store) AS stores_count,
       (SELECT count(*) FROM dim_supplier) AS suppliers_count,
       (SELECT count(*) FROM fact_sales) AS sales_count
"""

STAR_TOP_STORES_SQL = """
SELECT s.store_name, count(*) AS sales_count,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.store_name ORDER BY total_revenue DESC NULLS FIRST, store_name NULLS LAST LIMIT 10
"""

STAR_TOP_CUSTOMERS_SQL = """
SELECT customer_name, customer_email, purchases_count, total_spent FROM (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.customer_email,
         count(*) AS purchases_count, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_spent
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY c.customer_id, c.first_name, c.last_name, c.customer_email)
ORDER BY total_spent DESC NULLS FIRST, customer_name NULLS LAST, customer_email NULLS LAST,
         customer_id NULLS LAST
LIMIT 10
"""

STAR_CATEGORY_SALES_SQL = """
SELECT p.product_category, count(*) AS sales_count, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_category ORDER BY total_revenue DESC NULLS FIRST, product_category NULLS LAST
"""

STAR_PET_TYPE_SALES_SQL = """
SELECT c.pet_type, count(DISTINCT c.customer_id) AS customers_count, count(*) AS purchases_count,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.pet_type ORDER BY total_revenue DESC NULLS FIRST, pet_type NULLS LAST
"""
