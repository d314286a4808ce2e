"""The mart reports derived from a few shared aggregates of one read of the sales.

Most mart reports are roll-ups of the same grains: calendar month, product with
its (rating, reviews) pair, store, supplier with product and price, customer.
Each grain is aggregated once - partially in every task, then once per key - and
every report at that grain is a small computation over the aggregate. Nineteen
reports then cost eight passes over the sale rows instead of nineteen, and the
results equal the stand-alone operators in ``operators.marts`` and
``operators.reports``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import sale_month, sale_year, tie_break, top_k
from salesmart.operators import marts, reports

PRODUCT = ["product_name", "product_category"]


def _ratio(total: str, count: str):
    return F.try_divide(F.col(total).cast("double"), F.col(count))


def _money(col: str):
    return F.sum(col).cast("decimal(20,2)")


def shared_bases(wide: DataFrame) -> dict[str, DataFrame]:
    """The shared aggregates, kept for the reports derived from them."""
    price, qty = F.col("sale_total_price"), F.col("sale_quantity")
    common = [F.count(F.lit(1)).alias("n"), F.sum(qty).alias("q"), F.count(qty).alias("qn"),
              F.sum(price).alias("r"), F.count(price).alias("rn")]
    bases = {
        "month": wide.groupBy(sale_year().alias("year"), sale_month().alias("month"))
        .agg(*common, F.count("id").alias("ids")),
        "product": wide.groupBy(*PRODUCT, "product_rating", "product_reviews").agg(*common),
        "store": wide.groupBy("store_name").agg(*common),
        "supplier": wide.groupBy("supplier_name", *PRODUCT, "product_price").agg(*common),
        "customer": wide.groupBy("customer_email", "customer_first_name", "customer_last_name")
        .agg(*common, F.count("id").alias("ids")),
    }
    return {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in bases.items()}


def _totals():
    return [F.sum("n").cast("bigint").alias("sales_count"),
            F.sum("q").cast("bigint").alias("total_quantity"), _money("r").alias("total_revenue")]


def mart_reports(wide: DataFrame, bases: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every mart report, by name, computed from the shared aggregates where possible."""
    month, product, store = bases["month"], bases["product"], bases["store"]
    supplier, customer = bases["supplier"], bases["customer"]

    per_product = product.groupBy(*PRODUCT).agg(
        *_totals(), F.try_divide(F.sum("product_rating").cast("double"),
                                 F.count("product_rating")).alias("avg_rating"),
        F.sum("product_reviews").cast("bigint").alias("total_reviews"))
    rated = per_product.where(F.col("avg_rating").isNotNull())
    cols = [*PRODUCT, "avg_rating"]
    extremes = top_k(rated, 10, [F.col("avg_rating").desc(), *tie_break(PRODUCT)]).select(
        F.lit("highest").alias("extreme"), *cols).unionByName(
        top_k(rated, 10, [F.col("avg_rating").asc(), *tie_break(PRODUCT)]).select(
            F.lit("lowest").alias("extreme"), *cols))
    corr_in = per_product.select("avg_rating", F.col("total_quantity").cast("double").alias("q"),
                                 F.col("total_revenue").cast("double").alias("r"))

    dated = month.where(F.col("year").isNotNull())
    monthly_rev = dated.select("year", "month", _money_cols("r"),
                               (F.col("year") * 12 + F.col("month") - 1).alias("month_index"))
    by_index = Window.orderBy("month_index")

    def back(k):
        return F.sum("total_revenue").over(by_index.rangeBetween(-k, -k)).cast("decimal(20,2)")

    def growth(prev):
        return F.try_divide(F.col("total_revenue").cast("double"),
                            F.col(prev).cast("double")) - F.lit(1.0)

    per_supplier_product = supplier.groupBy("supplier_name", *PRODUCT).agg(
        F.sum("n").alias("n"), F.sum("q").alias("q"), F.sum("r").alias("r"),
        F.sum("product_price").alias("_ps"), F.count("product_price").alias("_pc"))
    per_supplier = per_supplier_product.groupBy("supplier_name").agg(
        *_totals(), F.try_divide(F.sum("_ps").cast("double"), F.sum("_pc")).alias("avg_price"))

    per_email = customer.groupBy("customer_email").agg(
        F.sum("n").cast("bigint").alias("sales_count"),
        F.try_divide(F.sum("r").cast("double"), F.sum("rn")).alias("avg_check"))

    return {
        "top_products_by_quantity": top_k(
            per_product.select(*PRODUCT, "sales_count", "total_quantity", "total_revenue"), 10,
            [F.col("total_quantity").desc_nulls_last(), *tie_break(PRODUCT)]),
        "revenue_by_category": product.groupBy("product_category")
        .agg(_money("r").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), *tie_break(["product_category"])),
        "product_rating_summary": per_product.select(*PRODUCT, "avg_rating", "total_reviews"),
        "top_customers": top_k(
            customer.select("customer_email", "customer_first_name", "customer_last_name",
                            _money_cols("r", "total_spent"),
                            F.col("ids").alias("purchase_count")), 10,
            [F.col("total_spent").desc_nulls_last(),
             *tie_break(["customer_email", "customer_first_name", "customer_last_name"])]),
        "customers_by_country": reports.customers_by_country(wide),
        "customer_avg_check": per_email,
        "monthly_trends": month.select(
            "year", "month", _money_cols("r"), F.col("q").cast("bigint").alias("total_quantity"),
            F.col("ids").alias("order_count"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()),
        "yearly_trends": month.groupBy("year").agg(*_totals())
        .orderBy(F.col("year").asc_nulls_first()),
        "period_revenue_comparison": monthly_rev
        .withColumn("prev_month_revenue", back(1)).withColumn("prev_year_revenue", back(12))
        .select("year", "month", "total_revenue", "prev_month_revenue", "prev_year_revenue",
                growth("prev_month_revenue").alias("mom_growth"),
                growth("prev_year_revenue").alias("yoy_growth"))
        .orderBy("year", "month"),
        "monthly_avg_order": month.select("year", "month", _ratio("r", "rn").alias("avg_check"),
                                          _ratio("q", "qn").alias("avg_quantity"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()),
        "top_stores": top_k(store.select("store_name", F.col("n").alias("sales_count"),
                                         F.col("q").cast("bigint").alias("total_quantity"),
                                         _money_cols("r")), 5,
                            [F.col("total_revenue").desc_nulls_last(), *tie_break(["store_name"])]),
        "sales_by_store_location": marts.sales_by_store_location(wide),
        "store_avg_check": store.select("store_name", F.col("n").alias("sales_count"),
                                        _ratio("r", "rn").alias("avg_check")),
        "top_suppliers": top_k(per_supplier.select("supplier_name", "sales_count",
                                                   "total_quantity", "total_revenue"), 5,
                               [F.col("total_revenue").desc_nulls_last(),
                                *tie_break(["supplier_name"])]),
        "supplier_avg_price": per_supplier.select("supplier_name", "avg_price"),
        "sales_by_supplier_country": marts.sales_by_supplier_country(wide),
        "product_rating_extremes": extremes,
        "rating_sales_correlation": corr_in.agg(
            F.count("avg_rating").alias("product_count"),
            marts._pearson("avg_rating", "q").alias("corr_quantity"),
            marts._pearson("avg_rating", "r").alias("corr_revenue")),
        "most_reviewed_products": top_k(per_product, 10, [
            F.col("total_reviews").desc_nulls_last(), *tie_break(PRODUCT)]
        ).select(*PRODUCT, "total_reviews"),
    }


def _money_cols(col: str, alias: str = "total_revenue"):
    return F.col(col).cast("decimal(20,2)").alias(alias)
