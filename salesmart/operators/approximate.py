"""Approximate dashboards: sketches instead of exact distinct sets and sorts.

HyperLogLog++ and Greenwald-Khanna summaries have a fixed size per group and
merge across tasks, so a store holding a tenth of all sales costs the same as any
other store: no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_customers_by_country(wide: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct customer emails per customer country (0 when none)."""
    return wide.groupBy("customer_country").agg(
        F.approx_count_distinct("customer_email", rsd).cast("double").alias("customer_count"))


def approx_check_quantiles_by_store(wide: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per store with priced sales: exact count, approximate median and 90th percentile.

    With ``accuracy`` a, the returned values' ranks are within n/a of the target
    ranks - a tenth of the one-percent tolerance - while each store's summary
    stays at a few thousand entries however many sales it has.
    """
    priced = wide.where(F.col("sale_total_price").isNotNull())
    q = F.percentile_approx("sale_total_price", [0.5, 0.9], accuracy)
    return priced.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("sales_count"), q.alias("_q")
    ).select("store_name", "sales_count",
             F.col("_q")[0].cast("decimal(10,2)").alias("median_check"),
             F.col("_q")[1].cast("decimal(10,2)").alias("p90_check"))
