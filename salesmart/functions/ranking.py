"""Exact ranks over a whole table without a single-partition window.

``rank() OVER (ORDER BY v)`` with no partition moves every row into one task. The
same numbers come from a distributed prefix sum: collapse rows to distinct values
with their multiplicities (a partial aggregation, so a value held by a third of
all rows is one row), range-partition the values, sum each range, add the totals
of the ranges before it, and join the result back on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_below(df: DataFrame, value: str, out: str, descending: bool = False,
                 partitions: int | None = None) -> DataFrame:
    """For each distinct non-null ``value``: ``out`` = number of rows of ``df`` with a
    strictly smaller value (strictly larger when ``descending``).

    Returns one row per distinct value: (value, out). The range-partitioned values
    are checkpointed so that the sampled range bounds stay fixed for both the
    per-range totals and the per-range prefix sums.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(value).desc() if descending else F.col(value).asc()
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (counts.repartitionByRange(parts, key)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_part_n"))
    # One row per range partition: an unpartitioned window over them is tiny.
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_part_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(
        Window.partitionBy("_part").orderBy(key)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(value, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out)))


def values_below_many(df: DataFrame, measures: list[tuple[str, bool]],
                      partitions: int | None = None) -> DataFrame:
    """``values_below`` for several measures in one pass.

    ``measures`` lists (column, descending). Returns (_m, _v, below): the measure's
    index, its distinct non-null value as decimal(38,2) - negated for descending
    measures, so "worse" is always "smaller" - and the number of rows strictly
    worse. One range partitioning over (measure, value) serves all measures, and
    prefix sums restart at each measure.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dec = "decimal(38,2)"
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_m"),
                 (-F.col(c).cast(dec) if desc else F.col(c).cast(dec)).alias("_v"))
        for i, (c, desc) in enumerate(measures)])).alias("_s")).select("_s._m", "_s._v")
    counts = stacked.where(F.col("_v").isNotNull()).groupBy("_m", "_v") \
        .agg(F.count(F.lit(1)).alias("_n"))
    ranged = (counts.repartitionByRange(parts, "_m", "_v")
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    totals = ranged.groupBy("_m", "_part").agg(F.sum("_n").alias("_part_n"))
    # One row per (measure, range partition): a tiny window.
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_n").over(
        Window.partitionBy("_m").orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(
        Window.partitionBy("_part", "_m").orderBy("_v")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_m", "_part", "_offset")), ["_m", "_part"])
            .select("_m", "_v", (F.col("_offset") + F.col("_local")).cast("bigint").alias("below")))
