"""Streaming aggregates over wide sale rows arriving as files.

Late rows are never dropped: the aggregations carry no watermark, so every group
keeps its running totals in the state store (the number of groups is the size of
the result - months, or store-days - not the number of rows). Output runs in
``update`` mode: each micro-batch emits only the groups it changed, and a
``foreachBatch`` sink writes them into a folder named after the batch, overwriting
it when a batch is replayed after a failure. The current result is the latest
emitted row per key. Checkpointed offsets plus state plus idempotent batch
folders give exactly-once results across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import revenue, sale_month, sale_year, units
from salesmart.schemas import WIDE_SCHEMA
from salesmart.sources import commit_log


def read_sale_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 100
                     ) -> DataFrame:
    """Wide sale rows from Parquet files appearing in ``source_dir``.

    Files are taken in arrival order, at most ``max_files_per_trigger`` per
    micro-batch, which bounds what one batch holds (and what it broadcasts).
    """
    return (spark.readStream.schema(WIDE_SCHEMA)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(source_dir))


def monthly_trends_updates(sales: DataFrame) -> DataFrame:
    """Running monthly revenue, units and order counts (same rules as the batch report)."""
    return (sales.groupBy(sale_year().alias("year"), sale_month().alias("month"))
            .agg(revenue("sale_total_price").alias("total_revenue"),
                 units("sale_quantity").alias("total_quantity"),
                 F.count("id").alias("order_count")))


def daily_store_revenue_updates(sales: DataFrame) -> DataFrame:
    """Running sales count and revenue per (store_name, sale_date)."""
    return (sales.groupBy("store_name", "sale_date")
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 revenue("sale_total_price").alias("total_revenue")))


def _write_changes(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    return write


def start_keyed_aggregate(updates: DataFrame, target: str, checkpoint_dir: str,
                          available_now: bool = False, processing_time: str = "10 seconds",
                          state_partitions: int | None = None):
    """Run a streaming aggregation, writing its changed groups per micro-batch.

    ``state_partitions`` sizes the state store: a stream fixes it at its first
    start (later restarts keep the checkpointed value), so a result of a few
    hundred months need not run two hundred state tasks per micro-batch. The
    setting applies to the stream's own copy of the session only.
    """
    # An empty change set gives readers the columns before the first rows arrive.
    updates.sparkSession.createDataFrame([], updates.schema).write.mode("ignore").parquet(f"{target}/batch=-1")
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(_write_changes(target))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    spark = updates.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _snapshot(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    """The latest committed snapshot and the last batch it covers (-1 if none)."""
    tag = commit_log.latest(spark, f"{target}/_snapshot_log")
    if tag is None:
        return None, -1
    upto = int(tag)
    return spark.read.parquet(f"{target}/_snapshots/upto={upto}"), upto


def read_current(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The latest emitted row of every key: the current result of the stream.

    Reads the newest compacted snapshot, if any, plus the change folders of later
    batches only (partition pruning on the batch number). ``max_by`` over the
    batch number is a partial aggregation per key, so reading costs one shuffle
    of those rows, never a sort.
    """
    snapshot, upto = _snapshot(spark, target)
    changes = spark.read.parquet(target).where(F.col("batch") > upto)
    if snapshot is not None:
        changes = snapshot.withColumn("batch", F.lit(upto)).unionByName(changes)
    return _latest_per_key(changes, keys)


def compact(spark: SparkSession, target: str, keys: list[str]) -> int | None:
    """Write the current result as a snapshot and commit it; returns the last batch covered.

    Nothing is deleted: later reads simply skip the change folders the snapshot
    covers, so reading stays proportional to the result plus recent changes.
    """
    upto = spark.read.parquet(target).agg(F.max("batch")).first()[0]
    if upto is None or upto < 0:
        return None
    snapshot, covered = _snapshot(spark, target)
    if covered >= upto:
        return covered
    changes = spark.read.parquet(target).where((F.col("batch") > covered)
                                               & (F.col("batch") <= upto))
    if snapshot is not None:
        changes = snapshot.withColumn("batch", F.lit(covered)).unionByName(changes)
    _latest_per_key(changes, keys).write.mode("overwrite").parquet(
        f"{target}/_snapshots/upto={upto}")
    commit_log.commit(spark, f"{target}/_snapshot_log", str(upto))
    return upto
