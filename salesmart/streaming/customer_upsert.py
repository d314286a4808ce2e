"""Keeping the customer dimension current from a stream of wide sale rows.

Insert-if-absent, as the batch merge does: stored rows never change; an email
not yet present (in the stored rows or earlier inserts) adds one of its tuples;
each distinct null-email tuple is added once over the whole stream. The dimension
itself is the state: micro-batch ``n`` compares its rows with the stored rows and
the inserts of batches before ``n``, and writes its own inserts to ``batch=n``,
overwriting that folder when the batch is replayed. Replays therefore never see
their own earlier attempt, and no insert is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.keys import with_keys_after
from salesmart.operators.star import dimension_rows
from salesmart.schemas import CUSTOMER
from salesmart.session import stored as stored_once


def _inserted_before(spark: SparkSession, inserts_dir: str, batch_id: int, template: DataFrame
                     ) -> DataFrame:
    try:
        done = spark.read.parquet(inserts_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return template.limit(0)
        raise
    return done.where(F.col("batch") < batch_id).select(*template.columns)


def _upsert_batch(stored: DataFrame, inserts_dir: str):
    spec = CUSTOMER
    key = spec.dim_key

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _inserted_before(spark, inserts_dir, batch_id, stored)
        current = stored.unionByName(earlier)
        # Written once, so that rows with and without a key come from one pass over the sales.
        rows = stored_once(dimension_rows(batch, spec).select(
            *[F.col(w).alias(d) for w, d in spec.rename_map().items()]), "customer-batch")
        keyed = rows.where(F.col(key).isNotNull())
        # Spark knows the written batch's size and broadcasts its keys when they are
        # few, which leaves the stored dimension where it lies.
        known = stored_once(current.select(key).join(keyed.select(key), key, "left_semi"), "customers-known")
        fresh = keyed.join(known, key, "left_anti")
        cols = spec.dim_cols
        null_seen = earlier.where(F.col(key).isNull()).select(*cols)
        nulls = rows.where(F.col(key).isNull())
        cond = [nulls[c].eqNullSafe(null_seen[c]) for c in cols]
        fresh_nulls = nulls.join(null_seen, cond, "left_anti")
        new = with_keys_after(fresh.unionByName(fresh_nulls), spec.id_col, current)
        new.write.mode("overwrite").parquet(f"{inserts_dir}/batch={batch_id}")
    return run


def start_customer_upsert(stored: DataFrame, sales: DataFrame, inserts_dir: str,
                          checkpoint_dir: str, available_now: bool = False,
                          processing_time: str = "10 seconds"):
    """Start the upsert stream; inserted rows land under ``inserts_dir``."""
    writer = (sales.writeStream.foreachBatch(_upsert_batch(stored, inserts_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def read_customer_dimension(spark: SparkSession, stored: DataFrame, inserts_dir: str
                            ) -> DataFrame:
    """Stored rows plus every row the stream inserted so far."""
    try:
        added = spark.read.parquet(inserts_dir).select(*stored.columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return stored
        raise
    return stored.unionByName(added)
