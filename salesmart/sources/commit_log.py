"""A load log: which batches or builds finished writing.

Multi-table writes are made restartable by writing every table first and a
one-row commit record last. Readers only trust committed batches, so a job that
stops half-way leaves nothing visible, and a rerun either skips a committed batch
or overwrites the partial output of an uncommitted one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("folder", T.StringType(), True),
])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(LOG_SCHEMA).parquet(path).limit(1).collect()
        return True
    except Exception as exc:  # a missing folder is the only expected failure
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def committed(spark: SparkSession, log_dir: str) -> DataFrame:
    """All commit records, empty when nothing was committed yet."""
    if not _exists(spark, log_dir):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_dir)


def is_committed(spark: SparkSession, log_dir: str, batch_id: str) -> bool:
    return bool(committed(spark, log_dir).where(F.col("batch_id") == batch_id).limit(1).collect())


def latest(spark: SparkSession, log_dir: str) -> str | None:
    """The most recently committed batch id, or None."""
    row = committed(spark, log_dir).orderBy(F.col("committed_at").desc()).limit(1).collect()
    return row[0]["batch_id"] if row else None


def folders(spark: SparkSession, log_dir: str) -> list[str]:
    """Folders named by the commit records, oldest first: one per load, never per row."""
    rows = committed(spark, log_dir).where("folder is not null").orderBy("committed_at", "folder")
    return [r["folder"] for r in rows.select("folder").collect()]


def commit(spark: SparkSession, log_dir: str, batch_id: str, folder: str | None = None) -> None:
    """Append one commit record; the write of a single file is all-or-nothing.

    ``folder`` names where the batch's rows lie, for logs whose batches have one each.
    """
    commit_together(spark, log_dir, [batch_id], folder)


def commit_together(spark: SparkSession, log_dir: str, batch_ids: list[str], folder: str | None = None) -> None:
    """Append the records of several batches, all or none; the last one names their ``folder``."""
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    rows = [(batch_id, now, None) for batch_id in batch_ids[:-1]] + [(batch_ids[-1], now, folder)]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_dir)
