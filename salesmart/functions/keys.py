"""Surrogate keys.

Keys come from ``monotonically_increasing_id`` - the task's partition index in the
upper bits, the row's position in the lower bits - and need no shuffle. Their values
depend on the partitioning, so a table is written before its keys are used elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_surrogate_key(df: DataFrame, name: str, after: Column | int = 0) -> DataFrame:
    """Prepend a unique bigint key column, every value greater than ``after``."""
    base = after if isinstance(after, Column) else F.lit(int(after))
    key = (base.cast("bigint") + F.monotonically_increasing_id() + F.lit(1)).alias(name)
    return df.select(key, *df.columns)


def max_key(df: DataFrame, name: str) -> DataFrame:
    """One row holding the largest key (0 for an empty table), to offset new keys."""
    return df.agg(F.coalesce(F.max(name), F.lit(0)).cast("bigint").alias("_max_key"))


def with_keys_after(df: DataFrame, name: str, existing: DataFrame) -> DataFrame:
    """Key new rows with values above every key of ``existing``.

    The maximum is a one-row aggregate, so the cross join that attaches it is a
    broadcast of a single row whatever the table sizes are.
    """
    offset = max_key(existing, name)
    joined = df.crossJoin(F.broadcast(offset))
    return with_surrogate_key(joined, name, F.col("_max_key")).drop("_max_key")
