"""A stored customer dimension with history, kept current batch by batch.

Lines can arrive long after their date and then split a stored version in two or join
two of them. So every load keeps its lines (customer columns only) beside the versions.
A load recomputes the versions of the customers that it touches from all their
lines and takes over those of all others. The result is the history of one full build,
in whatever batches the lines came. A version that stays keeps its surrogate key, so
facts that point at it stay right.

Each attempt writes to a folder of its own, and a commit record names the folder at the
end. A load that stopped leaves nothing visible, and a committed batch adds nothing
when it is loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.functions.keys import with_keys_after
from salesmart.operators.history import VERSION_COLUMNS, customer_versions, dated_customer_lines
from salesmart.schemas import CUSTOMER
from salesmart.sources import commit_log

EMAIL = CUSTOMER.dim_key


def read_history(spark: SparkSession, target_dir: str) -> DataFrame:
    """The dimension after the last load: its key, the customer's columns, version and dates."""
    return _versions(spark, target_dir).select(CUSTOMER.id_col, *VERSION_COLUMNS)


def _versions(spark: SparkSession, target_dir: str) -> DataFrame:
    loads = commit_log.folders(spark, f"{target_dir}/_loads")
    if not loads:
        raise FileNotFoundError(f"no customer history under {target_dir}")
    return spark.read.parquet(f"{loads[-1]}/versions")


def load_history(spark: SparkSession, lines: DataFrame, target_dir: str, batch_id: str) -> None:
    """Add a batch of order lines to the history under ``target_dir``, once for each ``batch_id``.

    Lines without an email or a known date are left out. Loads run one after another.
    """
    log = f"{target_dir}/_loads"
    if commit_log.is_committed(spark, log, batch_id):
        return
    earlier = commit_log.folders(spark, log)
    attempt = f"{target_dir}/loads/{uuid.uuid4().hex}"
    dated_customer_lines(lines).write.parquet(f"{attempt}/lines")
    added = spark.read.parquet(f"{attempt}/lines")
    if not earlier:
        with_keys_after(customer_versions(added), CUSTOMER.id_col, added.select(F.lit(0).alias(CUSTOMER.id_col))) \
            .write.parquet(f"{attempt}/versions")
    else:
        stored = _versions(spark, target_dir)
        touched = added.select(EMAIL).distinct()
        known = spark.read.schema(added.schema).parquet(*[f"{folder}/lines" for folder in earlier])
        rebuilt = customer_versions(known.join(touched, EMAIL, "left_semi").unionByName(added))
        kept_keys = stored.join(touched, EMAIL, "left_semi").select(
            F.col(CUSTOMER.id_col).alias("_kept"), EMAIL, "first_line")
        rebuilt.join(kept_keys, [EMAIL, "first_line"], "left").write.parquet(f"{attempt}/rebuilt")
        rebuilt = spark.read.parquet(f"{attempt}/rebuilt")
        new = with_keys_after(rebuilt.where("_kept is null").drop("_kept"), CUSTOMER.id_col, stored)
        same = rebuilt.where("_kept is not null").withColumnRenamed("_kept", CUSTOMER.id_col)
        (stored.join(touched, EMAIL, "left_anti").unionByName(same).unionByName(new)
         .write.parquet(f"{attempt}/versions"))
    commit_log.commit(spark, log, batch_id, attempt)
