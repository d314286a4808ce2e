"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state need a folder every executor can
reach. The cluster names it in ``spark.checkpoint.dir``; this module only reads
that setting and never invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry: adaptive execution re-plans joins
# and shuffle sizes from runtime statistics and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # No web server unless the caller asks for one through ``conf``.
    "spark.ui.enabled": "false",
}


MIB = 1024 * 1024
# Every shuffle keeps (map tasks x partitions) blocks, so their number is limited.
MAX_SHUFFLE_PARTITIONS = 50_000


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Settings that keep each task's slice of the data near ``partition_bytes``.

    Scans split files at ``partition_bytes``. Shuffles start from one partition
    per ``partition_bytes`` of input (at least 200, at most ``MAX_SHUFFLE_PARTITIONS``)
    and adaptive execution merges them down to half that size once it has seen
    the real shuffle volume, which after partial aggregation is usually a small
    share of the input. A join partition four times the target counts as skewed
    and is split.
    """
    parts = min(MAX_SHUFFLE_PARTITIONS, max(200, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 4),
    }


def build_session(app_name: str = "salesmart", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied.

    ``input_bytes`` (the size of the wide table on storage) adds the sizing
    settings of :func:`sizing_conf`; explicit ``conf`` entries win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = sizing_conf(input_bytes) if input_bytes else {}
    for k, v in {**RECOMMENDED_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    On a cluster the setting is required: a job that checkpoints must not fall
    back to a folder only one machine can see. A local-mode session runs every
    executor on this machine, so there a fresh temporary folder is shared by all
    of them and is used when nothing is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the written table: they neither recompute what led to
    it nor lose it with an executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
