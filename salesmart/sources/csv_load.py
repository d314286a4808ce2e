"""Loading export CSV files into typed wide sale rows, with a quarantine.

Export files carry a header line and 50 comma-separated fields per record, in the
wide table's column order; header names are ignored. Quoted fields may hold
commas, doubled quotes and line breaks, so files are read whole (``multiLine``)
and each file is parsed by one task - files are bounded exports, so parallelism
comes from the number of files.

Validation is plain Spark expressions over text columns: a record is valid when
it has exactly 50 fields and every field converts to its column's type (integers
within range, money below 100,000,000 after rounding half away from zero to two
decimals, ratings below 100, dates that exist in ``yyyy-MM-dd`` or ``M/d/yyyy``,
text within its length limit). An unquoted empty field is null; a quoted empty
field is the empty string, which only text columns accept. Invalid records go to
the quarantine with the first failing column as the reason.

Exactly-once loading per file comes from Structured Streaming's file source: the
checkpoint remembers which files were taken, and every micro-batch writes its
output into folders named after the batch, overwriting them on a replay. The
batch load is the same stream run with an ``availableNow`` trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import WIDE_COLUMNS, WIDE_NAMES

EMPTY_MARKER = "\u0001"
CORRUPT = "_corrupt_record"

RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in WIDE_NAMES]
                          + [T.StructField(CORRUPT, T.StringType(), True)])

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

ACCEPTED_COLUMNS = ["file_name", "line_no", *WIDE_NAMES]
REJECT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("reason", T.StringType(), True),
])


def file_name_of_record() -> Column:
    """Base name of the file a record came from, decoded from its URI form."""
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


def read_raw(reader, path) -> DataFrame:
    """Text fields of every record, with its file name and its position in read order."""
    return (reader.schema(RAW_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
            .select(*WIDE_NAMES, CORRUPT, file_name_of_record().alias("file_name"),
                    F.col("_metadata.file_path").alias("_file_path")))


def number_records(raw: DataFrame) -> DataFrame:
    """Add line_no, the record's 1-based position within its file.

    A file is parsed start to end by a single task, so the monotonically
    increasing id taken right after the scan numbers its records consecutively.
    The line number is that id minus the file's first id plus one. The first ids
    come from a one-row-per-file aggregate that is broadcast back, so the records
    themselves are never shuffled; loads cap the files per micro-batch, which
    bounds the broadcast. Both reads of the files plan the same splits in the same
    order, so they assign the same ids.
    """
    pos = raw.withColumn("_pos", F.monotonically_increasing_id())
    starts = pos.groupBy("_file_path").agg(F.min("_pos").alias("_start"))
    return (pos.join(F.broadcast(starts), "_file_path")
            .withColumn("line_no", (F.col("_pos") - F.col("_start") + 1).cast("int"))
            .drop("_pos", "_start", "_file_path"))


def _converted(name: str, dtype: T.DataType) -> Column:
    raw = F.col(name)
    if isinstance(dtype, T.StringType):
        return F.when(raw == EMPTY_MARKER, F.lit("")).otherwise(raw)
    if isinstance(dtype, T.DateType):
        # A format is tried only on text with its separator: failing to parse costs far more than parsing.
        return F.coalesce(F.when(raw.contains("-"), F.try_to_date(raw, "yyyy-MM-dd")),
                          F.when(raw.contains("/"), F.try_to_date(raw, "M/d/yyyy")))
    return F.expr(f"try_cast(`{name}` AS {dtype.simpleString()})")


def _valid(name: str, dtype: T.DataType, limit: int | None, value: Column) -> Column:
    raw = F.col(name)
    if isinstance(dtype, T.StringType):
        ok = raw.isNull() | F.lit(limit is None)
        if limit is not None:
            ok = ok | (F.length(value) <= limit)
        return ok
    return raw.isNull() | value.isNotNull()


def validate(numbered: DataFrame) -> DataFrame:
    """Typed values plus ``reason``: null for a valid record, else what failed first."""
    values = {n: _converted(n, t) for n, t, _ in WIDE_COLUMNS}
    checks = [F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count"))]
    checks += [F.when(~_valid(n, t, lim, values[n]), F.lit(n)) for n, t, lim in WIDE_COLUMNS]
    return numbered.select(
        "file_name", "line_no",
        *[values[n].cast(t).alias(n) for n, t, _ in WIDE_COLUMNS],
        F.coalesce(*checks).alias("reason"))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def parse_files(spark: SparkSession, path) -> DataFrame:
    """Validated records of all export files under ``path`` (batch read)."""
    return validate(number_records(read_raw(spark.read, path)))


def _write_batch(wide_target: str, quarantine_target: str, done: list[int] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        validated = validate(number_records(batch)).persist()
        try:
            tag = f"ingest_batch={batch_id}"
            accepted(validated).write.mode("overwrite").parquet(f"{wide_target}/{tag}")
            rejected(validated).write.mode("overwrite").parquet(f"{quarantine_target}/{tag}")
        finally:
            validated.unpersist()
        if done is not None:
            done.append(batch_id)
    return write


def start_csv_ingest(spark: SparkSession, source_dir: str, wide_target: str,
                     quarantine_target: str, checkpoint_dir: str, available_now: bool = False,
                     max_files_per_trigger: int = 1000, processing_time: str = "10 seconds",
                     done: list[int] | None = None):
    """Start the ingest stream over ``source_dir``; returns the StreamingQuery.

    Each micro-batch takes whole files, numbers and validates their records, and
    overwrites the batch's own output folders, so a replay after a failure
    rewrites instead of appending twice.
    """
    reader = (spark.readStream.option("pathGlobFilter", "*.csv")
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    stream = read_raw(reader, source_dir)
    writer = (stream.writeStream.foreachBatch(_write_batch(wide_target, quarantine_target, done))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def read_loaded(spark: SparkSession, wide_target: str) -> DataFrame:
    """Accepted rows loaded so far: file_name, line_no and the 50 typed columns."""
    schema = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("line_no", T.IntegerType())]
                          + [T.StructField(n, t) for n, t, _ in WIDE_COLUMNS])
    return _read_or_empty(spark, wide_target, schema).select(*ACCEPTED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_target: str) -> DataFrame:
    """Rejected records so far: file_name, line_no and reason."""
    return _read_or_empty(spark, quarantine_target, REJECT_SCHEMA).select(
        "file_name", "line_no", "reason")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def csv_batch_load(spark: SparkSession, source_dir: str, target_dir: str) -> tuple[DataFrame, int]:
    """Load every not-yet-loaded export file under ``source_dir`` exactly once.

    Accepted rows are appended to ``target_dir/wide`` and rejects to
    ``target_dir/quarantine``; progress is kept in ``target_dir/_checkpoint``, so a
    rerun after a stop picks up only the files not yet committed. Returns all
    loaded rows and the number of rows this run added, counted over this run's
    batch folders only.
    """
    wide_target = f"{target_dir}/wide"
    done: list[int] = []
    query = start_csv_ingest(spark, source_dir, wide_target, f"{target_dir}/quarantine",
                             f"{target_dir}/_checkpoint", available_now=True, done=done)
    query.awaitTermination()
    added = 0
    if done:
        added = spark.read.parquet(wide_target).where(F.col("ingest_batch").isin(done)).count()
    return read_loaded(spark, wide_target), added


class InvalidRecords(ValueError):
    """Raised by :func:`require_valid` with the number of invalid records per reason."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        listed = ", ".join(f"{k}: {v}" for k, v in sorted(counts.items()))
        super().__init__(f"invalid records ({listed})")


def require_valid(validated: DataFrame) -> DataFrame:
    """The accepted rows, or raise if any record is invalid.

    For loads that must stop rather than quarantine. The check is one aggregation
    by reason, so only one row per failing column reaches the driver.
    """
    counts = {r["reason"]: r["n"] for r in
              rejected(validated).groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts:
        raise InvalidRecords(counts)
    return accepted(validated)
