"""Sinks for reports: typed tables and one-file CSV exports.

Both are written by executors; nothing is pulled through the driver. Tables are
replaced as a whole (drop and recreate) and stored sorted by the report's key.
CSV exports use the same dialect the CSV loader reads (double-quote escaping, a
quoted empty string for '' and an empty field for null), so an export reads back
to the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# Marker for a quoted empty field while reading, so '' and null stay apart.
EMPTY_MARKER = "\u0001"


def publishable(df: DataFrame) -> DataFrame:
    """The published form of a report: decimals become doubles, nothing else changes."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            cols.append(F.col(f.name).cast("double").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def null_count(df: DataFrame) -> int:
    """Number of null cells; one aggregation over the (small) report."""
    if not df.columns:
        return 0
    row = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns]).first()
    return sum(row) if row else 0


def publish_table(df: DataFrame, path: str, sort_key: list[str], allow_nulls: bool = False,
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> tuple[str, int]:
    """Replace the table at ``path`` with the report, sorted by ``sort_key``.

    Published columns are not nullable: a report holding a null is refused, and
    the recreated table stays empty. Returns (status, rows now in the table).
    """
    spark = df.sparkSession
    typed = publishable(df)
    ok = allow_nulls or null_count(typed) == 0
    content = typed.orderBy(*sort_key) if ok else typed.limit(0)
    content.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)
    stored = spark.read.format(fmt).options(**(options or {})).load(path).count()
    return ("written" if ok else "failed"), stored


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with its report schema."""
    return (spark.read.schema(schema).options(**CSV_WRITE_OPTIONS)
            .option("multiLine", "true").option("emptyValue", EMPTY_MARKER)
            .option("mode", "FAILFAST").csv(path)
            .select(*[F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
                      .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                      for f in schema.fields]))


def export_csv(df: DataFrame, path: str) -> tuple[str, int]:
    """Write the report as one CSV file with a header, replacing earlier output.

    ``coalesce(1)`` funnels the report into one task; reports are aggregates, so
    that task handles a few rows, never the raw sales. The export is read back and
    compared with the report; a mismatch is reported as a failure.
    """
    spark = df.sparkSession
    df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    back = read_csv_export(spark, path, df.schema)
    same = back.exceptAll(df).limit(1).count() == 0 and df.exceptAll(back).limit(1).count() == 0
    return ("written" if same else "failed"), back.count()


def read_back(spark: SparkSession, path: str, n: int = 10, order: list[str] | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Up to n rows of a published report, optionally in a given order."""
    df = spark.read.format(fmt).load(path)
    if order:
        df = df.orderBy(*order)
    return df.limit(n)
