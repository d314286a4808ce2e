"""Parquet tables of the sales warehouse: the wide sale table and the stored star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import STAR_TABLES

WIDE_TABLE = "sale_records"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide sale table: one row per exported sale line, 50 columns.

    What a CSV load notes about a row's origin is left out.
    """
    return read_table(spark, tables_dir, WIDE_TABLE).drop("file_name", "line_no", "ingest_batch")


def read_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The stored star: five dimensions and the fact table, by table name."""
    return {name: read_table(spark, tables_dir, name) for name in STAR_TABLES}
