"""Registering written folders as catalog tables, so SQL can name them.

Tables are external (``USING parquet LOCATION``): re-registering drops only the
catalog entry and points it at the new folder; data is never deleted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(spark: SparkSession, database: str, tables: dict[str, str],
                    location: str | None = None, fmt: str = "parquet") -> None:
    """Create ``database`` if needed and (re)point each named table at its folder."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    for name, path in tables.items():
        full = f"{_quote(database)}.{_quote(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE {full} USING {fmt} LOCATION {_literal(path)}")
