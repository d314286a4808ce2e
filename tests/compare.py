"""Helpers to compare Spark results with DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["sale_records", "csv_lines", "dim_customer", "dim_seller", "dim_product", "dim_store",
          "dim_supplier", "fact_sales", "order_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_bag(rows) -> list[tuple]:
    return sorted(norm_rows(rows), key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()
