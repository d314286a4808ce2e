"""Integrity checks of a stored star: key uniqueness and foreign-key resolution.

Parquet tables do not enforce constraints, so they are checked after the fact.
Each check is an aggregation or an anti-join that returns the violations
themselves, not just a count, so a failing load can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import DIMENSIONS, FACT_TABLE, KEYED_DIMENSIONS
from salesmart.session import stored

# (table, column, kind): primary keys must be unique and non-null; natural keys
# must be unique among non-null values.
KEY_RULES: list[tuple[str, str, str]] = (
    [(d.table, d.id_col, "primary") for d in DIMENSIONS]
    + [(FACT_TABLE, "sale_id", "primary")]
    + [(d.table, d.dim_key, "natural") for d in KEYED_DIMENSIONS]
)

FOREIGN_KEYS: list[tuple[str, str]] = [(d.id_col, d.table) for d in DIMENSIONS]


def key_violations(df: DataFrame, table: str, column: str, kind: str) -> DataFrame:
    """Violating values of one key column with their number of occurrences."""
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = F.col("occurrences") > 1
    if kind == "primary":
        bad = bad | F.col("_v").isNull()
    else:
        bad = bad & F.col("_v").isNotNull()
    return counts.where(bad).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
        F.col("_v").cast("string").alias("key_value"), "occurrences")


def star_unique_key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Primary-key and natural-key violations of all six tables."""
    parts = [key_violations(star[t], t, c, k) for t, c, k in KEY_RULES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_orphan_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null foreign keys have no dimension row.

    The fact is first reduced to its distinct foreign keys, which combine before the
    shuffle, and these are compared with the dimensions. Only the few keys left over
    then fetch their fact rows.
    """
    fact = star[FACT_TABLE]

    def references(*extra: str) -> DataFrame:
        return fact.select(*extra, F.explode(F.array(*[
            F.struct(F.lit(fk).alias("key_column"), F.col(fk).cast("bigint").alias("key_value"))
            for fk, _ in FOREIGN_KEYS])).alias("_r")).select(*extra, "_r.*").where("key_value is not null")

    ids = None
    for fk, table in FOREIGN_KEYS:
        part = star[table].select(F.lit(fk).alias("key_column"),
                                  F.col(fk).cast("bigint").alias("key_value"))
        ids = part if ids is None else ids.unionByName(part)
    lost = stored(references().distinct().join(ids, ["key_column", "key_value"], "left_anti"), "lost-keys")
    return (references("sale_id").join(lost, ["key_column", "key_value"], "left_semi")
            .select("sale_id", "key_column", "key_value"))


STAR_UNIQUE_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, '{c}' AS key_column, CAST({c} AS VARCHAR) AS key_value,
                count(*) AS occurrences
         FROM {t} GROUP BY {c}
         HAVING {'count(*) > 1 OR ' + c + ' IS NULL' if k == 'primary'
                 else 'count(*) > 1 AND ' + c + ' IS NOT NULL'}"""
     for t, c, k in KEY_RULES])

STAR_ORPHAN_KEYS_SQL = " UNION ALL ".join(
    [f"""SELECT f.sale_id, '{fk}' AS key_column, CAST(f.{fk} AS BIGINT) AS key_value
         FROM fact_sales f WHERE f.{fk} IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM {t} d WHERE d.{fk} = f.{fk})"""
     for fk, t in FOREIGN_KEYS])
