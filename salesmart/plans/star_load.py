"""Writing the star: a full build, an incremental batch load and a customer merge.

Full build: the five dimensions are written first, read back, and the fact is
joined against the stored keys (surrogate keys are only meaningful once written).
The build goes to a fresh folder and becomes visible through a commit record
written after the integrity checks, so a stopped build never leaves a partial star.

Incremental load: stored rows are never rewritten. Every attempt to load a batch
writes the rows it inserts to a folder of its own, and a commit record that names
the folder comes last. Readers open committed folders only, so an attempt that
stopped leaves nothing visible and its rerun starts afresh; a rerun of a committed
batch inserts nothing.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.keys import with_keys_after
from salesmart.operators import star, star_checks, star_queries
from salesmart.schemas import (
    CUSTOMER, DIMENSIONS, FACT_TABLE, KEYED_DIMENSIONS, PRODUCT, PRODUCT_MATCH_COLS, STAR_TABLES,
    DimSpec,
)
from salesmart.sources import commit_log
from salesmart.sources.catalog import register_tables

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                             T.StructField("row_count", T.LongType(), False)])
LOAD_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                            T.StructField("rows_before", T.LongType(), False),
                            T.StructField("rows_inserted", T.LongType(), False)])


class StarIntegrityError(RuntimeError):
    pass


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def check_star(stored: dict[str, DataFrame]) -> None:
    """Raise unless every surrogate key is unique and non-null and every fact key resolves."""
    pk_rules = [r for r in star_checks.KEY_RULES if r[2] == "primary"]
    bad_keys = None
    for t, c, k in pk_rules:
        part = star_checks.key_violations(stored[t], t, c, k)
        bad_keys = part if bad_keys is None else bad_keys.unionByName(part)
    if bad_keys.limit(1).count():
        raise StarIntegrityError("duplicate or null surrogate keys in the star")
    if star_checks.star_orphan_keys(stored).limit(1).count():
        raise StarIntegrityError("fact rows reference missing dimension rows")


def star_build(spark: SparkSession, wide: DataFrame, target_dir: str,
               database: str | None = None, fact_by_year: bool = False) -> DataFrame:
    """Build, write, check and commit the star; return each table's row count.

    With ``database``, the committed tables are also registered in the catalog
    under that namespace. With ``fact_by_year``, the fact is stored in one folder
    per sale year (an extra ``sale_year`` column), so queries filtered on the year
    read only the folders they need.
    """
    build_id = uuid.uuid4().hex
    base = f"{target_dir}/builds/{build_id}"
    # The five dimensions are independent jobs; submitting them together lets the
    # scheduler run them side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        written = pool.map(lambda spec: _write(star.build_dimension(wide, spec),
                                               f"{base}/{spec.table}"), DIMENSIONS)
        stored: dict[str, DataFrame] = {s.table: df for s, df in zip(DIMENSIONS, written)}
    fact = star.fact_table(star.match_dimensions(wide, stored))
    if fact_by_year:
        fact = fact.withColumn("sale_year", F.year("sale_date"))
    stored[FACT_TABLE] = _write(fact, f"{base}/{FACT_TABLE}",
                                ["sale_year"] if fact_by_year else None)
    check_star(stored)
    commit_log.commit(spark, f"{target_dir}/_commits", build_id)
    if database:
        register_tables(spark, database, {t: f"{base}/{t}" for t in STAR_TABLES},
                        location=f"{target_dir}/{database}.db")
    # One job counts all six tables instead of six jobs.
    sizes = star_queries.star_row_counts(stored).first()
    counts = [(t, sizes[i]) for i, t in enumerate(STAR_TABLES)]
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def dimension_build(wide: DataFrame, spec: DimSpec, target_dir: str) -> DataFrame:
    """Write one dimension of the star to a new folder and return what was written."""
    return _write(star.build_dimension(wide, spec), f"{target_dir}/{spec.table}-{uuid.uuid4().hex}")


def fact_sales_build(spark: SparkSession, wide: DataFrame, target_dir: str) -> DataFrame:
    """Build and commit the star, and return its facts with the keys and products they matched.

    The stored fact holds the five surrogate foreign keys; joining the stored
    dimensions by them gives back the natural keys and product attributes.
    """
    star_build(spark, wide, target_dir)
    stored = read_built_star(spark, target_dir)
    out = stored[FACT_TABLE]
    for spec in DIMENSIONS:
        shown = [spec.dim_key] if spec.key else spec.dim_cols
        out = out.join(stored[spec.table].select(spec.id_col, *shown), spec.id_col)
    return out.select("sale_id", *[s.dim_key for s in KEYED_DIMENSIONS], *PRODUCT.dim_cols,
                      "sale_date", "quantity", "total_amount")


def read_built_star(spark: SparkSession, target_dir: str) -> dict[str, DataFrame]:
    """The most recently committed full build."""
    build_id = commit_log.latest(spark, f"{target_dir}/_commits")
    if build_id is None:
        raise FileNotFoundError(f"no committed star under {target_dir}")
    return {t: spark.read.parquet(f"{target_dir}/builds/{build_id}/{t}") for t in STAR_TABLES}


def new_dimension_rows(stored: DataFrame, wide: DataFrame, spec: DimSpec) -> DataFrame:
    """Incoming dimension rows that an insert-if-absent load adds, without keys.

    Non-null keys already stored are skipped (anti-join); each new key adds one
    tuple; every distinct null-key tuple is added. Products have no conflict rule:
    every distinct incoming tuple is added.
    """
    rows = star.dimension_rows(wide, spec).select(
        *[F.col(w).alias(d) for w, d in spec.rename_map().items()])
    if spec.key is None:
        return rows
    key = spec.dim_key
    known = stored.select(key).where(F.col(key).isNotNull())
    fresh = rows.where(F.col(key).isNotNull()).join(known, key, "left_anti")
    return fresh.unionByName(rows.where(F.col(key).isNull()))


def merge_dimension(stored: DataFrame, wide: DataFrame, spec: DimSpec) -> DataFrame:
    """Stored rows unchanged plus the new rows, keyed above every stored key."""
    new = with_keys_after(new_dimension_rows(stored, wide, spec), spec.id_col, stored)
    return stored.select(*new.columns).unionByName(new)


def customer_dim_merge(spark: SparkSession, stored: DataFrame, wide: DataFrame,
                       target_dir: str) -> DataFrame:
    """Write the merged customer dimension to a new folder and return it."""
    merged = merge_dimension(stored, wide, CUSTOMER)
    return _write(merged, f"{target_dir}/{CUSTOMER.table}-{uuid.uuid4().hex}")


def read_loaded_star(spark: SparkSession, base: dict[str, DataFrame],
                     target_dir: str) -> dict[str, DataFrame]:
    """Stored tables plus the rows of every committed incremental batch."""
    folders = commit_log.folders(spark, f"{target_dir}/_loads")
    if not folders:
        return base
    return {t: df.unionByName(spark.read.schema(df.schema).parquet(*[f"{f}/{t}" for f in folders]))
            for t, df in base.items()}


def star_incremental_load(spark: SparkSession, base: dict[str, DataFrame], wide: DataFrame,
                          target_dir: str, batch_id: str) -> DataFrame:
    """Insert absent dimension rows and append the batch's facts, exactly once per batch.

    Returns (table_name, rows_before, rows_inserted).
    """
    log = f"{target_dir}/_loads"
    before = read_loaded_star(spark, base, target_dir)
    if commit_log.is_committed(spark, log, batch_id):
        sizes = star_queries.star_row_counts(before).first()
        return spark.createDataFrame([(t, sizes[i], 0) for i, t in enumerate(STAR_TABLES)],
                                     LOAD_SCHEMA)

    attempt = f"{target_dir}/loads/{uuid.uuid4().hex}"

    def insert(spec: DimSpec) -> DataFrame:
        new = with_keys_after(new_dimension_rows(before[spec.table], wide, spec),
                              spec.id_col, before[spec.table])
        return _write(new, f"{attempt}/{spec.table}")

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        inserted: dict[str, DataFrame] = dict(zip([s.table for s in DIMENSIONS],
                                                  pool.map(insert, DIMENSIONS)))
    merged = {t: before[t].unionByName(inserted[t].select(*before[t].columns))
              for t in inserted}
    facts = with_keys_after(
        star.fact_table(star.match_dimensions(wide, merged)).drop("sale_id"),
        "sale_id", before[FACT_TABLE])
    inserted[FACT_TABLE] = _write(facts, f"{attempt}/{FACT_TABLE}")
    commit_log.commit(spark, log, batch_id, attempt)
    # One job per star for the twelve counts.
    was = star_queries.star_row_counts(before).first()
    added = star_queries.star_row_counts(inserted).first()
    rows = [(t, was[i], added[i]) for i, t in enumerate(STAR_TABLES)]
    return spark.createDataFrame(rows, LOAD_SCHEMA)


def _keyed_insert_sql(spec: DimSpec) -> str:
    key = spec.key
    dkey = spec.dim_key
    others = ", ".join(c for c in spec.wide_cols if c != key)
    return f"""SELECT '{spec.table}' AS table_name, (SELECT count(*) FROM {spec.table}) AS rows_before,
       (SELECT count(DISTINCT s.{key}) FROM sale_records s WHERE s.{key} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {spec.table} d WHERE d.{dkey} = s.{key}))
     + (SELECT count(*) FROM (SELECT DISTINCT {others} FROM sale_records WHERE {key} IS NULL))
       AS rows_inserted"""


def _incremental_sql() -> str:
    parts = [_keyed_insert_sql(s) for s in KEYED_DIMENSIONS]
    prod_cols = ", ".join(PRODUCT.wide_cols)
    parts.append(f"""SELECT 'dim_product', (SELECT count(*) FROM dim_product),
       (SELECT count(*) FROM (SELECT DISTINCT {prod_cols} FROM sale_records))""")
    match = " AND ".join(f"p.{c} = s.{c}" for c in PRODUCT_MATCH_COLS)
    keyed = []
    for spec in KEYED_DIMENSIONS:
        keyed.append(f"""(CASE WHEN s.{spec.key} IS NULL THEN 0 ELSE greatest(1,
            (SELECT count(*) FROM {spec.table} d WHERE d.{spec.dim_key} = s.{spec.key})) END)""")
    product = f"""((SELECT count(*) FROM dim_product p WHERE {match})
            + (SELECT count(*) FROM (SELECT DISTINCT {prod_cols} FROM sale_records) p
               WHERE {match}))"""
    parts.append(f"""SELECT 'fact_sales', (SELECT count(*) FROM fact_sales),
       (SELECT CAST(coalesce(sum({' * '.join(keyed)} * {product}), 0) AS BIGINT)
        FROM sale_records s)""")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect): rows before and rows inserted when the wide
# rows are loaded as one batch into the stored star.
STAR_INCREMENTAL_LOAD_SQL = _incremental_sql()
