"""From export files to sales, star and reports in one step.

A refresh takes every export file that no earlier one has taken, loads its valid
records, adds them to the star and computes the sales reports over all sales. It
writes everything to a folder of its own and then commits that folder with one record.
Readers open committed folders only: the wide table, the star and the reports always
show the same files, wherever a refresh stopped. The next one then starts afresh.

    refreshes/<id>/records      checked records, valid and invalid
    refreshes/<id>/dim_* ...    rows added to the star; facts also name their file
    refreshes/<id>/reports      the six reports over all sales, as tables and CSV
    refreshes/<id>/files        what became of each file
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.functions.keys import with_keys_after
from salesmart.operators.star import fact_table, match_dimensions
from salesmart.plans import refresh
from salesmart.plans.star_load import new_dimension_rows
from salesmart.schemas import DIMENSIONS, FACT_TABLE, WIDE_NAMES
from salesmart.sources import commit_log, csv_load

FILES_SCHEMA = ("file_name string, loaded_rows bigint, rejected_rows bigint, loaded_revenue decimal(20,2), "
                "fact_rows bigint, fact_revenue decimal(20,2)")


def _refreshes(spark: SparkSession, target_dir: str) -> list[str]:
    return commit_log.folders(spark, f"{target_dir}/_commits")


def read_files(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every file taken so far, with its rows and revenue loaded, rejected and added as facts."""
    folders = _refreshes(spark, target_dir)
    if not folders:
        return spark.createDataFrame([], FILES_SCHEMA)
    return spark.read.schema(FILES_SCHEMA).parquet(*[f"{f}/files" for f in folders])


def read_sales(spark: SparkSession, base: DataFrame, target_dir: str) -> DataFrame:
    """The wide table ``base`` with the valid records of all files taken."""
    return _with_records(spark, base, _refreshes(spark, target_dir))


def _with_records(spark: SparkSession, base: DataFrame, folders: list[str]) -> DataFrame:
    if not folders:
        return base
    records = spark.read.parquet(*[f"{f}/records" for f in folders])
    return base.select(*WIDE_NAMES).unionByName(records.where("reason is null").select(*WIDE_NAMES))


def read_rejected(spark: SparkSession, target_dir: str) -> DataFrame:
    """Invalid records of all files taken: file_name, line_no and the reason."""
    folders = _refreshes(spark, target_dir)
    if not folders:
        return spark.createDataFrame([], csv_load.REJECT_SCHEMA)
    return csv_load.rejected(spark.read.parquet(*[f"{f}/records" for f in folders]))


def read_refreshed_star(spark: SparkSession, base: dict[str, DataFrame], target_dir: str) -> dict[str, DataFrame]:
    """The star ``base`` with everything that refreshes added to it."""
    return _with_additions(spark, base, _refreshes(spark, target_dir))


def _with_additions(spark: SparkSession, base: dict[str, DataFrame], folders: list[str]) -> dict[str, DataFrame]:
    if not folders:
        return base
    return {table: df.unionByName(spark.read.schema(df.schema).parquet(*[f"{f}/{table}" for f in folders]))
            for table, df in base.items()}


def reports_folder(spark: SparkSession, target_dir: str) -> str:
    """Folder of the newest reports: ``tables/<report>`` and ``csv/<report>`` lie below it."""
    folders = _refreshes(spark, target_dir)
    if not folders:
        raise FileNotFoundError(f"no refresh was committed under {target_dir}")
    return f"{folders[-1]}/reports"


def _new_files(spark: SparkSession, source_dir: str, target_dir: str) -> list[tuple[str, str]]:
    """(path, name) of the export files not taken yet; one row a file comes to the driver."""
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(source_dir)
             .select("path", csv_load.file_name_of_record().alias("file_name")))
    return [tuple(r) for r in found.join(read_files(spark, target_dir), "file_name", "left_anti")
            .select("path", "file_name").collect()]


def _literal(path: str) -> str:
    """``path`` as a pattern that matches only itself."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_batch_refresh(spark: SparkSession, source_dir: str, wide: DataFrame, star: dict[str, DataFrame],
                         target_dir: str) -> DataFrame:
    """Take all new export files of ``source_dir`` into sales, star and reports.

    ``wide`` and ``star`` are the stored tables that the refreshes under ``target_dir``
    extend; they stay as they are. Returns :func:`read_files`, one row for each file ever
    taken: loaded_rows and loaded_revenue of its valid records, rejected_rows, and fact_rows
    and fact_revenue of the facts made from it. A file is known by its name: taken once, it is
    never taken again. Refreshes of one folder run one after another.
    """
    files = _new_files(spark, source_dir, target_dir)
    if not files:
        return read_files(spark, target_dir)
    earlier = _refreshes(spark, target_dir)
    attempt = f"{target_dir}/refreshes/{uuid.uuid4().hex}"
    records = _written(csv_load.parse_files(spark, [_literal(path) for path, _ in files]), f"{attempt}/records")
    valid = csv_load.accepted(records)

    before = _with_additions(spark, star, earlier)
    merged = {}
    for spec in DIMENSIONS:
        new = with_keys_after(new_dimension_rows(before[spec.table], valid, spec), spec.id_col, before[spec.table])
        merged[spec.table] = before[spec.table].unionByName(
            _written(new, f"{attempt}/{spec.table}").select(*before[spec.table].columns))
    matched = match_dimensions(valid, merged, carry=("file_name",))
    facts = _written(with_keys_after(fact_table(matched, carry=("file_name",)).drop("sale_id"),
                                     "sale_id", before[FACT_TABLE]), f"{attempt}/{FACT_TABLE}")
    refresh.report_refresh(spark, _with_records(spark, wide, [*earlier, attempt]), f"{attempt}/reports")

    loaded = records.groupBy("file_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded_rows"), F.count("reason").alias("rejected_rows"),
        F.sum(F.when(F.col("reason").isNull(), F.col("sale_total_price"))).cast("decimal(20,2)").alias("loaded_revenue"))
    added = facts.groupBy("file_name").agg(F.count("*").alias("fact_rows"),
                                           F.sum("total_amount").cast("decimal(20,2)").alias("fact_revenue"))
    names = spark.createDataFrame([(name,) for _, name in files], "file_name string")
    (names.join(loaded, "file_name", "left").join(added, "file_name", "left")
     .fillna(0, ["loaded_rows", "rejected_rows", "fact_rows"]).write.parquet(f"{attempt}/files"))
    commit_log.commit(spark, f"{target_dir}/_commits", attempt.rsplit("/", 1)[1], attempt)
    return read_files(spark, target_dir)
