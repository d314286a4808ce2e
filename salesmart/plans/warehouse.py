"""Keep a warehouse folder: load sales, build the star, add to it, publish reports.

Each job takes (spark, source, target) and leaves its tables under ``target``, where
later runs find them: every report, profile and star question runs over the folder
that these jobs filled. A job that was stopped can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.plans import customer_history, export_refresh, refresh, report_increments, star_load
from salesmart.sources import commit_log, csv_load
from salesmart.sources.jdbc import read_table_partitioned
from salesmart.sources.tables import WIDE_TABLE, read_star, read_table, read_wide, table_path
from salesmart.streaming import aggregates, customer_upsert


def load_exports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Add the sales of all CSV exports not loaded yet; rows loaded and rejected per file."""
    wide, refused = table_path(target, WIDE_TABLE), f"{target}/quarantine"
    csv_load.start_csv_ingest(spark, source, wide, refused, f"{target}/_checkpoint",
                              available_now=True).awaitTermination()
    rows = (csv_load.read_loaded(spark, wide).select("file_name", F.lit(1).alias("loaded"))
            .unionByName(csv_load.read_quarantine(spark, refused).select("file_name", F.lit(0).alias("loaded"))))
    return rows.groupBy("file_name").agg(F.sum("loaded").alias("loaded"),
                                         F.sum(1 - F.col("loaded")).alias("rejected"))


def load_database(spark: SparkSession, source: str, target: str, table: str, column: str = "id",
                  partitions: str = "8", **properties: str) -> DataFrame:
    """Copy the sales ``table`` of the database at the URL ``source``; the number of rows.

    ``partitions`` queries run side by side, split by the integer ``column``. Further
    options, such as ``user`` or ``driver``, go to the database driver. A warehouse that
    holds sales already is left as it is, with an error.
    """
    path = table_path(target, WIDE_TABLE)
    read_table_partitioned(spark, source, table, column, int(partitions), properties).write.parquet(path)
    return spark.read.parquet(path).agg(F.count("*").alias("loaded"))


def _loads_of(target: str, build: str) -> str:
    return f"{target}/star/loads/{build}"


def current_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The newest star built in the folder with all sales added since, or else its star tables."""
    build = commit_log.latest(spark, f"{tables_dir}/star/_commits")
    if build is None:
        return read_star(spark, tables_dir)
    return star_load.read_loaded_star(spark, star_load.read_built_star(spark, f"{tables_dir}/star"),
                                      _loads_of(tables_dir, build))


def build_star(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build the star anew from the sales of the folder ``source``; rows per table."""
    return star_load.star_build(spark, read_wide(spark, source), f"{target}/star")


def add_sales(spark: SparkSession, source: str, target: str, batch: str) -> DataFrame:
    """Add the sales of the folder ``source`` to the star; rows before and inserted.

    ``batch`` names these sales: a batch that is in the star already adds nothing.
    """
    star = f"{target}/star"
    base = star_load.read_built_star(spark, star)
    build = commit_log.latest(spark, f"{star}/_commits")
    return star_load.star_incremental_load(spark, base, read_wide(spark, source), _loads_of(target, build), batch)


def add_customer_versions(spark: SparkSession, source: str, target: str, batch: str) -> DataFrame:
    """Add the order lines of the folder ``source`` to the customers' history; all their versions.

    ``batch`` names these lines: a batch that is in the history already adds nothing.
    """
    history = f"{target}/customer_history"
    customer_history.load_history(spark, read_table(spark, source, "order_lines"), history, batch)
    return customer_history.read_history(spark, history)


def refresh_from_exports(spark: SparkSession, source: str, target: str, tables: str) -> DataFrame:
    """Take all CSV exports new in ``source`` into sales, star and reports at once; rows per file.

    ``tables`` is the folder with the sales and the star as they were before the first refresh.
    """
    return export_refresh.export_batch_refresh(spark, source, read_wide(spark, tables), current_star(spark, tables),
                                               f"{target}/exports")


def update_reports(spark: SparkSession, source: str, target: str, batch: str) -> DataFrame:
    """Bring the sales reports up to date with the sales of the folder ``source``; all their rows.

    ``batch`` names these sales: a batch that the reports know already changes nothing.
    """
    kept = f"{target}/current_reports"
    report_increments.update_reports(spark, read_wide(spark, source), kept, batch)
    return report_increments.read_reports(spark, kept)


def publish_reports(spark: SparkSession, source: str, target: str, **database: str) -> DataFrame:
    """Publish the six sales reports as tables and CSV; one status row per sink.

    With the options of a database (``url``, ``user``, ``driver`` ...), the tables go
    there, each under its report's name, and only the CSV files to ``target``.
    """
    return refresh.report_refresh(spark, read_wide(spark, source), target,
                                  table_format="jdbc" if database else "parquet", table_options=database or None)


def _follow(spark, source, target, updates, keys) -> DataFrame:
    sales = updates(aggregates.read_sale_stream(spark, source))
    aggregates.start_keyed_aggregate(sales, f"{target}/changes", f"{target}/_checkpoint",
                                     available_now=True).awaitTermination()
    return aggregates.read_current(spark, f"{target}/changes", keys)


def follow_months(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Bring the monthly trends up to date with the Parquet files new in ``source``."""
    return _follow(spark, source, target, aggregates.monthly_trends_updates, ["year", "month"])


def follow_stores(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Bring the daily revenue per store up to date with the Parquet files new in ``source``."""
    return _follow(spark, source, target, aggregates.daily_store_revenue_updates, ["store_name", "sale_date"])


def follow_customers(spark: SparkSession, source: str, target: str, stored: str) -> DataFrame:
    """Add the customers of Parquet files new in ``source`` to the dimension at ``stored``."""
    known = spark.read.parquet(stored)
    customer_upsert.start_customer_upsert(known, aggregates.read_sale_stream(spark, source), f"{target}/inserts",
                                          f"{target}/_checkpoint", available_now=True).awaitTermination()
    return customer_upsert.read_customer_dimension(spark, known, f"{target}/inserts")


JOBS = {job.__name__: job for job in (load_exports, load_database, build_star, add_sales, add_customer_versions,
                                      refresh_from_exports, update_reports, publish_reports,
                                      follow_months, follow_stores, follow_customers)}
