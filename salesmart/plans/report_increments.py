"""The six sales reports kept current batch by batch, without rereading earlier sales.

What later batches need of the sales so far is stored as summaries: sums per product,
customer and month, and the distinct ratings and customers per country, from which exact
counts follow. A summary row has the columns of a sale, so the summaries of several
batches are summed up, and reported on, like sales themselves.

A batch adds its own summaries. Now and then one merges all earlier summaries into its own,
so readers never open more than a few. Every attempt writes summaries and reports to a
folder of its own and commits the folder at the end.

Many waiting batches are taken together. Running totals tell from which batch until which
one a group of sales had a value, and so what the reports were after each batch, in as many
Spark jobs as one batch takes.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from salesmart.functions.columns import sale_month, sale_year, tie_break
from salesmart.operators import reports
from salesmart.sources import commit_log

MERGE_AFTER = 20
# Waiting batches taken together at most.
BATCHES_AT_ONCE = 1000
# Names of folders that hold the merged summaries of batches taken together begin so.
TOGETHER = "merged-together-"
# Columns by which each summary groups the sales, and whether it has sums.
SUMMARIES = {
    "products": (["product_name", "product_category"], True),
    "customers": (["customer_email", "customer_first_name", "customer_last_name"], True),
    "months": (["sale_date"], True),
    "ratings": (["product_name", "product_rating", "product_reviews"], False),
    "countries": (["customer_country", "customer_email"], False),
}
KEYS = ("product_name string, product_category string, product_rating decimal(3,1), product_reviews int, "
        "customer_email string, customer_first_name string, customer_last_name string, customer_country string")
SUMMARY_SCHEMA = f"{KEYS}, sale_date date, sale_quantity bigint, sale_total_price decimal(20,2), orders bigint, summary string"
REPORT_SCHEMA = (f"{KEYS}, year int, month int, total_quantity bigint, total_revenue decimal(20,2), "
                 "total_spent decimal(20,2), purchase_count bigint, customer_count bigint, order_count bigint, "
                 "report_name string")


def _sums(orders: Column) -> list[Column]:
    return [F.sum("sale_quantity").alias("sale_quantity"),
            F.sum("sale_total_price").cast("decimal(20,2)").alias("sale_total_price"), orders.alias("orders")]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def summarise(sales: DataFrame, *by: str) -> DataFrame:
    """All summaries of wide sale rows, one below the other; ``summary`` names each.

    Columns ``by`` keep the summaries of several batches apart.
    """
    by_month = sales.withColumn("sale_date", F.trunc("sale_date", "month"))
    return _union([
        (by_month.groupBy(*by, *keys).agg(*_sums(F.count("id"))) if summed else by_month.select(*by, *keys).distinct())
        .withColumn("summary", F.lit(name)) for name, (keys, summed) in SUMMARIES.items()])


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """The summaries of several batches as those of all their sales together."""
    keys = list(dict.fromkeys(k for columns, _ in SUMMARIES.values() for k in columns))
    return summaries.groupBy("summary", *keys).agg(*_sums(F.sum("orders")))


def report_on(summaries: DataFrame) -> DataFrame:
    """The six reports over the sales that ``summaries`` stand for; ``report_name`` names each."""
    of = {name: summaries.where(F.col("summary") == name) for name in SUMMARIES}
    found = {
        "top_products": reports.top_products(of["products"]),
        "revenue_by_category": reports.revenue_by_category(of["products"]),
        "product_ratings": reports.product_ratings(of["ratings"]),
        "top_customers": reports.top_customers(of["customers"], purchases=F.sum("orders")),
        "customers_by_country": reports.customers_by_country(of["countries"]),
        "monthly_trends": reports.monthly_trends(of["months"], orders=F.sum("orders")),
    }
    return _union([report.withColumn("report_name", F.lit(name)) for name, report in found.items()])


def _summary_folders(folders: list[str]) -> list[str]:
    """The newest folder that holds everything before it, and those after it."""
    merged = [n for n, folder in enumerate(folders) if folder.rsplit("/", 1)[1].startswith("merged-")]
    return folders[merged[-1]:] if merged else []


def _read_summaries(spark: SparkSession, folders: list[str]) -> DataFrame:
    return _union([spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/summaries") for folder in folders])


def update_reports(spark: SparkSession, sales: DataFrame, target_dir: str, batch_id: str,
                   merge_after: int = MERGE_AFTER) -> None:
    """Bring the reports under ``target_dir`` up to date with a batch of wide sale rows.

    A batch counts once, however often it is given under the same ``batch_id``; repeated rows
    within it and in other batches count each time. Batches may come in any order, one
    after another. Every ``merge_after`` batches their summaries are merged.
    """
    log = f"{target_dir}/_batches"
    if commit_log.is_committed(spark, log, batch_id):
        return
    earlier = _summary_folders(commit_log.folders(spark, log))
    merging = not earlier or len(earlier) >= merge_after
    summaries = summarise(sales)
    if merging and earlier:
        summaries = merge_summaries(_read_summaries(spark, earlier).unionByName(summaries, allowMissingColumns=True))
    attempt = f"{target_dir}/batches/{'merged' if merging else 'batch'}-{uuid.uuid4().hex}"
    summaries.write.partitionBy("summary").parquet(f"{attempt}/summaries")
    current = _read_summaries(spark, [attempt] if merging else [*earlier, attempt])
    report_on(current).write.partitionBy("report_name").parquet(f"{attempt}/reports")
    commit_log.commit(spark, log, batch_id, attempt)


def _running(changes: DataFrame, keys: list[str], last: int) -> DataFrame:
    """Totals of each group of ``keys``, from each ``batch`` that changed them ``until`` the next such one."""
    group = Window.partitionBy(*keys).orderBy("batch")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    return changes.groupBy(*keys, "batch").agg(*_sums(F.sum("orders"))).select(
        *keys, "batch", (F.lead("batch", 1, last + 1).over(group) - 1).alias("until"),
        F.sum("sale_quantity").over(so_far).alias("total_quantity"),
        F.sum("sale_total_price").over(so_far).cast("decimal(20,2)").alias("total_revenue"),
        F.sum("orders").over(so_far).alias("orders")).where("until >= 1")


def _after_each(totals: DataFrame) -> DataFrame:
    """One row for each batch after which a row of ``totals`` held."""
    return totals.withColumn("batch", F.explode(F.sequence(F.greatest("batch", F.lit(1)), "until"))).drop("until")


def _first_after_each(totals: DataFrame, value: str, keys: list[str], ties: list[str], k: int = 10) -> DataFrame:
    """The ``k`` groups of highest ``value`` after each batch.

    ``k`` groups that were there all along never fell below some value, so nothing below
    it was ever among the first.
    """
    steady = totals.groupBy(*keys).agg(F.min("batch").alias("since"), F.min(value).alias("low"),
                                       F.count(value).alias("known"), F.count("*").alias("spans"))
    lowest = steady.where("since <= 1 and known = spans").orderBy(F.col("low").desc()).limit(k).select("low").collect()
    if len(lowest) == k:
        totals = totals.where(F.col(value) >= F.lit(lowest[-1].low))
    order = Window.partitionBy("batch").orderBy(F.col(value).desc_nulls_last(), *tie_break(ties))
    return _after_each(totals).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def reports_after_each(changes: DataFrame, last: int) -> DataFrame:
    """The six reports as they stood after each of the batches 1 to ``last``.

    ``changes`` has the summaries of each ``batch``; batch 0 stands for all earlier sales.
    """
    of = {name: changes.where(F.col("summary") == name) for name in SUMMARIES}

    def first_seen(name: str) -> DataFrame:
        return of[name].groupBy(*SUMMARIES[name][0]).agg(F.min("batch").alias("batch"))

    products, customers, ratings = (SUMMARIES[name][0] for name in ("products", "customers", "ratings"))
    months = of["months"].withColumns({"year": sale_year(), "month": sale_month()})
    emails = first_seen("countries").withColumns({
        "orders": F.col("customer_email").isNotNull().cast("bigint"),
        "sale_quantity": F.lit(None).cast("bigint"), "sale_total_price": F.lit(None).cast("decimal(20,2)")})
    found = {
        "top_products": _first_after_each(_running(of["products"], products, last), "total_revenue", products, products)
        .drop("orders"),
        "revenue_by_category": _after_each(_running(of["products"], ["product_category"], last))
        .drop("orders", "total_quantity"),
        "product_ratings": _first_after_each(first_seen("ratings").withColumn("until", F.lit(last)), "product_rating",
                                             ratings, ["product_name", "product_reviews"]),
        "top_customers": _first_after_each(_running(of["customers"], customers, last), "total_revenue", customers, customers)
        .drop("total_quantity").withColumnsRenamed({"total_revenue": "total_spent", "orders": "purchase_count"}),
        "customers_by_country": _after_each(_running(emails, ["customer_country"], last))
        .drop("total_quantity", "total_revenue").withColumnRenamed("orders", "customer_count"),
        "monthly_trends": _after_each(_running(months, ["year", "month"], last)).withColumnRenamed("orders", "order_count"),
    }
    return _union([report.withColumn("report_name", F.lit(name)) for name, report in found.items()])


def update_reports_in_turn(spark: SparkSession, sales: DataFrame, target_dir: str, batch_col: str,
                           at_once: int = BATCHES_AT_ONCE) -> None:
    """Bring the reports up to date with all batches in ``sales``, in the order of their ids in ``batch_col``.

    As if :func:`update_reports` took one after another: batches count once, and the reports
    after each of them are published (:func:`read_reports_after_each`). ``at_once`` batches are
    committed together, so a stop loses or repeats none.
    """
    log = f"{target_dir}/_batches"
    done = {r.batch_id for r in commit_log.committed(spark, log).select("batch_id").collect()}
    waiting = sorted({r[0] for r in sales.select(batch_col).distinct().collect()} - done)
    for start in range(0, len(waiting), at_once):
        taken = waiting[start:start + at_once]
        attempt = f"{target_dir}/batches/{TOGETHER}{uuid.uuid4().hex}"
        numbers = spark.createDataFrame(list(enumerate(taken, 1)), f"batch int, `{batch_col}` string")
        summarise(sales.join(F.broadcast(numbers), batch_col), "batch").write.parquet(f"{attempt}/changes")
        changes = spark.read.schema(f"{SUMMARY_SCHEMA}, batch int").parquet(f"{attempt}/changes")
        earlier = _summary_folders(commit_log.folders(spark, log))
        if earlier:
            # Not merged here: whatever reads the changes sums them up by group anyway.
            before = _read_summaries(spark, earlier).withColumn("batch", F.lit(0))
            changes = changes.unionByName(before, allowMissingColumns=True)
        merge_summaries(changes).write.partitionBy("summary").parquet(f"{attempt}/summaries")
        (reports_after_each(changes, len(taken)).join(F.broadcast(numbers.withColumnRenamed(batch_col, "batch_id")), "batch")
         .write.partitionBy("report_name").parquet(f"{attempt}/reports_after_each"))
        (_read_after_each(spark, [attempt]).where(F.col("batch_id") == taken[-1]).drop("batch_id")
         .write.partitionBy("report_name").parquet(f"{attempt}/reports"))
        commit_log.commit_together(spark, log, taken, attempt)


def _read_after_each(spark: SparkSession, folders: list[str]) -> DataFrame:
    return _union([spark.read.schema(f"batch_id string, {REPORT_SCHEMA}").parquet(f"{folder}/reports_after_each")
                   for folder in folders])


def read_reports_after_each(spark: SparkSession, target_dir: str) -> DataFrame:
    """The six reports as they stood after each batch (batch_id) of :func:`update_reports_in_turn`."""
    folders = [f for f in commit_log.folders(spark, f"{target_dir}/_batches") if f"/{TOGETHER}" in f]
    if not folders:
        raise FileNotFoundError(f"no reports after each batch under {target_dir}")
    return _read_after_each(spark, folders)


def read_reports(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every row of the six reports after the last batch; columns that a report lacks are null."""
    folders = commit_log.folders(spark, f"{target_dir}/_batches")
    if not folders:
        raise FileNotFoundError(f"no reports under {target_dir}")
    found = spark.read.schema(REPORT_SCHEMA).parquet(f"{folders[-1]}/reports")
    return found.select("report_name", *[c for c in found.columns if c != "report_name"])
