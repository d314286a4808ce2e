"""Sources and sinks: report publication, CSV export round trips, JDBC reads, streams.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F
from salesmart.plans import refresh
from salesmart.schemas import CUSTOMER
from salesmart.sources import sinks
from salesmart.sources.tables import read_wide
from salesmart.streaming import aggregates
from tests.fixtures import edge_wide

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_csv_export_round_trips_null_and_empty(spark, scratch):
    df = spark.createDataFrame(
        [("", 1, Decimal("1.50")), (None, 2, None), ('a, "b"\nc', 3, Decimal("-2.00")),
         ("  ", 4, Decimal("0.00"))],
        "country string, n bigint, amount decimal(20,2)")
    status, n = sinks.export_csv(df, f"{scratch}/out")
    assert (status, n) == ("written", 4)
    files = [f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")]
    assert len(files) == 1
    back = sinks.read_csv_export(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_publish_refuses_nulls_and_sorts(spark, scratch):
    ok = spark.createDataFrame([(3, Decimal("1.00")), (1, Decimal("2.50"))], "k int, v decimal(20,2)")
    assert sinks.publish_table(ok, f"{scratch}/t1", ["k"]) == ("written", 2)
    stored = spark.read.parquet(f"{scratch}/t1")
    assert dict(stored.dtypes)["v"] == "double"
    assert [r.k for r in stored.collect()] == [1, 3]
    bad = spark.createDataFrame([(1, None)], "k int, v decimal(20,2)")
    assert sinks.publish_table(bad, f"{scratch}/t1", ["k"]) == ("failed", 0)


def test_catalog_accepts_a_path_with_an_apostrophe(spark, scratch):
    from salesmart.sources.catalog import register_tables
    spark.range(3).write.parquet(f"{scratch}/o'neil")
    register_tables(spark, "quoted_paths", {"t": f"{scratch}/o'neil"})
    assert spark.table("quoted_paths.t").count() == 3


def _chunks(spark, wide, folder, n):
    """Write the rows as n Parquet files in a staging folder, in stored order."""
    pos = wide.withColumn("_p", F.monotonically_increasing_id())
    ids = sorted(r._p for r in pos.select("_p").collect())
    cuts = [ids[len(ids) * k // n] for k in range(n)] + [ids[-1] + 1]
    names = []
    for k in range(n):
        part = pos.where((F.col("_p") >= cuts[k]) & (F.col("_p") < cuts[k + 1])).drop("_p")
        out = f"{folder}/stage-{k}"
        part.coalesce(1).write.parquet(out)
        (f,) = [x for x in os.listdir(out) if x.endswith(".parquet")]
        names.append((out, f, f"part-{k}.parquet"))
    return names


def test_compacted_stream_result_is_unchanged(spark, sf0001, scratch):
    wide = read_wide(spark, sf0001)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    files = _chunks(spark, wide, scratch, 3)
    out, ckpt = f"{scratch}/daily", f"{scratch}/ckpt"
    keys = ["store_name", "sale_date"]
    for i, (folder, f, name) in enumerate(files):
        os.rename(f"{folder}/{f}", f"{inbox}/{name}")
        q = aggregates.start_keyed_aggregate(
            aggregates.daily_store_revenue_updates(aggregates.read_sale_stream(spark, inbox)),
            out, ckpt, available_now=True, state_partitions=4)
        q.awaitTermination()
        if i == 1:
            assert aggregates.compact(spark, out, keys) is not None
    want = wide.groupBy("store_name", "sale_date").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("sale_total_price").cast("decimal(20,2)").alias("total_revenue"))
    got = aggregates.read_current(spark, out, keys)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    aggregates.compact(spark, out, keys)
    again = aggregates.read_current(spark, out, keys)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_upsert_reads_the_sales_of_a_batch_once(spark, sf0001, scratch):
    from salesmart.streaming.customer_upsert import _upsert_batch
    stored = spark.read.parquet(f"{sf0001}/dim_customer.parquet")
    sales = spark.read.parquet(f"{sf0001}/sale_records.parquet").limit(200)
    sales = sales.withColumn("customer_email", F.expr("if(sale_quantity % 2 = 0, null, concat('new-', customer_email))"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    _upsert_batch(stored, f"{scratch}/once")(sales.mapInArrow(counted, sales.schema), 0)
    assert read.value == 200
    added = spark.read.parquet(f"{scratch}/once")
    emails = sales.where("customer_email is not null").select("customer_email").distinct().count()
    tuples = sales.where("customer_email is null").select(*CUSTOMER.wide_cols).distinct().count()
    assert emails and tuples
    assert added.where("customer_email is not null").count() == emails
    assert added.where("customer_email is null").count() == tuples


def test_report_tables_in_another_format(spark, scratch):
    wide = edge_wide(spark)
    status = {(r.report_name, r.sink): r.status for r in
              refresh.report_refresh(spark, wide, scratch, table_format="orc").collect()}
    assert status[("top_products", "table")] == "written"
    assert spark.read.orc(f"{scratch}/tables/top_products").count() == 3
