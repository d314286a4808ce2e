"""A warehouse folder filled by one job after another, and read by reports and star questions."""

from __future__ import annotations

import uuid

import pytest

from salesmart.__main__ import main
from salesmart.plans import jobs, warehouse
from salesmart.sources.tables import read_wide, table_path


def same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_exports_become_a_star_that_grows_by_batches(spark, sf0001, scratch):
    exports, house = f"{scratch}/exports", f"{scratch}/house"
    sales = read_wide(spark, sf0001)
    sales.repartition(2).write.option("header", True).option("escape", '"').csv(exports)
    loaded = warehouse.load_exports(spark, exports, house).toPandas()
    assert loaded["loaded"].sum() + loaded["rejected"].sum() == sales.count()
    again = warehouse.load_exports(spark, exports, house).toPandas()
    assert again["loaded"].sum() == loaded["loaded"].sum()
    assert read_wide(spark, house).columns == sales.columns
    if not loaded["rejected"].sum():
        same(jobs.revenue_by_category(spark, house), jobs.revenue_by_category(spark, sf0001))

    warehouse.build_star(spark, house, house)
    built = jobs.star_row_counts(spark, house).first()
    inserted = {r[0]: r[2] for r in warehouse.add_sales(spark, house, house, batch="monday").collect()}
    assert inserted["fact_sales"] > 0
    grown = jobs.star_row_counts(spark, house).first()
    assert sum(grown) == sum(built) + sum(inserted.values())
    assert not any(r[2] for r in warehouse.add_sales(spark, house, house, batch="monday").collect())
    assert jobs.star_orphan_keys(spark, house).count() == 0
    warehouse.build_star(spark, house, house)
    assert jobs.star_row_counts(spark, house).first() == built


def test_sales_come_from_a_database_and_reports_go_to_one(spark, sf0001, scratch):
    url, driver = f"jdbc:derby:memory:s{uuid.uuid4().hex};create=true", "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    sales = read_wide(spark, sf0001)
    sales.write.jdbc(url, "SALES", properties={"driver": driver})
    count = warehouse.load_database(spark, url, f"{scratch}/copy", table="SALES", partitions="3", driver=driver)
    assert count.first()[0] == sales.count()
    status = warehouse.publish_reports(spark, f"{scratch}/copy", f"{scratch}/reports", url=url, driver=driver).collect()
    written = [r for r in status if r["sink"] == "table" and r["status"] == "written"]
    assert written
    for row in written:
        assert spark.read.jdbc(url, row["report_name"], properties={"driver": driver}).count() == row["row_count"]


def test_streams_bring_results_up_to_date(spark, sf0001, scratch):
    inbox = f"{scratch}/inbox"
    for _ in range(2):
        read_wide(spark, sf0001).write.mode("append").parquet(inbox)
        months = warehouse.follow_months(spark, inbox, f"{scratch}/months")
        stores = warehouse.follow_stores(spark, inbox, f"{scratch}/stores")
    twice = spark.read.parquet(inbox)
    assert months.agg({"order_count": "sum"}).first()[0] == twice.where("id is not null").count()
    assert stores.agg({"sales_count": "sum"}).first()[0] == twice.count()
    known = table_path(sf0001, "dim_customer")
    merged = warehouse.follow_customers(spark, inbox, f"{scratch}/customers", stored=known)
    assert merged.count() >= spark.read.parquet(known).count()


@pytest.mark.parametrize("args", [["build_star", "x"], ["top_products", "x", "--into", "y"],
                                  ["top_products", "x", "--option", "a=b"],
                                  ["add_sales", "x", "--into", "y", "--option", "monday"]])
def test_wrong_arguments_are_refused(args):
    with pytest.raises(SystemExit):
        main(args)
