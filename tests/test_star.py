"""Star construction: dimensions, fact, audits, merges and loads."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import star
from salesmart.plans import star_load
from salesmart.schemas import CUSTOMER, DIMENSIONS, KEYED_DIMENSIONS, PRODUCT, STORE
from salesmart.sources.tables import read_star, read_wide
from tests.fixtures import built_facts, edge_wide


def test_edge_dimensions(spark):
    wide = edge_wide(spark)
    cust = star.dim_customer(wide).collect()
    assert len(cust) == 6
    emails = [r.customer_email for r in cust]
    assert emails.count(None) == 2
    a = [r for r in cust if r.customer_email == "a@example.com"]
    assert len(a) == 1 and a[0].country in ("DE", "FR")
    assert star.dim_product(wide).count() == 5
    stores = star.dim_store(wide).collect()
    assert len(stores) == 3
    assert {r.store_city for r in stores if r.store_name == "North"} <= {"Bonn", "Lyon"}


def test_edge_fact_and_audit(spark):
    wide = edge_wide(spark)
    fact = built_facts(wide)
    rows = fact.collect()
    assert len(rows) == 6
    assert sum(r.total_amount for r in rows if r.total_amount is not None) == Decimal("130.00")
    audit = {r.match_count: r.sales_count for r in star.fact_match_audit(wide).collect()}
    assert audit == {0: 3, 1: 2, 2: 2}
    rec = star.wide_star_reconciliation(wide).first()
    assert (rec.wide_rows, rec.fact_rows, rec.dropped_rows, rec.repeated_rows) == (7, 6, 3, 2)
    assert rec.wide_revenue == Decimal("630.00") and rec.fact_revenue == Decimal("130.00")


def _check_dimension_rules(wide, dim, spec):
    """Each row is a real input tuple; one row per non-null key; all null-key tuples kept."""
    cols = spec.dim_cols
    tuples = wide.select(*[F.col(w).alias(d) for w, d in spec.rename_map().items()]).distinct()
    assert dim.select(spec.id_col).distinct().count() == dim.count()
    assert dim.where(F.col(spec.id_col).isNull()).count() == 0
    assert dim.select(*cols).exceptAll(tuples).count() == 0
    if spec.key is None:
        assert dim.count() == tuples.count()
        return
    key = spec.dim_key
    keyed = dim.where(F.col(key).isNotNull())
    assert keyed.count() == keyed.select(key).distinct().count()
    assert keyed.count() == tuples.where(F.col(key).isNotNull()).select(key).distinct().count()
    nulls = dim.where(F.col(key).isNull()).select(*cols)
    want = tuples.where(F.col(key).isNull())
    assert nulls.exceptAll(want).count() == 0 and want.exceptAll(nulls).count() == 0


@pytest.mark.parametrize("spec", DIMENSIONS, ids=lambda s: s.table)
def test_dimension_rules_on_odd_rows(spark, odd, spec):
    wide = read_wide(spark, odd)
    _check_dimension_rules(wide, star.build_dimension(wide, spec), spec)


def test_dimensions_do_not_depend_on_partitioning(spark, sf001):
    wide = read_wide(spark, sf001)
    for spec in KEYED_DIMENSIONS:
        a = star.dimension_rows(wide, spec)
        b = star.dimension_rows(wide.repartition(13, "id"), spec)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_build_matches_brute_force(spark, odd):
    wide = read_wide(spark, odd)
    fact = built_facts(wide)
    assert fact.select("sale_id").distinct().count() == fact.count()
    # Brute force: cross every sale with every product tuple and keep the equal pairs.
    products = star.dimension_tuples(wide, PRODUCT).collect()
    by_key = {}
    for p in products:
        key = tuple(p[c] for c in ["product_name", "product_brand", "product_price",
                                   "product_category", "product_color", "product_size"])
        by_key.setdefault(key, []).append(p)
    expected = 0
    for r in wide.collect():
        if any(r[s.key] is None for s in KEYED_DIMENSIONS):
            continue
        key = (r.product_name, r.product_brand, r.product_price, r.product_category,
               r.product_color, r.product_size)
        if any(v is None for v in key):
            continue
        expected += len(by_key.get(key, []))
    assert fact.count() == expected


def test_star_build_writes_checked_star(spark, sf0001, scratch):
    wide = read_wide(spark, sf0001)
    counts = {r.table_name: r.row_count
              for r in star_load.star_build(spark, wide, scratch).collect()}
    built = star_load.read_built_star(spark, scratch)
    assert {t: df.count() for t, df in built.items()} == counts
    star_load.check_star(built)
    audit = star.wide_star_reconciliation(wide).first()
    assert counts["fact_sales"] == audit.fact_rows


def test_customer_merge_keeps_stored_rows(spark, sf001, scratch):
    stored = read_star(spark, sf001)["dim_customer"]
    wide = read_wide(spark, sf001)
    merged = star_load.customer_dim_merge(spark, stored, wide, scratch)
    assert stored.exceptAll(merged).count() == 0
    assert merged.select("customer_id").distinct().count() == merged.count()
    again = star_load.customer_dim_merge(spark, merged, wide, scratch)
    added = again.exceptAll(merged)
    assert added.where(F.col("customer_email").isNotNull()).count() == 0
    nulls = wide.where(F.col("customer_email").isNull()).select(*CUSTOMER.wide_cols).distinct()
    assert added.count() == nulls.count()


def test_incremental_load_is_once_per_batch(spark, sf0001, scratch):
    base = read_star(spark, sf0001)
    wide = read_wide(spark, sf0001)
    first = {r.table_name: r for r in
             star_load.star_incremental_load(spark, base, wide, scratch, "batch-1").collect()}
    second = {r.table_name: r for r in
              star_load.star_incremental_load(spark, base, wide, scratch, "batch-1").collect()}
    assert all(r.rows_inserted == 0 for r in second.values())
    for t, r in first.items():
        assert second[t].rows_before == r.rows_before + r.rows_inserted
    loaded = star_load.read_loaded_star(spark, base, scratch)
    for spec in DIMENSIONS:
        ids = loaded[spec.table].select(spec.id_col)
        assert ids.distinct().count() == ids.count()
    stores = loaded[STORE.table]
    new_names = stores.where(F.col("store_name").isNotNull()).groupBy("store_name").count()
    stored_names = base[STORE.table].where(F.col("store_name").isNotNull()) \
        .groupBy("store_name").count()
    # Names already stored are never inserted again.
    grown = new_names.join(stored_names, "store_name").where(
        new_names["count"] != stored_names["count"])
    assert grown.count() == 0


@pytest.mark.parametrize("stop_at", ["dimensions", "fact"])
def test_a_stopped_load_can_run_again(spark, sf0001, scratch, monkeypatch, stop_at):
    base, wide = read_star(spark, sf0001), read_wide(spark, sf0001)
    half = wide.where("id % 2 = 0")
    star_load.star_incremental_load(spark, base, half, scratch, "first")
    before = {t: df.collect() for t, df in star_load.read_loaded_star(spark, base, scratch).items()}

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch:
        target = (star_load.star, "match_dimensions") if stop_at == "dimensions" else (star_load.commit_log, "commit")
        patch.setattr(*target, stop)
        with pytest.raises(InterruptedError):
            star_load.star_incremental_load(spark, base, wide, scratch, "second")
    again = star_load.star_incremental_load(spark, base, wide, scratch, "second").collect()
    undisturbed = f"{scratch}/undisturbed"
    star_load.star_incremental_load(spark, base, half, undisturbed, "first")
    assert again == star_load.star_incremental_load(spark, base, wide, undisturbed, "second").collect()
    after = star_load.read_loaded_star(spark, base, scratch)
    for table, rows in before.items():
        assert set(rows) <= set(after[table].collect())


def test_dimension_keys_are_unique(spark, odd):
    wide = read_wide(spark, odd)
    for spec in DIMENSIONS:
        ids = [r[0] for r in star.build_dimension(wide, spec).select(spec.id_col).collect()]
        assert len(set(ids)) == len(ids) and None not in ids


def test_star_build_registers_catalog_tables(spark, sf0001, scratch):
    wide = read_wide(spark, sf0001)
    counts = {r.table_name: r.row_count for r in
              star_load.star_build(spark, wide, scratch, database="star_test").collect()}
    for t, n in counts.items():
        assert spark.table(f"star_test.{t}").count() == n
    star_load.star_build(spark, wide, f"{scratch}/again", database="star_test")
    assert spark.sql("SELECT count(*) FROM star_test.fact_sales").first()[0] == counts["fact_sales"]


def test_star_build_can_partition_the_fact_by_year(spark, sf0001, scratch):
    wide = read_wide(spark, sf0001)
    counts = {r.table_name: r.row_count for r in
              star_load.star_build(spark, wide, scratch, fact_by_year=True).collect()}
    fact = star_load.read_built_star(spark, scratch)["fact_sales"]
    assert fact.count() == counts["fact_sales"]
    years = fact.where(F.col("sale_year") == 2020)
    assert "PartitionFilters: [isnotnull(sale_year" in years._jdf.queryExecution() \
        .executedPlan().toString()
    assert years.count() == fact.where(F.year("sale_date") == 2020).count()
