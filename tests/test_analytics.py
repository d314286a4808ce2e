"""Analytics without a closed-form SQL answer, checked against brute force,
exact recomputation or held-out accuracy."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb
import numpy as np
from pyspark.sql import functions as F

from salesmart.analytics import components, customers, forecast
from salesmart.functions.ranking import values_below
from salesmart.operators import approximate
from salesmart.schemas import WIDE_SCHEMA
from salesmart.sources.tables import read_wide
from tests.fixtures import edge_rows


def test_values_below_matches_counting(spark):
    vals = [5, 1, 1, 3, 5, 5, None, 2, 9, 9, 0]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = {r.v: r.below for r in values_below(df, "v", "below", partitions=3).collect()}
    got_desc = {r.v: r.above for r in values_below(df, "v", "above", True, 4).collect()}
    present = [v for v in vals if v is not None]
    for v in set(present):
        assert got[v] == sum(1 for x in present if x < v)
        assert got_desc[v] == sum(1 for x in present if x > v)
    assert None not in got


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_id = {}
    for email, cid in pairs:
        find(email)
        if cid is not None:
            by_id.setdefault(cid, []).append(email)
    for emails in by_id.values():
        for e in emails[1:]:
            a, b = find(emails[0]), find(e)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for e in list(parent):
        groups.setdefault(find(e), []).append(e)
    return {e: (min(g), len(g)) for g in groups.values() for e in g}


def test_components_match_union_find(spark, sf001):
    wide = read_wide(spark, sf001)
    pairs = [(r.customer_email, r.sale_customer_id) for r in
             wide.where(F.col("customer_email").isNotNull())
             .select("customer_email", "sale_customer_id").distinct().collect()]
    want = _union_find(pairs)
    got = {r.customer_email: (r.component, r.component_size)
           for r in components.email_components(wide).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_components_on_a_chain(spark):
    # A chain a-1-b-2-c-3-d needs several rounds to settle; e stands alone.
    rows = [("d@x", 3), ("c@x", 3), ("c@x", 2), ("b@x", 2), ("b@x", 1), ("a@x", 1), ("e@x", None)]
    wide = spark.createDataFrame(rows, "customer_email string, sale_customer_id int")
    got = {r.customer_email: (r.component, r.component_size)
           for r in components.email_components(wide).collect()}
    assert got == {"a@x": ("a@x", 4), "b@x": ("a@x", 4), "c@x": ("a@x", 4), "d@x": ("a@x", 4),
                   "e@x": ("e@x", 1)}


def test_kmeans_assigns_nearest_centre(spark, sf001):
    wide = read_wide(spark, sf001)
    seg = customers.customer_kmeans_segments(wide, k=4).collect()
    assert len({r.segment for r in seg}) == 4
    x = np.array([[r.recency_days, math.log1p(r.frequency), math.log1p(float(r.monetary))]
                  for r in seg])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r.segment for r in seg])
    centres = np.array([z[labels == k].mean(axis=0) for k in range(4)])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.97
    spend = [np.mean([float(r.monetary) for r in seg if r.segment == k]) for k in range(4)]
    assert spend[0] < spend[-1]


def _synthetic_sales(spark, months, base=1000.0, slope=10.0):
    # Made-up sales: one sale per month following an exact trend and season.
    season = [0, 50, -30, 20, 80, -60, 10, 0, -20, 40, 90, -100]
    rows = []
    for i in range(months):
        y, m = 2018 + i // 12, i % 12 + 1
        value = base + slope * i + season[m - 1]
        r = list(edge_rows()[0])
        names = [f.name for f in WIDE_SCHEMA.fields]
        r[names.index("sale_date")] = datetime.date(y, m, 15)
        r[names.index("sale_total_price")] = Decimal(f"{value:.2f}")
        rows.append(tuple(r))
    # A stray far-off sale that must not bend the trend.
    stray = list(rows[0])
    stray[names.index("sale_date")] = datetime.date(1970, 1, 1)
    rows.append(tuple(stray))
    return spark.createDataFrame(rows, WIDE_SCHEMA), season


def test_forecast_recovers_trend_and_season(spark):
    wide, season = _synthetic_sales(spark, 48)
    got = forecast.monthly_revenue_forecast(wide).collect()
    assert [(r.year, r.month) for r in got] == [(2022, m) for m in range(1, 13)]
    for r in got:
        i = (r.year - 2018) * 12 + r.month - 1
        assert abs(r.forecast_revenue - (1000 + 10 * i + season[r.month - 1])) < 1.0
        assert r.history_months == 48
        assert r.forecast_high - r.forecast_low < 1.0


def test_forecast_holds_up_on_held_out_years(spark, sf001):
    """Backtest on the last one and two years: on data with little signal the model
    must stay within 10% of the flat-mean error and keep its error under 20%."""
    wide = read_wide(spark, sf001)
    hist = forecast.history(wide).orderBy("month_index").collect()
    for hold in (12, 24):
        train_end = hist[-hold - 1].month_index
        train = forecast.history(wide).where(F.col("month_index") <= train_end)
        rows = {(r.year, r.month): r for r in forecast.fit_and_forecast(train).collect()}
        pred = {k: r.forecast_revenue for k, r in rows.items()}
        test = hist[len(hist) - hold:len(hist) - hold + 12]
        inside = sum(1 for r in test if rows[(r.year, r.month)].forecast_low
                     <= float(r.total_revenue) <= rows[(r.year, r.month)].forecast_high)
        assert inside >= 10
        actual = {(r.year, r.month): float(r.total_revenue) for r in test}
        mean = np.mean([float(r.total_revenue) for r in hist[:-hold]])
        model_err = np.mean([abs(pred[k] - v) for k, v in actual.items()])
        flat_err = np.mean([abs(mean - v) for v in actual.values()])
        assert model_err <= 1.1 * flat_err
        assert np.mean([abs(pred[k] - v) / v for k, v in actual.items()]) < 0.2


def test_quantiles_within_rank_tolerance(spark, odd):
    rows = approximate.approx_check_quantiles_by_store(read_wide(spark, odd)).collect()
    con = duckdb.connect()
    prices = {}
    for store, price in con.execute(
            f"SELECT store_name, sale_total_price FROM read_parquet('{odd}/sale_records.parquet') "
            "WHERE sale_total_price IS NOT NULL").fetchall():
        prices.setdefault(store, []).append(price)
    assert {r.store_name for r in rows} == set(prices)
    for r in rows:
        vals = sorted(prices[r.store_name])
        n = len(vals)
        assert r.sales_count == n
        tol = max(1, 0.01 * n)
        for got, p in ((r.median_check, 0.5), (r.p90_check, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_components_on_a_long_chain_settle_quickly(spark):
    # e0-0-e1-1-e2-...-e39: one component of 40 emails joined end to end.
    rows = []
    for i in range(40):
        rows.append((f"e{i:02d}@x", i))
        if i:
            rows.append((f"e{i:02d}@x", i - 1))
    wide = spark.createDataFrame(rows, "customer_email string, sale_customer_id int")
    got = components.email_components(wide).collect()
    assert {(r.component, r.component_size) for r in got} == {("e00@x", 40)}


def test_components_join_a_chain_whose_smallest_emails_lie_at_its_ends(spark, monkeypatch):
    from salesmart.functions import components as graph
    rounds = []
    monkeypatch.setattr(graph, "stored", lambda df, name, store=graph.stored: rounds.append(name) or store(df, name))
    order = [0, *range(2, 1000), 1]
    rows = [(f"e{order[i + k]:04d}", i) for i in range(len(order) - 1) for k in (0, 1)]
    wide = spark.createDataFrame(rows, "customer_email string, sale_customer_id int")
    got = components.email_components(wide).collect()
    assert len(got) == 1000 and {(r.component, r.component_size) for r in got} == {("e0000", 1000)}
    assert len(rounds) <= 14


def test_forecast_starts_after_the_newest_month_despite_gaps(spark):
    wide, _ = _synthetic_sales(spark, 48)
    gap = wide.where("not (year(sale_date) = 2019 and month(sale_date) = 2)")
    got = forecast.monthly_revenue_forecast(gap).collect()
    assert [(r.year, r.month) for r in got] == [(2022, m) for m in range(1, 13)]
    assert got[0].history_months == 47
