"""Plan properties: pushdown, pruning, partial aggregation, no Python in batch plans."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shoplake.operators import lake
from shoplake.plans import carts, catalog, checkout, loadtest, orders, sales
from shoplake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    sales.daily_sales, sales.sales_cube, sales.top_selling_products,
    catalog.latest_purchase_per_product, catalog.search_products, checkout.checkout_totals,
    carts.cart_replay, loadtest.load_test_summary, orders.order_lookup,
])
def test_batch_plans_have_no_python(spark, small_dir, query):
    p = _plan(query(spark, small_dir))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_sync_predicate_is_pushed_to_the_scan(spark, small_dir):
    sel = lake.select_new_rows(read_table(spark, small_dir, "shop_orders"), 5, dt.datetime(2024, 4, 2))
    p = _plan(sel)
    assert "PushedFilters: [Or(GreaterThan(order_id,5),GreaterThanOrEqual(created_at," in p


def test_marts_read_only_needed_columns(spark, small_dir):
    p = _plan(sales.daily_sales(spark, small_dir))
    scan = [ln for ln in p.splitlines() if "FileScan parquet" in ln][0]
    assert "title" not in scan and "state" not in scan


def test_top_sellers_limit_before_shuffle(spark, small_dir):
    p = _plan(sales.top_selling_products(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_percentiles_are_values_with_close_ranks(spark, small_dir):
    log = read_table(spark, small_dir, "request_log")
    got = {r.label: r for r in loadtest.latency_percentiles(spark, small_dir).collect()}
    rows = log.select("label", "elapsed_ms").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.label, []).append(r.elapsed_ms)
        groups.setdefault("TOTAL", []).append(r.elapsed_ms)
    for label, vals in groups.items():
        vals.sort()
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.95, "p95"), (0.99, "p99")]:
            v = getattr(got[label], name)
            assert v in vals
            rank = sum(1 for x in vals if x <= v) / len(vals)
            lo = sum(1 for x in vals if x < v) / len(vals)
            assert lo - 0.01 <= q <= rank + 0.01
        assert got[label].samples == len(vals)


def test_sketched_percentiles_have_close_ranks(spark, small_dir):
    log = read_table(spark, small_dir, "request_log")
    groups = {}
    for r in log.collect():
        start = r.ts.replace(minute=r.ts.minute // 15 * 15, second=0, microsecond=0)
        for label in (r.label, "TOTAL"):
            groups.setdefault((start, label), []).append(r.elapsed_ms)
    found = {(r.period, r.label): r for r in loadtest.latency_by_quarter_hour(spark, small_dir).collect()}
    assert {k: r.samples for k, r in found.items()} == {k: len(v) for k, v in groups.items()}
    for key, values in groups.items():
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.95, "p95"), (0.99, "p99")]:
            v, slack = getattr(found[key], name), 0.01 + 1 / len(values)
            assert sum(x < v for x in values) / len(values) - slack <= q <= sum(x <= v for x in values) / len(values) + slack


def test_approx_daily_customers_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.order_date: r for r in sales.approx_daily_customers(spark, d).collect()}
    exact = (read_table(spark, d, "purchases")
             .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("order_date")
             .agg(F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.order_date]
        assert g.lines == r.n
        if r.c <= 100:
            assert g.customers == r.c
        assert abs(g.customers - r.c) <= 0.10 * r.c
