"""Hand-worked cases for the cleaning, promotion, catalog, sync and order rules."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shoplake.operators import catalog, checkout, enrich, marts
from shoplake.plans import orders as order_plans
from shoplake.sources.tables import SCHEMAS

# Small purchase lines built for the test, with the dirt the rules must handle.
PURCHASES = [
    (dt.date(2021, 11, 21), D("10.00"), D("2"), " ca ", "Steel kettle", "K1", "KITCHEN", "u1"),
    (dt.date(2021, 11, 22), D("12.00"), D("1"), "CA", "Steel kettle v2", "K1", "KITCHEN", "u1"),
    (dt.date(2021, 11, 22), D("5.50"), D("4"), None, None, "K2", None, "u2"),
    (dt.date(2021, 11, 22), None, D("1"), "NY", "Desk lamp", "K3", "HOME", None),
    (dt.date(2021, 11, 28), D("3.00"), D("1"), "ny", "=?&.+-=", "K4", "HOME", "u3"),
    (dt.date(2021, 11, 29), D("8.00"), D("1"), " ", "Spoon", "K5", " ", "u3"),
    (dt.date(2021, 1, 1), D("1.00"), D("1"), "TX", "Gift wrap", None, "HOME", "u4"),
    (None, D("9.00"), D("1"), "TX", "Old kettle", "K1", "KITCHEN", "u4"),
]


def _purchases(spark):
    return spark.createDataFrame(PURCHASES, SCHEMAS["purchases"])


def test_enrichment_rules(spark):
    rows = enrich.enrich_purchases(_purchases(spark)).collect()
    assert [r.is_black_friday_week for r in rows] == [0, 1, 1, 1, 1, 0, 0, 0]
    assert [r.state for r in rows] == ["CA", "CA", "Unknown", "NY", "NY", "", "TX", "TX"]
    assert (rows[6].year, rows[6].week) == (2021, 53)
    assert rows[7].year is None and rows[7].week is None
    assert rows[5].category == " " and rows[2].category == "Unknown"
    assert rows[3].revenue is None


def test_daily_mart_and_promo_reports(spark):
    lines = enrich.enrich_purchases(_purchases(spark))
    daily = {(r.year, r.month, r.day): r for r in marts.daily_sales(lines).collect()}
    assert len(daily) == 6
    d = daily[(2021, 11, 22)]
    assert (d.order_count, d.total_quantity, d.total_revenue) == (3, D("6.00"), D("34.0000"))
    assert d.avg_order_value == 17.0 and d.unique_customers == 2
    promo = marts.promo_revenue_by_month(marts.daily_sales(lines)).collect()
    assert [(r.year, r.month, r.revenue) for r in promo] == [(2021, 11, D("37.0000"))]
    share = marts.promo_revenue_share(lines).collect()[0]
    assert abs(share.revenue_share - 37 / 65) < 1e-12 and abs(share.day_share - 7 / 30) < 1e-12
    up = marts.promo_uplift(lines).collect()[0]
    assert (up.promo_lines, up.other_lines) == (4, 2) and abs(up.uplift - 39 / 7) < 1e-12
    peak = {r.year: (r.order_date, r.order_count) for r in marts.peak_days(lines).collect()}
    assert peak[2021] == (dt.date(2021, 11, 22), 3)


def test_marts_agree(spark):
    lines = enrich.enrich_purchases(_purchases(spark))
    check = marts.mart_consistency_check({
        "daily_sales": marts.daily_sales(lines), "state_sales": marts.state_sales(lines),
        "category_sales": marts.category_sales(lines), "sales_cube": marts.sales_cube(lines),
    }).collect()
    assert all(r.consistent for r in check)
    cube = marts.sales_cube(lines)
    rolled = marts.category_sales_from_cube(cube).collect()
    direct = marts.category_sales(lines).collect()
    assert sorted(rolled, key=repr) == sorted(direct, key=repr)


def test_catalog_build_rules(spark):
    latest = catalog.latest_per_product(_purchases(spark))
    built = catalog.products_from_lines(latest, F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    p = {r.asin: r for r in built.collect()}
    assert sorted(p) == ["K1", "K2", "K3", "K4", "K5"]
    assert [p[a].product_id for a in sorted(p)] == [1, 2, 3, 4, 5]
    assert (p["K1"].title, p["K1"].base_price) == ("Old kettle", D("9.00"))
    assert p["K2"].title == "Product K2" and p["K2"].category_id == "UNKNOWN"
    assert p["K5"].category_id == "UNKNOWN" and p["K3"].base_price == D("0.00")
    assert p["K2"].description == "Top selling product in category General"
    listed = [r.asin for r in catalog.listable_products(built).collect()]
    assert listed == ["K1"]


def test_symbol_titles_and_search_escaping(spark):
    rows = [(1, "A1", "= ? & .", "C", D("2.00"), None, None, True, dt.datetime(2024, 1, 1)),
            (2, "A2", "=?&.+-=", "C", D("2.00"), None, None, True, dt.datetime(2024, 1, 1)),
            (3, "A3", "50% off lamp", "C", D("2.00"), None, "x\\y", True, dt.datetime(2024, 1, 1)),
            (4, "A4", "Headlamp pro", "C", D("2.00"), None, None, False, dt.datetime(2024, 1, 1))]
    products = spark.createDataFrame(rows, SCHEMAS["products"])
    assert [r.asin for r in catalog.listable_products(products).collect()] == ["A1", "A3"]
    hits = catalog.search_products(products, "0%_O").collect()
    assert [r.asin for r in hits] == ["A3"] and hits[0].total == 1
    assert [r.asin for r in catalog.search_products(products, "\\").collect()] == ["A3"]


def test_numbered_pages_are_disjoint_and_complete(spark):
    rows = [(i, f"B{i:04d}", f"Title {i % 7}", "HOT" if i % 3 else f"C{i % 5}", D("1.00"),
             None, None, True, dt.datetime(2024, 1, 1)) for i in range(1, 400)]
    products = spark.createDataFrame(rows, SCHEMAS["products"])
    pages = catalog.category_pages(products, limit=20).collect()
    assert len(pages) == 399 and len({r.asin for r in pages}) == 399
    hot = sorted((r.position, r.asin) for r in pages if r.category_id == "HOT")
    assert [p for p, _ in hot] == list(range(1, len(hot) + 1))
    expected = sorted((r[2], r[1]) for r in rows if r[3] == "HOT")
    assert [a for _, a in hot] == [a for _, a in expected]
    page3 = catalog.browse_category(products, "HOT", "title", 3, 20).collect()
    assert [r.asin for r in page3] == [a for p, a in hot if 41 <= p <= 60]


def _orders_df(spark, rows):
    cols = SCHEMAS["shop_orders"]
    full = []
    for order_id, status, created in rows:
        full.append((order_id, 7, f"ORD-{order_id}", status, D("10.00"), "USD", "N", "e", "a", None,
                     "c", None, "00000", "US", None, "credit_card", None, None, created, None))
    return spark.createDataFrame(full, cols)


def _items_df(spark, rows):
    return spark.createDataFrame(
        [(oid * 100, oid, "X1", "T", D("5.00"), 2, D("10.00"), None, created)
         for oid, created in rows], SCHEMAS["order_items"])


def test_incremental_sync_reruns_add_nothing_twice(spark, scratch):
    def march(d):
        return dt.datetime(2024, 3, d, 12)

    o = [(1, "pending", march(1)), (2, "pending", march(9)), (3, "pending", march(10))]
    lake_path, ck = f"{scratch}/lake", f"{scratch}/ck"
    r1 = order_plans.sync_orders(spark, _orders_df(spark, o), _items_df(spark, [(i, c) for i, _, c in o]),
                                 lake_path, ck, dt.datetime(2024, 3, 10))
    assert (r1["lines"], r1["mark"]) == (3, 3)
    o.append((4, "pending", march(11)))
    run2 = (_orders_df(spark, o), _items_df(spark, [(i, c) for i, _, c in o]))
    r2 = order_plans.sync_orders(spark, *run2, lake_path, ck, dt.datetime(2024, 3, 11))
    assert (r2["orders"], r2["lines"], r2["mark"]) == (2, 1, 4)
    again = order_plans.sync_orders(spark, *run2, lake_path, ck, dt.datetime(2024, 3, 11))
    assert again["lines"] == 0
    r3 = order_plans.sync_orders(spark, *run2, lake_path, ck, dt.datetime(2024, 3, 20))
    assert r3["orders"] == 0 and r3["mark"] == 4
    assert order_plans.read_lake(spark, lake_path).count() == 4


def test_checkout_all_or_nothing_and_defaults(spark):
    # Checkout bodies made up for the test.
    reqs = [
        ("r1", None, dt.datetime(2024, 1, 1), '{"total_amount":1,"shipping":{"city":""},'
         '"items":[{"asin":"A","quantity":2,"price":1},{"asin":"B","quantity":0,"price":1}]}'),
        ("r2", 5, dt.datetime(2024, 1, 1), '{"total_amount":1,"shipping":{"city":""},"items":[]}'),
        ("r3", 5, dt.datetime(2024, 1, 1), '{"total_amount":1,"items":[{"asin":"A","quantity":1,'),
        ("r4", 5, dt.datetime(2024, 1, 2), '{"total_amount":2,"items":[{"product_id":"P",'
         '"quantity":1,"price":"3.30"}]}'),
        ("r4", 5, dt.datetime(2024, 1, 1), '{"total_amount":2,"items":[{"product_id":"P",'
         '"quantity":1,"price":"3.30"}]}'),
    ]
    raw = spark.createDataFrame(reqs, SCHEMAS["order_requests"])
    parsed = checkout.parsed_requests(checkout.distinct_requests(raw))
    acc = {r.request_id: r for r in checkout.accepted_orders(parsed).collect()}
    assert sorted(acc) == ["r2", "r4"]
    assert acc["r2"].shipping_city == "N/A" and acc["r2"].shipping_postal_code == "00000"
    assert acc["r2"].item_count == 0 and acc["r4"].created_at == dt.datetime(2024, 1, 1)
    assert acc["r4"].order_number.startswith("ORD-1704067200000-")
    rej = sorted(tuple(r) for r in checkout.rejected_requests(parsed).collect())
    assert rej == [("r1", "quantity_not_positive"), ("r3", "invalid_json")]
    tot = {r.request_id: r for r in checkout.checkout_totals(parsed).collect()}
    assert tot["r4"].subtotal == D("3.30") and tot["r4"].total == D("3.63")
