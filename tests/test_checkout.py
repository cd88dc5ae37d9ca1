"""Checkout ingestion keeps orders, items and refusals whole over reruns."""

import datetime as dt

from shoplake.plans import checkout
from shoplake.sources.tables import SCHEMAS

# Made-up requests: one good, one without a total, one that is not JSON.
GOOD = '{"total_amount": "4.40", "items": [{"asin": "A1", "price": 2, "quantity": 2}]}'
ROWS = [
    ("good", None, dt.datetime(2024, 1, 1), GOOD),
    ("good", None, dt.datetime(2024, 1, 1, 0, 0, 5), GOOD),
    ("no-total", 3, dt.datetime(2024, 1, 2), '{"items": []}'),
    ("broken", 3, dt.datetime(2024, 1, 3), GOOD + "}"),
]


def test_rerun_adds_nothing(spark, scratch):
    first = spark.createDataFrame(ROWS[:3], SCHEMAS["order_requests"])
    everything = spark.createDataFrame(ROWS, SCHEMAS["order_requests"])
    for raw in (first, everything, everything):
        checkout.ingest_requests(spark, raw, scratch)
    found = checkout.ingested(spark, scratch)
    assert [(r.request_id, r.user_id, r.item_count) for r in found["orders"].collect()] == [("good", 1, 1)]
    assert [(r.request_id, r.asin, r.quantity) for r in found["order_items"].collect()] == [("good", "A1", 2)]
    assert sorted(tuple(r) for r in found["quarantine"].collect()) == [
        ("broken", "invalid_json"), ("no-total", "total_missing")]
