"""Streams equal their batch results across batch splits and restarts."""

import datetime as dt
import os
from decimal import Decimal as D

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplake.operators import carts, checkout, enrich, marts
from shoplake.streaming import jobs
from shoplake.sources.tables import SCHEMAS, read_table, table_path


def _split(src: str, dst: str, parts: int, start: int, stop: int) -> None:
    """Write row slices [start, stop) of ``parts`` equal slices of a table as files in ``dst``."""
    t = pq.read_table(src)
    n = t.num_rows
    os.makedirs(dst, exist_ok=True)
    for k in range(start, stop):
        lo, hi = n * k // parts, n * (k + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), f"{dst}/part-{k:03d}.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_sales_stream_restart(spark, small_dir, scratch):
    src, work = f"{scratch}/src", f"{scratch}/work"
    _split(table_path(small_dir, "purchases"), src, 6, 0, 3)
    jobs.run_daily_sales(spark, src, work, max_files_per_trigger=1)
    _split(table_path(small_dir, "purchases"), src, 6, 3, 6)
    got = jobs.run_daily_sales(spark, src, work, max_files_per_trigger=2)
    want = marts.daily_sales(enrich.enrich_purchases(read_table(spark, small_dir, "purchases")))
    assert _rows(got) == _rows(want)


def test_order_request_stream_exactly_once(spark, small_dir, scratch):
    src, work = f"{scratch}/src", f"{scratch}/work"
    _split(table_path(small_dir, "order_requests"), src, 5, 0, 2)
    jobs.run_order_requests(spark, src, work, max_files_per_trigger=1)
    _split(table_path(small_dir, "order_requests"), src, 5, 2, 5)
    got = jobs.run_order_requests(spark, src, work, max_files_per_trigger=1)
    raw = read_table(spark, small_dir, "order_requests")
    want = checkout.stream_lines(checkout.parsed_requests(checkout.distinct_requests(raw)))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_cart_state_stream_restart(spark, small_dir, scratch):
    src, work = f"{scratch}/src", f"{scratch}/work"
    _split(table_path(small_dir, "cart_events"), src, 4, 0, 2)
    jobs.run_cart_state(spark, src, work, max_files_per_trigger=1)
    _split(table_path(small_dir, "cart_events"), src, 4, 2, 4)
    got = jobs.run_cart_state(spark, src, work, max_files_per_trigger=1)
    ev = read_table(spark, small_dir, "cart_events")
    until = ev.agg(F.max("ts")).first()[0]
    want = carts.last_emitted(carts.segments(carts.distinct_events(ev)),
                              F.lit(until).cast("timestamp_ntz"))
    assert _rows(got) == _rows(want)


def test_latency_per_minute_restart(spark, small_dir, scratch):
    src, work = f"{scratch}/src", f"{scratch}/work"
    _split(table_path(small_dir, "request_log"), src, 4, 0, 1)
    jobs.run_latency_per_minute(spark, src, work)
    _split(table_path(small_dir, "request_log"), src, 4, 1, 4)
    got = jobs.run_latency_per_minute(spark, src, work, max_files_per_trigger=1)
    log = read_table(spark, small_dir, "request_log")
    want = jobs.latency_per_minute_stream(log)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_daily_sales_starts_without_customers(spark, small_dir, scratch):
    anonymous = read_table(spark, small_dir, "purchases").withColumn("customer_id", F.lit(None).cast("string"))
    anonymous.write.parquet(f"{scratch}/in")
    rows = jobs.run_daily_sales(spark, f"{scratch}/in", f"{scratch}/work").collect()
    assert rows and all(r.unique_customers == 0 for r in rows)


def _request(request_id, ts):
    """A valid checkout request, made up for the tests."""
    body = '{"total_amount": 2.2, "items": [{"asin": "A1", "price": 2, "quantity": 1}]}'
    return (request_id, 7, ts, body)


def test_late_earliest_copy_moves_the_request(spark, scratch):
    src, work = f"{scratch}/src", f"{scratch}/work"
    for ts in (dt.datetime(2024, 2, 1, 0, 1), dt.datetime(2024, 1, 31, 23, 59)):
        spark.createDataFrame([_request("r1", ts)], SCHEMAS["order_requests"]).write.mode("append").parquet(src)
        rows = jobs.run_order_requests(spark, src, work).collect()
        assert [(r.request_id, r.order_ts, r.month) for r in rows] == [("r1", ts, ts.month)]


def test_carts_are_emitted_when_they_change_and_expire(spark, scratch):
    src, work = f"{scratch}/src", f"{scratch}/work"
    start, seen = dt.datetime(2024, 1, 1), set()
    wanted = [{(1, 1)}, {(2, 1)}, {(1, 0), (3, 1)}]
    for n, (user, hour) in enumerate([(1, 0), (2, 5), (3, 25)]):
        event = (n, start + dt.timedelta(hours=hour), user, "add", "A1", "Lamp", D("2.00"), None, 1)
        spark.createDataFrame([event], SCHEMAS["cart_events"]).write.mode("append").parquet(src)
        jobs.run_cart_state(spark, src, work)
        emitted = {tuple(r) for r in spark.read.parquet(f"{work}/emitted").select("user_id", "totalItems", "place").collect()}
        assert {r[:2] for r in emitted - seen} == wanted[n]
        seen = emitted


def test_reads_expire_carts_and_texts_stay_as_they_are(spark, scratch):
    src, work, ts = f"{scratch}/src", f"{scratch}/work", dt.datetime(2024, 1, 1, 2, 3, 4, 123456)
    title = 'Lamp "20 W"\n\\ \u00e9 \U0001f4a1'  # made up for the test
    events = [(1, ts, 1, "add", "A1", title, D("0.10"), None, None), (2, ts + dt.timedelta(hours=9), 2, "add", "A1", title, D("2.00"), "", 3),
              (3, ts + dt.timedelta(hours=25), 3, "get", None, None, None, None, None)]
    spark.createDataFrame(events, SCHEMAS["cart_events"]).write.parquet(src)
    found = {r.user_id: r for r in jobs.run_cart_state(spark, src, work).collect()}
    assert found.keys() == {1, 2}
    assert tuple(found[1])[1:] == ([], 0, D("0.00"), None)
    assert [tuple(i) for i in found[2]["items"]] == [("A1", title, D("2.00"), "", 3, events[1][1])]
    assert tuple(found[2])[2:] == (3, D("6.00"), events[1][1])
