"""Hand-worked cases of rules that ordinary data rarely touches; all rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions.calendar import epoch_millis
from shoplake.functions.requests import is_json_object
from shoplake.operators import catalog, marts
from shoplake.plans import orders
from shoplake.sources.sinks import write_partitioned
from shoplake.sources.tables import read_table


def test_only_one_whole_json_object_is_valid(spark):
    bodies = {'{"a": 1}': True, ' {"a": {}} ': True, "{}": True, "[]": False, '{"a": 1} x': False,
              '{"a": 1}}': False, '{"a": 1}, {"b": 2}': False, '{"a": ': False, "": False, "1": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_object(F.col("body")).alias("ok"))
    assert {r.body: r.ok for r in rows.collect()} == bodies


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_elapsed_time_ignores_the_session_zone(new_york):
    # In New York this day has no 02:30.
    rows = new_york.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.125' a, timestamp_ntz'2024-03-10 03:30:00' b")
    a, b = rows.select(epoch_millis(F.col("a")), epoch_millis(F.col("b"))).first()
    assert (a, b - a) == (1710037800125, 3599875)


def test_daily_customers_are_exact_for_ordinary_days(spark):
    rows = spark.range(6000).selectExpr("date'2024-01-01' + cast(id % 2 as int) order_date", "cast(id % 3000 as string) customer_id")
    assert {(r.customers, r.lines) for r in marts.approx_daily_customers(rows).collect()} == {(1500, 3000)}


def test_an_empty_customer_id_is_a_customer(spark):
    rows = spark.sql("SELECT date'2024-01-01' order_date, id customer_id FROM VALUES (''), ('a'), ('b'), ('a'), (null) AS t(id)")
    assert [(r.customers, r.lines) for r in marts.approx_daily_customers(rows).collect()] == [(3, 4)]


def test_mean_prices_are_rounded_once(spark):
    # 99.99 over 20,001 lines is just below half a cent a line.
    rows = spark.range(20_001).selectExpr("date'2024-01-01' order_date", "'A' asin", "cast(if(id < 9999, 0.01, 0) as decimal(10,2)) unit_price")
    assert [str(r.avg_price) for r in catalog.price_drift(rows).collect()] == ["0.00"]


def test_missing_categories_are_added_once(spark):
    known = spark.createDataFrame([("A", "Lamps", None, "d", dt.datetime(2020, 1, 1))],
                                  "category_id string, category_name string, parent_id string, description string, created_at timestamp_ntz")
    products = spark.createDataFrame([("A",), ("B",), ("B",), ("b",), (None,)], "category_id string")
    now = dt.datetime(2024, 1, 1)
    once = catalog.category_upsert(known, products, F.lit(now))
    want = {("A", "Lamps", None, "d", dt.datetime(2020, 1, 1)), ("B", "B", None, None, now), ("b", "b", None, None, now)}
    assert sorted(map(tuple, once.collect())) == sorted(want)
    again = catalog.category_upsert(once, products, F.lit(dt.datetime(2025, 1, 1)))
    assert sorted(map(tuple, again.collect())) == sorted(want)


def test_a_large_month_is_written_as_several_files(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        write_partitioned(spark.range(200_000).selectExpr("uuid() v", "2024 year", "1 month"), f"{scratch}/t", ["year", "month"])
    finally:
        spark.conf.unset(size)
    assert spark.read.parquet(f"{scratch}/t").select(F.input_file_name()).distinct().count() > 1


def test_sync_skips_a_line_whose_creation_time_was_filled_in_later(spark, small_dir, scratch):
    header = read_table(spark, small_dir, "shop_orders").limit(1).drop("order_id", "created_at")
    item = read_table(spark, small_dir, "order_items").limit(1).drop("order_item_id", "order_id", "created_at")
    created = F.lit("2024-03-10 10:00:00").cast("timestamp_ntz")

    def tables(at):
        return (header.withColumn("order_id", F.lit(7).cast("long")).withColumn("created_at", at),
                item.withColumn("order_id", F.lit(7).cast("long")).withColumn("order_item_id", F.lit(100).cast("long")).withColumn("created_at", created))

    lake, mark = f"{scratch}/lake", f"{scratch}/mark"
    now = dt.datetime(2024, 3, 10, 12)
    assert orders.sync_orders(spark, *tables(F.lit(None).cast("timestamp_ntz")), lake, mark, now)["lines"] == 1
    assert orders.sync_orders(spark, *tables(created), lake, mark, now)["lines"] == 0
    assert orders.read_lake(spark, lake).count() == 1
    assert orders.read_checkpoint(spark, mark) == 7
