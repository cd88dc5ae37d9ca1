"""Tables that are written more than once: published marts and the changed order lake."""

import datetime as dt
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from shoplake.plans import orders, publish
from shoplake.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_publishing_again_shows_each_row_once(spark, small_dir, scratch):
    database = f"test_{uuid.uuid4().hex[:8]}"
    first = _rows(publish.sales_tables_publish(spark, small_dir, scratch, database))
    assert _rows(publish.sales_tables_publish(spark, small_dir, scratch, database)) == first


def test_lake_changes_survive_a_crash_and_a_rerun(spark, small_dir, scratch, monkeypatch):
    want = _rows(orders.order_lake_changes(spark, small_dir, f"{scratch}/clean"))

    def crash(new, path, *rest):
        # A job that dies while replacing months may have removed one already.
        shutil.rmtree(f"{path}/year=2024/month=2")
        raise RuntimeError("stopped")

    out = f"{scratch}/crashed"
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(orders, "replace_partitions", crash)
        orders.order_lake_changes(spark, small_dir, out)
    monkeypatch.setattr(orders, "first_sync", lambda *_: f"{out}/lake")
    for _ in range(2):
        assert _rows(orders.order_lake_changes(spark, small_dir, out)) == want


def test_lake_changes_keep_lines_synced_after_a_crash(spark, small_dir, scratch, monkeypatch):
    header = read_table(spark, small_dir, "shop_orders").limit(1).drop("order_id", "created_at", "status")
    item = read_table(spark, small_dir, "order_items").limit(1).drop("order_item_id", "order_id", "created_at")
    lake, mark, work = f"{scratch}/lake", f"{scratch}/mark", f"{scratch}/changes"

    def sync(*placed):
        made = spark.createDataFrame([(n, dt.datetime(2024, month, 5), "paid") for n, month in placed],
                                     "order_id long, created_at timestamp_ntz, status string")
        items = made.drop("status").withColumn("order_item_id", F.col("order_id") * 10)
        orders.sync_orders(spark, header.crossJoin(made), item.crossJoin(items), lake, mark, dt.datetime(2024, 4, 2))

    def change(cancelled, purged):
        ids = [spark.createDataFrame([(n,) for n in some], "order_id long") for some in (cancelled, purged)]
        orders.apply_order_changes(spark, lake, work, *ids)

    def crash(new, path, *rest):
        shutil.rmtree(f"{path}/year=2024/month=1")
        raise RuntimeError("stopped")

    sync((1, 1), (2, 1), (3, 2), (4, 3))
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(orders, "replace_partitions", crash)
        change([1], [3])
    sync((5, 1), (6, 2))
    for _ in range(2):
        change([6], [])
        found = orders.read_lake(spark, lake).select("order_item_id", "order_id", "month", "status").collect()
        assert sorted(map(tuple, found)) == [
            (10, 1, 1, "cancelled"), (20, 2, 1, "paid"), (40, 4, 3, "paid"), (50, 5, 1, "paid"), (60, 6, 2, "cancelled")]
