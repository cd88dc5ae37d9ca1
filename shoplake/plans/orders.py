"""Order jobs: incremental lake sync, lake table, cancellations, purges and audits."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import lake, orders, quality
from shoplake.session import cut_lineage, run_dir
from shoplake.sources.sinks import (
    in_partitions, outside_partitions, read_if_exists, read_parquet, register_table, replace_partitions, write_partitioned,
)
from shoplake.sources.tables import ddl_columns, ddl_of, read_purchases, read_table

# The sync run the lake reports describe: a first run into an empty lake.
FIRST_SYNC_AS_OF = dt.datetime(2024, 4, 2)

CHECKPOINT_SCHEMA = "last_order_id bigint, last_synced_date timestamp_ntz, etl_run_time timestamp_ntz"
LAKE_COLUMNS = ddl_columns(lake.LAKE_SCHEMA)
# Lake folders hold the data columns; year and month come from the folder names.
LAKE_TABLE_COLUMNS = ([c for c in LAKE_COLUMNS if c[0] not in lake.LAKE_PARTITIONS]
                      + [c for c in LAKE_COLUMNS if c[0] in lake.LAKE_PARTITIONS])
LAKE_TABLE_SCHEMA = ddl_of(LAKE_TABLE_COLUMNS)


def read_checkpoint(spark: SparkSession, path: str) -> int:
    """The highest mark saved by any run; 0 only when no checkpoint has been written yet."""
    saved = read_if_exists(spark, path, CHECKPOINT_SCHEMA)
    if saved is None:
        return 0
    mark = saved.agg(F.max("last_order_id")).first()[0]
    if mark is None:
        raise ValueError(f"the checkpoint at {path} exists but holds no mark")
    return int(mark)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame | None:
    found = read_if_exists(spark, lake_path, LAKE_TABLE_SCHEMA)
    return None if found is None else found.select(*[n for n, _ in LAKE_COLUMNS])


def sync_orders(spark: SparkSession, shop_orders: DataFrame, order_items: DataFrame,
                lake_path: str, checkpoint_path: str, as_of: dt.datetime,
                run_ts: dt.datetime | None = None) -> dict:
    """Append order lines created since the saved mark to the lake, then advance it.

    The selected orders are materialised once (a reliable checkpoint), and
    both the lines and the new mark come from that one extract, so the mark
    can never pass an order that was not written. Lines whose order_item_id
    the lake already holds are skipped, so a rerun, or a rerun after a crash
    between the data write and the checkpoint write, adds nothing twice.
    """
    run_ts = run_ts or as_of
    mark = read_checkpoint(spark, checkpoint_path)
    chosen = cut_lineage(
        lake.select_new_rows(shop_orders, mark, as_of).select(*lake.ORDER_COLUMNS)
    )
    summary = chosen.agg(F.count(F.lit(1)).alias("n"), F.max("order_id").alias("max_id"),
                         F.max("created_at").alias("max_ts")).first()
    if summary["n"] == 0:
        return {"orders": 0, "lines": 0, "mark": mark}
    items = lake.select_new_rows(order_items, mark, as_of)
    lines = lake.conform_order_lines(chosen, items, F.lit(run_ts).cast("timestamp_ntz"))
    lines = cut_lineage(lines)
    existing = read_lake(spark, lake_path)
    if existing is not None:
        # A line may stand in any folder, since its order's creation time can be
        # filled in later. The range of ids lets the scan skip files.
        ends = lines.agg(F.min("order_item_id"), F.max("order_item_id")).first()
        seen = existing.where(F.col("order_item_id").between(*ends)).select("order_item_id")
        lines = cut_lineage(lines.join(seen, "order_item_id", "left_anti"))
    n_lines = lines.count()
    write_partitioned(lines, lake_path, lake.LAKE_PARTITIONS, mode="append")
    new_mark = max(mark, int(summary["max_id"]))
    spark.createDataFrame(
        [(new_mark, summary["max_ts"], run_ts)], CHECKPOINT_SCHEMA
    ).write.mode("append").parquet(checkpoint_path)
    return {"orders": summary["n"], "lines": n_lines, "mark": new_mark}


def first_sync(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    lake_path = f"{out_dir}/lake"
    sync_orders(spark, read_table(spark, data_dir, "shop_orders"),
                read_table(spark, data_dir, "order_items"), lake_path,
                f"{out_dir}/checkpoint", FIRST_SYNC_AS_OF)
    return lake_path


def incremental_order_sync(spark, data_dir, out_dir: str | None = None):
    """First sync run into an empty lake; returns the appended lines."""
    out_dir = out_dir or run_dir(spark, "order_sync")
    return read_lake(spark, first_sync(spark, data_dir, out_dir))


def _first_sync_lines(spark, data_dir) -> DataFrame:
    """The lines a first sync appends, derived without writing them."""
    return lake.new_lake_lines(
        read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items"),
        0, FIRST_SYNC_AS_OF, F.lit(FIRST_SYNC_AS_OF).cast("timestamp_ntz"),
    )


def register_lake_table(spark: SparkSession, name: str, lake_path: str) -> None:
    """Declare the lake as a partitioned Parquet table if absent; then show new folders."""
    register_table(spark, name, LAKE_TABLE_SCHEMA, lake_path, lake.LAKE_PARTITIONS)


def lake_table_refresh(spark, data_dir, out_dir: str | None = None):
    """Sync into a fresh lake, declare it as a table and count rows per visible partition."""
    out_dir = out_dir or run_dir(spark, "lake_table")
    lake_path = first_sync(spark, data_dir, out_dir)
    name = f"order_lake_{uuid.uuid4().hex[:8]}"
    register_lake_table(spark, name, lake_path)
    register_lake_table(spark, name, lake_path)
    return lake.partition_counts(spark.table(name))


def _last_number(spark: SparkSession, path: str) -> int:
    """The highest stage number in a log of finished steps, 0 without any."""
    log = read_if_exists(spark, path, "stage bigint")
    return (log.agg(F.max("stage")).first()[0] or 0) if log is not None else 0


def apply_order_changes(spark: SparkSession, lake_path: str, work_dir: str, cancelled: DataFrame,
                        purged: DataFrame) -> None:
    """Carry cancelled and purged orders (tables of order_id) into the lake.

    Only months holding a line to change are rewritten. Their new contents are
    complete under ``work_dir`` before the lake is touched. If a run dies while it
    replaces months, the next one with the same folder starts from those contents:
    it adds the lines that syncs have appended meanwhile, applies the dead run's
    changes together with its own, and replaces the months anew. This job and a sync
    of the same lake must not run at the same time.
    """
    last = _last_number(spark, f"{work_dir}/ready")
    stage = f"{work_dir}/stage-{last + 1}"
    marks = cancelled.select("order_id", F.lit(False).alias("gone")).unionByName(
        purged.select("order_id", F.lit(True).alias("gone")))
    lines, unfinished = read_lake(spark, lake_path), []
    if last > _last_number(spark, f"{work_dir}/finished"):
        dead = f"{work_dir}/stage-{last}"
        unfinished = [tuple(r) for r in read_parquet(spark, f"{dead}/months").collect()]
        staged = read_parquet(spark, f"{dead}/lines", LAKE_TABLE_SCHEMA).select(lines.columns)
        appended = in_partitions(lines, lake.LAKE_PARTITIONS, unfinished).join(
            staged.select("order_item_id"), "order_item_id", "left_anti").select(lines.columns)
        lines = outside_partitions(lines, lake.LAKE_PARTITIONS, unfinished).union(staged).union(appended)
        marks = marks.union(read_parquet(spark, f"{dead}/marks"))
    marks.groupBy("order_id").agg(F.max("gone").alias("gone")).write.mode("overwrite").parquet(f"{stage}/marks")
    marked = lines.join(read_parquet(spark, f"{stage}/marks"), "order_id", "left")
    stale = F.col("gone") | (F.col("gone").isNotNull() & ~F.col("status").eqNullSafe(orders.CANCELLED))
    months = {tuple(r) for r in marked.where(stale).select(*lake.LAKE_PARTITIONS).distinct().collect()}
    months |= set(unfinished)
    if not months:
        return
    kept = in_partitions(marked, lake.LAKE_PARTITIONS, list(months)).where(~F.coalesce("gone", F.lit(False)))
    status = F.when(F.col("gone").isNotNull(), F.lit(orders.CANCELLED)).otherwise(F.col("status"))
    write_partitioned(kept.withColumn("status", status).select(*[n for n, _ in LAKE_COLUMNS]),
                      f"{stage}/lines", lake.LAKE_PARTITIONS)
    spark.createDataFrame(list(months), "year int, month int").write.mode("overwrite").parquet(f"{stage}/months")
    done = spark.createDataFrame([(last + 1,)], "stage bigint")
    done.write.mode("append").parquet(f"{work_dir}/ready")
    new = read_parquet(spark, f"{stage}/lines", LAKE_TABLE_SCHEMA)
    left = {tuple(r) for r in new.select(*lake.LAKE_PARTITIONS).distinct().collect()}
    replace_partitions(new, lake_path, lake.LAKE_PARTITIONS, months - left)
    done.write.mode("append").parquet(f"{work_dir}/finished")


def order_lake_changes(spark, data_dir, out_dir: str | None = None):
    """Bring a first sync's lake in line with later cancellations and purges; list its lines."""
    out_dir = out_dir or run_dir(spark, "order_lake_changes")
    lake_path = first_sync(spark, data_dir, out_dir)
    actions, shop_orders = (read_table(spark, data_dir, t) for t in ("order_actions", "shop_orders"))
    apply_order_changes(spark, lake_path, f"{out_dir}/changes",
                        orders.cancel_requests(actions, shop_orders).where("cancelled"),
                        orders.purged_orders(actions, shop_orders))
    before = shop_orders.select("order_id", F.col("status").alias("previous_status"))
    return read_lake(spark, lake_path).join(before, "order_id").select(
        "order_item_id", "order_id", "year", "month", "revenue", "previous_status", "status")


def monthly_load_audit(spark, data_dir):
    return lake.monthly_load_audit(_first_sync_lines(spark, data_dir))


def all_orders_view(spark, data_dir):
    return lake.all_orders(read_purchases(spark, data_dir), _first_sync_lines(spark, data_dir))


def source_year_summary(spark, data_dir):
    return lake.source_year_summary(all_orders_view(spark, data_dir))


def order_high_water_mark(spark, data_dir):
    return orders.high_water_mark(read_table(spark, data_dir, "shop_orders"))


def order_history(spark, data_dir):
    return orders.order_history(read_table(spark, data_dir, "shop_orders"),
                                read_table(spark, data_dir, "order_items"))


def order_lookup(spark, data_dir):
    return orders.order_lookup(read_table(spark, data_dir, "order_actions"),
                               read_table(spark, data_dir, "shop_orders"),
                               read_table(spark, data_dir, "order_items"))


def order_cancel_job(spark, data_dir, out_dir: str | None = None, run_ts=None):
    """Apply cancel requests: write a new orders snapshot, report each request's outcome."""
    out_dir = out_dir or run_dir(spark, "order_cancel")
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    shop_orders = read_table(spark, data_dir, "shop_orders")
    outcome = cut_lineage(orders.cancel_requests(read_table(spark, data_dir, "order_actions"),
                                                 shop_orders))
    snapshot = orders.apply_cancellations(shop_orders, outcome,
                                          F.lit(run_ts).cast("timestamp_ntz"))
    snapshot.write.mode("overwrite").parquet(f"{out_dir}/shop_orders")
    return outcome


def cascade_delete_orders(spark, data_dir, out_dir: str | None = None):
    """Remove purged orders with their items; write new snapshots; list removed rows."""
    out_dir = out_dir or run_dir(spark, "cascade_delete")
    removed, kept_orders, kept_items = orders.cascade_delete(
        read_table(spark, data_dir, "order_actions"), read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "order_items"),
    )
    kept_orders.write.mode("overwrite").parquet(f"{out_dir}/shop_orders")
    kept_items.write.mode("overwrite").parquet(f"{out_dir}/order_items")
    removed.write.mode("overwrite").parquet(f"{out_dir}/removed")
    return read_parquet(spark, f"{out_dir}/removed")


def order_total_audit(spark, data_dir):
    return orders.order_total_audit(read_table(spark, data_dir, "shop_orders"),
                                    read_table(spark, data_dir, "order_items"))


def constraint_violations(spark, data_dir):
    return quality.constraint_violations({
        t: read_table(spark, data_dir, t)
        for t in ("shop_orders", "order_items", "users", "user_addresses")
    })


def fk_orphans(spark, data_dir):
    tables = {t: read_table(spark, data_dir, t) for t in
              ("order_items", "shop_orders", "user_addresses", "users", "categories")}
    return quality.fk_orphans(**tables)


def duplicate_keys(spark, data_dir):
    return quality.duplicate_keys(read_table(spark, data_dir, "products"),
                                  read_table(spark, data_dir, "shop_orders"),
                                  read_table(spark, data_dir, "users"))


def order_status_daily(spark, data_dir):
    """Orders and revenue per day and status, for the operations dashboard."""
    return orders.status_by_day(read_table(spark, data_dir, "shop_orders"))
