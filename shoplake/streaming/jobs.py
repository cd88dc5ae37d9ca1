"""Streaming jobs: latency per minute, daily sales, checkout-to-lake and live carts.

Each job but the last logs what a batch changed under the partitions it concerns and
then rebuilds only those partitions of its table from their log. A replayed batch writes
the same log folders again, so nothing counts twice across restarts. Jobs with large
state run best with the RocksDB state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplake.operators import carts, checkout, enrich
from shoplake.sources.sinks import (
    in_partitions, partition_folder, read_if_exists, replace_partitions,
)
from shoplake.sources.tables import SCHEMAS
from shoplake.streaming.first_copies import first_copies
from shoplake.streaming.live_carts import EMITTED, live_carts


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table folder (new files are new rows). The limit in bytes holds if there is none in files.

    A table stored as one local file is streamed from its folder with a file
    name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all files that are there."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _run_keyed(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """The same for streams with keyed state, which needs the RocksDB store."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        _run(writer, checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before)


def _log_batch(changes: DataFrame, path: str, keys: list[str], batch: str) -> DataFrame:
    """Log a batch's changes by partition; return the log of the partitions they touch.

    Only the folders of those partitions are listed and read.
    """
    logged = changes.withColumn("batch", F.lit(batch))
    replace_partitions(logged, path, [*keys, "batch"])
    folders = [partition_folder(path, r.asDict()) for r in changes.select(*keys).distinct().collect()]
    spark = changes.sparkSession
    if not folders:
        return spark.createDataFrame([], logged.schema)
    return spark.read.schema(logged.schema).option("basePath", path).parquet(*folders)


# ---------------------------------------------------------------------------
# Latency per minute: a stateful aggregation that reports changed minutes.


def latency_per_minute_stream(log: DataFrame) -> DataFrame:
    """Per (minute, label): samples, mean and max latency, errors. No watermark:
    no row is ever dropped for arriving late; state holds one row per minute and label."""
    return log.groupBy(F.window("ts", "1 minute")["start"].alias("window_start"), "label").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.col("elapsed_ms").cast("double")).alias("mean_elapsed"),
        F.count_if(~F.col("success")).alias("errors"),
        F.max("elapsed_ms").alias("max_elapsed"),
    )


def run_latency_per_minute(spark: SparkSession, source: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    sink = f"{work_dir}/latency_per_minute"
    columns = ["window_start", "label", "samples", "mean_elapsed", "errors", "max_elapsed"]

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("day", F.to_date("window_start")).persist()
        log = _log_batch(changes, f"{work_dir}/changes", ["day"], f"{batch_id}")
        # A minute's samples only ever grow, so the row with most of them is the latest.
        newest = log.groupBy("day", "window_start", "label").agg(
            F.max_by(F.struct(*columns[2:]), "samples").alias("x"))
        replace_partitions(newest.select("day", "window_start", "label", "x.*"), sink, ["day"])
        changes.unpersist()

    stream = latency_per_minute_stream(read_stream(spark, source, "request_log", max_files_per_trigger))
    _run(stream.writeStream.outputMode("update").foreachBatch(write), f"{work_dir}/_checkpoint")
    found = read_if_exists(spark, sink, "window_start timestamp_ntz, label string, samples bigint, "
                                        "mean_elapsed double, errors bigint, max_elapsed bigint, day date")
    if found is None:
        found = latency_per_minute_stream(spark.createDataFrame([], SCHEMAS["request_log"]))
    return found.select(*columns)


# ---------------------------------------------------------------------------
# Daily sales: one stream adds up lines, another counts each day's new customers.

DAY_KEYS = ["year", "month", "day", "is_black_friday_week"]


DAY_FIGURES = {"lines": "bigint", "qty": "decimal(38,2)", "rev": "decimal(38,4)", "rev_n": "bigint",
               "customers": "bigint"}


def _daily_from_parts(parts: DataFrame) -> DataFrame:
    revenue = F.sum("rev").cast("decimal(38,4)")
    return parts.groupBy(*DAY_KEYS).agg(
        F.sum("lines").alias("order_count"),
        F.sum("qty").cast("decimal(38,2)").alias("total_quantity"),
        revenue.alias("total_revenue"),
        F.try_divide(revenue.cast("double"), F.sum("rev_n")).alias("avg_order_value"),
        F.sum("customers").alias("unique_customers"),
    )


def run_daily_sales(spark: SparkSession, source: str, work_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily mart current; each batch rebuilds the months it touched.

    Both streams log a few figures per day and batch, never lines or customers.
    Which customers a day has seen already is the state of the second stream.
    """
    mart = f"{work_dir}/daily_sales"

    def add(figures: DataFrame, batch: str) -> None:
        given = [F.col(n) if n in figures.columns else F.lit(None).alias(n) for n in DAY_FIGURES]
        parts = figures.select(*DAY_KEYS, *[c.cast(t).alias(n) for c, (n, t) in zip(given, DAY_FIGURES.items())])
        parts = parts.fillna(0, ["lines", "rev_n", "customers"]).persist()
        log = _log_batch(parts, f"{work_dir}/parts", ["year", "month"], batch)
        replace_partitions(_daily_from_parts(log), mart, ["year", "month"])
        parts.unpersist()

    def add_lines(batch: DataFrame, batch_id: int) -> None:
        add(enrich.enrich_purchases(batch).groupBy(*DAY_KEYS).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"),
            F.sum("revenue").alias("rev"), F.count("revenue").alias("rev_n")), f"lines-{batch_id}")

    def add_customers(batch: DataFrame, batch_id: int) -> None:
        add(batch.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("customers")), f"customers-{batch_id}")

    def purchases() -> DataFrame:
        return read_stream(spark, source, "purchases", max_files_per_trigger)

    _run(purchases().writeStream.foreachBatch(add_lines), f"{work_dir}/_checkpoint")
    new_customers = (enrich.enrich_purchases(purchases()).where(F.col("customer_id").isNotNull())
                     .select(*DAY_KEYS, "customer_id").dropDuplicates())
    _run(new_customers.writeStream.foreachBatch(add_customers), f"{work_dir}/_checkpoint_customers")
    schema = ("day int, is_black_friday_week int, order_count bigint, total_quantity decimal(38,2), "
              "total_revenue decimal(38,4), avg_order_value double, unique_customers bigint, "
              "year int, month int")
    found = read_if_exists(spark, mart, schema)
    if found is None:
        found = spark.createDataFrame([], schema)
    return found.select(*DAY_KEYS, "order_count", "total_quantity", "total_revenue", "avg_order_value",
                        "unique_customers")


# ---------------------------------------------------------------------------
# Checkout requests -> lake lines, exactly once per request.

MONTH = ["year", "month"]


def run_order_requests(spark: SparkSession, source: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the lines of accepted requests in the lake; rebuild the months a batch touches.

    The stream's state holds the time of each request's earliest copy; bodies stand
    in the log alone. A request that moves to an earlier month is logged under both
    months, so a month's log always knows which requests have left it.
    """
    lake_path = f"{work_dir}/lake"
    requests = first_copies(read_stream(spark, source, "order_requests", max_files_per_trigger))
    months = F.array_distinct(F.transform(
        F.array_compact(F.array("ts", "moved_from")), lambda t: F.struct(F.year(t).alias("year"), F.month(t).alias("month"))))

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("request_id", "user_id", "ts", "body", F.size(months).alias("n_months"),
                               F.inline(months)).persist()
        log = _log_batch(changes, f"{work_dir}/requests", MONTH, f"{batch_id}")
        touched = {tuple(r) for r in changes.select(*MONTH).distinct().collect()}
        lines = checkout.stream_lines(checkout.parsed_requests(checkout.distinct_requests(log)))
        lines = in_partitions(lines, MONTH, sorted(touched))
        emptied = set()
        if not changes.where("n_months > 1").isEmpty():
            # A request that moved may have left its old month without any line.
            emptied = touched - {tuple(r) for r in lines.select(*MONTH).distinct().collect()}
        replace_partitions(lines, lake_path, MONTH, emptied)
        changes.unpersist()

    _run_keyed(spark, requests.writeStream.outputMode("update").foreachBatch(write), f"{work_dir}/_checkpoint")
    empty = spark.createDataFrame([], checkout.STREAM_LINE_SCHEMA)
    found = read_if_exists(spark, lake_path, empty.schema)
    return empty if found is None else found.select(*empty.columns)


# ---------------------------------------------------------------------------
# Live carts: keyed state with timers.

# A task holds a user's commands of one batch, so batches are bounded.
CART_BATCH = 256 * 2**20


def run_cart_state(spark: SparkSession, source: str, work_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each changed and each expired cart; return the last cart emitted for each user.

    ``emitted`` under the work folder holds the carts of every batch. A batch that is
    repeated after a failure writes its folder again.
    """
    emitted = f"{work_dir}/emitted"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{emitted}/batch_id={batch_id}")

    stream = live_carts(read_stream(spark, source, "cart_events", max_files_per_trigger, CART_BATCH))
    _run_keyed(spark, stream.writeStream.outputMode("update").foreachBatch(write), f"{work_dir}/_checkpoint")
    columns = spark.createDataFrame([], carts.CART_SCHEMA).columns
    found = read_if_exists(spark, emitted, EMITTED)
    if found is None:
        return spark.createDataFrame([], carts.CART_SCHEMA)
    return found.groupBy("user_id").agg(F.max_by(F.struct(*columns[1:]), "place").alias("x")).select("user_id", "x.*")
