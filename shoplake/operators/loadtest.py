"""Load-test reports over request samples (one row per HTTP request).

Rates divide by the span from the group's first request start to its last
request end, in seconds; a zero span gives null rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import epoch_millis

TOTAL_LABEL = "TOTAL"
PERCENTILES = [0.50, 0.90, 0.95, 0.99]


def _span_seconds(first_start: Column, last_end: Column) -> Column:
    return (last_end - first_start).cast("double") / F.lit(1000.0)


def _rate(amount: Column, span: Column) -> Column:
    return F.when(span > 0, amount.cast("double") / span)


def _latency_measures() -> list[Column]:
    start = epoch_millis(F.col("ts"))
    return [
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.col("elapsed_ms").cast("double")).alias("average"),
        F.min("elapsed_ms").alias("min"),
        F.max("elapsed_ms").alias("max"),
        F.stddev_pop(F.col("elapsed_ms").cast("double")).alias("std_dev"),
        F.count_if(~F.col("success")).alias("_errors"),
        F.count_if(F.col("success")).alias("_ok"),
        F.min(start).alias("_first"),
        F.max(start + F.col("elapsed_ms")).alias("_last"),
    ]


def load_test_summary(log: DataFrame) -> DataFrame:
    """Per label plus a TOTAL row, as the load tool's summary report."""
    g = log.groupingSets([["label"], []], "label").agg(
        *_latency_measures(),
        F.sum("bytes_received").alias("_recv"),
        F.sum("bytes_sent").alias("_sent"),
        F.avg(F.col("bytes_received").cast("double")).alias("avg_bytes"),
        F.grouping_id().alias("_gid"),
    )
    span = _span_seconds(F.col("_first"), F.col("_last"))
    return g.select(
        F.when(F.col("_gid") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("label")).alias("label"),
        "samples", "average", "min", "max", "std_dev",
        (F.lit(100.0) * F.col("_errors") / F.col("samples")).alias("error_pct"),
        _rate(F.col("samples"), span).alias("throughput"),
        _rate(F.col("_recv") / F.lit(1024.0), span).alias("received_kb_per_sec"),
        _rate(F.col("_sent") / F.lit(1024.0), span).alias("sent_kb_per_sec"),
        "avg_bytes",
    )


def load_step_summary(log: DataFrame) -> DataFrame:
    """Throughput, latency and errors per load step (distinct thread count)."""
    g = log.groupBy("grp_threads").agg(*_latency_measures())
    span = _span_seconds(F.col("_first"), F.col("_last"))
    return g.select(
        "grp_threads", "samples", "average", "min", "max", "std_dev",
        (F.lit(100.0) * F.col("_errors") / F.col("samples")).alias("error_pct"),
        _rate(F.col("samples"), span).alias("throughput"),
        _rate(F.col("_ok"), span).alias("ok_throughput"),
    )


def failure_breakdown(log: DataFrame) -> DataFrame:
    """Failures per label and response code, with their share of the label's requests."""
    per_label = log.groupBy("label").agg(F.count(F.lit(1)).alias("_all"))
    fails = (
        log.where(~F.col("success"))
        .groupBy("label", "response_code")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return fails.join(per_label, "label").select(
        "label", "response_code", "failures",
        (F.col("failures").cast("double") / F.col("_all")).alias("share"),
    )


def latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate latency quantiles per label and in total.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank
    error about 1/accuracy) and returns values that occur in the data.
    """
    g = log.groupingSets([["label"], []], "label").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("elapsed_ms", PERCENTILES, accuracy).alias("_p"),
        F.grouping_id().alias("_gid"),
    )
    return g.select(
        F.when(F.col("_gid") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("label")).alias("label"),
        "samples",
        *[F.col("_p")[i].cast("bigint").alias(f"p{int(q * 100)}") for i, q in enumerate(PERCENTILES)],
    )


#: Size of a stored sketch; its quantiles are off by less than 1 % of the ranks.
SKETCH_SIZE = 800


def latency_sketches(log: DataFrame) -> DataFrame:
    """One mergeable quantile sketch of latencies per minute and label."""
    return log.groupBy(F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute"), "label").agg(
        F.kll_sketch_agg_bigint("elapsed_ms", SKETCH_SIZE).alias("sketch"))


def latency_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Latency quantiles per period, for each label and in total, from the sketches of its minutes.

    ``period`` is any expression over ``minute``. The requests themselves are not read.
    """
    rows = sketches.select(period.alias("period"), F.explode(F.array("label", F.lit(TOTAL_LABEL))).alias("label"), "sketch")
    whole = rows.groupBy("period", "label").agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("s"))
    return whole.select(
        "period", "label", F.kll_sketch_get_n_bigint("s").alias("samples"),
        *[F.kll_sketch_get_quantile_bigint("s", F.lit(q)).alias(f"p{int(q * 100)}") for q in PERCENTILES],
    )


# ---------------------------------------------------------------------------
# DuckDB statements over a view ``request_log``.

_MEASURES_SQL = """CAST(count(*) AS BIGINT) AS samples, avg(CAST(elapsed_ms AS DOUBLE)) AS average,
       min(elapsed_ms) AS min, max(elapsed_ms) AS max,
       stddev_pop(CAST(elapsed_ms AS DOUBLE)) AS std_dev,
       100.0 * count(*) FILTER (WHERE NOT success) / count(*) AS error_pct"""
_SPAN_SQL = """(max(epoch_ms(ts) + elapsed_ms) - min(epoch_ms(ts))) / 1000.0"""

LOAD_TEST_SUMMARY_SQL = f"""
WITH g AS (
  SELECT label, {_MEASURES_SQL}, {_SPAN_SQL} AS span,
         sum(bytes_received) AS recv, sum(bytes_sent) AS sent,
         avg(CAST(bytes_received AS DOUBLE)) AS avg_bytes
  FROM request_log GROUP BY label
  UNION ALL
  SELECT 'TOTAL', {_MEASURES_SQL}, {_SPAN_SQL}, sum(bytes_received), sum(bytes_sent),
         avg(CAST(bytes_received AS DOUBLE))
  FROM request_log)
SELECT label, samples, average, min, max, std_dev, error_pct,
       CASE WHEN span > 0 THEN samples / span END AS throughput,
       CASE WHEN span > 0 THEN recv / 1024.0 / span END AS received_kb_per_sec,
       CASE WHEN span > 0 THEN sent / 1024.0 / span END AS sent_kb_per_sec,
       avg_bytes
FROM g
"""

LOAD_STEP_SUMMARY_SQL = f"""
WITH g AS (SELECT grp_threads, {_MEASURES_SQL}, {_SPAN_SQL} AS span,
                  count(*) FILTER (WHERE success) AS ok
           FROM request_log GROUP BY grp_threads)
SELECT grp_threads, samples, average, min, max, std_dev, error_pct,
       CASE WHEN span > 0 THEN samples / span END AS throughput,
       CASE WHEN span > 0 THEN ok / span END AS ok_throughput
FROM g
"""

FAILURE_BREAKDOWN_SQL = """
WITH a AS (SELECT label, count(*) AS n FROM request_log GROUP BY label)
SELECT f.label, f.response_code, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(*) AS DOUBLE) / any_value(a.n) AS share
FROM request_log f JOIN a ON f.label = a.label
WHERE NOT f.success GROUP BY f.label, f.response_code
"""

LATENCY_PER_MINUTE_SQL = """
SELECT date_trunc('minute', ts) AS window_start, label, CAST(count(*) AS BIGINT) AS samples,
       avg(CAST(elapsed_ms AS DOUBLE)) AS mean_elapsed,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS errors, max(elapsed_ms) AS max_elapsed
FROM request_log GROUP BY 1, 2
"""
