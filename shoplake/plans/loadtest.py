"""Load-test reports over the request log."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.operators import loadtest
from shoplake.session import saved
from shoplake.sources.tables import read_table


def _log(spark, data_dir):
    return read_table(spark, data_dir, "request_log")


def load_test_summary(spark, data_dir):
    return loadtest.load_test_summary(_log(spark, data_dir))


def load_step_summary(spark, data_dir):
    return loadtest.load_step_summary(_log(spark, data_dir))


def failure_breakdown(spark, data_dir):
    return loadtest.failure_breakdown(_log(spark, data_dir))


def latency_percentiles(spark, data_dir):
    return loadtest.latency_percentiles(_log(spark, data_dir))


def latency_by_quarter_hour(spark, data_dir):
    """How latency developed: quantiles per label and quarter of an hour, from stored sketches."""
    sketches = saved(loadtest.latency_sketches(_log(spark, data_dir)), "latency-sketches")
    return loadtest.latency_by_period(sketches, F.window("minute", "15 minutes")["start"])
