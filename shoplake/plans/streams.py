"""Streaming jobs run over a table folder until all present files are processed."""

from __future__ import annotations

from shoplake.session import run_dir
from shoplake.sources.tables import table_path
from shoplake.streaming import jobs


def latency_per_minute(spark, data_dir, work_dir: str | None = None):
    work_dir = work_dir or run_dir(spark, "latency_per_minute")
    return jobs.run_latency_per_minute(spark, table_path(data_dir, "request_log"), work_dir)


def daily_sales_stream(spark, data_dir, work_dir: str | None = None):
    work_dir = work_dir or run_dir(spark, "daily_sales_stream")
    return jobs.run_daily_sales(spark, table_path(data_dir, "purchases"), work_dir)


def order_request_stream(spark, data_dir, work_dir: str | None = None):
    work_dir = work_dir or run_dir(spark, "order_request_stream")
    return jobs.run_order_requests(spark, table_path(data_dir, "order_requests"), work_dir)


def cart_state_stream(spark, data_dir, work_dir: str | None = None):
    work_dir = work_dir or run_dir(spark, "cart_state_stream")
    return jobs.run_cart_state(spark, table_path(data_dir, "cart_events"), work_dir)
