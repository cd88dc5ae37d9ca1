"""Checkout ingestion: requests -> orders, items and a quarantine of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import checkout
from shoplake.session import run_dir
from shoplake.sources.sinks import read_if_exists, read_parquet
from shoplake.sources.tables import read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkout.parsed_requests(
        checkout.distinct_requests(read_table(spark, data_dir, "order_requests"))
    )


def request_items(spark, data_dir):
    return checkout.request_items(_parsed(spark, data_dir))


def checkout_totals(spark, data_dir):
    return checkout.checkout_totals(_parsed(spark, data_dir))


def rejected_order_requests(spark, data_dir):
    return checkout.rejected_requests(_parsed(spark, data_dir))


def ingest_requests(spark: SparkSession, raw: DataFrame, out_dir: str) -> None:
    """Decide every new request and append the decisions in one write.

    A written row holds a request's order, its items and any reasons for refusal
    together, so no crash can separate them. Requests already decided, refused ones
    included, are skipped: a rerun over the same or overlapping input adds nothing.
    """
    path = f"{out_dir}/requests"
    parsed = checkout.parsed_requests(checkout.distinct_requests(raw))
    done = read_if_exists(spark, path, parsed.schema)
    if done is not None:
        parsed = parsed.join(done.select("request_id"), "request_id", "left_anti")
    parsed.write.mode("append").parquet(path)


def ingested(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The orders, order_items and quarantine tables of all ingested requests."""
    decided = read_parquet(spark, f"{out_dir}/requests")
    return {
        "orders": checkout.accepted_orders(decided),
        "order_items": checkout.items_of_orders(decided),
        "quarantine": checkout.rejected_requests(decided),
    }


def checkout_order_ingest(spark, data_dir, out_dir: str | None = None):
    """Turn checkout requests into orders; returns the accepted orders."""
    out_dir = out_dir or run_dir(spark, "checkout_ingest")
    ingest_requests(spark, read_table(spark, data_dir, "order_requests"), out_dir)
    return ingested(spark, out_dir)["orders"]
