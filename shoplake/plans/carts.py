"""Cart reports from the cart command log."""

from __future__ import annotations

import datetime as dt

from shoplake.operators import carts
from shoplake.sources.tables import read_table

# The time the cart reports describe.
REPORT_AS_OF = dt.datetime(2024, 4, 1)


def _folded(spark, data_dir, as_of=REPORT_AS_OF):
    return carts.replay(read_table(spark, data_dir, "cart_events"), as_of)


def _live(events, as_of):
    return carts.carts_at(carts.replay(carts.of_recent_users(events, as_of), as_of), as_of)


def cart_replay(spark, data_dir, as_of=REPORT_AS_OF):
    return _live(read_table(spark, data_dir, "cart_events"), as_of)


def cart_totals(spark, data_dir, as_of=REPORT_AS_OF):
    events = read_table(spark, data_dir, "cart_events")
    return carts.cart_totals(events, _live(events, as_of))


def expired_carts(spark, data_dir, as_of=REPORT_AS_OF):
    return carts.expired_carts(_folded(spark, data_dir, as_of), as_of)


def cart_command_rejections(spark, data_dir, as_of=REPORT_AS_OF):
    return carts.command_rejections(_folded(spark, data_dir, as_of))


def cart_funnel_daily(spark, data_dir):
    """Carts begun, checked out and abandoned per day, over the whole command log."""
    judged = carts.segments(carts.distinct_events(read_table(spark, data_dir, "cart_events")))
    return carts.funnel(judged, read_table(spark, data_dir, "cart_checkouts"))
