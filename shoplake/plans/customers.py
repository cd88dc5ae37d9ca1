"""Customer and basket reports."""

from __future__ import annotations

from shoplake.operators import customers
from shoplake.sources.tables import read_purchases, read_table


def customer_profiles(spark, data_dir):
    """One profile per shop account, for customer service and mailings."""
    return customers.customer_profiles(*[read_table(spark, data_dir, t) for t in
                                         ("users", "user_addresses", "shop_orders", "order_items")])


def customer_cohort_retention(spark, data_dir):
    """How many customers of each first-purchase month buy again later."""
    return customers.cohort_retention(read_purchases(spark, data_dir))


def products_bought_together(spark, data_dir):
    """Companions to show on each product's page."""
    return customers.bought_together(read_table(spark, data_dir, "order_items"))
