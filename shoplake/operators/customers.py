"""Customers and what they buy: account profiles, cohorts, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.orders import CANCELLED


def customer_profiles(users: DataFrame, addresses: DataFrame, orders: DataFrame,
                      items: DataFrame) -> DataFrame:
    """One row per account: order counts, spending, items bought and default address.

    Spending and items leave cancelled orders out. Of several default addresses the
    latest created one counts. Orders and items are summed per user before any join
    with the accounts, so a busy account costs no more than another.
    """
    active = F.col("status") != CANCELLED
    spending = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~active).alias("cancelled_orders"),
        F.sum(F.when(active, F.col("total_amount"))).cast("decimal(38,2)").alias("total_spent"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"),
    )
    quantities = items.groupBy("order_id").agg(F.sum("quantity").alias("quantity"))
    bought = orders.where(active).select("order_id", "user_id").join(quantities, "order_id").groupBy(
        "user_id").agg(F.sum("quantity").alias("items_bought"))
    home = addresses.where("is_default").groupBy("user_id").agg(
        F.max_by(F.struct("city", "state", "zip_code"), F.struct("created_at", "address_id")).alias("home"))
    return (
        users.select("user_id", "email", "full_name").join(spending, "user_id", "left")
        .join(bought, "user_id", "left").join(home, "user_id", "left")
        .fillna(0, ["orders", "cancelled_orders", "items_bought"])
        .select("user_id", "email", "full_name", "orders", "cancelled_orders",
                F.coalesce("total_spent", F.lit(0).cast("decimal(38,2)")).alias("total_spent"),
                "items_bought", "first_order_at", "last_order_at", "home.city", "home.state", "home.zip_code")
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: how many of its customers bought again.

    Each customer is reduced to the set of months with a purchase, which the calendar bounds.
    """
    months = purchases.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # One row per pair of months is left, and month 0 holds the whole cohort.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def bought_together(items: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` products that most orders hold together with it.

    Pairs are formed within an order, which has the size of one checkout, and counted
    in one direction; the counts then serve both products.
    """
    baskets = items.select("order_id", "asin").distinct()
    other = baskets.withColumnRenamed("asin", "companion_asin")
    pairs = (baskets.join(other, "order_id").where(F.col("asin") < F.col("companion_asin"))
             .groupBy("asin", "companion_asin").agg(F.count(F.lit(1)).alias("orders_together")))
    both = pairs.unionByName(pairs.select(F.col("companion_asin").alias("asin"),
                                          F.col("asin").alias("companion_asin"), "orders_together"))
    best = Window.partitionBy("asin").orderBy(F.col("orders_together").desc(), "companion_asin")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    holding = baskets.groupBy("asin").agg(F.count(F.lit(1)).alias("orders_holding"))
    return top.join(holding, "asin").select(
        "asin", "rank", "companion_asin", "orders_together",
        (F.col("orders_together") / F.col("orders_holding")).alias("confidence"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same answers.

CUSTOMER_PROFILES_SQL = """
SELECT u.user_id, u.email, u.full_name,
  (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.user_id) AS orders,
  (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.user_id AND status = 'cancelled')
    AS cancelled_orders,
  CAST(coalesce((SELECT sum(total_amount) FROM shop_orders o
                 WHERE o.user_id = u.user_id AND status <> 'cancelled'), 0) AS DECIMAL(38,2)) AS total_spent,
  CAST(coalesce((SELECT sum(i.quantity) FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
                 WHERE o.user_id = u.user_id AND status <> 'cancelled'), 0) AS BIGINT) AS items_bought,
  (SELECT min(created_at) FROM shop_orders o WHERE o.user_id = u.user_id) AS first_order_at,
  (SELECT max(created_at) FROM shop_orders o WHERE o.user_id = u.user_id) AS last_order_at,
  a.city, a.state, a.zip_code
FROM users u LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, address_id DESC) AS n
  FROM user_addresses WHERE is_default) a ON a.user_id = u.user_id AND a.n = 1
"""

COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM purchases
           WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM p GROUP BY customer_id),
s AS (SELECT c, count(*) AS n FROM f GROUP BY c)
SELECT CAST(f.c AS DATE) AS cohort_month, CAST(date_diff('month', f.c, p.m) AS INTEGER) AS months_since,
       any_value(s.n) AS cohort_size, count(*) AS active_customers, count(*) / any_value(s.n) AS retention
FROM p JOIN f USING (customer_id) JOIN s ON s.c = f.c GROUP BY f.c, p.m
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, asin FROM order_items),
c AS (SELECT x.asin, y.asin AS companion_asin, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.asin <> y.asin GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY orders_together DESC, companion_asin) AS rank
      FROM c)
SELECT asin, CAST(rank AS INTEGER) AS rank, companion_asin, orders_together,
       orders_together / (SELECT count(*) FROM b WHERE b.asin = r.asin) AS confidence
FROM r WHERE rank <= 5
"""
