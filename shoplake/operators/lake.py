"""The order lake: conform synced order lines and report over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import calendar_parts, promo_week_flag, weekend_flag

# Columns of a lake line, in table order; year and month are also the folders.
LAKE_SCHEMA = (
    "order_item_id bigint, order_id bigint, order_ts timestamp_ntz, order_date date, "
    "year int, month int, day int, week int, quarter int, day_of_week int, is_weekend int, "
    "is_black_friday_week int, unit_price decimal(10,2), quantity int, revenue decimal(21,2), "
    "state string, category string, asin string, customer_id string, order_number string, "
    "status string, payment_status string, shipping_city string, shipping_country string, "
    "shipping_address_line1 string, shipping_postal_code string, total_amount decimal(10,2), "
    "product_title string, image_url string, data_source string, etl_timestamp timestamp_ntz"
)
LAKE_PARTITIONS = ["year", "month"]
CURRENT_ORDERS_CATEGORY = "CURRENT_ORDERS"
SYNC_SOURCE = "OLTP_SYNC"

ORDER_COLUMNS = ["order_id", "user_id", "order_number", "status", "payment_status",
                 "shipping_state", "shipping_city", "shipping_country",
                 "shipping_address_line1", "shipping_postal_code", "total_amount", "created_at"]
ITEM_COLUMNS = ["order_item_id", "order_id", "asin", "title", "price", "quantity",
                "image_url", "created_at"]


def lookback_start(as_of: dt.datetime, lookback_days: int = 1) -> dt.datetime:
    """Midnight of the day ``lookback_days`` before ``as_of``."""
    return dt.datetime.combine(as_of.date() - dt.timedelta(days=lookback_days), dt.time())


def select_new_rows(df: DataFrame, last_id: int, as_of: dt.datetime,
                    lookback_days: int = 1) -> DataFrame:
    """Rows past the saved mark, or created since the lookback start.

    Both sides compare a bare column with a literal, so the whole predicate is
    pushed into the scan (Parquet row-group statistics or a JDBC WHERE).
    """
    since = lookback_start(as_of, lookback_days)
    return df.where(
        (F.col("order_id") > F.lit(last_id))
        | (F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
    )


def conform_order_lines(orders: DataFrame, items: DataFrame, run_ts: Column) -> DataFrame:
    """Join orders to their items (inner) and shape each line for the lake."""
    o = orders.select(*ORDER_COLUMNS).withColumnRenamed("created_at", "order_ts")
    i = items.select(*[c for c in ITEM_COLUMNS if c != "created_at"])
    j = o.join(i, "order_id", "inner")
    ts = F.col("order_ts")
    d = F.to_date(ts)
    parts = calendar_parts(d)
    return j.select(
        "order_item_id", "order_id", "order_ts", d.alias("order_date"),
        *[parts[k].alias(k) for k in ("year", "month", "day", "week", "quarter")],
        F.dayofweek(d).alias("day_of_week"),
        weekend_flag(d).alias("is_weekend"),
        promo_week_flag(d).alias("is_black_friday_week"),
        F.col("price").alias("unit_price"),
        "quantity",
        (F.col("price") * F.col("quantity")).cast("decimal(21,2)").alias("revenue"),
        F.coalesce(F.col("shipping_state"), F.lit("UNKNOWN")).alias("state"),
        F.lit(CURRENT_ORDERS_CATEGORY).alias("category"),
        "asin",
        F.col("user_id").cast("string").alias("customer_id"),
        "order_number", "status", "payment_status",
        F.coalesce(F.col("shipping_city"), F.lit("UNKNOWN")).alias("shipping_city"),
        F.coalesce(F.col("shipping_country"), F.lit("US")).alias("shipping_country"),
        "shipping_address_line1", "shipping_postal_code", "total_amount",
        F.col("title").alias("product_title"),
        "image_url",
        F.lit(SYNC_SOURCE).alias("data_source"),
        run_ts.cast("timestamp_ntz").alias("etl_timestamp"),
    )


def new_lake_lines(orders: DataFrame, items: DataFrame, last_id: int, as_of: dt.datetime,
                   run_ts: Column) -> DataFrame:
    """Lines a sync run at ``as_of`` extracts for a saved mark ``last_id``."""
    return conform_order_lines(
        select_new_rows(orders, last_id, as_of), select_new_rows(items, last_id, as_of), run_ts
    )


def monthly_load_audit(lines: DataFrame, n: int = 12) -> DataFrame:
    """Lake lines by month: lines, revenue, distinct orders and customers, first/last time."""
    return (
        lines.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"),
            F.count_distinct("order_id").alias("unique_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.min("order_ts").alias("earliest_order"),
            F.max("order_ts").alias("latest_order"),
        )
        .orderBy(F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last())
        .limit(n)
    )


HISTORICAL_SOURCE = "HISTORICAL_CSV"
CURRENT_SOURCE = "CURRENT_OLTP"


# Spark SQL over two tables, so that a stored view can hold it as well.
ALL_ORDERS = f"""
SELECT CAST(order_date AS TIMESTAMP_NTZ) AS order_ts, unit_price, CAST(quantity AS DECIMAL(10,2)) AS quantity,
       state, category, asin, customer_id, year(order_date) AS year, month(order_date) AS month,
       day(order_date) AS day, CAST(unit_price * quantity AS DECIMAL(38,4)) AS revenue,
       '{HISTORICAL_SOURCE}' AS data_source
FROM {{purchases}}
UNION ALL
SELECT order_ts, unit_price, CAST(quantity AS DECIMAL(10,2)), state, '{CURRENT_ORDERS_CATEGORY}', asin,
       customer_id, year, month, day, CAST(revenue AS DECIMAL(38,4)), '{CURRENT_SOURCE}'
FROM {{lake_lines}}
"""


def all_orders(purchases: DataFrame, lake_lines: DataFrame) -> DataFrame:
    """Historical purchase lines (uncleaned) and lake lines in one twelve-column shape."""
    return purchases.sparkSession.sql(ALL_ORDERS, purchases=purchases, lake_lines=lake_lines)


def source_year_summary(all_orders_df: DataFrame) -> DataFrame:
    """Lines, revenue and distinct customers per data source and year."""
    return all_orders_df.groupBy("data_source", "year").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def partition_counts(lake: DataFrame) -> DataFrame:
    return lake.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------
# DuckDB statements over views shop_orders, order_items and purchases: the
# lines of a first sync into an empty lake (mark 0, as_of 2024-04-02 00:00).

FIRST_SYNC_LINES_SQL = """
SELECT i.order_item_id, o.order_id, o.created_at AS order_ts,
       CAST(o.created_at AS DATE) AS order_date,
       CAST(year(o.created_at) AS INTEGER) AS year, CAST(month(o.created_at) AS INTEGER) AS month,
       CAST(day(o.created_at) AS INTEGER) AS day, CAST(weekofyear(o.created_at) AS INTEGER) AS week,
       CAST(quarter(o.created_at) AS INTEGER) AS quarter,
       CAST(dayofweek(o.created_at) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(o.created_at) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN month(o.created_at) = 11 AND day(o.created_at) BETWEEN 22 AND 28 THEN 1 ELSE 0 END
         AS is_black_friday_week,
       i.price AS unit_price, i.quantity, CAST(i.price * i.quantity AS DECIMAL(21,2)) AS revenue,
       coalesce(o.shipping_state, 'UNKNOWN') AS state, 'CURRENT_ORDERS' AS category, i.asin,
       CAST(o.user_id AS VARCHAR) AS customer_id, o.order_number, o.status, o.payment_status,
       coalesce(o.shipping_city, 'UNKNOWN') AS shipping_city,
       coalesce(o.shipping_country, 'US') AS shipping_country,
       o.shipping_address_line1, o.shipping_postal_code, o.total_amount,
       i.title AS product_title, i.image_url, 'OLTP_SYNC' AS data_source
FROM (SELECT * FROM shop_orders
      WHERE order_id > 0 OR created_at >= TIMESTAMP '2024-04-01 00:00:00') o
JOIN (SELECT * FROM order_items
      WHERE order_id > 0 OR created_at >= TIMESTAMP '2024-04-01 00:00:00') i
  ON o.order_id = i.order_id
"""

MONTHLY_LOAD_AUDIT_SQL = f"""
WITH l AS ({FIRST_SYNC_LINES_SQL})
SELECT year, month, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       min(order_ts) AS earliest_order, max(order_ts) AS latest_order
FROM l GROUP BY year, month ORDER BY year DESC NULLS LAST, month DESC NULLS LAST LIMIT 12
"""

ALL_ORDERS_VIEW_SQL = f"""
WITH l AS ({FIRST_SYNC_LINES_SQL})
SELECT CAST(order_date AS TIMESTAMP) AS order_ts, unit_price, quantity, state, category, asin,
       customer_id, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day,
       CAST(unit_price * quantity AS DECIMAL(38,4)) AS revenue, 'HISTORICAL_CSV' AS data_source
FROM purchases
UNION ALL
SELECT order_ts, unit_price, CAST(quantity AS DECIMAL(10,2)), state, 'CURRENT_ORDERS', asin,
       customer_id, year, month, day, CAST(revenue AS DECIMAL(38,4)), 'CURRENT_OLTP'
FROM l
"""

SOURCE_YEAR_SUMMARY_SQL = f"""
WITH a AS ({ALL_ORDERS_VIEW_SQL})
SELECT data_source, year, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM a GROUP BY data_source, year
"""

LAKE_TABLE_REFRESH_SQL = f"""
WITH l AS ({FIRST_SYNC_LINES_SQL})
SELECT year, month, CAST(count(*) AS BIGINT) AS row_count FROM l GROUP BY year, month
"""

INCREMENTAL_ORDER_SYNC_SQL = f"""
SELECT order_item_id, order_id, order_ts, order_date, year, month, day, week, quarter,
       day_of_week, is_weekend, is_black_friday_week, unit_price, quantity, revenue, state,
       category, asin, customer_id, order_number, status, payment_status, shipping_city,
       shipping_country, shipping_address_line1, shipping_postal_code, total_amount,
       product_title, image_url, data_source, TIMESTAMP '2024-04-02 00:00:00' AS etl_timestamp
FROM ({FIRST_SYNC_LINES_SQL})
"""

ORDER_LAKE_CHANGES_SQL = f"""
SELECT l.order_item_id, l.order_id, l.year, l.month, l.revenue, l.status AS previous_status,
       CASE WHEN l.status IN ('pending', 'processing')
                 AND l.order_id IN (SELECT order_id FROM order_actions WHERE action = 'cancel')
            THEN 'cancelled' ELSE l.status END AS status
FROM ({INCREMENTAL_ORDER_SYNC_SQL}) l
WHERE l.order_id NOT IN (SELECT order_id FROM order_actions WHERE action = 'purge')
"""
