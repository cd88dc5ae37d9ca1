"""Cleaning and enrichment of purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import calendar_parts, promo_week_flag, weekend_flag
from shoplake.functions.cleaning import clean_category, clean_state

ENRICHED_COLUMNS = [
    "order_date", "year", "month", "day", "week", "quarter",
    "is_black_friday_week", "unit_price", "quantity", "revenue", "state",
    "category", "title", "asin", "customer_id",
]


def enrich_purchases(purchases: DataFrame) -> DataFrame:
    """One enriched line per purchase row; repeated rows stay.

    Adds calendar parts, the promotion-week flag and line revenue
    (unit_price x quantity, no tax or discount), and standardises state and
    category. Everything is a projection, so it fuses into the scan's
    whole-stage code and column pruning still reaches the Parquet reader.
    """
    d = F.col("order_date")
    return purchases.select(
        d.alias("order_date"),
        *[c.alias(n) for n, c in calendar_parts(d).items()],
        promo_week_flag(d).alias("is_black_friday_week"),
        "unit_price",
        "quantity",
        (F.col("unit_price") * F.col("quantity")).cast("decimal(21,4)").alias("revenue"),
        clean_state(F.col("state")).alias("state"),
        clean_category(F.col("category")).alias("category"),
        "title",
        "asin",
        "customer_id",
    )


def with_weekend(lines: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Adds day_of_week (1 = Sunday) and is_weekend (1 on Saturday and Sunday)."""
    d = F.col(date_col)
    return lines.withColumns({"day_of_week": F.dayofweek(d), "is_weekend": weekend_flag(d)})


# DuckDB statement of the enriched lines, used as the common table of the
# purchase-mart checks.
ENRICHED_LINES_SQL = """
SELECT order_date,
       CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day,
       CAST(weekofyear(order_date) AS INTEGER) AS week,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CASE WHEN month(order_date) = 11 AND day(order_date) BETWEEN 22 AND 28
            THEN 1 ELSE 0 END AS is_black_friday_week,
       unit_price, quantity,
       CAST(unit_price * quantity AS DECIMAL(21,4)) AS revenue,
       coalesce(upper(trim(state, ' ')), 'Unknown') AS state,
       coalesce(category, 'Unknown') AS category,
       title, asin, customer_id
FROM purchases
"""

PURCHASE_LINES_ENRICHED_SQL = ENRICHED_LINES_SQL
