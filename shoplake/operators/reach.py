"""Distinct customers of any period, from bitmaps that can be merged.

Counts of distinct customers cannot be added up: whoever buys in two months counts
twice. Bitmaps can be merged. Customers are numbered once, and each day and each
state's year gets a bit per customer, in buckets of a few thousand numbers. A longer
period's count follows from the bitmaps of its days, without reading any line again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.enrich import ENRICHED_LINES_SQL
from shoplake.operators.numbering import positions
from shoplake.session import saved


def customer_bitmaps(lines: DataFrame) -> DataFrame:
    """One bitmap per day and per (year, state), for each bucket of customers.

    Rows for days have no state, rows for states start on 1 January. Lines without a
    date or a customer do not count. Both kinds come from one pass over the lines.
    """
    bought = lines.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    numbers = positions(bought.select("customer_id").distinct(), [F.col("customer_id").asc()], position_col="number")
    year = F.make_date("year", F.lit(1), F.lit(1))
    groups = F.array(
        F.struct(F.lit("day").alias("period"), F.col("order_date").alias("starts"), F.lit(None).cast("string").alias("state")),
        F.struct(F.lit("year").alias("period"), year.alias("starts"), F.col("state").alias("state")),
    )
    rows = bought.select("customer_id", F.explode(groups).alias("g")).join(numbers, "customer_id")
    return saved(rows.groupBy("g.period", "g.starts", "g.state", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers")), "customer-bitmaps")


def merged(bitmaps: DataFrame, period: str, starts: Column) -> DataFrame:
    """Bitmaps of longer periods from those of days."""
    return bitmaps.where("period = 'day'").groupBy(
        F.lit(period).alias("period"), starts.cast("date").alias("starts"), "state", "bucket"
    ).agg(F.bitmap_or_agg("customers").alias("customers"))


def reach(bitmaps: DataFrame) -> DataFrame:
    """Distinct customers per day, month and year, and per state and year (state is null for all)."""
    longer = [merged(bitmaps, unit, F.trunc("starts", unit)) for unit in ("month", "year")]
    return bitmaps.unionByName(longer[0]).unionByName(longer[1]).groupBy("period", "starts", "state").agg(
        F.sum(F.bitmap_count("customers")).alias("customers"))


CUSTOMER_REACH_SQL = f"""
WITH lines AS (SELECT * FROM ({ENRICHED_LINES_SQL}) WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
periods AS (
  SELECT unnest(['day', 'month', 'year']) AS period, order_date, NULL AS state, customer_id FROM lines
  UNION ALL SELECT 'year', order_date, state, customer_id FROM lines)
SELECT period, CAST(date_trunc(period, order_date) AS DATE) AS starts, state,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM periods GROUP BY ALL
"""
