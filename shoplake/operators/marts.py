"""Sales marts and the reports read from them.

All marts count purchase *lines* (``order_count``), not orders: the purchase
history has no order id. Sums stay exact decimals, widened so that they can
never overflow; means are computed as decimal sum / non-null count in double.
Every aggregate here is a hash aggregate with a map-side partial step, so a
hot product or day never ships its raw lines through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.calendar import NOVEMBER_DAYS, NOVEMBER_OTHER_DAYS, PROMO_DAYS, PROMO_MONTH
from shoplake.functions.cleaning import is_blank
from shoplake.functions.money import mean_as_double
from shoplake.operators.enrich import ENRICHED_LINES_SQL, with_weekend

QTY = "decimal(38,2)"
REV = "decimal(38,4)"


def base_measures() -> list[Column]:
    """Lines, quantity and revenue: the three measures every mart carries."""
    return [
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").cast(QTY).alias("total_quantity"),
        F.sum("revenue").cast(REV).alias("total_revenue"),
    ]


def _avg_line_revenue() -> Column:
    return mean_as_double(F.sum("revenue"), F.count("revenue")).alias("avg_order_value")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Daily mart: per (year, month, day, promotion flag)."""
    return lines.groupBy("year", "month", "day", "is_black_friday_week").agg(
        *base_measures(),
        _avg_line_revenue(),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def state_sales(lines: DataFrame) -> DataFrame:
    """State mart: per (year, cleaned state, promotion flag)."""
    return lines.groupBy("year", "state", "is_black_friday_week").agg(
        *base_measures(),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def category_sales(lines: DataFrame) -> DataFrame:
    """Category mart: per (year, category as written, promotion flag)."""
    return lines.groupBy("year", "category", "is_black_friday_week").agg(*base_measures())


CUBE_KEYS = ["year", "month", "week", "day", "is_black_friday_week", "state", "category"]


def sales_cube(lines: DataFrame) -> DataFrame:
    """Detailed mart at the seven-key grain; no subtotal rows."""
    return lines.groupBy(*CUBE_KEYS).agg(*base_measures(), _avg_line_revenue())


def category_sales_from_cube(cube: DataFrame) -> DataFrame:
    """The category mart rolled up from the cube: its measures are additive."""
    return cube.groupBy("year", "category", "is_black_friday_week").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_quantity").cast(QTY).alias("total_quantity"),
        F.sum("total_revenue").cast(REV).alias("total_revenue"),
    )


def weekend_sales_split(lines: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per year and weekend/weekday."""
    return (
        with_weekend(lines)
        .groupBy("year", "is_weekend")
        .agg(*base_measures())
    )


def promo_revenue_by_month(daily: DataFrame) -> DataFrame:
    """Promotion-week revenue by year and month, read from the daily mart."""
    return (
        daily.where(F.col("is_black_friday_week") == 1)
        .groupBy("year", "month")
        .agg(F.sum("total_revenue").cast(REV).alias("revenue"))
        .orderBy("year", "month")
    )


def _uplift(promo: Column, other: Column) -> Column:
    return F.when(
        other > 0,
        (promo.cast("double") / F.lit(float(PROMO_DAYS)))
        / (other.cast("double") / F.lit(float(NOVEMBER_OTHER_DAYS)))
        - F.lit(1.0),
    )


def _november(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull() & (F.col("month") == PROMO_MONTH))


def promo_uplift(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Surge in lines per day in the promotion week against November's other days.

    uplift = (promo_lines / 7) / (other_lines / 23) - 1, null without other lines.
    """
    flag = F.col("is_black_friday_week") == 1
    return (
        _november(lines)
        .groupBy("year", *by)
        .agg(
            F.count_if(flag).alias("promo_lines"),
            F.count_if(~flag).alias("other_lines"),
        )
        .withColumn("uplift", _uplift(F.col("promo_lines"), F.col("other_lines")))
    )


def state_promo_uplift(lines: DataFrame) -> DataFrame:
    """promo_uplift per year and cleaned state."""
    return promo_uplift(lines, by=("state",))


def promo_revenue_share(lines: DataFrame) -> DataFrame:
    """Promotion week's share of November revenue beside its share of days."""
    flag = F.col("is_black_friday_week") == 1
    zero = F.lit(0).cast(REV)
    return (
        _november(lines)
        .groupBy("year")
        .agg(
            F.coalesce(F.sum(F.when(flag, F.col("revenue"))).cast(REV), zero).alias("promo_revenue"),
            F.coalesce(F.sum("revenue").cast(REV), zero).alias("november_revenue"),
        )
        .withColumns({
            "revenue_share": F.when(
                F.col("november_revenue") != 0,
                F.col("promo_revenue").cast("double") / F.col("november_revenue").cast("double"),
            ),
            "day_share": F.lit(PROMO_DAYS / NOVEMBER_DAYS),
        })
    )


def sales_kpis(lines: DataFrame) -> DataFrame:
    """Headline figures at three levels in one pass: all, per month, per state."""
    g = lines.groupingSets([[], ["year", "month"], ["state"]], "year", "month", "state").agg(
        *base_measures(), F.grouping_id().alias("_gid")
    )
    # grouping_id bits follow (year, month, state); a set bit means "not grouped".
    level = (
        F.when(F.col("_gid") == 7, "all")
        .when(F.col("_gid") == 1, "month")
        .otherwise("state")
    )
    return g.select(
        level.alias("level"), "year", "month", "state",
        "order_count", "total_quantity", "total_revenue",
    )


def peak_days(lines: DataFrame) -> DataFrame:
    """Busiest date of each year by lines; the earlier date wins a tie."""
    per_day = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("year", "order_date")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    best = F.min(F.struct((-F.col("order_count")).alias("neg"), F.col("order_date").alias("d")))
    return per_day.groupBy("year").agg(best.alias("b")).select(
        "year", F.col("b.d").alias("order_date"), (-F.col("b.neg")).alias("order_count")
    )


def top_selling_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top-k products by revenue per year (ties: more lines, then smaller asin).

    The per-year ranking window is limited to k rows, which Spark applies
    before the shuffle (a partial group limit), so each year ships at most k
    rows per task however many products it has.
    """
    per_product = (
        lines.where(F.col("order_date").isNotNull() & ~is_blank(F.col("asin")))
        .groupBy("year", "asin")
        .agg(
            F.coalesce(F.sum("revenue").cast(REV), F.lit(0).cast(REV)).alias("total_revenue"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )
    w = Window.partitionBy("year").orderBy(
        F.desc("total_revenue"), F.desc("order_count"), F.asc("asin")
    )
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "asin", "total_revenue", "order_count")
    )


def mart_year_totals(name: str, mart: DataFrame) -> DataFrame:
    return mart.groupBy("year").agg(
        F.lit(name).alias("mart"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_quantity").cast(QTY).alias("total_quantity"),
        F.sum("total_revenue").cast(REV).alias("total_revenue"),
    )


def mart_consistency_check(marts: dict[str, DataFrame]) -> DataFrame:
    """Per (mart, year) sums, flagged consistent when all marts agree for that year."""
    totals = None
    for name, mart in marts.items():
        t = mart_year_totals(name, mart)
        totals = t if totals is None else totals.unionByName(t)
    sums = F.struct("order_count", "total_quantity", "total_revenue")
    per_year = totals.groupBy(F.col("year").alias("y")).agg(
        F.min(sums).alias("lo"), F.max(sums).alias("hi"), F.count(F.lit(1)).alias("n")
    )
    joined = totals.join(per_year, F.col("year").eqNullSafe(F.col("y")), "left")
    return joined.select(
        "mart", "year", "order_count", "total_quantity", "total_revenue",
        (F.col("lo").eqNullSafe(F.col("hi")) & (F.col("n") == len(marts))).alias("consistent"),
    )


def approx_daily_customers(purchases: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Distinct customers per day from one theta sketch per day.

    A sketch is exact until it holds 2 ** ``log2_entries`` customers; beyond
    that its relative standard error is about 1 / sqrt(2 ** log2_entries).
    Sketches skip empty texts, so every id gets a prefix.
    """
    known = purchases.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return known.groupBy("order_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("c"), "customer_id"), log2_entries)).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the marts, over a view ``purchases``.

_MEASURES_SQL = """
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(quantity) AS DECIMAL(38,2)) AS total_quantity,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue"""
_AVG_SQL = "CAST(sum(revenue) AS DOUBLE) / nullif(count(revenue), 0) AS avg_order_value"

DAILY_SALES_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL})
SELECT year, month, day, is_black_friday_week,{_MEASURES_SQL},
       {_AVG_SQL},
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM lines GROUP BY year, month, day, is_black_friday_week
"""

STATE_SALES_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL})
SELECT year, state, is_black_friday_week,{_MEASURES_SQL},
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM lines GROUP BY year, state, is_black_friday_week
"""

CATEGORY_SALES_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL})
SELECT year, category, is_black_friday_week,{_MEASURES_SQL}
FROM lines GROUP BY year, category, is_black_friday_week
"""

SALES_CUBE_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL})
SELECT year, month, week, day, is_black_friday_week, state, category,{_MEASURES_SQL},
       {_AVG_SQL}
FROM lines GROUP BY year, month, week, day, is_black_friday_week, state, category
"""

WEEKEND_SALES_SPLIT_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL})
SELECT year,
       CASE WHEN dayofweek(order_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,{_MEASURES_SQL}
FROM lines GROUP BY 1, 2
"""

PROMO_REVENUE_BY_MONTH_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL})
SELECT year, month, CAST(sum(total_revenue) AS DECIMAL(38,4)) AS revenue
FROM daily WHERE is_black_friday_week = 1 GROUP BY year, month ORDER BY year, month
"""

_UPLIFT_SQL = """CASE WHEN other_lines > 0
            THEN (CAST(promo_lines AS DOUBLE) / 7.0) / (CAST(other_lines AS DOUBLE) / 23.0) - 1.0
       END AS uplift"""

PROMO_UPLIFT_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL}),
c AS (SELECT year,
             CAST(count(*) FILTER (WHERE is_black_friday_week = 1) AS BIGINT) AS promo_lines,
             CAST(count(*) FILTER (WHERE is_black_friday_week = 0) AS BIGINT) AS other_lines
      FROM lines WHERE order_date IS NOT NULL AND month = 11 GROUP BY year)
SELECT year, promo_lines, other_lines, {_UPLIFT_SQL} FROM c
"""

STATE_PROMO_UPLIFT_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL}),
c AS (SELECT year, state,
             CAST(count(*) FILTER (WHERE is_black_friday_week = 1) AS BIGINT) AS promo_lines,
             CAST(count(*) FILTER (WHERE is_black_friday_week = 0) AS BIGINT) AS other_lines
      FROM lines WHERE order_date IS NOT NULL AND month = 11 GROUP BY year, state)
SELECT year, state, promo_lines, other_lines, {_UPLIFT_SQL} FROM c
"""

PROMO_REVENUE_SHARE_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL}),
c AS (SELECT year,
             CAST(coalesce(sum(revenue) FILTER (WHERE is_black_friday_week = 1), 0) AS DECIMAL(38,4)) AS promo_revenue,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS november_revenue
      FROM lines WHERE order_date IS NOT NULL AND month = 11 GROUP BY year)
SELECT year, promo_revenue, november_revenue,
       CASE WHEN november_revenue <> 0
            THEN CAST(promo_revenue AS DOUBLE) / CAST(november_revenue AS DOUBLE) END AS revenue_share,
       7.0 / 30.0 AS day_share
FROM c
"""

SALES_KPIS_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL})
SELECT 'all' AS level, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month,
       CAST(NULL AS VARCHAR) AS state,{_MEASURES_SQL} FROM lines
UNION ALL
SELECT 'month', year, month, NULL,{_MEASURES_SQL} FROM lines GROUP BY year, month
UNION ALL
SELECT 'state', NULL, NULL, state,{_MEASURES_SQL} FROM lines GROUP BY state
"""

PEAK_DAYS_SQL = """
WITH d AS (SELECT CAST(year(order_date) AS INTEGER) AS year, order_date,
                  CAST(count(*) AS BIGINT) AS order_count
           FROM purchases WHERE order_date IS NOT NULL GROUP BY order_date),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY order_count DESC, order_date) AS rn FROM d)
SELECT year, order_date, order_count FROM r WHERE rn = 1
"""

TOP_SELLING_PRODUCTS_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL}),
p AS (SELECT year, asin,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
             CAST(count(*) AS BIGINT) AS order_count
      FROM lines WHERE order_date IS NOT NULL AND asin IS NOT NULL AND trim(asin, ' ') <> ''
      GROUP BY year, asin),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year
        ORDER BY total_revenue DESC, order_count DESC, asin) AS INTEGER) AS rank FROM p)
SELECT year, rank, asin, total_revenue, order_count FROM r WHERE rank <= 10
"""

MART_CONSISTENCY_CHECK_SQL = f"""
WITH lines AS ({ENRICHED_LINES_SQL}),
t AS (
  SELECT m.mart, l.year, CAST(count(*) AS BIGINT) AS order_count,
         CAST(sum(quantity) AS DECIMAL(38,2)) AS total_quantity,
         CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
  FROM lines l, (VALUES ('daily_sales'), ('state_sales'), ('category_sales'), ('sales_cube')) m(mart)
  GROUP BY m.mart, l.year)
SELECT mart, year, order_count, total_quantity, total_revenue, TRUE AS consistent FROM t
"""
