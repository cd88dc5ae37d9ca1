"""Purchase-history reports and the sales-marts job."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import enrich, marts, reach
from shoplake.session import run_dir
from shoplake.sources.sinks import read_parquet, write_partitioned
from shoplake.sources.tables import ddl_columns, read_purchases


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_purchases(read_purchases(spark, data_dir))


def purchase_lines_enriched(spark, data_dir):
    """Every purchase line, cleaned and enriched."""
    return _lines(spark, data_dir)


def daily_sales(spark, data_dir):
    return marts.daily_sales(_lines(spark, data_dir))


def state_sales(spark, data_dir):
    return marts.state_sales(_lines(spark, data_dir))


def category_sales(spark, data_dir):
    return marts.category_sales(_lines(spark, data_dir))


def sales_cube(spark, data_dir):
    return marts.sales_cube(_lines(spark, data_dir))


def weekend_sales_split(spark, data_dir):
    return marts.weekend_sales_split(_lines(spark, data_dir))


def promo_revenue_by_month(spark, data_dir):
    return marts.promo_revenue_by_month(marts.daily_sales(_lines(spark, data_dir)))


def promo_uplift(spark, data_dir):
    return marts.promo_uplift(_lines(spark, data_dir))


def state_promo_uplift(spark, data_dir):
    return marts.state_promo_uplift(_lines(spark, data_dir))


def promo_revenue_share(spark, data_dir):
    return marts.promo_revenue_share(_lines(spark, data_dir))


def sales_kpis(spark, data_dir):
    return marts.sales_kpis(_lines(spark, data_dir))


def peak_days(spark, data_dir):
    return marts.peak_days(_lines(spark, data_dir))


def top_selling_products(spark, data_dir):
    return marts.top_selling_products(_lines(spark, data_dir))


def approx_daily_customers(spark, data_dir):
    return marts.approx_daily_customers(read_purchases(spark, data_dir))


def customer_reach(spark, data_dir):
    """Distinct customers per day, month and year, and per state and year."""
    return reach.reach(reach.customer_bitmaps(_lines(spark, data_dir)))


def mart_consistency_check(spark, data_dir):
    lines = _lines(spark, data_dir)
    return marts.mart_consistency_check({
        "daily_sales": marts.daily_sales(lines),
        "state_sales": marts.state_sales(lines),
        "category_sales": marts.category_sales(lines),
        "sales_cube": marts.sales_cube(lines),
    })


# ---------------------------------------------------------------------------
# The batch job: purchase history -> four partitioned marts.

MART_LAYOUT = {
    "daily_sales": ["year", "month"],
    "state_sales": ["year"],
    "category_sales": ["year"],
    "sales_cube": ["year", "month"],
}


def build_sales_marts(spark: SparkSession, purchases: DataFrame, out_dir: str) -> dict[str, int]:
    """Rebuild the four marts under ``out_dir``, replacing earlier contents.

    Three scans of the (column-pruned) purchases feed the daily, state and
    cube marts; the category mart is rolled up from the written cube, whose
    measures are additive, instead of rescanning the lines. The distinct
    customer counts of the daily and state marts cannot be rolled up, so they
    keep their own scans. The marts are written at the same time, so that the
    last tasks of one leave no executor idle. Returns the number of purchase
    rows read.
    """
    read_obs = Observation("purchases_read")
    observed = enrich.enrich_purchases(purchases.observe(read_obs, F.count(F.lit(1)).alias("rows")))
    lines = enrich.enrich_purchases(purchases)

    def write(mart: DataFrame, name: str) -> None:
        write_partitioned(mart, f"{out_dir}/{name}", MART_LAYOUT[name])

    def write_cube() -> None:
        write(marts.sales_cube(lines), "sales_cube")
        write(marts.category_sales_from_cube(read_mart(spark, out_dir, "sales_cube")), "category_sales")

    with ThreadPoolExecutor(3) as pool:
        running = [
            pool.submit(write_cube), pool.submit(write, marts.state_sales(lines), "state_sales"),
            pool.submit(write, marts.daily_sales(observed), "daily_sales"),
        ]
        for job in running:
            job.result()
    return read_obs.get["rows"]


MART_SCHEMAS = {
    "daily_sales": "year int, month int, day int, is_black_friday_week int, order_count bigint, "
                   "total_quantity decimal(38,2), total_revenue decimal(38,4), "
                   "avg_order_value double, unique_customers bigint",
    "state_sales": "year int, state string, is_black_friday_week int, order_count bigint, "
                   "total_quantity decimal(38,2), total_revenue decimal(38,4), unique_customers bigint",
    "category_sales": "year int, category string, is_black_friday_week int, order_count bigint, "
                      "total_quantity decimal(38,2), total_revenue decimal(38,4)",
    "sales_cube": "year int, month int, week int, day int, is_black_friday_week int, state string, "
                  "category string, order_count bigint, total_quantity decimal(38,2), "
                  "total_revenue decimal(38,4), avg_order_value double",
}


def read_mart(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    ddl = MART_SCHEMAS[name]
    return read_parquet(spark, f"{out_dir}/{name}", ddl).select(*[n for n, _ in ddl_columns(ddl)])


def mart_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per written mart: rows, summed lines and summed revenue."""
    out = None
    for name in MART_LAYOUT:
        s = read_mart(spark, out_dir, name).agg(
            F.lit(name).alias("mart"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("total_revenue").cast("decimal(38,4)").alias("total_revenue"),
        )
        out = s if out is None else out.unionByName(s)
    return out


def sales_marts_job(spark, data_dir, out_dir: str | None = None):
    """Read the purchase history and rebuild the four marts; report what was written."""
    out_dir = out_dir or run_dir(spark, "sales_marts")
    rows = build_sales_marts(spark, read_purchases(spark, data_dir), out_dir)
    print(f"sales_marts_job: read {rows} purchase rows into {out_dir}")
    return mart_summary(spark, out_dir)


SALES_MARTS_JOB_SQL = f"""
WITH lines AS ({enrich.ENRICHED_LINES_SQL}),
d AS ({marts.DAILY_SALES_SQL}), s AS ({marts.STATE_SALES_SQL}),
c AS ({marts.CATEGORY_SALES_SQL}), q AS ({marts.SALES_CUBE_SQL})
SELECT 'daily_sales' AS mart, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(total_revenue) AS DECIMAL(38,4)) AS total_revenue FROM d
UNION ALL SELECT 'state_sales', count(*), sum(order_count), sum(total_revenue) FROM s
UNION ALL SELECT 'category_sales', count(*), sum(order_count), sum(total_revenue) FROM c
UNION ALL SELECT 'sales_cube', count(*), sum(order_count), sum(total_revenue) FROM q
"""
