"""Publish the sales marts, the unified order view and the order tables as SQL tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import enrich, lake, marts
from shoplake.operators import orders as order_ops
from shoplake.plans import orders, sales
from shoplake.session import run_dir
from shoplake.sources.sinks import register_table
from shoplake.sources.tables import SCHEMAS, ddl_of, read_purchases, read_table, table_path

ALL_ORDERS_VIEW = "all_orders"


def publish(spark: SparkSession, database: str, marts_dir: str, purchases_path: str, lake_path: str) -> None:
    """Declare the marts, the purchase history, the order lake and the view over both.

    Publishing again after a rebuild shows the rebuilt rows. Tables that exist keep
    their definition, and no data is moved or removed.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, keys in sales.MART_LAYOUT.items():
        register_table(spark, f"{database}.{name}", sales.MART_SCHEMAS[name], f"{marts_dir}/{name}", keys)
    columns = ddl_of([(f.name, f.dataType.simpleString()) for f in SCHEMAS["purchases"]])
    register_table(spark, f"{database}.purchases", columns, purchases_path)
    orders.register_lake_table(spark, f"{database}.order_lake", lake_path)
    body = lake.ALL_ORDERS.format(purchases=f"{database}.purchases", lake_lines=f"{database}.order_lake")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{ALL_ORDERS_VIEW} AS {body}")


def published_years(spark: SparkSession, database: str) -> DataFrame:
    """Rows and revenue per published name and year, read by name."""
    out = None
    for name in [*sales.MART_LAYOUT, ALL_ORDERS_VIEW]:
        revenue = "revenue" if name == ALL_ORDERS_VIEW else "total_revenue"
        one = spark.table(f"{database}.{name}").groupBy(F.lit(name).alias("table_name"), "year").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(revenue).cast("decimal(38,4)").alias("total_revenue"))
        out = one if out is None else out.unionByName(one)
    return out


def publish_orders(spark: SparkSession, database: str, path: str, shop_orders: DataFrame,
                   order_items: DataFrame, buckets: int = 64) -> None:
    """Publish orders and their items as tables bucketed and sorted by order_id.

    Queries that join or group the two by order read them without a shuffle. A bucket
    should fit into an executor core's memory, so large shops need more of them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in {"shop_orders": shop_orders, "order_items": order_items}.items():
        (table.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
         .option("path", f"{path}/{name}").saveAsTable(f"{database}.{name}"))


def order_tables_publish(spark, data_dir, out_dir: str | None = None, database: str | None = None, buckets: int = 64):
    """Publish the order tables, then audit the stored totals from them."""
    out_dir = out_dir or run_dir(spark, "order_tables")
    database = database or f"orders_{uuid.uuid4().hex[:8]}"
    publish_orders(spark, database, out_dir, *[read_table(spark, data_dir, t) for t in ("shop_orders", "order_items")], buckets)
    return order_ops.order_total_audit(spark.table(f"{database}.shop_orders"), spark.table(f"{database}.order_items"))


def sales_tables_publish(spark, data_dir, out_dir: str | None = None, database: str | None = None):
    """Build marts and lake, publish them under a database of their own, and report by year."""
    out_dir = out_dir or run_dir(spark, "sales_tables")
    database = database or f"shop_{uuid.uuid4().hex[:8]}"
    sales.build_sales_marts(spark, read_purchases(spark, data_dir), f"{out_dir}/marts")
    lake_path = orders.first_sync(spark, data_dir, out_dir)
    publish(spark, database, f"{out_dir}/marts", table_path(data_dir, "purchases"), lake_path)
    return published_years(spark, database)


SALES_TABLES_PUBLISH_SQL = f"""
WITH lines AS (SELECT * FROM ({enrich.ENRICHED_LINES_SQL})),
t AS (SELECT 'daily_sales' AS table_name, year, total_revenue AS r FROM ({marts.DAILY_SALES_SQL})
      UNION ALL SELECT 'state_sales', year, total_revenue FROM ({marts.STATE_SALES_SQL})
      UNION ALL SELECT 'category_sales', year, total_revenue FROM ({marts.CATEGORY_SALES_SQL})
      UNION ALL SELECT 'sales_cube', year, total_revenue FROM ({marts.SALES_CUBE_SQL})
      UNION ALL SELECT 'all_orders', year, revenue FROM ({lake.ALL_ORDERS_VIEW_SQL}))
SELECT table_name, year, count(*) AS row_count, CAST(sum(r) AS DECIMAL(38,4)) AS total_revenue
FROM t GROUP BY table_name, year
"""
