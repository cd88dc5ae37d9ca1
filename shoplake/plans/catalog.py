"""Catalog build job, storefront queries and catalog reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import catalog
from shoplake.session import run_dir
from shoplake.sources.sinks import read_parquet
from shoplake.sources.tables import SCHEMAS, read_purchases, read_table


def _products(spark, data_dir):
    return read_table(spark, data_dir, "products")


def latest_purchase_per_product(spark, data_dir):
    return catalog.latest_per_product(read_purchases(spark, data_dir))


def listable_products(spark, data_dir):
    return catalog.listable_products(_products(spark, data_dir))


def category_price_stats(spark, data_dir):
    return catalog.category_price_stats(_products(spark, data_dir))


def catalog_summary(spark, data_dir):
    return catalog.catalog_summary(_products(spark, data_dir))


def category_counts(spark, data_dir):
    return catalog.category_counts(_products(spark, data_dir))


def browse_category(spark, data_dir, category="KITCHEN_TOOL", sort="price_desc", page=2, limit=20):
    return catalog.browse_category(_products(spark, data_dir), category, sort, page, limit)


def list_products_page(spark, data_dir, page=2, limit=30):
    return catalog.list_products_page(_products(spark, data_dir), page, limit)


def featured_products(spark, data_dir):
    return catalog.featured_products(_products(spark, data_dir))


def search_products(spark, data_dir, q="LAMP", page=1, limit=20):
    return catalog.search_products(_products(spark, data_dir), q, page, limit)


def page_totals(spark, data_dir, limit=20):
    return catalog.page_totals(_products(spark, data_dir), limit)


def category_pages(spark, data_dir, limit=20):
    return catalog.category_pages(_products(spark, data_dir), limit)


def product_details_lookup(spark, data_dir):
    return catalog.product_details_lookup(
        read_table(spark, data_dir, "order_items"), _products(spark, data_dir)
    )


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


# ---------------------------------------------------------------------------
# Catalog build: purchases -> typed staging copy -> products table.


def load_staging(purchases: DataFrame, path: str) -> int:
    """Replace the staging copy with the purchase lines, cast strictly.

    Casts run under ANSI rules, so one unparseable value fails the load
    instead of silently becoming null. Returns the number of staged rows.
    """
    schema = SCHEMAS["purchases"]
    typed = purchases.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    typed.write.mode("overwrite").parquet(path)
    spark = purchases.sparkSession
    return read_parquet(spark, path, schema).count()


def build_catalog(spark: SparkSession, purchases: DataFrame, out_dir: str,
                  built_at: dt.datetime | None = None) -> dict[str, int]:
    """Stage the purchases, derive one product per code and replace the catalog."""
    built_at = built_at or _now()
    staged = load_staging(purchases, f"{out_dir}/staging")
    staging = read_parquet(spark, f"{out_dir}/staging", SCHEMAS["purchases"])
    latest = catalog.latest_per_product(staging)
    products = catalog.products_from_lines(latest, F.lit(built_at).cast("timestamp_ntz"))
    products.write.mode("overwrite").parquet(f"{out_dir}/products")
    written = read_parquet(spark, f"{out_dir}/products").count()
    return {"staging_loaded": staged, "products_written": written}


def catalog_build(spark, data_dir, out_dir: str | None = None, built_at=None):
    """Rebuild the product catalog from the purchase history; returns the new table."""
    out_dir = out_dir or run_dir(spark, "catalog_build")
    counts = build_catalog(spark, read_purchases(spark, data_dir), out_dir, built_at)
    print(f"catalog_build: {counts}")
    return read_parquet(spark, f"{out_dir}/products", SCHEMAS["products"])


def purchase_load_counts(spark, data_dir, out_dir: str | None = None):
    """Row counts at each load stage: read, staged, products written."""
    out_dir = out_dir or run_dir(spark, "purchase_load_counts")
    purchases = read_purchases(spark, data_dir)
    read_rows = purchases.count()
    counts = build_catalog(spark, purchases, out_dir)
    rows = [("purchases_read", read_rows), ("staging_loaded", counts["staging_loaded"]),
            ("products_written", counts["products_written"])]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def category_upsert(spark, data_dir, out_dir: str | None = None, run_at=None):
    """Insert categories the catalog uses but the table lacks; write the new table."""
    out_dir = out_dir or run_dir(spark, "category_upsert")
    run_at = run_at or _now()
    table = catalog.category_upsert(
        read_table(spark, data_dir, "categories"), _products(spark, data_dir),
        F.lit(run_at).cast("timestamp_ntz"),
    )
    table.write.mode("overwrite").parquet(f"{out_dir}/categories")
    return read_parquet(spark, f"{out_dir}/categories", SCHEMAS["categories"])


def catalog_price_drift(spark, data_dir):
    """How each product's purchase price moved from year to year."""
    return catalog.price_drift(read_purchases(spark, data_dir))
