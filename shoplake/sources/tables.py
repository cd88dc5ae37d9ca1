"""Typed readers of the shop's raw tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Readers pass an explicit schema so that a scan never infers types
and a file with a wrong type fails loudly instead of drifting.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("order_date", T.DateType()), ("unit_price", MONEY),
        ("quantity", T.DecimalType(10, 2)), ("state", T.StringType()),
        ("title", T.StringType()), ("asin", T.StringType()),
        ("category", T.StringType()), ("customer_id", T.StringType()),
    ),
    "products": _schema(
        ("product_id", T.LongType()), ("asin", T.StringType()),
        ("title", T.StringType()), ("category_id", T.StringType()),
        ("base_price", MONEY), ("image_url", T.StringType()),
        ("description", T.StringType()), ("is_available", T.BooleanType()),
        ("created_at", TS),
    ),
    "categories": _schema(
        ("category_id", T.StringType()), ("category_name", T.StringType()),
        ("parent_id", T.StringType()), ("description", T.StringType()),
        ("created_at", TS),
    ),
    "users": _schema(
        ("user_id", T.LongType()), ("email", T.StringType()),
        ("password_hash", T.StringType()), ("full_name", T.StringType()),
        ("phone", T.StringType()), ("created_at", TS), ("last_login", TS),
        ("is_active", T.BooleanType()),
    ),
    "user_addresses": _schema(
        ("address_id", T.LongType()), ("user_id", T.LongType()),
        ("address_line1", T.StringType()), ("address_line2", T.StringType()),
        ("city", T.StringType()), ("state", T.StringType()),
        ("zip_code", T.StringType()), ("is_default", T.BooleanType()),
        ("created_at", TS),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()), ("user_id", T.LongType()),
        ("order_number", T.StringType()), ("status", T.StringType()),
        ("total_amount", MONEY), ("currency", T.StringType()),
        ("shipping_name", T.StringType()), ("shipping_email", T.StringType()),
        ("shipping_address_line1", T.StringType()),
        ("shipping_address_line2", T.StringType()),
        ("shipping_city", T.StringType()), ("shipping_state", T.StringType()),
        ("shipping_postal_code", T.StringType()),
        ("shipping_country", T.StringType()), ("shipping_phone", T.StringType()),
        ("payment_method", T.StringType()), ("payment_status", T.StringType()),
        ("payment_transaction_id", T.StringType()), ("created_at", TS),
        ("updated_at", TS),
    ),
    "order_items": _schema(
        ("order_item_id", T.LongType()), ("order_id", T.LongType()),
        ("asin", T.StringType()), ("title", T.StringType()), ("price", MONEY),
        ("quantity", T.IntegerType()), ("subtotal", MONEY),
        ("image_url", T.StringType()), ("created_at", TS),
    ),
    "order_requests": _schema(
        ("request_id", T.StringType()), ("user_id", T.LongType()),
        ("ts", TS), ("body", T.StringType()),
    ),
    "cart_checkouts": _schema(
        ("checkout_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()),
        ("clear_event_id", T.LongType()), ("status_code", T.IntegerType()),
    ),
    "cart_events": _schema(
        ("event_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()),
        ("action", T.StringType()), ("asin", T.StringType()),
        ("title", T.StringType()), ("price", MONEY), ("image", T.StringType()),
        ("quantity", T.IntegerType()),
    ),
    "order_actions": _schema(
        ("action_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()),
        ("order_id", T.LongType()), ("action", T.StringType()),
    ),
    "request_log": _schema(
        ("ts", TS), ("elapsed_ms", T.LongType()), ("label", T.StringType()),
        ("response_code", T.StringType()), ("thread_name", T.StringType()),
        ("success", T.BooleanType()), ("failure_message", T.StringType()),
        ("bytes_received", T.LongType()), ("bytes_sent", T.LongType()),
        ("grp_threads", T.IntegerType()), ("all_threads", T.IntegerType()),
        ("url", T.StringType()), ("latency_ms", T.LongType()),
        ("connect_ms", T.LongType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a ``name type, name type`` schema string."""
    parts = re.split(r",\s*(?![^()]*\))", ddl.strip())
    return [tuple(p.strip().split(None, 1)) for p in parts if p.strip()]


def ddl_of(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{n} {t}" for n, t in columns)


# Header names of the purchase export and the columns they fill.
PURCHASE_HEADERS = {
    "Order Date": "order_date",
    "Purchase Price Per Unit": "unit_price",
    "Quantity": "quantity",
    "Shipping Address State": "state",
    "Title": "title",
    "ASIN": "asin",
    "ASIN/ISBN": "asin",
    "Category": "category",
    "Survey ResponseID": "customer_id",
}


def read_purchases_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE",
                       date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read the purchase-history CSV export, finding columns by header name.

    Columns may stand in any order, the same in all files, and further ones
    are ignored; a missing one raises ValueError. A field holding a doubled
    quote, a comma or a line break stays one field. ``mode="FAILFAST"``
    makes one unparseable value fail the whole read, as a typed staging load
    must; the default turns such values into nulls.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    headers = reader.csv(path).columns
    kinds = {f.name: f.dataType for f in SCHEMAS["purchases"]}
    found = [PURCHASE_HEADERS.get(h.strip(), f"_other_{i}") for i, h in enumerate(headers)]
    if missing := [name for name in kinds if name not in found]:
        raise ValueError(f"the export at {path} lacks {', '.join(missing)}")
    schema = T.StructType([T.StructField(name, kinds.get(name, T.StringType())) for name in found])
    rows = (
        reader.schema(schema)
        .option("enforceSchema", True)
        .option("mode", mode)
        .option("dateFormat", date_format)
        .csv(path)
    )
    return rows.select(*kinds)


def read_order_table(spark: SparkSession, url: str, table: str, properties: dict,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None,
                     fetch_size: int = 1000) -> DataFrame:
    """Read an order table over JDBC, in parallel slices of ``partition_column``.

    Filters and column selections applied to the result are pushed into the
    database's WHERE and SELECT by Spark's JDBC source, so the extract reads
    only new rows (see ``operators.lake.select_new_rows``).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", fetch_size)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
