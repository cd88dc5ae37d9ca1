"""Data-quality audits: declared constraints, references and unique keys.

Each audit reads its table once: every rule becomes one expression that
yields the rule's name when the row breaks it, and the non-null names are
exploded into rows. A check that evaluates to null passes, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "paid", "failed", "refunded")

# Declared NOT NULL columns per table.
NOT_NULL = {
    "shop_orders": ["order_id", "user_id", "order_number", "status", "total_amount",
                    "shipping_name", "shipping_email", "shipping_address_line1",
                    "shipping_city", "shipping_postal_code", "shipping_country",
                    "payment_method"],
    "order_items": ["order_item_id", "order_id", "asin", "title", "price", "quantity",
                    "subtotal"],
    "users": ["user_id", "email", "password_hash", "full_name"],
    "user_addresses": ["address_id", "user_id", "address_line1", "city", "state", "zip_code"],
}

# Declared maximum character counts of text columns per table.
MAX_LENGTH = {
    "shop_orders": {
        "order_number": 50, "status": 20, "currency": 3, "shipping_name": 255,
        "shipping_email": 255, "shipping_address_line1": 255, "shipping_address_line2": 255,
        "shipping_city": 100, "shipping_state": 100, "shipping_postal_code": 20,
        "shipping_country": 100, "shipping_phone": 50, "payment_method": 50,
        "payment_status": 20, "payment_transaction_id": 255,
    },
    "order_items": {"asin": 20, "title": 500},
    "users": {"email": 255, "password_hash": 255, "full_name": 255, "phone": 20},
    "user_addresses": {"address_line1": 255, "address_line2": 255, "city": 100, "state": 100,
                       "zip_code": 20},
}


def constraint_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, broken-condition) pairs of one table."""
    rules = [(f"{c}:not_null", F.col(c).isNull()) for c in NOT_NULL[table]]
    rules += [(f"{c}:length", F.char_length(F.col(c)) > n) for c, n in MAX_LENGTH[table].items()]
    if table == "shop_orders":
        rules.append(("status:allowed", ~F.col("status").isin(*ORDER_STATUSES)))
        rules.append(("payment_status:allowed", ~F.col("payment_status").isin(*PAYMENT_STATUSES)))
    if table == "order_items":
        rules.append(("quantity:positive", ~(F.col("quantity") > 0)))
        rules.append(("price:non_negative", ~(F.col("price") >= 0)))
        rules.append(("subtotal:non_negative", ~(F.col("subtotal") >= 0)))
    return rules


def violations_of(table: str, df: DataFrame) -> DataFrame:
    """One row per (row, broken rule) of one table, in a single pass."""
    key = df.columns[0]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in constraint_rules(table)]))
    return df.select(
        F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_id"),
        F.explode(broken).alias("rule"),
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        v = violations_of(name, df)
        out = v if out is None else out.unionByName(v)
    return out


def orphans(child: DataFrame, ref: str, parent: DataFrame, parent_key: str,
            relation: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    key = child.columns[0]
    parents = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull()).distinct()
    return child.where(F.col(ref).isNotNull()).join(parents, ref, "left_anti").select(
        F.lit(relation).alias("relation"), F.col(key).cast("string").alias("child_key"),
        F.col(ref).cast("string").alias("missing_value"),
    )


def fk_orphans(order_items: DataFrame, shop_orders: DataFrame, user_addresses: DataFrame,
               users: DataFrame, categories: DataFrame) -> DataFrame:
    return (
        orphans(order_items, "order_id", shop_orders, "order_id", "order_items.order_id")
        .unionByName(orphans(user_addresses, "user_id", users, "user_id",
                             "user_addresses.user_id"))
        .unionByName(orphans(categories, "parent_id", categories, "category_id",
                             "categories.parent_id"))
    )


def duplicates(df: DataFrame, column: str, label: str) -> DataFrame:
    """Values of ``column`` held by two or more rows; nulls never collide."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(label).alias("key_column"), F.col(column).alias("key_value"), "row_count")
    )


def duplicate_keys(products: DataFrame, shop_orders: DataFrame, users: DataFrame) -> DataFrame:
    return (
        duplicates(products, "asin", "products.asin")
        .unionByName(duplicates(shop_orders, "order_number", "shop_orders.order_number"))
        .unionByName(duplicates(users, "email", "users.email"))
    )


# ---------------------------------------------------------------------------
# DuckDB statements over views of the raw tables.


def _violation_selects() -> str:
    parts = []
    for table, cols in NOT_NULL.items():
        key = {"shop_orders": "order_id", "order_items": "order_item_id", "users": "user_id",
               "user_addresses": "address_id"}[table]
        for c in cols:
            parts.append(f"SELECT '{table}', {key}, '{c}:not_null' FROM {table} WHERE {c} IS NULL")
        for c, n in MAX_LENGTH[table].items():
            parts.append(f"SELECT '{table}', {key}, '{c}:length' FROM {table} WHERE length({c}) > {n}")
    st = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
    ps = ", ".join(f"'{s}'" for s in PAYMENT_STATUSES)
    parts += [
        f"SELECT 'shop_orders', order_id, 'status:allowed' FROM shop_orders WHERE status NOT IN ({st})",
        f"SELECT 'shop_orders', order_id, 'payment_status:allowed' FROM shop_orders "
        f"WHERE payment_status NOT IN ({ps})",
        "SELECT 'order_items', order_item_id, 'quantity:positive' FROM order_items WHERE NOT quantity > 0",
        "SELECT 'order_items', order_item_id, 'price:non_negative' FROM order_items WHERE NOT price >= 0",
        "SELECT 'order_items', order_item_id, 'subtotal:non_negative' FROM order_items "
        "WHERE NOT subtotal >= 0",
    ]
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT t AS table_name, CAST(r AS BIGINT) AS row_id, u AS rule FROM (
{_violation_selects()}
) v(t, r, u)
"""

FK_ORPHANS_SQL = """
SELECT 'order_items.order_id' AS relation, CAST(order_item_id AS VARCHAR) AS child_key,
       CAST(order_id AS VARCHAR) AS missing_value
FROM order_items WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'user_addresses.user_id', CAST(address_id AS VARCHAR), CAST(user_id AS VARCHAR)
FROM user_addresses WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'categories.parent_id', category_id, parent_id
FROM categories WHERE parent_id IS NOT NULL
  AND parent_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
"""

DUPLICATE_KEYS_SQL = """
SELECT 'products.asin' AS key_column, asin AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM products WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders.order_number', order_number, count(*)
FROM shop_orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1
UNION ALL
SELECT 'users.email', email, count(*)
FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""
