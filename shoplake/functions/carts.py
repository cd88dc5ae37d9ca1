"""The cart rules as column expressions.

The shop's cart service applies commands one by one to a per-user cart that
vanishes 24 hours after its last successful change.

  add     refused when asin or title is null or empty, or price is null or 0;
          a new asin is appended (quantity 1 when null, addedAt = ts); a known
          asin adds the quantity and keeps its first price, title, image, time.
  update  refused without asin or quantity (missing_field) or when the asin is
          not in the cart (not_in_cart); quantity <= 0 removes the line.
  remove  refused when the asin is null or not in the cart (not_in_cart).
  clear   deletes the cart; get changes nothing.
Successful add, update and remove renew the expiry; refused commands do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_TYPE = ("struct<asin:string,title:string,price:decimal(10,2),image:string,"
             "quantity:int,addedAt:timestamp_ntz>")
ITEMS_TYPE = f"array<{ITEM_TYPE}>"
TTL_HOURS = 24

# What a command does to its product's line, whatever the cart holds: ADD leaves one,
# DROP leaves none, SET needs one. CLEAR empties the cart.
ADD, SET, DROP, CLEAR = "add", "set", "drop", "clear"
# Commands that are refused whatever the cart holds.
INVALID_ITEM, MISSING_FIELD = "invalid_item", "missing_field"
NOT_IN_CART = "not_in_cart"


def effect() -> Column:
    """What a command does, from its columns alone; null for reads."""
    action, asin, quantity = F.col("action"), F.col("asin"), F.col("quantity")
    whole = F.coalesce((asin != "") & (F.col("title") != "") & (F.col("price") != 0), F.lit(False))
    return (
        F.when(action == "add", F.when(whole, ADD).otherwise(INVALID_ITEM))
        .when(action == "update", F.when(asin.isNull() | quantity.isNull(), MISSING_FIELD).when(quantity <= 0, DROP).otherwise(SET))
        .when(action == "remove", DROP)
        .when(action == "clear", CLEAR)
    )


def empty_items() -> Column:
    return F.array().cast(ITEMS_TYPE)


def total_items(items: Column) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda a, i: a + i["quantity"])


def total_price(items: Column) -> Column:
    return F.aggregate(
        items, F.lit(0).cast("decimal(38,2)"),
        lambda a, i: (a + i["price"] * i["quantity"]).cast("decimal(38,2)"),
    )


def expires_at(updated: Column, ttl_hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(ttl_hours), updated)
