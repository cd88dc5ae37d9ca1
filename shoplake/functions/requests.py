"""The checkout request body: its fixed schema and per-item readings.

Numbers are read as text first and converted with ``try_cast``: a price sent
as the string "3.33" still counts, and a malformed value becomes null
instead of voiding the whole body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
SHIPPING_FIELDS = ["name", "email", "address", "city", "state", "zipCode", "country", "phone",
                   "paymentMethod"]
ITEM_FIELDS = ["product_id", "asin", "title", "quantity", "price", "image_url", "image"]

BODY_SCHEMA = T.StructType([
    T.StructField("total_amount", S),
    T.StructField("shipping", T.StructType([T.StructField(f, S) for f in SHIPPING_FIELDS])),
    T.StructField("items", T.ArrayType(T.StructType([T.StructField(f, S) for f in ITEM_FIELDS]))),
])

# Defaults of missing or empty shipping fields, by output column.
SHIPPING_DEFAULTS = {
    "shipping_name": ("name", "Guest User"),
    "shipping_email": ("email", "guest@example.com"),
    "shipping_address_line1": ("address", "N/A"),
    "shipping_city": ("city", "N/A"),
    "shipping_state": ("state", "N/A"),
    "shipping_postal_code": ("zipCode", "00000"),
    "shipping_country": ("country", "US"),
    "shipping_phone": ("phone", "N/A"),
    "payment_method": ("paymentMethod", "credit_card"),
}
DEFAULT_ITEM_TITLE = "Product"
GUEST_USER_ID = 1


def parse_body(body: Column) -> Column:
    return F.from_json(body, BODY_SCHEMA)


def is_json_object(body: Column) -> Column:
    """True when the body is one JSON object and nothing else.

    The JSON functions stop reading after the first value. Inside an array and
    as a member of an object, trailing text breaks the whole.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"k":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(alone & whole & F.json_object_keys(body).isNotNull(), F.lit(False))


def non_empty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def money(c: Column) -> Column:
    return c.try_cast("decimal(10,2)")


def item_asin(x: Column) -> Column:
    return F.coalesce(non_empty(x["product_id"]), non_empty(x["asin"]))


def item_quantity(x: Column) -> Column:
    return x["quantity"].try_cast("int")


def item_price(x: Column) -> Column:
    return money(x["price"])


def item_image(x: Column) -> Column:
    return F.coalesce(non_empty(x["image_url"]), non_empty(x["image"]))


def item_title(x: Column) -> Column:
    return F.coalesce(non_empty(x["title"]), F.lit(DEFAULT_ITEM_TITLE))
