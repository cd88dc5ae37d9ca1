"""Checkout requests: parse, validate all or nothing, and derive orders and items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import requests as rq
from shoplake.functions.calendar import epoch_millis

# Reasons a checkout request cannot become an order, in report order.
REASONS = ["invalid_json", "total_missing", "items_missing", "quantity_not_positive",
           "price_invalid", "asin_missing"]
STREAM_SOURCE = "CHECKOUT_STREAM"


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per request_id, timed by its earliest copy (resends share the body)."""
    return raw.groupBy("request_id").agg(
        F.min("ts").alias("created_at"),
        F.min_by("body", "ts").alias("body"),
        F.min_by("user_id", "ts").alias("user_id"),
    )


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Adds ``valid`` (body is a JSON object), the parsed body ``j`` and ``reasons``."""
    j = F.col("j")
    items = j["items"]
    valid = rq.is_json_object(F.col("body"))
    checks = [
        ("total_missing", rq.money(j["total_amount"]).isNull()),
        ("items_missing", items.isNull()),
        ("quantity_not_positive",
         F.exists(items, lambda x: F.coalesce(rq.item_quantity(x) <= 0, F.lit(True)))),
        ("price_invalid",
         F.exists(items, lambda x: F.coalesce(rq.item_price(x) < 0, F.lit(True)))),
        ("asin_missing", F.exists(items, lambda x: rq.item_asin(x).isNull())),
    ]
    reasons = F.when(~valid, F.array(F.lit("invalid_json"))).otherwise(
        F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))
    )
    return (
        requests.withColumn("valid", valid)
        .withColumn("j", rq.parse_body(F.col("body")))
        .withColumn("reasons", reasons)
    )


def order_number(created_at, request_id):
    """ORD-<epoch ms>-<up to 9 upper-case base-36 characters from the request id>.

    The suffix is a hash of the request id, so a retried request gets the same
    number and different requests get different ones.
    """
    suffix = F.upper(F.conv(F.substring(F.md5(request_id), 1, 11), 16, 36))
    return F.concat(F.lit("ORD-"), epoch_millis(created_at).cast("string"), F.lit("-"), suffix)


def accepted_orders(parsed: DataFrame) -> DataFrame:
    """One order per accepted request, with shipping defaults applied."""
    j = F.col("j")
    ship = j["shipping"]
    cols = [
        "request_id",
        F.coalesce(F.col("user_id"), F.lit(rq.GUEST_USER_ID)).cast("bigint").alias("user_id"),
        order_number(F.col("created_at"), F.col("request_id")).alias("order_number"),
        F.lit("pending").alias("status"), F.lit("pending").alias("payment_status"),
        F.lit("USD").alias("currency"),
        rq.money(j["total_amount"]).alias("total_amount"),
    ]
    for out, (field, default) in rq.SHIPPING_DEFAULTS.items():
        if out == "payment_method":
            continue
        cols.append(F.coalesce(rq.non_empty(ship[field]), F.lit(default)).alias(out))
    field, default = rq.SHIPPING_DEFAULTS["payment_method"]
    cols.append(F.coalesce(rq.non_empty(ship[field]), F.lit(default)).alias("payment_method"))
    cols += [F.size(j["items"]).cast("int").alias("item_count"), "created_at"]
    return parsed.where(F.col("valid") & (F.size("reasons") == 0)).select(*cols)


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """One row per (request, reason) of every request that cannot become an order."""
    return parsed.select("request_id", F.explode("reasons").alias("reason"))


def request_items(parsed: DataFrame) -> DataFrame:
    """One row per requested item, defaults applied; invalid items kept."""
    exploded = parsed.where(F.col("valid")).select(
        "request_id", F.posexplode(F.col("j")["items"]).alias("line_no", "x")
    )
    x = F.col("x")
    price, qty = rq.item_price(x), rq.item_quantity(x)
    return exploded.select(
        "request_id", F.col("line_no").cast("int").alias("line_no"),
        rq.item_asin(x).alias("asin"), rq.item_title(x).alias("title"),
        qty.alias("quantity"), price.alias("price"), rq.item_image(x).alias("image_url"),
        (price * qty).cast("decimal(21,2)").alias("subtotal"),
    )


def checkout_totals(parsed: DataFrame, tax_rate: str = "0.10") -> DataFrame:
    """Recomputed subtotal, tax and total of each parseable checkout vs the client's total."""
    j = F.col("j")
    zero = F.lit(0).cast("decimal(38,2)")
    subtotal = F.aggregate(
        j["items"], zero,
        lambda acc, x: (acc + F.coalesce(rq.item_price(x), F.lit(0))
                        * F.coalesce(rq.item_quantity(x), F.lit(0))).cast("decimal(38,2)"),
    )
    rate = F.lit(tax_rate).cast("decimal(3,2)")
    return (
        parsed.where(F.col("valid") & j["items"].isNotNull())
        .select("request_id", subtotal.alias("subtotal"),
                rq.money(j["total_amount"]).alias("client_total"))
        .select(
            "request_id", "subtotal",
            F.round(F.col("subtotal") * rate, 2).cast("decimal(38,2)").alias("tax"),
            F.round(F.col("subtotal") * (F.lit(1) + rate), 2).cast("decimal(38,2)").alias("total"),
            "client_total",
        )
        .withColumn("matches", F.col("client_total") == F.col("total"))
    )


def stream_lines(parsed: DataFrame) -> DataFrame:
    """Lake lines of accepted requests: one per item, timed by the request."""
    ok = parsed.where(F.col("valid") & (F.size("reasons") == 0))
    exploded = ok.select(
        "request_id", "user_id", "created_at", F.posexplode(F.col("j")["items"]).alias("line_no", "x")
    )
    x = F.col("x")
    price, qty = rq.item_price(x), rq.item_quantity(x)
    return exploded.select(
        "request_id", F.col("line_no").cast("int").alias("line_no"),
        F.coalesce(F.col("user_id"), F.lit(rq.GUEST_USER_ID)).cast("bigint").alias("user_id"),
        F.col("created_at").alias("order_ts"),
        F.year("created_at").alias("year"), F.month("created_at").alias("month"),
        rq.item_asin(x).alias("asin"), rq.item_title(x).alias("product_title"),
        qty.alias("quantity"), price.alias("unit_price"),
        (price * qty).cast("decimal(21,2)").alias("revenue"),
        F.lit(STREAM_SOURCE).alias("data_source"),
    )


def items_of_orders(parsed: DataFrame) -> DataFrame:
    """Items of accepted requests, keyed by request and position."""
    ok = parsed.where(F.col("valid") & (F.size("reasons") == 0))
    return request_items(ok)


# ---------------------------------------------------------------------------
# DuckDB statements over a view ``order_requests``.

_BODY_JSON_SHAPE = (
    '{"total_amount":"VARCHAR","shipping":{"name":"VARCHAR","email":"VARCHAR",'
    '"address":"VARCHAR","city":"VARCHAR","state":"VARCHAR","zipCode":"VARCHAR",'
    '"country":"VARCHAR","phone":"VARCHAR","paymentMethod":"VARCHAR"},'
    '"items":[{"product_id":"VARCHAR","asin":"VARCHAR","title":"VARCHAR","quantity":"VARCHAR",'
    '"price":"VARCHAR","image_url":"VARCHAR","image":"VARCHAR"}]}'
)

PARSED_REQUESTS_SQL = f"""
WITH r AS (SELECT request_id, min(ts) AS created_at, arg_min(body, ts) AS body,
                  arg_min(user_id, ts) AS user_id
           FROM order_requests GROUP BY request_id),
v AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE)
                AS valid FROM r),
p AS (SELECT *, CASE WHEN valid THEN json_transform(body, '{_BODY_JSON_SHAPE}') END AS j FROM v)
SELECT *,
  CASE WHEN NOT valid THEN ['invalid_json'] ELSE list_filter([
    CASE WHEN TRY_CAST(j.total_amount AS DECIMAL(10,2)) IS NULL THEN 'total_missing' END,
    CASE WHEN j.items IS NULL THEN 'items_missing' END,
    CASE WHEN list_bool_or(list_transform(j.items,
         lambda x: coalesce(TRY_CAST(x.quantity AS INTEGER) <= 0, TRUE))) THEN 'quantity_not_positive' END,
    CASE WHEN list_bool_or(list_transform(j.items,
         lambda x: coalesce(TRY_CAST(x.price AS DECIMAL(10,2)) < 0, TRUE))) THEN 'price_invalid' END,
    CASE WHEN list_bool_or(list_transform(j.items,
         lambda x: coalesce(nullif(x.product_id, ''), nullif(x.asin, '')) IS NULL)) THEN 'asin_missing' END
  ], lambda x: x IS NOT NULL) END AS reasons
FROM p
"""

REJECTED_ORDER_REQUESTS_SQL = f"""
SELECT request_id, unnest(reasons) AS reason FROM ({PARSED_REQUESTS_SQL})
"""

REQUEST_ITEMS_SQL = f"""
WITH e AS (SELECT request_id, unnest(j.items) AS x,
                  unnest(generate_series(0, len(j.items) - 1)) AS line_no
           FROM ({PARSED_REQUESTS_SQL}) WHERE valid AND j.items IS NOT NULL)
SELECT request_id, CAST(line_no AS INTEGER) AS line_no,
       coalesce(nullif(x.product_id, ''), nullif(x.asin, '')) AS asin,
       coalesce(nullif(x.title, ''), 'Product') AS title,
       TRY_CAST(x.quantity AS INTEGER) AS quantity,
       TRY_CAST(x.price AS DECIMAL(10,2)) AS price,
       coalesce(nullif(x.image_url, ''), nullif(x.image, '')) AS image_url,
       CAST(TRY_CAST(x.price AS DECIMAL(10,2)) * TRY_CAST(x.quantity AS INTEGER) AS DECIMAL(21,2))
         AS subtotal
FROM e
"""

CHECKOUT_TOTALS_SQL = f"""
WITH t AS (
  SELECT request_id,
         CAST(coalesce(list_sum(list_transform(j.items,
              lambda x: coalesce(TRY_CAST(x.price AS DECIMAL(10,2)), 0)
                   * coalesce(TRY_CAST(x.quantity AS INTEGER), 0))), 0) AS DECIMAL(38,2)) AS subtotal,
         TRY_CAST(j.total_amount AS DECIMAL(10,2)) AS client_total
  FROM ({PARSED_REQUESTS_SQL}) WHERE valid AND j.items IS NOT NULL)
SELECT request_id, subtotal, CAST(round(subtotal * 0.10, 2) AS DECIMAL(38,2)) AS tax,
       CAST(round(subtotal * 1.10, 2) AS DECIMAL(38,2)) AS total, client_total,
       client_total = CAST(round(subtotal * 1.10, 2) AS DECIMAL(38,2)) AS matches
FROM t
"""

STREAM_LINE_SCHEMA = (
    "request_id string, line_no int, user_id bigint, order_ts timestamp_ntz, year int, month int, "
    "asin string, product_title string, quantity int, unit_price decimal(10,2), "
    "revenue decimal(21,2), data_source string"
)

ORDER_REQUEST_STREAM_SQL = f"""
WITH e AS (SELECT request_id, user_id, created_at, unnest(j.items) AS x,
                  unnest(generate_series(0, len(j.items) - 1)) AS line_no
           FROM ({PARSED_REQUESTS_SQL}) WHERE valid AND len(reasons) = 0)
SELECT request_id, CAST(line_no AS INTEGER) AS line_no,
       CAST(coalesce(user_id, 1) AS BIGINT) AS user_id, created_at AS order_ts,
       CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       coalesce(nullif(x.product_id, ''), nullif(x.asin, '')) AS asin,
       coalesce(nullif(x.title, ''), 'Product') AS product_title,
       TRY_CAST(x.quantity AS INTEGER) AS quantity,
       TRY_CAST(x.price AS DECIMAL(10,2)) AS unit_price,
       CAST(TRY_CAST(x.price AS DECIMAL(10,2)) * TRY_CAST(x.quantity AS INTEGER) AS DECIMAL(21,2))
         AS revenue,
       'CHECKOUT_STREAM' AS data_source
FROM e
"""
