"""Product catalog: build from purchases, storefront queries and catalog reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.cleaning import is_blank, listable
from shoplake.functions.money import exact_mean_half_up
from shoplake.operators.numbering import positions

PURCHASE_COLUMNS = ["order_date", "unit_price", "quantity", "state", "title", "asin",
                    "category", "customer_id"]
# Base address of generated product images: <base><asin>/600/600.
IMAGE_BASE = "https://img.shop.example.test/"
DESCRIPTION_PREFIX = "Top selling product in category "
DEFAULT_DESCRIPTION_CATEGORY = "General"
UNKNOWN_CATEGORY = "UNKNOWN"
PLACEHOLDER_TITLE = "Product "

CARD_COLUMNS = ["asin", "title", "price", "category", "image"]


def _available() -> Column:
    return F.col("is_available") == F.lit(True)


def latest_per_product(purchases: DataFrame) -> DataFrame:
    """The winning purchase line per product code (asin as written).

    Latest date first, with a null date beating every date; then higher
    price (nulls last), smaller title, smaller category (nulls last, bytes).
    Implemented as a ``min`` over an ordered struct, i.e. a grouped
    aggregate with a map-side partial step: a product holding a third of all
    lines is reduced inside each task before anything is shuffled.
    """
    d, p = F.col("order_date"), F.col("unit_price")
    ordered = F.struct(
        F.when(d.isNull(), 0).otherwise(1).alias("k_date_null"),
        (-F.datediff(d, F.lit("1970-01-01").cast("date"))).alias("k_date"),
        F.when(p.isNull(), 1).otherwise(0).alias("k_price_null"),
        (-p).alias("k_price"),
        F.when(F.col("title").isNull(), 1).otherwise(0).alias("k_title_null"),
        F.col("title").alias("k_title"),
        F.when(F.col("category").isNull(), 1).otherwise(0).alias("k_cat_null"),
        F.col("category").alias("k_cat"),
        *[F.col(c) for c in PURCHASE_COLUMNS if c != "asin"],
    )
    return (
        purchases.where(~is_blank(F.col("asin")))
        .groupBy("asin")
        .agg(F.min(ordered).alias("w"))
        .select("asin", *[F.col(f"w.{c}").alias(c) for c in PURCHASE_COLUMNS if c != "asin"])
    )


def products_from_lines(latest: DataFrame, built_at: Column, image_base: str = IMAGE_BASE) -> DataFrame:
    """Catalog rows from the winning lines; product ids follow asin byte order."""
    title = F.trim(F.col("title"))
    cat = F.col("category")
    rows = latest.select(
        "asin",
        F.when(is_blank(title), F.concat(F.lit(PLACEHOLDER_TITLE), F.col("asin")))
        .otherwise(title).alias("title"),
        F.when(is_blank(cat), F.lit(UNKNOWN_CATEGORY)).otherwise(cat).alias("category_id"),
        F.coalesce(F.col("unit_price"), F.lit(0).cast("decimal(10,2)")).alias("base_price"),
        F.concat(F.lit(image_base), F.col("asin"), F.lit("/600/600")).alias("image_url"),
        F.concat(
            F.lit(DESCRIPTION_PREFIX),
            F.when(cat.isNull() | (cat == ""), F.lit(DEFAULT_DESCRIPTION_CATEGORY)).otherwise(cat),
        ).alias("description"),
        F.lit(True).alias("is_available"),
        built_at.cast("timestamp_ntz").alias("created_at"),
    )
    numbered = positions(rows, [F.col("asin").asc()], position_col="product_id")
    return numbered.select(
        "product_id", "asin", "title", "category_id", "base_price", "image_url", "description",
        "is_available", "created_at",
    )


def _card(df: DataFrame) -> DataFrame:
    return df.select(
        "asin", "title", F.col("base_price").alias("price"),
        F.col("category_id").alias("category"), F.col("image_url").alias("image"),
    )


def listable_products(products: DataFrame) -> DataFrame:
    """Products fit for the storefront list."""
    return products.where(
        listable(F.col("title"), F.col("base_price"), F.col("is_available"))
    ).select(
        "product_id", "asin", "title", F.col("base_price").alias("price"),
        F.col("category_id").alias("category"), F.col("image_url").alias("image"), "created_at",
    )


def _listable_rows(products: DataFrame) -> DataFrame:
    return products.where(listable(F.col("title"), F.col("base_price"), F.col("is_available")))


# Browse sorts: sort name -> (column, descending).
SORTS = {
    "title": ("title", False),
    "price_asc": ("base_price", False),
    "price_desc": ("base_price", True),
    "newest": ("created_at", True),
}


def page_of(df: DataFrame, order: list[Column], page: int, limit: int) -> DataFrame:
    """Positions (page-1)*limit+1 .. page*limit of ``df`` in ``order``.

    A top-(page*limit) sort keeps only that many rows per task before the
    final merge, so the cost grows with the page number, not the table.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")
    top = df.orderBy(*order).limit(page * limit)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w)).where(
        F.col("position") > (page - 1) * limit
    )


def browse_category(products: DataFrame, category: str, sort: str = "title",
                    page: int = 1, limit: int = 20) -> DataFrame:
    """One page of a category's available products in a chosen sort order."""
    col, desc = SORTS.get(sort, SORTS["title"])
    order = [F.col(col).desc() if desc else F.col(col).asc(), F.col("asin").asc()]
    rows = products.where((F.col("category_id") == category) & _available())
    return page_of(rows, order, page, limit).select("position", *_card_cols())


def _card_cols() -> list[Column]:
    return [
        F.col("asin"), F.col("title"), F.col("base_price").alias("price"),
        F.col("category_id").alias("category"), F.col("image_url").alias("image"),
    ]


def list_products_page(products: DataFrame, page: int = 1, limit: int = 20,
                       category: str | None = None) -> DataFrame:
    """One page of the storefront list by title."""
    rows = _listable_rows(products)
    if category is not None:
        rows = rows.where(F.col("category_id") == category)
    order = [F.col("title").asc(), F.col("asin").asc()]
    return page_of(rows, order, page, limit).select("position", *_card_cols())


def featured_products(products: DataFrame, page: int = 1, limit: int = 12) -> DataFrame:
    """Newest listable products."""
    order = [F.col("created_at").desc(), F.col("asin").asc()]
    return page_of(_listable_rows(products), order, page, limit).select("position", *_card_cols())


def like_pattern(q: str) -> str:
    """Substring pattern for ``q``: % and _ stay wildcards, a backslash is literal."""
    if q is None or q == "":
        raise ValueError("search text must not be empty")
    return "%" + q.replace("\\", "\\\\") + "%"


def search_products(products: DataFrame, q: str, page: int = 1, limit: int = 20) -> DataFrame:
    """Available products whose title or description contains ``q``, ignoring case."""
    pattern = like_pattern(q)
    matches = products.where(
        _available()
        & (F.col("title").ilike(pattern) | F.col("description").ilike(pattern))
    )
    total = matches.select(F.count(F.lit(1))).scalar()
    order = [F.col("title").asc(), F.col("asin").asc()]
    return page_of(matches, order, page, limit).select(
        "position", *_card_cols(), total.alias("total")
    )


def _ceil_div(total: Column, limit: int) -> Column:
    return F.ceil(total / F.lit(limit)).cast("bigint")


def page_totals(products: DataFrame, limit: int = 20) -> DataFrame:
    """Per category: available and listable counts and their page counts."""
    ok = listable(F.col("title"), F.col("base_price"), F.col("is_available"))
    return (
        products.where(_available())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("available_total"), F.count_if(ok).alias("listable_total"))
        .select(
            "category_id", "available_total",
            _ceil_div(F.col("available_total"), limit).alias("available_pages"),
            "listable_total",
            _ceil_div(F.col("listable_total"), limit).alias("listable_pages"),
        )
    )


def category_pages(products: DataFrame, limit: int = 20) -> DataFrame:
    """Position and page of every available product in its category's title order."""
    rows = products.where(_available()).select("asin", "category_id", "title")
    numbered = positions(rows, [F.col("title").asc(), F.col("asin").asc()], group=["category_id"])
    return numbered.select(
        "asin", "category_id", F.col("position").cast("int").alias("position"),
        F.ceil(F.col("position") / F.lit(limit)).cast("int").alias("page"),
    )


def category_price_stats(products: DataFrame, n: int = 15) -> DataFrame:
    """Price statistics of the n largest categories, available or not."""
    stats = products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        exact_mean_half_up(F.sum("base_price"), F.count("base_price")).alias("avg_price"),
        F.min("base_price").alias("min_price"),
        F.max("base_price").alias("max_price"),
    )
    order = [F.col("product_count").desc(), F.col("category_id").asc()]
    return page_of(stats, order, 1, n).select(
        F.col("position").cast("int").alias("rank"), "category_id", "product_count",
        "avg_price", "min_price", "max_price",
    )


def catalog_summary(products: DataFrame) -> DataFrame:
    """One row over the available catalog."""
    return products.where(_available()).agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct("category_id").alias("categories"),
        exact_mean_half_up(F.sum("base_price"), F.count("base_price")).alias("avg_price"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def category_counts(products: DataFrame) -> DataFrame:
    """Available products per category, largest first (the category menu)."""
    counts = (
        products.where(_available())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    w = Window.orderBy(F.desc("product_count"), F.asc("category_id"))
    return counts.select(
        F.row_number().over(w).cast("int").alias("position"),
        F.col("category_id").alias("id"), F.col("category_id").alias("name"), "product_count",
    )


def product_details_lookup(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog detail for every product code in order lines; unknown codes flagged."""
    keys = order_items.select("asin").distinct()
    detail = products.select(
        "asin", "product_id", "title", "category_id", F.col("base_price").alias("price"),
        "image_url", "description", "is_available",
    )
    return keys.join(detail, "asin", "left").select(
        "asin", F.col("product_id").isNotNull().alias("found"), "product_id", "title",
        "category_id", "price", "image_url", "description", "is_available",
    )


def missing_categories(categories: DataFrame, products: DataFrame, created_at: Column) -> DataFrame:
    """Category rows for ids the catalog uses but the category table lacks."""
    used = products.select("category_id").where(F.col("category_id").isNotNull()).distinct()
    return used.join(categories.select("category_id"), "category_id", "left_anti").select(
        "category_id",
        F.col("category_id").alias("category_name"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit(None).cast("string").alias("description"),
        created_at.cast("timestamp_ntz").alias("created_at"),
    )


def category_upsert(categories: DataFrame, products: DataFrame, created_at: Column) -> DataFrame:
    """The category table with missing catalog categories inserted; existing rows win."""
    return categories.unionByName(missing_categories(categories, products, created_at))


def price_drift(purchases: DataFrame) -> DataFrame:
    """Purchase prices per product and year, with the change from its previous year on record."""
    priced = purchases.where(
        F.col("order_date").isNotNull() & F.col("unit_price").isNotNull() & (F.trim("asin") != "")
    )
    yearly = priced.groupBy("asin", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"), F.sum(F.col("unit_price").cast("decimal(28,2)")).alias("total"),
    )
    mean = F.col("total").cast("double") / F.col("lines")
    before = F.lag(mean).over(Window.partitionBy("asin").orderBy("year"))
    return yearly.select(
        "asin", "year", "lines", "min_price", "max_price",
        exact_mean_half_up(F.col("total"), F.col("lines")).alias("avg_price"),
        F.when(before != 0, 100 * (mean - before) / before).alias("change_pct"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the catalog queries, over views of the raw tables.

LATEST_PURCHASE_PER_PRODUCT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY
           order_date DESC NULLS FIRST, unit_price DESC NULLS LAST,
           title ASC NULLS LAST, category ASC NULLS LAST,
           quantity ASC NULLS FIRST, state ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS rn
  FROM purchases WHERE asin IS NOT NULL AND trim(asin, ' ') <> '')
SELECT asin, order_date, unit_price, quantity, state, title, category, customer_id
FROM r WHERE rn = 1
"""

_LISTABLE_WHERE = """is_available AND base_price > 0 AND length(title) > 5
  AND NOT regexp_full_match(title, '[÷=?&.+×−-]+') AND NOT starts_with(title, 'Product ')"""

LISTABLE_PRODUCTS_SQL = f"""
SELECT product_id, asin, title, base_price AS price, category_id AS category,
       image_url AS image, created_at
FROM products WHERE {_LISTABLE_WHERE}
"""

_EXACT_AVG_PRICE = """CASE WHEN count(base_price) > 0 THEN CAST(CAST(
       (sum(CAST(base_price * 100 AS HUGEINT)) * 2 + count(base_price)) // (count(base_price) * 2)
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) END"""

CATEGORY_PRICE_STATS_SQL = f"""
WITH s AS (SELECT category_id, CAST(count(*) AS BIGINT) AS product_count,
                  {_EXACT_AVG_PRICE} AS avg_price,
                  min(base_price) AS min_price, max(base_price) AS max_price
           FROM products GROUP BY category_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY product_count DESC, category_id) AS INTEGER) AS rank FROM s)
SELECT rank, category_id, product_count, avg_price, min_price, max_price FROM r WHERE rank <= 15
"""

CATALOG_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_products,
       CAST(count(DISTINCT category_id) AS BIGINT) AS categories,
       {_EXACT_AVG_PRICE} AS avg_price,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM products WHERE is_available
"""

CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT category_id, CAST(count(*) AS BIGINT) AS product_count
           FROM products WHERE is_available GROUP BY category_id)
SELECT CAST(row_number() OVER (ORDER BY product_count DESC, category_id) AS INTEGER) AS position,
       category_id AS id, category_id AS name, product_count FROM c
"""

BROWSE_CATEGORY_SQL = """
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY base_price DESC, asin) AS INTEGER) AS position,
                  asin, title, base_price AS price, category_id AS category, image_url AS image
           FROM products WHERE category_id = 'KITCHEN_TOOL' AND is_available)
SELECT * FROM r WHERE position BETWEEN 21 AND 40
"""

LIST_PRODUCTS_PAGE_SQL = f"""
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY title, asin) AS INTEGER) AS position,
                  asin, title, base_price AS price, category_id AS category, image_url AS image
           FROM products WHERE {_LISTABLE_WHERE})
SELECT * FROM r WHERE position BETWEEN 31 AND 60
"""

FEATURED_PRODUCTS_SQL = f"""
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY created_at DESC, asin) AS INTEGER) AS position,
                  asin, title, base_price AS price, category_id AS category, image_url AS image
           FROM products WHERE {_LISTABLE_WHERE})
SELECT * FROM r WHERE position <= 12
"""

SEARCH_PRODUCTS_SQL = """
WITH m AS (SELECT * FROM products WHERE is_available
           AND (lower(title) LIKE '%lamp%' OR lower(description) LIKE '%lamp%')),
r AS (SELECT CAST(row_number() OVER (ORDER BY title, asin) AS INTEGER) AS position,
             asin, title, base_price AS price, category_id AS category, image_url AS image,
             CAST(count(*) OVER () AS BIGINT) AS total FROM m)
SELECT * FROM r WHERE position <= 20
"""

PAGE_TOTALS_SQL = f"""
SELECT category_id, CAST(count(*) AS BIGINT) AS available_total,
       CAST(ceil(count(*) / 20) AS BIGINT) AS available_pages,
       CAST(count(*) FILTER (WHERE {_LISTABLE_WHERE}) AS BIGINT) AS listable_total,
       CAST(ceil(count(*) FILTER (WHERE {_LISTABLE_WHERE}) / 20) AS BIGINT) AS listable_pages
FROM products WHERE is_available GROUP BY category_id
"""

CATEGORY_PAGES_SQL = """
WITH r AS (SELECT asin, category_id,
                  CAST(row_number() OVER (PARTITION BY category_id ORDER BY title, asin) AS INTEGER) AS position
           FROM products WHERE is_available)
SELECT asin, category_id, position, CAST(ceil(position / 20) AS INTEGER) AS page FROM r
"""

PRODUCT_DETAILS_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT asin FROM order_items)
SELECT k.asin, p.product_id IS NOT NULL AS found, p.product_id, p.title, p.category_id,
       p.base_price AS price, p.image_url, p.description, p.is_available
FROM k LEFT JOIN products p ON k.asin = p.asin
"""

PURCHASE_LOAD_COUNTS_SQL = """
SELECT 'purchases_read' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM purchases
UNION ALL SELECT 'staging_loaded', count(*) FROM purchases
UNION ALL SELECT 'products_written', count(DISTINCT asin) FROM purchases
  WHERE asin IS NOT NULL AND trim(asin, ' ') <> ''
"""
