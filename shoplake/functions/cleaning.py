"""Cleaning rules for the purchase history and the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a placeholder title may be made of; a title made only of these
# is not shown in the storefront list.
SYMBOL_TITLE_CHARS = "÷=?&.+×−-"
# Titles of this many characters or fewer are not shown in the storefront list.
MIN_TITLE_CHARS = 5
# Prefix of generated placeholder titles ("Product <asin>").
PLACEHOLDER_TITLE_PREFIX = "Product "


def clean_state(state: Column) -> Column:
    """Null -> 'Unknown'; otherwise spaces trimmed and upper-cased (blank -> '')."""
    return F.coalesce(F.upper(F.trim(state)), F.lit("Unknown"))


def clean_category(category: Column) -> Column:
    """Null -> 'Unknown'; otherwise unchanged."""
    return F.coalesce(category, F.lit("Unknown"))


def is_blank(c: Column) -> Column:
    """True when the value is null or made only of spaces."""
    return c.isNull() | (F.trim(c) == "")


def symbol_only(title: Column) -> Column:
    # \z anchors at the very end; Java's $ would also accept a final newline.
    cls = SYMBOL_TITLE_CHARS.replace("-", "\\-")
    return title.rlike(f"^[{cls}]+\\z")


def listable(title: Column, price: Column, available: Column) -> Column:
    """Storefront-list rule: available, priced, with a real title."""
    return (
        (available == F.lit(True))
        & (price > 0)
        & (F.char_length(title) > MIN_TITLE_CHARS)
        & ~symbol_only(title)
        & ~title.startswith(PLACEHOLDER_TITLE_PREFIX)
    )
