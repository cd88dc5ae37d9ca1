"""Calendar parts and the promotion-week and weekend flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The promotion ("Black Friday") week: 22-28 November of every year.
PROMO_MONTH = 11
PROMO_FIRST_DAY = 22
PROMO_LAST_DAY = 28
# November's days inside and outside the promotion week.
PROMO_DAYS = 7
NOVEMBER_OTHER_DAYS = 23
NOVEMBER_DAYS = 30


def calendar_parts(date: Column) -> dict[str, Column]:
    """year, month, day, ISO week and quarter of a date; all null for a null date.

    The ISO week is paired with the calendar year, so 2021-01-01 is year 2021
    in week 53.
    """
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "week": F.weekofyear(date),
        "quarter": F.quarter(date),
    }


def promo_week_flag(
    date: Column,
    month: int = PROMO_MONTH,
    first_day: int = PROMO_FIRST_DAY,
    last_day: int = PROMO_LAST_DAY,
) -> Column:
    """1 when the date falls in the promotion window, else 0 (also for null)."""
    inside = (F.month(date) == month) & F.dayofmonth(date).between(first_day, last_day)
    return F.when(inside, F.lit(1)).otherwise(F.lit(0))


def weekend_flag(date: Column) -> Column:
    """1 on Saturday and Sunday, else 0 (also for a null date)."""
    return F.when(F.dayofweek(date).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 of a zone-less timestamp, whatever the session's zone."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (ts - origin).cast("interval second").cast("decimal(20,6)")
    return F.floor(seconds * 1000).cast("long")
