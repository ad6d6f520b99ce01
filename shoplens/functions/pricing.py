"""Price and date expressions shared by reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import col_of

# Tier labels and default bounds (catalogue price, inclusive Mid-Range band).
BUDGET, MID_RANGE, PREMIUM = "Budget", "Mid-Range", "Premium"
TIER_LOW, TIER_HIGH = 1000, 3000


def price_tier(price: str | Column, low=TIER_LOW, high=TIER_HIGH) -> Column:
    """Budget below ``low``; Mid-Range from ``low`` to ``high`` inclusive;
    Premium otherwise, a NULL price included."""
    p = col_of(price)
    return (
        F.when(p < F.lit(low), F.lit(BUDGET))
        .when(p.between(F.lit(low), F.lit(high)), F.lit(MID_RANGE))
        .otherwise(F.lit(PREMIUM))
    )


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """First day of ``year`` and first day of the next one."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_year(c: str | Column, year: int) -> Column:
    """Calendar-year test written as a range on the bare column, so both
    bounds reach the Parquet scan (``year(c) = y`` would not push down)."""
    start, end = year_bounds(year)
    c = col_of(c)
    return (c >= F.lit(start)) & (c < F.lit(end))


def as_date(value) -> dt.date:
    """A date from a date or an ISO ``YYYY-MM-DD`` string."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
