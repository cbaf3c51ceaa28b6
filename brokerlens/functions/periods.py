"""Accounting periods: ``MM_YYYY`` keys, their dates and their order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month of one or two digits (1..12), an underscore and a four-digit year.
PERIOD_KEY_PATTERN = r"^(0?[1-9]|1[0-2])_([0-9]{4})$"


def parse_period(key: Column | str) -> Column:
    """First day of the month named by a period key, else null.

    Leading and trailing spaces are ignored, so ``' 03_2024 '`` and ``'3_2024'``
    both give 2024-03-01; ``'13_2023'``, ``'03_24'``, ``'03-2024'`` give null.
    """
    k = F.trim(F.col(key) if isinstance(key, str) else key)
    # the pattern admits only real months, so the date parse never sees a bad key
    return F.when(k.rlike(PERIOD_KEY_PATTERN), F.try_to_date(k, "M_yyyy"))


def period_order(date_col: str = "period_date", key_col: str = "period_key") -> list[Column]:
    """Calendar order of periods: by date, undated keys last, ties by key text."""
    return [F.col(date_col).asc_nulls_last(), F.col(key_col).asc()]


def month_key(date: Column | str) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM")


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Year, month number, English month name, ``yyyy-MM`` and ``yyyy-MM-dd`` of a date."""
    d = F.col(date) if isinstance(date, str) else date
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "day_text": F.date_format(d, "yyyy-MM-dd"),
    }
