"""Display text: currency, percentages, counts, shortened labels, period lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped(x: Column | str, decimals: int = 2) -> Column:
    """Number with ',' thousands separators and fixed decimals, half-even."""
    return F.format_number(_col(x), decimals)


def format_money(x: Column | str, symbol: str = "R$ ", null_text: str | None = "R$ 0,00") -> Column:
    """``symbol`` then the grouped amount with 2 decimals; the sign follows the symbol."""
    text = F.concat(F.lit(symbol), grouped(x, 2))
    return F.coalesce(text, F.lit(null_text)) if null_text is not None else text


def format_percent(x: Column | str, decimals: int = 1, signed: bool = False,
                   null_text: str | None = "0.0%") -> Column:
    """Fixed decimals and '%', without grouping; optionally a leading '+'."""
    digits = "0." + "0" * decimals if decimals else "0"
    pattern = f"+{digits};-{digits}" if signed else digits
    text = F.concat(F.call_function("format_number", _col(x).cast("double"), F.lit(pattern)), F.lit("%"))
    return F.coalesce(text, F.lit(null_text)) if null_text is not None else text


def format_metric_amount(x: Column | str, symbol: str = "R$ ", null_text: str = "nan") -> Column:
    """Metric-card amount: the symbol only when the absolute value is at least 1000."""
    v = _col(x)
    text = F.when(F.abs(v) >= 1000, F.concat(F.lit(symbol), grouped(v, 2))).otherwise(grouped(v, 2))
    return F.coalesce(text, F.lit(null_text))


def format_count(x: Column | str) -> Column:
    """Integer count with ',' thousands separators."""
    return F.format_number(_col(x).cast("bigint"), 0)


def truncate_label(s: Column | str, n: int = 15, suffix: str = "...") -> Column:
    """The text, or its first ``n`` characters plus ``suffix`` when longer."""
    x = _col(s)
    return F.when(F.length(x) > n, F.concat(F.substring(x, 1, n), F.lit(suffix))).otherwise(x)


def period_label(keys: Column | str, limit: int = 5, sep: str = ", ", more: str = "...") -> Column:
    """First ``limit`` keys of an array joined by ``sep``, plus ``more`` when there are more."""
    arr = _col(keys)
    head = F.array_join(F.slice(arr, 1, limit), sep)
    return F.when(F.size(arr) > limit, F.concat(head, F.lit(more))).otherwise(head)


def period_join(keys: Column | str, limit: int | None = 3, sep: str = "_", empty: str = "All") -> Column:
    """The first ``limit`` keys (all when None) joined by ``sep``; ``empty`` when there are none."""
    arr = _col(keys)
    part = F.slice(arr, 1, limit) if limit else arr
    return F.when(F.size(arr) > 0, F.array_join(part, sep)).otherwise(F.lit(empty))


def period_span(keys: Column | str, sep: str = " to ") -> Column:
    """``first to last`` of an ordered key array; the single key when there is one."""
    arr = _col(keys)
    first, last = F.try_element_at(arr, F.lit(1)), F.try_element_at(arr, F.lit(-1))
    return F.when(F.size(arr) > 1, F.concat(first, F.lit(sep), last)).otherwise(first)
