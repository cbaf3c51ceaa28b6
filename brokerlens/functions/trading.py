"""Column expressions for backtest log fields: flags, dates, numbers, sizing, signals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a CSV reader takes as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "#N/A")

# A plain decimal number: optional minus sign, digits, optional '.' and digits.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# yyyy-mm-dd, optionally followed by a time of day.
ISO_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"

# Strategy families named in signal texts, in priority order: the first one a
# signal contains is its family, wherever it appears in the text.
STRATEGY_FAMILIES = ("Corpo", "Pavio", "GAP", "Movimento")

UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The cell, or null when it is one of the missing-value tokens."""
    x = _col(c)
    return F.when(~x.isin(*tokens), x)


def is_traded(flag: Column | str) -> Column:
    """True when the flag reads ``true`` in any case, or is a number equal to 1.

    ``yes``, ``0``, ``'False '`` and null are not traded.
    """
    x = _col(flag)
    return F.coalesce(
        (F.upper(x) == F.lit("TRUE")) | (x.try_cast("double") == F.lit(1.0)), F.lit(False)
    )


def parse_trade_date(text: Column | str) -> Column:
    """Date part of ``yyyy-mm-dd[ time]`` text naming a real date, else null."""
    x = _col(text)
    return F.when(x.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(x, 1, 10), "yyyy-MM-dd"))


def parse_plain_number(text: Column | str, dtype: str = "decimal(24,6)") -> Column:
    """Decimal value of plain-number text; anything else ('1,5', 'bad', '-') is null."""
    x = _col(text)
    return F.when(x.rlike(PLAIN_NUMBER_PATTERN), x.try_cast(dtype))


def lot_size(price: Column | str, capital: float = 50000.0, lot: int = 100) -> Column:
    """Units affordable with ``capital`` at ``price``, in whole lots, at least one lot.

    One lot when the price is null or not positive. Sizing never compounds, and the
    one-lot floor can exceed the capital for very high prices.
    """
    p = _col(price).cast("double")
    sized = F.floor(F.lit(float(capital)) / p / F.lit(float(lot))) * F.lit(lot)
    return (
        F.when(p > 0, F.greatest(F.lit(lot).cast("bigint"), sized.cast("bigint")))
        .otherwise(F.lit(lot))
        .cast("bigint")
    )


def trade_direction(signal: Column | str) -> Column:
    """'Buy' when the signal contains 'Buy', else 'Sell' when it contains 'Sell', else Unknown."""
    s = _col(signal)
    return (
        F.when(s.contains("Buy"), F.lit("Buy"))
        .when(s.contains("Sell"), F.lit("Sell"))
        .otherwise(F.lit(UNKNOWN))
    )


def strategy_family(signal: Column | str, families: tuple[str, ...] = STRATEGY_FAMILIES) -> Column:
    """First family of ``families`` (priority order) that the signal contains, else Unknown.

    Case-sensitive: 'GAP Corpo' is Corpo and 'gap' is Unknown.
    """
    s = _col(signal)
    expr = None
    for name in families:
        expr = (F.when if expr is None else expr.when)(s.contains(name), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN))
