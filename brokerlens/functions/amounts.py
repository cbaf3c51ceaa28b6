"""Column expressions for money, ratios and growth.

Amounts stay decimal while they are summed, so totals do not depend on how rows
are partitioned; ratios are taken in double after the sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c: ColumnOrName, dtype: str | None = None) -> Column:
    """Sum ignoring nulls, 0 when every value is null (or there are no rows)."""
    total = F.coalesce(F.sum(_col(c)), F.lit(0))
    return total.cast(dtype) if dtype else total


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` in double; null when ``den`` is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den × 100``; null when ``den`` is 0."""
    return ratio(num, den) * F.lit(100.0)


def margin_pct(profit: ColumnOrName, commission: ColumnOrName) -> Column:
    """Profit as a percentage of commission; null when commission is 0."""
    return pct(profit, commission)


def guarded_margin_pct(profit: ColumnOrName, commission: ColumnOrName) -> Column:
    """Profit as a percentage of commission when commission is above 0, else 0."""
    return F.when(_col(commission) > 0, pct(profit, commission)).otherwise(F.lit(0.0))


def growth_rate(cur: ColumnOrName, prev: ColumnOrName) -> Column:
    """``(cur − prev) / prev × 100``; 0 when ``prev`` is 0 or either is null.

    A negative ``prev`` flips the sign of the result; that is intended.
    """
    cur_d, prev_d = _col(cur).cast("double"), _col(prev).cast("double")
    return F.coalesce(F.try_divide(cur_d - prev_d, prev_d) * F.lit(100.0), F.lit(0.0))


def change_pct(cur: ColumnOrName, prev: ColumnOrName) -> Column:
    """``(cur − prev) / prev × 100``; null when ``prev`` is 0 or null."""
    cur_d, prev_d = _col(cur).cast("double"), _col(prev).cast("double")
    return F.try_divide(cur_d - prev_d, prev_d) * F.lit(100.0)


def round_half_even(c: ColumnOrName, digits: int = 2) -> Column:
    """Half-even rounding of a double on its scaled value: ``rint(x·10ⁿ)/10ⁿ``."""
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_money(c: ColumnOrName, digits: int = 2, precision: int = 38) -> Column:
    """Half-even rounding of a decimal amount, kept decimal."""
    return F.bround(_col(c), digits).cast(f"decimal({precision},{digits})")
