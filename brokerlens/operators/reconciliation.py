"""Do the commission ledger and the distributor workbooks say the same, advisor by advisor and month by month?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlens.functions.amounts import sum0
from brokerlens.functions.periods import parse_period

MONEY = "decimal(38,6)"


def comparable(rows: DataFrame, side: str, *source) -> DataFrame:
    """``rows`` as (side, advisor, period_date, advisor_payout, company_profit, reason, advisor_text, period_key, source).

    Advisors are compared without outer spaces and in upper case. ``reason`` says why a row can't be
    compared: it has no valid period, or no advisor; null if it can. ``source`` tells where to find the row.
    """
    advisor, month = F.upper(F.trim("advisor")), parse_period("period_key")
    reason = F.when(month.isNull(), "no valid period").when(F.coalesce(advisor, F.lit("")) == "", "no advisor")
    return rows.select(F.lit(side).alias("side"), advisor.alias("advisor"), month.alias("period_date"), F.col("advisor_payout").cast(MONEY).alias("advisor_payout"),
                       F.col("company_profit").cast(MONEY).alias("company_profit"), reason.alias("reason"),
                       F.col("advisor").alias("advisor_text"), "period_key", F.concat_ws(":", *source).alias("source"))


def reconcile(rows: DataFrame) -> DataFrame:
    """Per advisor and month found on either side of :func:`comparable` rows: rows and sums of both, and how they differ.

    Both sides go through one grouping, summed up before they are shuffled, in place of a full outer join.
    """
    sides = {"ledger": F.col("side") == "ledger", "workbook": F.col("side") == "workbook"}
    sums = rows.where(F.col("reason").isNull()).groupBy("advisor", "period_date").agg(
        *(F.count_if(own).alias(f"{side}_rows") for side, own in sides.items()),
        *(sum0(F.when(own, F.col(c)), MONEY).alias(f"{side}_{name}") for c, name in (("advisor_payout", "payout"), ("company_profit", "profit")) for side, own in sides.items()))
    sums = sums.withColumns({f"{name}_difference": (F.col(f"ledger_{name}") - F.col(f"workbook_{name}")).cast(MONEY) for name in ("payout", "profit")})
    status = (F.when(F.col("workbook_rows") == 0, "ledger only").when(F.col("ledger_rows") == 0, "workbooks only")
              .when((F.col("payout_difference") == 0) & (F.col("profit_difference") == 0), "equal").otherwise("different"))
    return sums.select("advisor", "period_date", "ledger_rows", "workbook_rows", "ledger_payout", "workbook_payout", "payout_difference",
                       "ledger_profit", "workbook_profit", "profit_difference", status.alias("status"))
