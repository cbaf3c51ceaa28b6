"""Native Column expressions used throughout the jobs; none is a Python UDF."""

from brokerlens.functions.amounts import (
    change_pct,
    growth_rate,
    guarded_margin_pct,
    margin_pct,
    pct,
    ratio,
    round_half_even,
    round_money,
    sum0,
)
from brokerlens.functions.formatting import (
    format_count,
    format_metric_amount,
    format_money,
    format_percent,
    period_join,
    period_label,
    period_span,
    truncate_label,
)
from brokerlens.functions.periods import calendar_parts, month_key, parse_period, period_order
from brokerlens.functions.trading import (
    is_traded,
    lot_size,
    null_if_missing,
    parse_plain_number,
    parse_trade_date,
    strategy_family,
    trade_direction,
)

__all__ = [
    "calendar_parts", "change_pct", "format_count", "format_metric_amount", "format_money",
    "format_percent", "growth_rate", "guarded_margin_pct", "is_traded", "lot_size", "margin_pct",
    "month_key", "null_if_missing", "parse_period", "parse_plain_number", "parse_trade_date",
    "pct", "period_join", "period_label", "period_span", "period_order", "ratio", "round_half_even", "round_money",
    "strategy_family", "sum0", "trade_direction", "truncate_label",
]
