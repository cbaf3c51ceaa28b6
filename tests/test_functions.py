"""Scalar Column expressions on small made-up values, including the odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from brokerlens.functions import (
    format_metric_amount,
    format_money,
    format_percent,
    growth_rate,
    guarded_margin_pct,
    is_traded,
    lot_size,
    margin_pct,
    parse_period,
    parse_plain_number,
    parse_trade_date,
    period_label,
    round_half_even,
    strategy_family,
    trade_direction,
    truncate_label,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_period(spark):
    keys = ["03_2024", "3_2024", " 03_2024 ", "13_2023", "03_24", "03-2024", "bad", "", "Total", None, "12_2019"]
    got = [d.isoformat() if d else None for d in one_col(spark, keys, parse_period)]
    assert got == ["2024-03-01", "2024-03-01", "2024-03-01", None, None, None, None, None, None, None,
                   "2019-12-01"]


def test_traded_flag(spark):
    flags = ["True", "TRUE", "true", "1", "1.0", "0", "False", "False ", "yes", None]
    assert one_col(spark, flags, is_traded) == [True] * 5 + [False] * 5


def test_trade_date(spark):
    texts = ["2024-01-02", "2024-01-02 10:30:00", "28/09/2023", "2024-02-30", "not a date", None]
    got = [d.isoformat() if d else None for d in one_col(spark, texts, parse_trade_date)]
    assert got == ["2024-01-02", "2024-01-02", None, None, None, None]


def test_plain_numbers(spark):
    texts = ["1234.5", "-5", "0", "1,5", "1.234,56", "bad", "-", "", None]
    got = [None if v is None else float(v) for v in one_col(spark, texts, parse_plain_number)]
    assert got == [1234.5, -5.0, 0.0, None, None, None, None, None, None]


def test_lot_size(spark):
    prices = [25.0, 33.0, 600.0, 0.0, -5.0, None, 500.0, 499.0]
    assert one_col(spark, prices, lot_size, "double") == [2000, 1500, 100, 100, 100, 100, 100, 100]


def test_direction_and_strategy_are_case_sensitive(spark):
    signals = ["GAP Corpo Sell", "gap buy", "Pavio Movimento Buy", "Misto Sell", "Sell Buy", None]
    assert one_col(spark, signals, trade_direction) == ["Sell", "Unknown", "Buy", "Sell", "Buy", "Unknown"]
    assert one_col(spark, signals, strategy_family) == ["Corpo", "Unknown", "Pavio", "Unknown", "Unknown",
                                                        "Unknown"]


def test_growth_and_margins(spark):
    df = spark.createDataFrame([(150.0, 100.0), (0.0, 100.0), (50.0, 0.0), (None, 10.0), (-5.0, -10.0)],
                               "cur double, prev double")
    rows = df.select(growth_rate("cur", "prev"), margin_pct("cur", "prev"),
                     guarded_margin_pct("cur", "prev")).collect()
    assert [r[0] for r in rows] == [50.0, -100.0, 0.0, 0.0, -50.0]
    assert [r[1] for r in rows] == [150.0, 0.0, None, None, 50.0]
    assert [r[2] for r in rows] == [150.0, 0.0, 0.0, None, 0.0]


def test_half_even_rounding(spark):
    assert one_col(spark, [0.125, 0.375, 2.5, -0.125], lambda c: round_half_even(c, 2), "double") == \
        [0.12, 0.38, 2.5, -0.12]


def test_money_and_percent_text(spark):
    vals = [1234.5, -12.0, 999.5, None, 2.675]
    assert one_col(spark, vals, format_money, "double") == \
        ["R$ 1,234.50", "R$ -12.00", "R$ 999.50", "R$ 0,00", "R$ 2.67"]
    assert one_col(spark, vals, format_metric_amount, "double") == \
        ["R$ 1,234.50", "-12.00", "999.50", "nan", "2.67"]
    assert one_col(spark, [44.8096, None, -3.25, 12345.6], format_percent, "double") == \
        ["44.8%", "0.0%", "-3.2%", "12345.6%"]
    assert one_col(spark, [5.0, -2.0], lambda c: format_percent(c, 1, signed=True), "double") == \
        ["+5.0%", "-2.0%"]


def test_labels(spark):
    assert one_col(spark, ["Supplier#000000037", "short"], truncate_label) == ["Supplier#000000..." , "short"]
    df = spark.createDataFrame([(["a", "b", "c", "d", "e", "f"],), (["a"],)], "k array<string>")
    assert [r[0] for r in df.select(period_label("k")).collect()] == ["a, b, c, d, e...", "a"]


def test_period_join_and_span(spark):
    from brokerlens.functions import period_join, period_span
    df = spark.createDataFrame([(["01_2024", "02_2024", "03_2024", "04_2024"],), ([],), (["05_2024"],)],
                               "k array<string>")
    rows = df.select(period_join("k"), period_join("k", None), period_span("k")).collect()
    assert [tuple(r) for r in rows] == [
        ("01_2024_02_2024_03_2024", "01_2024_02_2024_03_2024_04_2024", "01_2024 to 04_2024"),
        ("All", "All", None),
        ("05_2024", "05_2024", "05_2024"),
    ]


def test_preview_is_ordered_top_k(spark):
    from brokerlens.operators.periods import preview
    df = spark.createDataFrame([(i,) for i in (5, 3, 9, 1)], "x int")
    assert [r.x for r in preview(df, 2, [F.col("x").desc()]).collect()] == [9, 5]


def test_normalize_headers(spark):
    from brokerlens.sources.schema import MissingColumnsError, conform_schema, normalize_headers, require_columns
    df = spark.createDataFrame([("a", "1")], "` Chave ` string, `Valor Liquido` string")
    out = normalize_headers(df, {"Valor Liquido": "VALOR_LIQUIDO_IR"})
    assert out.columns == ["Chave", "VALOR_LIQUIDO_IR"]
    both = spark.createDataFrame([("a", "b")], "`Chave ` string, `Chave` string")
    try:
        normalize_headers(both)
        raise AssertionError("duplicate names must be rejected")
    except ValueError:
        pass
    conformed = conform_schema(out, [("Chave", "string"), ("Comissao", "double")])
    assert conformed.columns == ["Chave", "Comissao"] and conformed.first().Comissao is None
    try:
        require_columns(out, ["Chave", "AssessorReal"], "sheet")
        raise AssertionError("missing columns must be named")
    except MissingColumnsError as err:
        assert err.missing == ["AssessorReal"]
