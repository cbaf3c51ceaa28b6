"""Parsing expressions against plain-Python statements of the same rules, on many
generated strings (made up for the test) mixing valid and malformed texts."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from brokerlens.functions import is_traded, parse_period, parse_plain_number, parse_trade_date

ALPHABET = "0123456789_- .:/T,abAB+"


def texts(seed: int, n: int = 3000) -> list[str | None]:
    rnd = random.Random(seed)
    out = [None, "", " "]
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.3:
            out.append(f"{rnd.randint(0, 14):0{rnd.choice([1, 2, 3])}d}_{rnd.randint(0, 3000):0{rnd.choice([2, 4, 5])}d}"
                       + rnd.choice(["", " ", "x"]))
        elif kind < 0.55:
            y, m, d = rnd.randint(1990, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
            out.append(f"{y:04d}-{m:02d}-{d:02d}" + rnd.choice(["", " 10:30:00", "T09:15", " junk", " 10:30"]))
        elif kind < 0.75:
            out.append(rnd.choice(["-", ""]) + str(rnd.randint(0, 10**6)) + rnd.choice(["", ".5", ".", ",5", ".25e1"]))
        else:
            out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 12))))
    return out


def ref_period(s):
    if s is None:
        return None
    k = s.strip(" ")
    m = re.fullmatch(r"(0?[1-9]|1[0-2])_([0-9]{4})", k)
    return dt.date(int(m.group(2)), int(m.group(1)), 1) if m else None


def ref_trade_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def ref_number(s):
    if s is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s):
        return None
    return float(s)


def ref_traded(s):
    if s is None:
        return False
    if s.upper() == "TRUE":
        return True
    try:
        return float(s.strip()) == 1.0
    except ValueError:
        return False


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_periods(spark):
    values = texts(1)
    assert run(spark, values, parse_period) == [ref_period(v) for v in values]


def test_trade_dates(spark):
    values = texts(2)
    got = run(spark, values, parse_trade_date)
    assert got == [ref_trade_date(v) for v in values]


def test_plain_numbers(spark):
    values = texts(3)
    got = [None if v is None else float(v) for v in run(spark, values, parse_plain_number)]
    assert got == [ref_number(v) for v in values]


def test_traded_flags(spark):
    values = texts(4) + ["True", "TRUE", "true", "1", "1.0", "01", "0", "False", "yes", "1e0"]
    assert run(spark, values, is_traded) == [ref_traded(v) for v in values]
