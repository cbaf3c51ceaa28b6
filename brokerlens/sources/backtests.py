"""Backtest logs: read CSV lines, keep traded days with valid dates, type the fields.

One log file is one portfolio. Lines keep their position in the file (``line_no``),
which breaks ties between trades of the same day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens.functions.trading import (
    MISSING_TOKENS,
    is_traded,
    null_if_missing,
    parse_plain_number,
    parse_trade_date,
)
from brokerlens.sources.schema import require_columns

BACKTEST_REQUIRED = ("Loop_Date", "Operou_Dia", "Ativo", "Gatilho_Dia", "PNL")
# Optional log columns: the signal text and the target price (passed through).
BACKTEST_OPTIONAL = ("Rastreador", "Alvo")
AMOUNT_TYPE = "decimal(24,6)"


def _numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(file_name, line_no, line) of all lines that aren't blank; a log's header has line_no 0.

    Line numbers come from a two-level count that never puts a whole file in one
    task: rows are numbered within each file split, then each split is offset by the
    row counts of the file's earlier splits (one small row per split).
    """
    staged = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths)).select(
        F.url_decode(F.replace(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
    ).where(F.trim("line") != "")
    in_split = Window.partitionBy("file_name", "_block").orderBy("_seq")
    numbered = staged.withColumn("_n", F.row_number().over(in_split))
    splits = numbered.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return (numbered.join(splits.select("file_name", "_block", "_offset"), ["file_name", "_block"])
            .select("file_name", (F.col("_offset") + F.col("_n") - 1).cast("bigint").alias("line_no"), "line"))


def _cells(line: str, width: int) -> Column:
    """The first ``width`` fields of a CSV line; missing and empty ones are null."""
    fields = F.from_csv(F.col(line), ", ".join(f"c{i} string" for i in range(width)), {"escape": '"', "maxColumns": str(width + 20_480)})
    return F.transform(F.array(*(fields[f"c{i}"] for i in range(width))), lambda x: F.nullif(x, F.lit("")))


def _headers(lines: DataFrame) -> tuple[DataFrame, int]:
    """(file_name, _names) of each log among numbered lines, and the widest header's number of columns."""
    headers = lines.where("line_no = 0").select("file_name", F.regexp_replace("line", "^\ufeff", "").alias("header"))
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    return headers.select("file_name", _cells("header", width).alias("_names")), width


def log_files(spark: SparkSession, paths: str | Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Each log of a folder: file_name, the columns that its header names, and those of ``required`` that it lacks."""
    names, _ = _headers(_numbered_lines(spark, paths))
    columns = F.filter("_names", lambda x: x.isNotNull())
    return names.select("file_name", columns.alias("columns"), F.array_except(F.array(*map(F.lit, required)).cast("array<string>"), columns).alias("missing"))


def read_backtest_csv(spark: SparkSession, paths: str | Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Read UTF-8 backtest log CSVs (header row, all values as text) as staged lines.

    Returns ``file_name``, ``line_no`` (1.. in file order) and the known log columns. Each log is
    read by its own header, so column orders may differ; a column that a log lacks is null, others
    are left out. Logs whose header lacks one of ``required`` give no rows.
    """
    lines = _numbered_lines(spark, paths)
    names, width = _headers(lines)
    for column in required:
        names = names.where(F.array_contains("_names", column))
    columns = ("Loop_Date", "Operou_Dia", "Ativo", "Gatilho_Dia", "PNL", *BACKTEST_OPTIONAL)
    return (lines.where("line_no > 0").join(names, "file_name").withColumn("_cells", _cells("line", width))
            .select("file_name", "line_no", *(F.get("_cells", F.array_position("_names", F.lit(c)).cast("int") - 1).alias(c) for c in columns)))


def line_outcome() -> Column:
    """What becomes of a staged line: ``not_traded``, ``bad_date``, ``no_asset``, or ``trade``. Each line has one outcome."""
    return (F.when(~F.coalesce(is_traded(null_if_missing("Operou_Dia")), F.lit(False)), "not_traded")
            .when(parse_trade_date(null_if_missing("Loop_Date")).isNull(), "bad_date")
            .when(null_if_missing("Ativo").isNull(), "no_asset").otherwise("trade"))


def clean_cells(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """The staged lines with missing-value tokens turned into nulls in every value column."""
    keep = {"file_name", "line_no"}
    return raw.select(*[
        F.col(f"`{c}`") if c in keep else null_if_missing(F.col(f"`{c}`"), tokens).alias(c)
        for c in raw.columns
    ])


def kept_lines(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Traded lines with a valid date, fields still text: portfolio, line_no, trade_date, cells."""
    require_columns(raw, BACKTEST_REQUIRED, "backtest log")
    # stated on the raw columns too, so the scan can skip lines with no flag or date
    present = raw.where(F.col("Operou_Dia").isNotNull() & F.col("Loop_Date").isNotNull())
    clean = clean_cells(present, tokens)
    dated = clean.select(F.col("file_name").alias("portfolio"), "line_no",
                         parse_trade_date("Loop_Date").alias("trade_date"),
                         is_traded("Operou_Dia").alias("_traded"),
                         *[F.col(f"`{c}`") for c in clean.columns if c not in ("file_name", "line_no")])
    return dated.where(F.col("_traded") & F.col("trade_date").isNotNull()).drop("_traded")


def prepare_trades(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS,
                   drop_null_assets: bool = False) -> DataFrame:
    """The cleaned trades: one row per kept line, repeats kept, amounts typed.

    Columns: portfolio, line_no, trade_date, asset, trigger_price, unit_pnl, signal,
    Alvo. Amounts are decimal when the text is a plain number, else null. With
    ``drop_null_assets`` lines without an asset are dropped on the raw column, where
    the predicate reaches the Parquet scan.
    """
    if drop_null_assets:
        raw = raw.where(F.col("Ativo").isNotNull() & ~F.col("Ativo").isin(*tokens))
    kept = kept_lines(raw, tokens)

    signal, target = (F.col(c) if c in kept.columns else F.lit(None).cast("string")
                      for c in BACKTEST_OPTIONAL)
    return kept.select(
        "portfolio", "line_no", "trade_date",
        F.col("Ativo").alias("asset"),
        parse_plain_number("Gatilho_Dia", AMOUNT_TYPE).alias("trigger_price"),
        parse_plain_number("PNL", AMOUNT_TYPE).alias("unit_pnl"),
        signal.alias("signal"),
        target.alias("Alvo"),
    )


def filter_trades(trades: DataFrame, months=None, assets=None, keep_null_assets: bool = False) -> DataFrame:
    """Month (``yyyy-MM``) and asset filters, applied before sizing and the running balance.

    None or empty means no filter. Trades without an asset are dropped unless
    ``keep_null_assets``.
    """
    out = trades
    if not keep_null_assets:
        out = out.where(F.col("asset").isNotNull())
    if months:
        out = out.where(F.date_format("trade_date", "yyyy-MM").isin(list(months)))
    if assets:
        cond = F.col("asset").isin(list(assets))
        out = out.where(cond | F.col("asset").isNull() if keep_null_assets else cond)
    return out
