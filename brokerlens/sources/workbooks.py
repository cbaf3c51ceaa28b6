"""Workbook sheets staged as rows: admit sheets under an ingest profile and conform them.

Staged rows are ``(file_name, sheet_name, sheet_index, row_index, cells, read_error)``:
row 0 of a sheet is its header, later rows are data. A file that could not be
opened is one row with a null sheet; an unreadable sheet is one row with null
``row_index``. Headers differ per sheet, so a column is looked up by the position
of its (trimmed, aliased) name in that sheet's header.

Sheets are admitted by profiles, kept as data:

* ``multi_sheet`` — distributor payout sheets; needs ``Chave``, ``AssessorReal``,
  ``Pix_Assessor`` and at least one data row.
* ``standard_narrow`` — the narrow standard layout; needs ``Cliente``, ``Pix_Assessor``.
* ``profit_only`` — period and company profit; needs ``Chave``, ``Lucro_Empresa``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlens.functions.trading import parse_plain_number

AMOUNT_TYPE = "decimal(24,6)"

# Header aliases: the net-of-tax column under its other name, and the revenue-type
# column as the standard layouts name it.
NET_ALIAS = {"Valor Liquido": "VALOR_LIQUIDO_IR"}
STANDARD_ALIASES = {"Valor Liquido": "VALOR_LIQUIDO_IR", "Tipo Receita": "Tipo_Receita"}


@dataclass(frozen=True)
class Profile:
    name: str
    required: tuple[str, ...]
    needs_rows: bool = False
    aliases: dict = field(default_factory=dict)


MULTI_SHEET = Profile("multi_sheet", ("Chave", "AssessorReal", "Pix_Assessor"), True, NET_ALIAS)
STANDARD_NARROW = Profile("standard_narrow", ("Cliente", "Pix_Assessor"), False, STANDARD_ALIASES)
PROFIT_ONLY = Profile("profit_only", ("Chave", "Lucro_Empresa"), False, NET_ALIAS)
PROFILES = (MULTI_SHEET, STANDARD_NARROW, PROFIT_ONLY)

# The distributor payout layout: (output column, header name, typed as amount).
PAYOUT_LAYOUT = (
    ("period_key", "Chave", False),
    ("advisor", "AssessorReal", False),
    ("advisor_payout", "Pix_Assessor", True),
    ("client", "Cliente", False),
    ("account", "Conta", False),
    ("asset", "Ativo", False),
    ("category", "Categoria", False),
    ("revenue_type", "Tipo Receita", False),
    ("registry_code", "Código/CNPJ", False),
    ("net_of_tax", "VALOR_LIQUIDO_IR", True),
    ("commission", "Comissão", True),
    ("tax", "Imposto", True),
    ("company_profit", "Lucro_Empresa", True),
    ("record_key", "Chave_Interna", False),
    ("revenue_date_text", "Data Receita", False),
)

# The 25-column standard layout of bank extracts, in order.
STANDARD_WIDE = (
    "Data_Receita", "Conta", "Cliente", "Codigo_Assessor", "Assessor_Principal", "Categoria",
    "Produto", "Ativo", "Codigo_CNPJ", "Tipo_Receita", "Receita_Bruta", "Receita_Liquida",
    "Comissao", "Chave", "Chave_Interna", "AssessorReal", "Exc_Cliente", "Exc_Mes", "Standard",
    "Repasse", "Imposto_Retido", "Receita_Assessor", "Tributo_Retido", "Pix_Assessor",
    "Lucro_Empresa",
)

# The 15-column narrow standard layout, in order; Distribuidor is the sheet name.
STANDARD_NARROW_LAYOUT = (
    "Chave", "AssessorReal", "Pix_Assessor", "Cliente", "Conta", "Ativo", "Categoria",
    "Tipo_Receita", "VALOR_LIQUIDO_IR", "Comissao", "Imposto", "Lucro_Empresa", "Chave_Interna",
    "Data_Receita", "Distribuidor",
)

SHEET_KEY = ("file_name", "sheet_index")


def normalize_header(cells: Column, aliases: dict) -> Column:
    """Header cells with surrounding spaces removed and aliases renamed."""
    def fix(x: Column) -> Column:
        t = F.trim(x)
        out = None
        for src, dst in aliases.items():
            out = (F.when if out is None else out.when)(t == F.lit(src), F.lit(dst))
        return t if out is None else out.otherwise(t)
    return F.transform(cells, fix)


def sheets(staged: DataFrame, aliases: dict | None = None) -> DataFrame:
    """One row per sheet (and per unopenable file): name, normalized header, error, data rows."""
    # only header cells enter the aggregation, which sorts its rows
    rows = staged.select(*SHEET_KEY, "sheet_name", "row_index", "read_error",
                         F.when(F.col("row_index") == 0, F.col("cells")).alias("_cells"))
    agg = rows.groupBy(*SHEET_KEY).agg(
        F.first("sheet_name", ignorenulls=True).alias("sheet_name"),
        F.first("_cells", ignorenulls=True).alias("_raw_header"),
        F.max("read_error").alias("read_error"),
        F.count_if(F.col("row_index") >= 1).alias("data_rows"),
    )
    return (agg.withColumn("header", normalize_header(F.col("_raw_header"), aliases or {}))
            .drop("_raw_header"))


def _has_all(header: Column, names) -> Column:
    return F.coalesce(F.forall(F.array(*[F.lit(n) for n in names]),
                               lambda x: F.array_contains(header, x)), F.lit(False))


def sheet_audit(staged: DataFrame, profiles=PROFILES) -> DataFrame:
    """Admit or skip every sheet under each profile, with the first reason that applies.

    Reasons: 'read error', then 'empty' (profiles that need data rows; tested before
    columns), then 'missing columns'. ``missing`` lists absent required names in
    order (empty for unreadable sheets); ``accepted_in_file`` says whether any sheet
    of the file is accepted under the profile. One bad sheet never stops the others.
    """
    base = sheets(staged, NET_ALIAS)
    spec = F.array(*[
        F.struct(F.lit(p.name).alias("profile"),
                 F.array(*[F.lit(c) for c in p.required]).alias("required"),
                 F.lit(p.needs_rows).alias("needs_rows"))
        for p in profiles
    ])
    per = base.select("*", F.explode(spec).alias("p")).select(
        "file_name", "sheet_index", "sheet_name", "read_error", "data_rows", "header",
        "p.profile", "p.required", "p.needs_rows")
    readable = F.col("read_error").isNull()
    missing = F.when(readable, F.array_sort(F.array_except(
        "required", F.coalesce(F.col("header"), F.array().cast("array<string>")))))
    per = per.withColumn("missing", F.coalesce(missing, F.array().cast("array<string>")))
    reason = (F.when(~readable, F.lit("read error"))
              .when(F.col("needs_rows") & (F.col("data_rows") == 0), F.lit("empty"))
              .when(F.size("missing") > 0, F.lit("missing columns")))
    per = per.withColumn("reason", reason)
    per = per.withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("skipped"))
    w = Window.partitionBy("file_name", "profile")
    per = per.withColumn("accepted_in_file", F.max(F.col("status") == "accepted").over(w))
    return per.select("file_name", "sheet_index", "profile", "sheet_name", "status", "reason",
                      "missing", "data_rows", "accepted_in_file")


def accepted_sheets(staged: DataFrame, profile: Profile) -> DataFrame:
    """Sheets accepted under ``profile``, with their normalized headers (one row per sheet)."""
    s = sheets(staged, profile.aliases)
    ok = F.col("read_error").isNull() & _has_all(F.col("header"), profile.required)
    if profile.needs_rows:
        ok = ok & (F.col("data_rows") > 0)
    return s.where(ok).select(*SHEET_KEY, "sheet_name", "header")


def data_rows(staged: DataFrame, sheet_headers: DataFrame, names) -> DataFrame:
    """Data rows (row_index ≥ 1) of the given sheets, with where each of ``names`` sits.

    The positions of the wanted columns are found once per sheet, on the header side
    (one row per sheet), which the adaptive planner broadcasts when it is small; each
    data row then only indexes its cells (see :func:`cell_at`).
    """
    at = F.struct(*[F.nullif(F.array_position(F.col("header"), F.lit(n)), F.lit(0)).cast("int")
                    .alias(f"c{i}") for i, n in enumerate(names)])
    heads = sheet_headers.withColumn("_at", at).drop("header")
    rows = staged.where(F.col("row_index") >= 1).select(*SHEET_KEY, "row_index", "cells")
    return rows.join(heads, list(SHEET_KEY))


def cell_at(i: int) -> Column:
    """Text of the row's cell under the ``i``-th wanted column; null when the sheet lacks it."""
    return F.try_element_at(F.col("cells"), F.col(f"_at.c{i}"))


def payout_ledger(staged: DataFrame) -> DataFrame:
    """The typed payout ledger: one row per data row of every accepted distributor sheet.

    Text passes unchanged; the amounts are decimal when the cell is a plain number.
    ``distributor`` is the sheet name (a ``Distribuidor`` column is ignored).
    """
    rows = data_rows(staged, accepted_sheets(staged, MULTI_SHEET), [h for _, h, _ in PAYOUT_LAYOUT])
    cols = [(parse_plain_number(cell_at(i), AMOUNT_TYPE) if amount else cell_at(i)).alias(out)
            for i, (out, _, amount) in enumerate(PAYOUT_LAYOUT)]
    return rows.select(*cols, F.col("sheet_name").alias("distributor"), "file_name", "row_index")


def profit_ledger(staged: DataFrame) -> DataFrame:
    """Period key and company profit of every data row of sheets accepted as ``profit_only``."""
    rows = data_rows(staged, accepted_sheets(staged, PROFIT_ONLY), ["Chave", "Lucro_Empresa"])
    return rows.select(
        cell_at(0).alias("period_key"),
        parse_plain_number(cell_at(1), AMOUNT_TYPE).alias("company_profit"),
        F.col("sheet_name").alias("distributor"), "file_name", "row_index")


def standardize_wide(staged: DataFrame) -> DataFrame:
    """First sheet of every readable file in the 25-column standard layout, text unchanged.

    No column is required; layout columns a sheet lacks are null and all others,
    the net-of-tax column included, are dropped.
    """
    s = sheets(staged.where(F.col("sheet_index") == 0), STANDARD_ALIASES)
    first = s.where(F.col("read_error").isNull()).select(*SHEET_KEY, "header")
    rows = data_rows(staged.where(F.col("sheet_index") == 0), first, STANDARD_WIDE)
    return rows.select(*[cell_at(i).alias(c) for i, c in enumerate(STANDARD_WIDE)], "file_name", "row_index")


def standardize_sheets(staged: DataFrame) -> DataFrame:
    """Every sheet accepted as ``standard_narrow`` in the 15-column layout, tagged by sheet."""
    rows = data_rows(staged, accepted_sheets(staged, STANDARD_NARROW), STANDARD_NARROW_LAYOUT)
    cols = [F.col("sheet_name").alias(c) if c == "Distribuidor" else cell_at(i).alias(c)
            for i, c in enumerate(STANDARD_NARROW_LAYOUT)]
    return rows.select(*cols, "file_name", "sheet_index", "row_index")
