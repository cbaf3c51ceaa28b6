"""Schema checks and conforming by column name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires; ``missing`` names them."""

    def __init__(self, table: str, missing: Sequence[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table}: missing required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Return ``df`` unchanged, or raise naming the required columns it lacks.

    Names match exactly (case- and accent-sensitive). Only the schema is read; no job runs.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def conform_schema(df: DataFrame, layout: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``layout``'s (name, type) columns in order; absent ones become typed nulls."""
    present = set(df.columns)
    cols = [
        (F.col(f"`{name}`").cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in layout
    ]
    return df.select(*cols)


def normalize_headers(df: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Column names with surrounding spaces removed and aliases renamed.

    Names are compared exactly (case- and accent-sensitive); two columns that end up
    with the same name are an error rather than a silent overwrite.
    """
    names = [(aliases or {}).get(c.strip(" "), c.strip(" ")) for c in df.columns]
    seen = set()
    for n in names:
        if n in seen:
            raise ValueError(f"two columns are named {n!r} after trimming and aliasing")
        seen.add(n)
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)])
