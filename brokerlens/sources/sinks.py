"""Writers: CSV in the converters' dialect and named bundles of report tables.

A bundle is a folder holding one dataset per table name. Per-advisor or
per-portfolio bundles are written in one run, partitioned by that key, so every
statement is produced by one job instead of one job per advisor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def csv_ready(df: DataFrame, bom: bool = False) -> DataFrame:
    """Columns as text for CSV; with ``bom`` the first header name starts with U+FEFF.

    Spark writes no byte-order mark itself, so prefixing the first column name puts
    the mark at the very start of each file's header line.
    """
    cols = [F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]
    if bom and cols:
        first = df.columns[0]
        cols[0] = F.col(f"`{first}`").cast("string").alias(BOM + first)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, bom: bool = False, partition_by: Sequence[str] = (),
              order: Sequence[Column] = (), columns: Sequence[str] | None = None) -> None:
    """UTF-8 CSV with a header and no index; quotes doubled, nulls as empty fields.

    With ``partition_by`` each key value gets its own folder. With ``order`` rows are
    range-partitioned and sorted, so the part files of a folder, read in name order,
    follow that order; a large key is split over several part files, not one task.
    ``columns`` names those to write, if not all; ``order`` may use others.
    """
    keys = list(partition_by)
    data_cols = [c for c in columns or df.columns if c not in keys]
    out = clustered(df, keys) if keys and not order else df
    if order:
        out = out.repartitionByRange(*[F.col(k) for k in keys], *order).sortWithinPartitions(
            *[F.col(k) for k in keys], *order)
    ready = csv_ready(out.select(*data_cols), bom).columns
    renamed = out.select(*[F.col(f"`{c}`") for c in keys],
                         *[F.col(f"`{c}`").cast("string").alias(r) for c, r in zip(data_cols, ready)])
    writer = (renamed.write.mode("overwrite")
              .option("header", True)
              .option("encoding", "UTF-8")
              .option("quote", '"')
              .option("escape", '"')
              .option("emptyValue", "")
              .option("nullValue", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if keys:
        writer = writer.partitionBy(*keys)
    writer.csv(path)


def clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows range-partitioned by ``keys`` before a partitioned write.

    Each task then holds a contiguous slice of keys and writes to few folders, instead
    of every task writing a file into every key's folder. A deterministic hash of the
    row breaks ties, so a key holding a large share of the rows spans several tasks.
    The number of tasks is fixed: making folders takes the time, and Spark, going by bytes,
    would give a small table with very many keys to one task.
    """
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *[F.col(k) for k in keys], tie)


def write_bundle(tables: Mapping[str, DataFrame], path: str, partition_by: Sequence[str] = (),
                 fmt: str = "parquet", parallel: int = 4, gathered: Sequence[str] = ()) -> dict[str, str]:
    """Write each named table under ``path/<name>``; returns the paths written.

    The folders are named ``<key>_folder=…``, and the key also stays a column of the files:
    a folder's name can't tell an empty text from null, or ``00123`` from a number.
    Tables lacking a ``partition_by`` column (run metadata) are written whole. Those named
    in ``gathered`` already have each key's rows in one task, and are written as they are. The
    tables are independent, so up to ``parallel`` of them are written as concurrent
    Spark jobs; a failed write fails the bundle.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write_one(item):
        name, df = item
        target = f"{path.rstrip('/')}/{name}"
        keys = [k for k in partition_by if k in df.columns]
        folders = {f"{k}_folder": F.col(k) for k in keys}
        rows = clustered(df, keys) if keys and name not in gathered else df
        writer = rows.withColumns(folders).write.mode("overwrite")
        if keys:
            writer = writer.partitionBy(*folders)
        if fmt == "csv":
            writer.option("header", True).option("escape", '"').csv(target)
        else:
            writer.parquet(target)
        return name, target

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(write_one, tables.items()))


def run_concurrently(*writes, parallel: int = 4) -> None:
    """Run independent write actions (callables) as concurrent Spark jobs; re-raise failures."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()
