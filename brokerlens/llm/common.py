"""What the training-data operators share: written tables, clean input columns, fixed-size counters."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import checkpoint_root

SLICES = 64


def new_folder(spark: SparkSession, job: str) -> str:
    """A path below the cluster's shared folder that no other run uses."""
    return f"{checkpoint_root(spark)}/llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read back: later steps start from files that survive
    the loss of executors instead of computing their input again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """What is written inside goes to Python in batches of few rows: batches of long texts, held on
    both sides, are most of what a task needs."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def tokenizer_path(path: str | None, file: str) -> str:
    """``path``, or ``file`` in the folder that TOKENIZER_DIR names in this process."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], file)


def counted(rows: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], width: int) -> np.ndarray:
    """How often each of ``width`` counters is named by ``keys`` over all rows.

    ``keys`` turns a batch into arrays of counter numbers. Every task adds up its own rows
    first; the partial counters are then summed in slices, so no task and no message grows
    with the input. The result has ``width`` numbers whatever the input's size.
    """
    size = -(-width // SLICES)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * SLICES, dtype=np.uint32)
        for batch in batches:
            for numbers in keys(batch):
                np.add.at(total, numbers, np.uint32(1))
        if total.any():
            parts = [zlib.compress(x.tobytes(), 1) for x in total.reshape(SLICES, size)]
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": parts})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                counts = np.frombuffer(zlib.decompress(part), dtype=np.uint32).astype(np.int64)
                totals[number] = totals[number] + counts if number in totals else counts
        if totals:
            packed = [zlib.compress(np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes(), 1) for x in totals.values()]
            yield pa.RecordBatch.from_pydict({"slice": pa.array(totals, pa.int32()), "counts": packed})

    layout = "slice int, counts binary"
    out = np.zeros((SLICES, size), dtype=np.uint32)
    for row in rows.mapInArrow(partial, layout).repartition("slice").mapInArrow(summed, layout).collect():
        out[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), dtype=np.uint32)
    return out.reshape(-1)[:width]
