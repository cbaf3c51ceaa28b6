"""Shared plumbing of the incremental jobs: sources, checkpoints and idempotent writes.

Every incremental job reads its input with Structured Streaming's file source and
processes micro-batches in ``foreachBatch``. Writes are keyed by partitions that a
batch fully rewrites (dynamic partition overwrite), so a batch replayed after a
failure rewrites the same partitions instead of adding rows twice; together with
the query checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from brokerlens.config import ensure_checkpoint_dir, job_dir
from brokerlens.sources.sinks import clustered


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, which the file source also accepts for a single file."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def source_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet file or folder at ``path``, with the schema of its current files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


# Bumped whenever the folders an incremental job keeps change shape, so that a
# checkpoint written for another layout is never resumed against this one.
LAYOUT_VERSION = 5


def stream_root(spark: SparkSession, job: str, source: str, output_dir: str | None = None) -> str:
    """Output and checkpoint folder of an incremental job over one source.

    The folder is keyed by the source path: a checkpoint remembers which files it has
    consumed, so it must never be shared between different inputs.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_dir(spark, job, output_dir)}/{tag}-v{LAYOUT_VERSION}"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def overwrite_partitions(df: DataFrame, path: str, *keys: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; leave the others."""
    (clustered(df, keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys).parquet(path))


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop.

    Restarting with the same checkpoint resumes after the last committed batch.
    """
    ensure_checkpoint_dir(stream.sparkSession)
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
