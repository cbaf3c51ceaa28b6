"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the stage before it wrote, so a run that is cut off can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.common import new_folder, small_batches, stored
from brokerlens.llm.language import with_language
from brokerlens.llm.ngram_join import one_of_each
from brokerlens.llm.packing import packed_sequences
from brokerlens.llm.secret_ledger import redacted, scan_versions


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; text of no language goes."""
    with small_batches(spark):  # long texts in large batches are most of what this stage holds in memory
        return stored(with_language(docs).where("detected.accepted").select(*(F.col(f"`{c}`") for c in docs.columns)), new_folder(spark, "known-language"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets blotted out."""
    scanned = scan_versions(docs, new_folder(spark, "secret-ledger"))
    clean = scanned.withColumn("text", redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which training sequence each document, or piece of one, goes to."""
    return packed_sequences(docs)


STAGES = [("language", known_language), ("near duplicates", without_copies), ("secrets", without_secrets), ("packing", sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/stage={number}")
    return docs
