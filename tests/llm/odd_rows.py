"""Rows that every operator has to survive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = "the old river runs past the quiet mill and on to the sea where small boats wait for the evening tide to turn".split()


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, and columns whose names operators use inside."""
    long = " ".join(f"{w}{i}" for i in range(4000) for w in WORDS[:12])
    rows = [(1, " ".join(WORDS), "en", "a.example"), (1, " ".join(WORDS), "en", "a.example"), (2, None, None, None), (3, "", "de", "a.example"),
            (4, long, "en", "b.example"), (5, " ".join(WORDS).upper(), None, "b.example"), (6, "é \U0001f600\x00 �\t\n", "xx", ""),
            (None, " ".join(WORDS), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    return docs.withColumns({name: F.lit("extra") for name in ("n", "blob", "spans", "shard", "piece", "length", "set_id", "text_key", "language", "part")})
