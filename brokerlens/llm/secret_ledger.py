"""Secret scan over every version of every document, by a ledger of what was scanned.

A version's text is a blob, addressed by the SHA-256 of its content. The ledger is a folder of
Parquet files that records each blob and rule version scanned, with the findings. A run scans only
pairs that the ledger lacks, whatever number of paths hold the blob, and joins the findings back
to all paths. All of it runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.common import new_folder, text_or_empty

#: Raise this when RULES change: blobs are then scanned once more.
RULE_VERSION = 1
#: Kind, pattern, and the shortest length that counts, of the pattern's last group. A run shorter than that
#: can't hold a longer one, so access and hex state their length in the pattern; an assignment
#: takes up its text even where its value is too short.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"[0-9a-f]{24,}", 0),
)
SPANS = "array<struct<start:int,kind_no:int,kind:string,end:int>>"
#: Findings that are put together at a time.
PORTION = 256
LEDGER = f"blob string, spans {SPANS}, rule_version int"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, even where lambda functions refer to it."""
    return F.transform(F.array(value), use)[0]


def _portions(items: Column) -> Column:
    """An array cut into arrays of ``PORTION`` elements. Adding to an array copies it, so what grows with
    each finding is built by portions; the time then grows with the number of findings, not with its square."""
    return _with(items, lambda whole: F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(PORTION)),
                                                  lambda first: F.slice(whole, first, F.lit(PORTION))))


def spans(text: Column, number: int) -> Column:
    """Leftmost non-overlapping matches of one rule as spans in code points, end exclusive.

    ``split`` gives the text between the matches; the lengths of both add up to the positions.
    """
    kind, pattern, least = RULES[number]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if least else found
    pieces = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.transform(found, F.length).alias("size"),
                          F.transform(values, F.length).alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["size"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["value"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def after(starts: Column, portion: Column) -> Column:
        size = F.aggregate(portion, F.lit(0), lambda total, piece: total + piece["gap"] + piece["size"])
        return F.concat(starts, F.array(F.element_at(starts, -1) + size))

    def placed(portions: Column) -> Column:
        starts = F.aggregate(portions, F.array(F.lit(0)), after)
        return _with(starts, lambda at: F.flatten(F.transform(portions, lambda portion, i: F.aggregate(
            portion, F.struct(F.get(at, i).alias("at"), F.array().cast(SPANS).alias("spans")), step, lambda state: state["spans"]))))

    # The last piece has a gap but no match: its size is null, and it gives no span.
    return F.when(text.rlike(pattern), _with(_portions(pieces), placed)).otherwise(F.array().cast(SPANS))


def scan_versions(versions: DataFrame, ledger: str, text_column: str = "text") -> DataFrame:
    """``versions`` with two more columns: ``blob`` (SHA-256 of the text) and ``spans``.

    Blobs that ``ledger`` doesn't hold under the present rule version are scanned and added to it. A null
    text is an empty blob. Every row comes back, repeated ones too. A lost run can be repeated:
    what it had written is a complete set of findings or nothing.
    """
    spark = versions.sparkSession
    text = text_or_empty(text_column)
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    try:
        known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
        blobs = blobs.join(known.select("blob"), "blob", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    found = F.array_sort(F.concat(*(spans(F.col("text"), i) for i in range(len(RULES)))))
    (blobs.select("blob", found.alias("spans"), F.lit(RULE_VERSION).alias("rule_version"))
     .write.mode("append").partitionBy("rule_version").parquet(ledger))
    findings = (spark.read.schema(LEDGER).parquet(ledger).where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
                .select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).dropDuplicates(["_blob"]))
    kept = [F.col(f"v.`{c}`") for c in versions.columns if c not in ("blob", "spans")]
    addressed = versions.withColumn("_address", F.sha2(text, 256)).alias("v")
    return (addressed.join(findings, F.col("_address") == F.col("_blob"), "left")
            .select(*kept, F.col("_address").alias("blob"), F.coalesce("_spans", F.array().cast(SPANS)).alias("spans")))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of each span; overlapping spans get one."""

    def step(state: Column, span: Column, section: Column, first: Column) -> Column:
        gap = F.array(F.substring(section, state["at"] - first + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], gap)).otherwise(state["out"]).alias("out"))

    def rewritten(portion: Column, first: Column, last: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<string>").alias("out"))
        return _with(F.substring(text, first + 1, last - first), lambda section: F.array_join(
            F.aggregate(portion, start, lambda state, span: step(state, span, section, first), lambda state: state["out"]), ""))

    def joined(portions: Column) -> Column:
        ends = F.aggregate(portions, F.array(F.lit(0)), lambda ends, portion: F.concat(
            ends, F.array(F.greatest(F.element_at(ends, -1), F.array_max(F.transform(portion, lambda span: span["end"]))))))
        return _with(ends, lambda at: F.concat(
            F.array_join(F.transform(portions, lambda portion, i: rewritten(portion, F.get(at, i), F.get(at, i + 1))), ""),
            F.substring(text, F.element_at(at, -1) + 1, F.length(text))))

    return F.when(F.size(spans) > 0, _with(_portions(spans), joined)).otherwise(text)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ledger: str) -> DataFrame:
    """Per document its number of findings of each kind, their spans, and a digest of these."""
    rows = scan_versions(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ledger)
    kinds = F.col("spans")["kind"]
    of_kind = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, _, _ in RULES]
    return rows.select("doc_id", *of_kind, F.sha2(written(F.col("spans")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan all documents for secrets, starting a new ledger."""
    return secret_report(read_table(spark, base_dir, "documents"), new_folder(spark, "secret-ledger"))
