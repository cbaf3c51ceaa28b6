"""WARC archives of web pages, and an index of their captures in one global order.

Writing: Spark's text writer lays down one record per page, so archives are ordinary gzipped WARC/1.1
files on any file system Spark can write to. A payload that other records share is stored once.

Indexing: each archive gives one run of captures, sorted by URL key and time. The runs are dealt
out by key ranges, and in each range a loser tree merges them. Read in order, the ranges hold the
capture history of every URL.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.config import read_table
from brokerlens.llm.common import new_folder, stored, text_or_empty

#: Payloads below this size are stored each time.
LEAST_SHARED = 1000
RECORDS_PER_FILE = 2000
PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, offset long")
NO_TIME = "1970-01-01T00:00:00Z"


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", time_column: str | None = None) -> None:
    """One record per row, the payload as UTF-8 behind an HTTP header.

    Of rows with the same payload of LEAST_SHARED bytes or more, that with the largest id is a
    response and the others are revisits of it. A null payload is empty; a null id or URL leaves its field empty;
    without ``time_column``, or where it is null, records carry 1970-01-01.
    """
    payload = text_or_empty(payload_column)
    time = F.date_format(F.col(time_column), "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_column else F.lit(None).cast("string")
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.regexp_replace(text_or_empty(url_column), r"[\x00-\x20]", "").alias("url"),
        payload.alias("payload"), F.coalesce(time, F.lit(NO_TIME)).alias("time"),
        F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest"))
    large = F.col("size") >= LEAST_SHARED
    shared = stored(rows.where(large).groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
                    .where("copies > 1").select(F.col("digest").alias("shared"), "response"), f"{path}-shared")
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    field = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit(f"<{PREFIX}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), field("Content-Length", F.col("size")), F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), field("WARC-Record-ID", urn("page_id")),
        field("WARC-Date", F.col("time")), field("WARC-Target-URI", F.col("url")), field("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(revisit, F.concat(field("WARC-Refers-To", urn("response")), field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))), F.lit("\r\n"))
    # The writer ends each row with the line feed that closes the record.
    record = F.concat(header, http, F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n\r"))
    (rows.join(shared, large & (F.col("digest") == F.col("shared")), "left").select(record.alias("record"))
     .write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path))


def url_key(url: str) -> str:
    """The URL so that captures of one site sort together: host labels reversed, no scheme, no
    leading ``www``, no default port, no fragment, lower case but for the path."""
    match = re.match(r"(?:[a-zA-Z][\w+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)", url)
    host = re.sub(r"^www\d*\.|:(?:80|443)$", "", match[1].lower())
    return ",".join(reversed(host.split("."))) + ")" + (match[2] or "/")


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, content) of each record of an unpacked archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        yield at, fields, archive[end + 4 : stop]
        at = stop + 4


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The entries of sorted runs in one order, by a loser tree.

    Node i's children are 2i and 2i + 1 and the runs are its leaves. An inner node keeps the run that lost there, so
    that replacing the winner replays one path of matches up to the root.
    """
    k = len(runs)
    if not k:
        return
    places, end = [0] * k, (1,)
    heads = [(0, *run[0]) if run else end for run in runs]
    losers, winners = [0] * k, [0] * k + [*range(k)]
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    winner = winners[1] if k > 1 else 0
    while heads[winner] != end:
        yield heads[winner][1:]
        places[winner] += 1
        heads[winner] = (0, *runs[winner][places[winner]]) if places[winner] < len(runs[winner]) else end
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of a folder of archives, ordered by url_key, captured_at and page_id.

    payload_bytes and payload_digest are those of the full payload, for revisits too.
    """
    names = [x.split()[0] for x in CAPTURE.split(", ")]
    number = lambda text: int(text[len(PREFIX) + 1 : -1]) if text[len(PREFIX) + 1 : -1] else None
    order = lambda x: (x[0], x[1], x[2] is not None, x[2] or 0, x[7], x[8])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch[0].to_pylist(), batch[1], strict=True):
                captures = []
                for offset, fields, content in read_records(zlib.decompress(packed.as_buffer(), 47)):
                    http, _, payload = content.partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
                    digest = fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest()
                    captures.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], number(fields["WARC-Record-ID"]), size, digest,
                                     fields["WARC-Type"], number(fields["WARC-Refers-To"]) if revisit else None, name, offset))
                yield _batch(sorted(captures, key=order))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found.setdefault(row[7], []).append((order(row), row))
        # A run's rows usually arrive in order, which sorting then only confirms.
        out = []
        for _, row in merge_runs([sorted(run, key=lambda x: x[0]) for run in found.values()]):
            out.append(row)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string() if x.endswith("string") else pa.int64() for x in CAPTURE.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)

    archives = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1), "content")
    return archives.mapInArrow(runs, CAPTURE).repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merged, CAPTURE)


def page_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return every capture in index order."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                             "url_key", "captured_at", "archive", "offset")
