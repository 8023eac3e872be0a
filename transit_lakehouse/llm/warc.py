"""WARC archives that hold each payload once: repeats become revisit records of the first response."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from transit_lakehouse.session import ship_package

#: Payloads below this size stay responses: a revisit record would save nothing.
LEAST_BYTES = 100

_RECORD = "record_id string, refers_to string, record_type string, url string, payload_digest string, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html", records_per_file: int = 5000, compression: str = "gzip") -> None:
    """Write one WARC record per page below ``path``, equal payloads once.

    Of pages with equal payloads of at least ``LEAST_BYTES`` the one with the least id becomes
    the response and the others revisit it; only ids and digests are aggregated to decide that,
    with partial minima, so any number of copies is fine. Every record gets headers of its own:
    id, date, digest and length. ``date`` is the crawl time in WARC form. A null page is empty,
    a null url leaves its header out, line breaks in a url are percent-encoded, and an empty
    table writes no records. ``path`` must not exist. With ``gzip`` each file is compressed as
    a whole, so it is read from its start; ``none`` writes plain archives for tools that seek.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    first = (rows.where(F.col("bytes") >= LEAST_BYTES).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")

    def line(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    def urn(value) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("first"))), line("WARC-Profile", F.lit(_REVISIT_PROFILE))))
        .otherwise(line("Content-Type", F.lit("text/html; charset=utf-8"))),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))), F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")))
    # A record ends with two line breaks, which is what the text writer puts between rows.
    rows.select(record).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).option(
        "compression", compression).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of each record of an uncompressed archive."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode().split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (h.partition(":") for h in lines[1:])}
        start = end + 4
        size = int(headers["content-length"])
        yield headers, data[start: start + size]
        at = start + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives below ``path``, as written: a revisit has an empty payload."""
    def page(urn: str | None) -> str | None:
        found = re.fullmatch("<urn:page:(.*)>", urn or "", re.S)
        return found[1] or None if found else urn

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _RECORD.split(", ")]
        types = [pa.string()] * 5 + [pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                rows: list[tuple] = []
                for h, block in parse_records(data):
                    rows.append((page(h.get("warc-record-id")), page(h.get("warc-refers-to")), h["warc-type"],
                                 h.get("warc-target-uri"), h.get("warc-payload-digest", "").removeprefix("sha256:"), block))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every record's headers with the size and digest of its full payload.

    Responses are measured from their content. Revisits take both from the response with their
    digest: only headers are shuffled, and the responses' side has one row per digest.
    """
    measured = records.select("record_id", "refers_to", "record_type", "url", "payload_digest",
                              F.octet_length("payload").cast("long").alias("_bytes"),
                              F.when(F.col("record_type") == "response", F.sha2("payload", 256)).alias("_digest"))
    originals = (measured.where("record_type = 'response'").groupBy(F.col("_digest").alias("payload_digest"))
                 .agg(F.max("_bytes").alias("_original_bytes")))
    revisits = measured.where("record_type = 'revisit'").join(originals, "payload_digest", "left")
    columns = ["record_id", "url", "record_type", "refers_to"]
    return (measured.where("record_type = 'response'")
            .select(*columns, F.col("_bytes").alias("payload_bytes"), F.col("_digest").alias("payload_digest"))
            .unionByName(revisits.select(*columns, F.col("_original_bytes").alias("payload_bytes"), "payload_digest")))
