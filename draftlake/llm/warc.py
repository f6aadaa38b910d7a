"""Web archives (WARC 1.1) in which pages with equal content are stored once.

Only headers are shuffled to find repeated content: the payload's digest, the page's id and
address. Of equal payloads one page becomes a response record, which holds the payload. The
others become revisit records, which hold none and refer to it. Records are lines of text that
end with two line breaks, so Spark's text writer, its compression and its commit protocol
write the archives; a task that is run again leaves no half-written file."""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.operators.checkpoints import materialize
from draftlake.session import work_path
from draftlake.sources.raw import read_raw

LINE = "\r\n"
#: A reader loads one compressed archive at a time, so archives hold at most so many records.
RECORDS_PER_ARCHIVE = 10_000
#: The reader hands on so many bytes of payload at a time, or one record.
BATCH_BYTES = 4_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])
RECORD_FIELDS = ("record_id string, record_type string, page_id long, url string, payload_digest string, "
                 "refers_to_record string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32. Five hex digits are four digits of base 32, whose alphabet is A-Z2-7."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    """A UUID that follows from the page and its payload, so a repeated task writes the same."""
    hashed = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    parts = [F.substring(hashed, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line; null, and so left out by ``concat_ws``, without a value. Line breaks are escaped."""
    text = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), text)


def _record(kind: str, date: str, fields: list[Column], block: Column) -> Column:
    head = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), _field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
            F.lit(f"WARC-Date: {date}"), _field("WARC-Target-URI", F.col("url")), _field("Page-Id", F.col("page_id")),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")), *fields,
            F.lit("Content-Type: application/http;msgtype=response"),
            F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(LINE, *head), F.lit(LINE * 2), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: dt.datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page to new compressed archives in ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest id is
    written as a response; the others revisit it. A null payload counts as empty. A page without
    an id is always a response and is never revisited; one without an address gets no such
    header. Rows that repeat a page and its payload are written alike. Payloads may be as long as
    a Spark string. An empty table gives no record. Other columns are not read."""
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    heads = materialize(rows.filter((F.octet_length("payload") >= min_bytes) & F.col("page_id").isNotNull())
                        .select("page_id", "url", "digest"), "page-heads")
    originals = materialize(heads.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
                            .filter("n > 1").drop("n"), "originals")
    revisits = materialize(heads.join(originals, "digest").filter("page_id < original.page_id"), "revisits")

    http = F.concat(F.lit(HTTP_HEAD), F.octet_length("payload").cast("string"), F.lit(LINE * 2), F.col("payload"))
    responses = (rows.join(revisits.select("page_id", "digest").distinct(), ["page_id", "digest"], "left_anti")
                 .select(_record("response", stamp, [], http).alias("value")))
    reference = [F.lit(f"WARC-Profile: {REVISIT_PROFILE}"),
                 _field("WARC-Refers-To", _record_id(F.col("original.page_id"), F.col("digest"))),
                 _field("WARC-Refers-To-Target-URI", F.col("original.url"))]
    references = revisits.select(_record("revisit", stamp, reference, F.lit("")).alias("value"))
    (responses.union(references).write.option("lineSep", LINE * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def archive_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and the block of each record of an open archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"the archive ends inside record {fields.get('warc-record-id')}")
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder; revisits have a null payload."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()),
                        ("url", pa.string()), ("payload_digest", pa.string()), ("refers_to_record", pa.string()),
                        ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for content in batch.column(0):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                packed = stream.peek(2)[:2] == b"\x1f\x8b"
                for fields, block in archive_records(gzip.GzipFile(fileobj=stream) if packed else stream):
                    page, kind = fields.get("page-id"), fields["warc-type"]
                    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                    rows.append((fields["warc-record-id"], kind, None if page is None else int(page), fields.get("warc-target-uri"),
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-refers-to"), payload))
                    held += len(block)
                    if held >= BATCH_BYTES or len(rows) >= RECORDS_PER_ARCHIVE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, RECORD_FIELDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Per record: page, type, size and digest of its full payload, and the page it refers to.

    Sizes and digests are taken from the payloads read; a revisit's are those of its original."""
    known = F.col("payload").isNotNull()
    heads = materialize(records.select(
        "page_id", "record_type", "record_id", "refers_to_record", F.octet_length("payload").cast("long").alias("bytes"),
        F.when(known, base32_sha1(F.col("payload"))).alias("digest")), "record-heads")
    wanted = heads.select(F.col("refers_to_record").alias("record_id")).filter("record_id is not null").distinct()
    originals = materialize(heads.join(wanted, "record_id", "left_semi").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("bytes").alias("original_bytes"), F.col("digest").alias("original_digest")), "referred-records")
    return heads.join(originals, "refers_to_record", "left").select(
        "page_id", F.coalesce("bytes", "original_bytes").alias("payload_bytes"),
        F.coalesce("digest", "original_digest").alias("payload_digest"), "record_type", "refers_to")


def archive_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then say what the archives hold of it."""
    path = work_path(spark, "archives")
    write_archives(read_raw(spark, source_dir, "pages"), path)
    return resolve_revisits(read_archives(spark, path))
