"""Web pages as WARC archives, written and read as tables of payload chunks.

A payload is handled as rows of (record, chunk number), cut where letters end, so a large one
is never held whole by a task once its row is read. Each chunk carries the SHA-256 of the payload
up to its end. In the archive each chunk is a record of its own: the first a response, the others
continuations of it. A payload that an earlier page has is written as a revisit of that page.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_bytes
from tessera.session import ship_package
from tessera.sources.tables import load_table
from tessera.workspace import materialize, run_dir

VERSION = "WARC/1.1\r\n"
CHUNK_BYTES = 64 << 10
#: Bytes of payload in one batch of chunk rows.
BATCH_BYTES = 8 << 20


def _cuts(data: memoryview, start: int, end: int, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of at most `most` bytes that end with a letter and never hold VERSION, which starts a record.

    Nor does a range with the line break that closes its record.
    """
    mark = VERSION.encode()
    while True:
        stop = min(start + most, end)
        while stop < end and data[stop] & 0xC0 == 0x80:
            stop -= 1
        if (found := (bytes(data[start:stop]) + b"\r\n").find(mark)) >= 0:
            stop = start + found + 4
        yield start, stop
        if stop >= end:
            return
        start = stop


def payload_chunks(spark: SparkSession, records: DataFrame, most: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of `records` (id bigint, uri string, payload string) in chunks.

    Returns id, uri, chunk (from 0), content, bytes and sha256 of the payload up to the chunk's end, last, and
    whole, the sha256 of the payload. A null or empty payload has one empty chunk.
    """
    ship_package(spark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("payload"))
            data, rows, held = memoryview(np.ascontiguousarray(data)), [], 0
            for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                digest, whole = hashlib.sha256(), hashlib.sha256(data[start:end]).hexdigest()
                for chunk, (a, b) in enumerate(_cuts(data, start, end, most)):
                    digest.update(data[a:b])
                    rows.append((k, chunk, bytes(data[a:b]), b - start, digest.hexdigest(), b == end, whole))
                    held += b - a
                    if held > BATCH_BYTES:
                        yield _chunk_rows(batch, rows)
                        rows, held = [], 0
            if rows:
                yield _chunk_rows(batch, rows)

    schema = "id bigint, uri string, chunk int, content string, bytes bigint, sha256 string, last boolean, whole string"
    return records.select("id", "uri", "payload").mapInArrow(cut, schema)


def _chunk_rows(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    of, chunk, content, size, digest, last, whole = zip(*rows)
    of = pa.array(of)
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(of), batch.column("uri").take(of), pa.array(chunk, pa.int32()),
         pa.array(content, pa.binary()).cast(pa.string()), pa.array(size, pa.int64()), pa.array(digest, pa.string()),
         pa.array(last), pa.array(whole, pa.string())],
        ["id", "uri", "chunk", "content", "bytes", "sha256", "last", "whole"],
    )


def _line(name: str, value: Column | str) -> Column:
    """A header line, or nothing for null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit(""))


def write_warc(
    spark: SparkSession, records: DataFrame, path: str, least_bytes: int = 100, captured: datetime.datetime | None = None
) -> None:
    """Write `records` (id, uri, payload; ids distinct) as gzipped archives into the new folder `path`.

    Of records with equal payloads of at least `least_bytes`, the one with the smallest id has the
    payload and the others revisit it. Line breaks in a uri are left out.
    """
    # Payloads are cut twice, first for their digests alone, so that they needn't be kept or shuffled in between.
    chunks = payload_chunks(spark, records)
    whole = materialize(chunks.where("last").select("id", "bytes", "sha256"), spark, "warc-digests")
    first = whole.where(F.col("bytes") >= least_bytes).groupBy("sha256").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    again = whole.join(first.where("n > 1"), "sha256").where("first < id").select("id", "first")
    again = materialize(again, spark, "warc-revisits")
    rows = chunks.join(again, "id", "left").where("first IS NULL OR chunk = 0")

    revisit, later, alone = F.col("first").isNotNull(), F.col("chunk") > 0, F.col("chunk").eqNullSafe(0) & F.col("last")
    content = F.when(revisit, F.lit("")).otherwise(F.col("content"))
    name = lambda column: F.concat(F.lit("<urn:record:"), column.cast("string"), F.lit(">"))
    moment = (captured or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.concat(
        F.lit(VERSION),
        _line("WARC-Type", F.when(revisit, "revisit").when(later, "continuation").otherwise("response")),
        _line("WARC-Record-ID", F.when(later, name(F.concat_ws(":", "id", "chunk"))).otherwise(name(F.col("id")))),
        _line("WARC-Date", moment),
        _line("WARC-Target-URI", F.when(~later, F.regexp_replace("uri", r"[\r\n]", ""))),
        _line("WARC-Payload-Digest", F.when(~later, F.concat(F.lit("sha256:"), "whole"))),
        _line("WARC-Refers-To", name(F.col("first"))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Segment-Number", F.when(~revisit & ~alone, (F.col("chunk") + 1).cast("string"))),
        _line("WARC-Segment-Origin-ID", F.when(later, name(F.col("id")))),
        _line("WARC-Segment-Total-Length", F.when(~revisit & ~alone & F.col("last"), F.col("bytes").cast("string"))),
        _line("Content-Length", F.octet_length(content).cast("string")),
        F.lit("\r\n"), content, F.lit("\r\n"),
    )
    # Spark ends each row with the second of the two line breaks that close a record.
    rows.sortWithinPartitions("id", "chunk").select(text.alias("value")).write.options(lineSep="\r\n", compression="gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in `path`, one row per response or revisit.

    Returns id, uri, record_type, refers_to, and payload_bytes and payload_digest (SHA-256) as computed
    from the content, for a revisit those of the record that it refers to. A record whose content
    differs from its digest, or lacks a part, fails the job.
    """
    ship_package(spark)
    rows = spark.read.option("lineSep", VERSION).text(path).where("value != ''")
    rows = rows.withColumn("head", F.substring_index("value", "\r\n\r\n", 1))
    header = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))
    number = lambda name: F.regexp_extract(header(name), r"<urn:record:(-?\d+)", 1).try_cast("bigint")
    length = header("Content-Length").cast("int")
    rows = rows.select(
        F.coalesce(number("WARC-Segment-Origin-ID"), number("WARC-Record-ID")).alias("id"),
        header("WARC-Type").alias("record_type"), header("WARC-Target-URI").alias("uri"), number("WARC-Refers-To").alias("refers_to"),
        F.coalesce(header("WARC-Segment-Number").cast("int"), F.lit(1)).alias("part"),
        F.regexp_replace(header("WARC-Payload-Digest"), "^sha256:", "").alias("stated"),
        F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, length).alias("content"), length.alias("length"),
    )

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, size = None, None, 0

        def closed() -> dict:
            if now["record_type"] == "response" and digest.hexdigest() != now["stated"]:
                raise ValueError(f"record {now['id']} doesn't match its digest")
            return now | {"payload_bytes": size, "payload_digest": digest.hexdigest()}

        for batch in batches:
            out = []
            content = batch.column("content")
            for k, row in enumerate(batch.drop_columns(["content"]).to_pylist()):
                if row["part"] == 1:
                    if now:
                        out.append(closed())
                    now, digest, size = row, hashlib.sha256(), 0
                piece = content[k].as_buffer()
                if now is None or now["id"] != row["id"] or len(piece) != row["length"]:
                    raise ValueError(f"record {row['id']} is incomplete")
                digest.update(piece)
                size += len(piece)
            yield pa.RecordBatch.from_pylist(out, fields)
        if now:
            yield pa.RecordBatch.from_pylist([closed()], fields)

    fields = pa.schema([("id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    found = rows.repartition("id").sortWithinPartitions("id", "part").mapInArrow(
        join_parts, "id bigint, uri string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
    )
    found = materialize(found, spark, "warc-records")
    first = found.where("record_type = 'response'").select(
        F.col("id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest")
    )
    revisits = found.where("record_type = 'revisit'").join(first, "refers_to", "left")
    return found.where("record_type = 'response'").unionByName(
        revisits.select("id", "uri", "record_type", "refers_to", F.col("_bytes").alias("payload_bytes"), F.col("_digest").alias("payload_digest"))
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and return what each page's record holds."""
    path = run_dir(spark, "page-archives")
    pages = load_table(spark, folder, "pages")
    write_warc(spark, pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload")), path)
    return read_warc(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
