"""WARC archives written and read by Spark, payloads in bounded chunks.

A record's payload is handled as rows (record, chunk number, chunk) of at most
``CHUNK_CHARS`` characters. A payload of one chunk becomes an ordinary record;
longer ones become the format's own segments: a first record and continuation
records, each a line of the archive file. Every record has an id of its own, which
its segments name; the page's id is a separate field and may repeat. Digests run over the chunks in order,
so no step needs a whole payload in one buffer.

Spark's text files hold the archive: the record separator is the line separator,
which lets a large archive be read in parallel. A payload is also cut inside any
text that looks like the separator, so it is never taken for one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.sinks import materialize

CHUNK_CHARS = 1 << 20
VERSION = "WARC/1.1"
#: Two empty lines end a record; the next one starts with the version.
_BETWEEN = f"\r\n\r\n{VERSION}\r\n"
#: Tables of repeated payloads of up to so many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def chunks(payload: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """The payload in order, at least one chunk, none holding the version that starts a record."""
    start = 0
    decoys = (found.start() + 4 for found in re.finditer(re.escape(VERSION), payload))
    cut = next(decoys, None)
    while True:
        end = min(start + size, len(payload))
        if cut is not None and cut <= end:
            end, cut = cut, next(decoys, None)
        yield payload[start:end]
        start = end
        if start >= len(payload):
            return


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _with_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests = [], []
        for value in batch.column("html"):
            digest, size = hashlib.sha1(), 0
            for chunk in chunks(value.as_py() or ""):
                data = chunk.encode()
                digest.update(data)
                size += len(data)
            sizes.append(size)
            digests.append(_base32(digest))
        ids = [f"<urn:uuid:{uuid.uuid4()}>" for _ in sizes]
        new = [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(ids, pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "payload_bytes", "digest", "record_id"])


def plan_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The pages with payload_bytes, digest, record_id, refers_to and original.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    largest page_id keeps the payload; on the others ``refers_to`` names it and
    ``original`` its record. The pages are stored once, so that the random record
    ids are the same wherever they are read.
    """
    read = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    kinds = "page_id bigint, url string, html string, payload_bytes bigint, digest string, record_id string"
    measured = materialize(read.mapInArrow(_with_digest, kinds))
    large = measured.where(F.col("payload_bytes") >= min_bytes)
    last = F.max(F.struct("page_id", "record_id"))
    repeated = large.groupBy("digest").agg(last.alias("last"), F.count("*").alias("n")).where("n > 1")
    repeated = materialize(repeated.select("digest", F.col("last.page_id").alias("keeper"), F.col("last.record_id").alias("original")))
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    refers = F.when(~F.col("keeper").eqNullSafe(F.col("page_id")), F.col("keeper"))
    return measured.join(repeated, "digest", "left").withColumn("refers_to", refers).drop("keeper")


def _header(fields: dict[str, object]) -> str:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)


def _records(page: dict, written: str, chunk_chars: int) -> Iterator[str]:
    """Archive records of one page without the leading version line and the trailing empty lines."""
    record = page["record_id"]
    shared = {
        "X-Page-ID": page["page_id"],
        "WARC-Target-URI": re.sub(r"\s", "", page["url"] or "") or "urn:unknown",
        "WARC-Date": written,
        "Content-Type": "text/html; charset=utf-8",
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "X-Payload-Length": page["payload_bytes"],
    }
    if page["refers_to"] is not None:
        original = {"WARC-Refers-To": page["original"], "X-Refers-To-Page-ID": page["refers_to"]}
        profile = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _header({"WARC-Type": "revisit", "WARC-Record-ID": record, **shared, **original, **profile, "Content-Length": 0}) + "\r\n"
        return
    parts = chunks(page["html"] or "", chunk_chars)
    chunk, number, total = next(parts), 1, 0
    while chunk is not None:
        following = next(parts, None)
        total += (size := len(chunk.encode()))
        last = following is None
        fields = {"WARC-Type": "response" if number == 1 else "continuation", **shared}
        fields["WARC-Record-ID"] = record if number == 1 else f"<urn:uuid:{uuid.uuid4()}>"
        if number > 1 or not last:
            fields["WARC-Segment-Number"] = number
        if number > 1:
            fields["WARC-Segment-Origin-ID"] = record
            fields["WARC-Segment-Total-Length"] = total if last else None
        yield _header({**fields, "Content-Length": size}) + "\r\n" + chunk
        chunk, number = following, number + 1


def write(pages: DataFrame, path: str, min_bytes: int = 0, chunk_chars: int = CHUNK_CHARS) -> None:
    """Write one record per page (page_id, url, html) as gzipped archive files into the new folder ``path``.

    Payloads are the html in UTF-8; null is empty. ``page_id`` may
    be null or repeat: every row gets its own record.
    Payloads of more than ``chunk_chars`` characters are written in segments.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for i in range(batch.num_rows):
                for record in _records(batch.slice(i, 1).to_pylist()[0], written, chunk_chars):
                    rows.append(f"{VERSION}\r\n{record}")
                    size += len(record)
                    if size > 4 * CHUNK_CHARS:
                        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["value"])
                        rows, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["value"])

    records = plan_records(pages, min_bytes).mapInArrow(run, "value string")
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Archive records as rows: record_id, record (its page_id), chunk (from 1), kind, refers_to, digest, payload_bytes and content.

    The segments of a payload have the ``record_id`` of the first.
    """
    lines = spark.read.option("lineSep", _BETWEEN).text(path)
    header = F.substring_index("value", "\r\n\r\n", 1)

    def field(name: str):
        return F.regexp_extract(header, rf"(?:^|\n){name}: ([^\r\n]*)", 1)

    content = F.expr("substring(value, length(substring_index(value, '\r\n\r\n', 1)) + 5)")
    return lines.select(
        F.coalesce(F.nullif(field("WARC-Segment-Origin-ID"), F.lit("")), field("WARC-Record-ID")).alias("record_id"),
        field("X-Page-ID").try_cast("bigint").alias("record"),
        F.coalesce(field("WARC-Segment-Number").try_cast("int"), F.lit(1)).alias("chunk"),
        field("WARC-Type").alias("kind"),
        field("X-Refers-To-Page-ID").try_cast("bigint").alias("refers_to"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("digest"),
        field("X-Payload-Length").cast("bigint").alias("payload_bytes"),
        field("Content-Length").cast("bigint").alias("content_bytes"),
        content.alias("content"),
    )


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and size of each record's payload, over its chunks in order."""
    record, digest, size, record_id = None, hashlib.sha1(), 0, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["record_id"] != record_id:
                if record:
                    done.append({**record, "payload_bytes": size, "payload_digest": _base32(digest)})
                record, digest, size, record_id = {"page_id": row["record"]}, hashlib.sha1(), 0, row["record_id"]
            data = row["content"].encode()[: row["content_bytes"]]  # the last record of a file keeps its empty lines
            digest.update(data)
            size += len(data)
        yield _payloads(done)
    if record:
        yield _payloads([{**record, "payload_bytes": size, "payload_digest": _base32(digest)}])


def _payloads(rows: list[dict]) -> pa.RecordBatch:
    kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return pa.RecordBatch.from_pylist(rows, kinds)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Responses are measured from the payload read back; revisits carry no payload
    and take both figures from their header.
    """
    rows = read_chunks(spark, path)
    kept = rows.where("kind != 'revisit'").select("record_id", "record", "chunk", "content", "content_bytes")
    whole = kept.repartition("record_id").sortWithinPartitions("record_id", "chunk").mapInArrow(
        _checked, "page_id bigint, payload_bytes bigint, payload_digest string"
    )
    revisits = rows.where("kind = 'revisit'").select(
        F.col("record").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to"
    )
    return whole.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("bigint")}).unionByName(revisits)
