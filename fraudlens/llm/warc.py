"""WARC archives with an index: write, then read selected records by byte range.

Writing returns an index row per record: file, offset, length, URL and payload
digest. Reading starts from the index alone. The selected records are sorted by
place, and records that lie close together are fetched in one read.

Payloads that several pages share are stored once; the other pages get revisit
records that refer to it. Every record is a gzip member of its own, so it can
be read without what comes before.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALLEST_SHARED = 100  # bytes; smaller payloads are always stored in full
READ_BYTES = 8 << 20  # of archive fetched at once, apart from a larger record
GAP_BYTES = 64 << 10  # between two records that are fetched together
GZIP_LEVEL = 2
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

INDEX = "file string, offset bigint, length bigint, url string, payload_digest string, page_id bigint, record_type string, refers_to bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload binary"


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    revisit = refers_to is not None
    block = HTTP_HEAD + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    head.append(f"WARC-Payload-Digest: sha256:{digest}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_record_id(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of an unpacked record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def _digest(html: str | Column) -> Column:
    return F.sha2(F.coalesce(html, F.lit("")).cast("binary"), 256)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page under ``folder``, a place all executors share, and return the index.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Of
    pages with equal payloads of at least ``SMALLEST_SHARED`` bytes the smallest
    page_id is a response and the others revisit it; rows that repeat that very
    page_id are responses too. A null html is an empty payload. An empty table
    gives an empty index.

    Every task writes one file under a name of its own, so a task that runs again
    does not touch what another attempt wrote; the index names only files of
    attempts that succeeded.
    """
    spark = pages.sparkSession
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", "html")
    large = pages.where(F.octet_length("html") >= SMALLEST_SHARED)
    shared = large.groupBy(_digest("html").alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = pages.withColumn("digest", _digest("html")).join(shared, "digest", "left")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, store, path, out, at = f"{uuid.uuid4().hex}.warc.gz", None, "", None, 0
        try:
            for batch in batches:
                rows = []
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to", "html")), strict=True):
                    page_id, url, digest, first, html = row
                    packer = zlib.compressobj(GZIP_LEVEL, wbits=31)
                    raw = packer.compress(record(page_id, url, digest, first, (html or "").encode(), date)) + packer.flush()
                    if out is None:
                        store, path = _folder(folder)
                        store.create_dir(path, recursive=True)
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(raw)
                    rows.append((name, at, len(raw), url, digest, page_id, "response" if first is None else "revisit", first))
                    at += len(raw)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)
        finally:
            if out is not None:
                out.close()

    text, number = pa.string(), pa.int64()
    kinds = (text, number, number, text, text, number, text, number)
    fields = pa.schema([(part.split()[0], kind) for part, kind in zip(INDEX.split(", "), kinds, strict=True)])
    written = known.select("page_id", "url", "digest", refers.alias("refers_to"), F.when(refers.isNull(), F.col("html")).alias("html"))
    written.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of ``index`` name, read from the archives under ``folder``.

    Rows are dealt out by file and place, so that each task reads neighbouring
    records, and fetched in spans of up to ``READ_BYTES``. Everything returned
    comes from the records themselves; revisits have a null payload.
    """

    def fetch(store: fs.FileSystem, path: str, name: str, spans: list[tuple[int, int]]) -> Iterator[bytes]:
        start, stop = spans[0][0], spans[-1][0] + spans[-1][1]
        with store.open_input_file(f"{path}/{name}") as f:
            raw = f.read_at(stop - start, start)
        for at, size in spans:
            yield zlib.decompress(raw[at - start : at - start + size], wbits=31)

    def page(record_id: str) -> int | None:
        number = record_id[len("<urn:page:") : -1]
        return int(number) if number else None

    def rows(found: Iterator[bytes]) -> pa.RecordBatch:
        out = []
        for raw in found:
            head, payload = parse(raw)
            revisit = head["WARC-Type"] == "revisit"
            digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
            first = page(head["WARC-Refers-To"]) if revisit else None
            out.append((page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], first, digest, None if revisit else payload))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(folder)
        name, spans = None, []
        for batch in batches:
            for file, at, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                if spans and (file != name or at - sum(spans[-1]) > GAP_BYTES or at + size - spans[0][0] > READ_BYTES):
                    yield rows(fetch(store, path, name, spans))
                    spans = []
                name = file
                spans.append((at, size))
        if spans:
            yield rows(fetch(store, path, name, spans))

    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
    names = [part.split()[0] for part in RECORDS.split(", ")]
    places = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(run, RECORDS)


def catalogue(records: DataFrame, folder: str) -> DataFrame:
    """One row per record with the size and digest of its full payload; a revisit has them from its response.

    A response's digest is computed from the payload that was read. ``folder`` is
    a new one that all executors share.
    """
    spark = records.sparkSession
    records.select(
        "page_id",
        "record_type",
        "refers_to",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    full = rows.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("full_bytes"))
    joined = rows.join(full, ["refers_to", "payload_digest"], "left")
    return joined.select("page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
