"""WARC archives of captured pages with a two-level capture index.

Pages are written as gzip-compressed WARC records, one member per record, so a
reader can fetch any record by its offset and length. A payload that was
captured before becomes a revisit record, which refers to the first capture.

The index sorts captures by URL key (host labels reversed, then the path) into
compressed blocks, and keeps a sparse directory with the first and last key of
each block. A look-up searches the directory, opens the few blocks that can hold
the key, searches their lines, and reads only the ranges of the archives that
the lines name.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import join_path, row_slices, run_folder, saved, tasks
from churnlens.llm.storage import new_file, read_ranges, resolved

#: Payloads below this size are always stored whole.
REVISIT_BYTES = 100
#: Captures in a compressed block of the index.
BLOCK_LINES = 2000

HEAD = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:page:{}>\r\nWARC-Date: {}\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def url_key(url: Column) -> Column:
    """A sortable key: the host's labels in reverse, a bracket, then path and query; empty for null."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                               F.regexp_replace(url, r"^[^:/?#]*://[^/?#]*", "")), F.lit(""))


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the whole response, or only its HTTP header for a revisit."""
    body = HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    head = HEAD.format("response" if refers_to is None else "revisit", page_id, date)
    head += f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda x: f'%{ord(x[0]):02X}', url or '')}\r\n"
    head += f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}\r\n"
    if refers_to is not None:
        head += f"WARC-Refers-To: <urn:page:{refers_to}>\r\n" \
                "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    head += f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The page, size, digest, kind and reference that a record states; a whole payload is measured again."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    whole = fields["WARC-Type"] == "response"
    number = lambda x: int(x.removeprefix("<urn:page:").removesuffix(">"))
    return {"page_id": number(fields["WARC-Record-ID"]),
            "payload_bytes": len(payload) if whole else int(http.rpartition(b": ")[2]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole
            else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "record_type": fields["WARC-Type"],
            "refers_to": None if whole else number(fields["WARC-Refers-To"]),
            "payload": payload if whole else None}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page; returns the captures (url_key, page_id, file, offset, length).

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the smallest
    page_id is stored whole. A null html is an empty payload. Rows that share a
    page_id have a record each, and none of them revisits its own page.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("binary").alias("html"))
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha2("html", 256))
    digests = pages.select("page_id", digest.alias("digest")).where("digest is not null")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = saved(digests.join(first, "digest").where("page_id <> refers_to")
                     .select("page_id", "digest", "refers_to").distinct(), folder, "revisits")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with new_file(folder, ".warc.gz") as (name, out):
            for batch in row_slices(batches, 3, 8 << 20):
                offsets, lengths = [], []
                for page_id, url, _, html, refers_to in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    member = gzip.compress(record(page_id, url, html or b"", refers_to, date), 5, mtime=0)
                    offsets.append(out.tell())
                    lengths.append(len(member))
                    out.write(member)
                yield pa.record_batch({"url_key": batch.column(2), "page_id": batch.column(0),
                                       "file": pa.array([name] * len(offsets)), "offset": offsets, "length": lengths})

    whole = pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left") \
        .select("page_id", "url", url_key(F.col("url")).alias("url_key"), "html", "refers_to")
    return saved(whole.mapInArrow(written, "url_key string, page_id long, file string, offset long, length long"),
                 folder, "captures")


def write_index(captures: DataFrame, folder: str) -> str:
    """Sort captures into compressed blocks; returns the path of the block directory."""
    kinds = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("file", pa.string()),
                       ("offset", pa.int64()), ("length", pa.int64())])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        with new_file(folder, ".cdx.z") as (name, out):
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_LINES):
                    block = batch.slice(start, BLOCK_LINES)
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, block.schema) as lines:
                        lines.write_batch(block)
                    data = zlib.compress(sink.getvalue(), 5)
                    keys = block.column(0)
                    rows.append((keys[0].as_py(), keys[-1].as_py(), name, out.tell(), len(data)))
                    out.write(data)
        if rows:
            yield pa.record_batch([pa.array(x, k.type) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                  schema=kinds)

    order = ["url_key", "page_id"]
    ordered = captures.repartitionByRange(tasks(captures.sparkSession), *order).sortWithinPartitions(*order)
    saved(ordered.mapInArrow(written, "first_key string, last_key string, file string, offset long, length long"),
          folder, "directory")
    return join_path(folder, "directory")


def look_up(keys: DataFrame, directory: str) -> DataFrame:
    """The captures of each distinct URL key, found through the directory and the index blocks."""
    n = tasks(keys.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = resolved(directory)
        entries = ds.dataset(path, filesystem=system, format="parquet")
        for batch in batches:
            wanted = batch.column(0).to_pylist()
            if not wanted:
                continue
            near = (ds.field("last_key") >= wanted[0]) & (ds.field("first_key") <= wanted[-1])
            table = entries.to_table(filter=near).sort_by([("first_key", "ascending"), ("last_key", "ascending")])
            first, last = (table.column(x).to_pylist() for x in ("first_key", "last_key"))
            found = [(key, i) for key in wanted for i in range(bisect_left(last, key), bisect_right(first, key))]
            rows = table.take(pa.array([i for _, i in found], pa.int64())).combine_chunks()
            yield pa.record_batch({"url_key": pa.array([key for key, _ in found], pa.string()),
                                   **{x: pa.array(rows.column(x).to_pylist(), t) for x, t in
                                      (("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()))}})

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, lines, at = None, None, []
        for batch in batches:
            for key, *place in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if place != block:
                    data = zlib.decompress(next(read_ranges(iter([place]))))
                    block, lines = place, pa.ipc.open_stream(data).read_next_batch()
                    at = lines.column(0).to_pylist()
                start = bisect_left(at, key)
                found = lines.slice(start, bisect_right(at, key) - start)
                if found.num_rows:
                    yield found

    ordered = keys.repartitionByRange(n, "url_key").sortWithinPartitions("url_key")
    return ordered.mapInArrow(blocks, "url_key string, file string, offset long, length long") \
        .repartition(n, "file", "offset").sortWithinPartitions("file", "offset") \
        .mapInArrow(captures, "url_key string, page_id long, file string, offset long, length long")


def read_records(captures: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that captures name, each by one range of its archive."""
    fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    kinds = pa.schema(fields if payloads else fields[:-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = read_ranges(zip(*(x.to_pylist() for x in batch.columns), strict=True))
            rows, held = [], 0
            for data in ranges:
                rows.append(parsed(gzip.decompress(data)))
                if not payloads:
                    rows[-1].pop("payload")
                held += rows[-1]["payload_bytes"] if payloads else 0
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    names = {"int64": "long", "string": "string", "binary": "binary"}
    placed = captures.select("file", "offset", "length")
    return placed.repartitionByRange(tasks(captures.sparkSession), "file", "offset").sortWithinPartitions("file", "offset") \
        .mapInArrow(read, ", ".join(f"{x.name} {names[str(x.type)]}" for x in kinds))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages, index them, and read every record back by its URL key.

    Rows: page_id; ``payload_bytes`` and ``payload_digest`` (SHA-256) of the
    whole payload; ``record_type`` (response or revisit); ``refers_to``, the page
    that a revisit repeats. Null urls share the empty key; pages without an id
    are left out.
    """
    folder = run_folder(pages.sparkSession, "warc")
    captures = write_archives(pages, folder)
    directory = write_index(captures, folder)
    keys = pages.select(url_key(F.col("url")).alias("url_key")).distinct()
    return read_records(look_up(keys, directory), payloads=False)
