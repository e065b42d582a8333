"""WARC archives: writing, normalising whole-file gzip streams, and reading by offset.

Some writers compress a whole archive as one gzip stream, which can't be read
from the middle.  ``normalise`` inflates such a file once, from front to back,
compresses every record again as a gzip member of its own, and writes a sidecar
index with the offset and length of each.  ``read_records`` then fetches records
by that index, any of them on its own.

Tasks write archives through ``pyarrow.fs`` below a shared folder.  A file's name
holds the task attempt, and only files that a finished task reports are read, so
a repeated or lost task leaves nothing that counts.

A record's payload is the page's text in UTF-8.  Of pages with equal payloads the
one with the smallest id is a ``response``; the others are ``revisit`` records that
refer to it.  A null text counts like an empty one, a null address is left out, and
rows that repeat the smallest id are all responses.
"""

from __future__ import annotations

import gzip
import io
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.joins import broadcast_if_small
from basketflow.sources.warehouse import materialize, scratch_path

ID = "urn:x-page:"
LEVEL = 5  # of compression
INDEX = "archive string, offset long, length long"
RECORD = ("page_id string, url string, record_type string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def with_first_copies(pages: DataFrame, id_col: str = "page_id", text_col: str = "html") -> DataFrame:
    """``pages`` (id, url, text) plus ``refers_to``: the smallest id with the same text, null for that itself."""
    text = F.coalesce(text_col, F.lit(""))
    digests = materialize(pages.select(id_col, F.sha1(text).alias("digest")), pages.sparkSession, "page-digests")
    first = digests.groupBy("digest").agg(F.min(id_col).alias("refers_to"), F.count(F.lit(1)).alias("n"))
    copies = materialize(
        digests.distinct().join(first.where("n > 1"), "digest").where(F.col(id_col) != F.col("refers_to"))
        .select(F.col(id_col).alias("_id"), "digest", "refers_to"), pages.sparkSession, "page-copies")
    match = (F.col(id_col) == F.col("_id")) & (F.sha1(text) == F.col("digest"))
    return pages.join(broadcast_if_small(copies), match, "left").select(id_col, "url", text_col, "refers_to")


def record_bytes(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<{ID}{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def next_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """(headers, block, all bytes) of the record that starts here; None at the end."""
    head = [stream.readline()]
    if not head[0]:
        return None
    while head[-1] not in (b"\r\n", b""):
        head.append(stream.readline())
    headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in head[1:-1])
    block = stream.read(int(headers["Content-Length"]))
    return headers, block, b"".join(head) + block + stream.read(4)


def _open(path: str):
    """The file system of a path, and the path inside it."""
    return FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", path))


def _new_archive(folder: str):
    context = TaskContext.get()
    path = f"{folder}/part-{context.partitionId():06d}-{context.taskAttemptId()}.warc.gz"
    fs, inner = _open(path)
    fs.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, fs.open_output_stream(inner, compression=None)


def write_whole(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task as a single gzip stream; returns their paths.

    ``pages`` holds id, url, text and the id it refers to, in this order.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = _new_archive(folder)
        with out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=LEVEL, mtime=0) as whole:
            for batch in batches:
                for page_id, url, text, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                    whole.write(record_bytes(page_id, url, (text or "").encode(), refers_to, date))
        yield pa.RecordBatch.from_pylist([{"archive": path}])

    return materialize(pages.mapInArrow(write, "archive string"), pages.sparkSession, "whole-archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record; returns the sidecar index."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        for batch in batches:
            for source in batch["archive"].to_pylist():
                if out is None:
                    path, out = _new_archive(folder)
                fs, inner = _open(source)
                places = []
                with fs.open_input_stream(inner, compression=None) as raw, \
                        io.BufferedReader(gzip.GzipFile(fileobj=raw)) as stream:
                    while record := next_record(stream):
                        offset = out.tell()
                        out.write(gzip.compress(record[2], LEVEL, mtime=0))
                        places.append({"archive": path, "offset": offset, "length": out.tell() - offset})
                if places:
                    yield pa.RecordBatch.from_pylist(places)
        if out is not None:
            out.close()

    spark = archives.sparkSession
    n = max(1, archives.count())
    index = archives.repartition(n, "archive").mapInArrow(rewrite, INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that an index points to; a payload that doesn't match its digest is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = file = None
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if place["archive"] != opened:
                    if file:
                        file.close()
                    fs, inner = _open(place["archive"])
                    opened, file = place["archive"], fs.open_input_file(inner)
                member = gzip.decompress(file.read_at(place["length"], place["offset"]))
                headers, block, _ = next_record(io.BytesIO(member))
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                whole = headers["WARC-Type"] == "response"
                if whole and b32encode(sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {opened}")
                rows.append({
                    "page_id": headers["WARC-Record-ID"][len(ID) + 1:-1], "url": headers.get("WARC-Target-URI"),
                    "record_type": headers["WARC-Type"],
                    "refers_to": headers.get("WARC-Refers-To", "")[len(ID) + 1:-1] or None,
                    "payload_digest": digest, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                    "payload": payload if payloads and whole else None})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if file:
            file.close()

    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(c.split()[1], pa.string()))
                        for c in RECORD.split(", ")])
    near = (F.col("offset") / (64 << 20)).cast("long")  # neighbours in a file are read by one task
    tasks = max(1, index.select("archive", near).distinct().count())  # the index is small, the reading isn't
    return index.repartition(tasks, "archive", near).sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages as normalised archives in the shared work folder; returns their index."""
    folder = scratch_path(pages.sparkSession, "warc")
    whole = write_whole(with_first_copies(pages), f"{folder}/whole")
    return normalise(whole, f"{folder}/records")
