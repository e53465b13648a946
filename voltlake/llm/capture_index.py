"""WARC archives and a two-level index of their captures.

Captures are keyed by the reversed host of their URL, so the pages of a site lie
together.  The sorted keys are written in compressed blocks, and every index
file ends with a sparse directory of its blocks.  A lookup picks the index file
from the files' first keys, binary-searches the file's directory, unpacks one
block, and reads only the byte range of each record it names.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.session import materialize

SMALLEST_REVISIT = 1000  # payloads below this many bytes are always stored
BLOCK_LINES = 512
CAPTURED = "1970-01-01T00:00:00Z"
OPEN_FILES = 8  # archives a lookup task holds open

_END = "\U0010ffff"


def url_key(url: str | None) -> str:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query``; empty for a null URL."""
    url = "".join(c if c > " " else "%20" for c in url or "")
    try:
        parts = urlsplit(url if "//" in url else "//" + url)
        host = (parts.hostname or "").lower()
    except ValueError:
        return url
    path = (parts.path or "/") + ("?" + parts.query if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path


def _entry_key(key: str, page: int | None) -> str:
    """Sortable: equal URLs are ordered by page, those without a page first."""
    return f"{key} {'-' if page is None else f'{page + 2**63:020d}'}"


def _page(field: str) -> int | None:
    """The page in ``<urn:page:7>``."""
    return int(field[10:-1]) if field[10:-1] else None


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _record(page: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit has no payload and names the record that has it."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
             f"WARC-Date: {CAPTURED}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {size}",
             "WARC-Target-URI: " + "".join(c if c > " " else "%20" for c in url or "about:blank"), "Content-Type: text/html"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head = "\r\n".join([*lines, f"Content-Length: {len(payload)}", "", ""])
    return gzip.compress(head.encode() + payload + b"\r\n\r\n", 3, mtime=0)


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (lower-case names) and payload of a compressed record."""
    head, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    return fields, body[: int(fields["content-length"])]


def write_archives(pages: DataFrame, folder: str, page: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every row and return where each lies.

    Of equal payloads of at least ``SMALLEST_REVISIT`` bytes the largest page
    is stored and the others refer to it.  A null payload is empty; a page
    without a number refers to others, but none refers to it.  Returns
    ``entry`` (URL key and page), ``file``, ``start`` and ``length``.  Files of
    failed attempts may stay in ``folder``; no returned row names them.
    """
    rows = pages.select(F.col(page).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    shared = rows.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest") \
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored")
    rows = rows.join(materialize(shared), "digest", "left") \
        .withColumn("refers_to", F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored"))) \
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))) \
        .select("page_id", "url", "payload", "digest", "size", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        storage.create_dir(path)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            found = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                out = out or storage.open_output_stream(f"{path}/{name}", compression=None)
                data = _record(*row)
                out.write(data)
                found.append((_entry_key(url_key(row[1]), row[0]), name, at, len(data)))
                at += len(data)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["entry", "file", "start", "length"])
        if out:
            out.close()

    # Written once: later steps read the stored rows, not the writing plan.
    return materialize(rows.mapInArrow(write, "entry string, file string, start long, length long"))


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``captures`` and return ``file`` and ``first_key`` of each index file."""
    rows = captures.repartitionByRange("entry").sortWithinPartitions("entry")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        storage.create_dir(path)
        name, out, at, lines, directory = f"{uuid.uuid4().hex}.idx", None, 0, [], []

        def close_block() -> int:
            data = gzip.compress("\n".join(json.dumps(line) for line in lines).encode(), 6, mtime=0)
            directory.append((lines[0][0], at, len(data)))
            lines.clear()
            return out.write(data) or len(data)

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns)):
                out = out or storage.open_output_stream(f"{path}/{name}", compression=None)
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    at += close_block()
        if lines:
            at += close_block()
        if out:
            data = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(data + len(data).to_bytes(8, "big"))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([directory[0][0]])], ["file", "first_key"])

    return materialize(rows.mapInArrow(write, "file string, first_key string"))


class _IndexFile:
    """Block directory of an index file, and its last unpacked block."""

    def __init__(self, file) -> None:
        self._file, end = file, file.size()
        size = int.from_bytes(self._read(end - 8, 8), "big")
        self._blocks = json.loads(gzip.decompress(self._read(end - 8 - size, size)))
        self._firsts = [first for first, _, _ in self._blocks]
        self._block = None, []

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)

    def find(self, prefix: str) -> Iterator[list]:
        """Entries that start with ``prefix``."""
        # Equal entries can fill several blocks, and begin in the one before the first that starts with them.
        for k in range(max(0, bisect_left(self._firsts, prefix) - 1), bisect_left(self._firsts, prefix + _END)):
            if self._block[0] != k:
                _, start, length = self._blocks[k]
                self._block = k, [json.loads(line) for line in gzip.decompress(self._read(start, length)).splitlines()]
            lines = self._block[1]
            for line in lines[bisect_left(lines, prefix, key=lambda e: e[0]):]:
                if not line[0].startswith(prefix):
                    break
                yield line


def look_up(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Read every capture whose URL, or URL and page, is in ``wanted``.

    ``wanted`` has ``url`` and optionally ``page_id``; without that column all
    captures of the URL are read, and a null in it asks for captures without a
    page number.  Repeated requests count once.  Returns ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``payload``, all read from the archives; a revisit's payload is null.
    """
    # one row for each index file, of which there are as many as the index had partitions
    files = sorted((r.first_key, r.file) for r in index.collect())
    firsts = [first for first, _ in files]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for url, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                prefix = _entry_key(url_key(url), page) if by_page else url_key(url) + " "
                out += [(k, prefix) for k in range(max(0, bisect_right(firsts, prefix) - 1), bisect_left(firsts, prefix + _END))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["place", "prefix"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        index_at, index_file, archives = None, None, {}
        for batch in batches:
            out = []
            for place, prefix in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if index_at != place:
                    index_at, index_file = place, _IndexFile(storage.open_input_file(f"{path}/{files[place][1]}"))
                for _, name, start, length in index_file.find(prefix):
                    if name not in archives:
                        if len(archives) == OPEN_FILES:
                            archives.pop(next(iter(archives))).close()
                        archives[name] = storage.open_input_file(f"{path}/{name}")
                    archives[name].seek(start)
                    fields, payload = read_record(archives[name].read(length))
                    stored = fields["warc-type"] == "response"
                    out.append((
                        _page(fields["warc-record-id"]), len(payload) if stored else int(fields["warc-payload-length"]),
                        hashlib.sha1(payload).hexdigest() if stored else fields["warc-payload-digest"][5:],
                        fields["warc-type"], None if stored else _page(fields["warc-refers-to"]), payload if stored else None))
                if sum(len(r[5] or b"") for r in out[-64:]) > 1 << 24 or len(out) >= 2000:
                    yield _found(out)
                    out = []
            if out:
                yield _found(out)

    by_page = "page_id" in wanted.columns
    page = F.col("page_id") if by_page else F.lit(None)
    return wanted.select(F.col("url").cast("string"), page.cast("long").alias("page_id")) \
        .mapInArrow(route, "place long, prefix string").distinct() \
        .repartitionByRange("prefix").sortWithinPartitions("place", "prefix").mapInArrow(read, _FOUND)


_FOUND = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _found(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      [field.split()[0] for field in _FOUND.split(", ")])
