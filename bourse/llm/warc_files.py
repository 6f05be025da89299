"""WARC files of landed pages: one gzip member per record, as web archives store them.

Files may lie in any store that pyarrow opens. Each attempt of a task writes to a folder of its own, and
the manifest lists the files that count, so a lost or repeated attempt leaves nothing that is read.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.tables import filesystem, stored

#: A file is closed once it has this size.
FILE_BYTES = 1 << 30
SLICE = 1 << 14
BUFFER = 1 << 22
GZIP = 16 + zlib.MAX_WBITS
GZIP_START = b"\x1f\x8b\x08"


def resource_record(place: str, uri: str | None, content: str | None, date: str) -> bytes:
    """One compressed WARC record; ``place`` says where it will lie and gives it its id."""
    body = (content or "").encode()
    head = (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, place)}>\r\n"
            f"WARC-Date: {date}\r\nWARC-Target-URI: {quote(uri or '', safe=':/?#[]@!$&()*+,;=%~')}\r\n"
            f"Content-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
    member = zlib.compressobj(wbits=GZIP)
    return b"".join((member.compress(head.encode()), member.compress(body), member.compress(b"\r\n\r\n"),
                     member.flush()))


def write_warc_files(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                     file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes the columns url and html as WARC files and gives their manifest (path, records).

    ``date`` is the time of the crawl. A null url or html counts as empty; no pages give no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = f"{folder}/{uuid.uuid4().hex}"
        pages = ((u.as_py(), h.as_py()) for batch in batches for u, h in zip(*batch.columns))
        page, number = next(pages, None), 0
        while page is not None:
            name = f"pages-{TaskContext.get().partitionId():06d}-{number:04d}.warc.gz"
            store, place = filesystem(f"{attempt}/{name}")
            store.create_dir(place.rpartition("/")[0], recursive=True)
            offset = records = 0
            with store.open_output_stream(place, compression=None) as out:
                while page is not None and offset < file_bytes:
                    record = resource_record(f"{name}#{offset}", *page, date)
                    out.write(record)
                    offset, records, page = offset + len(record), records + 1, next(pages, None)
            number += 1
            yield pa.RecordBatch.from_arrays([pa.array([f"{attempt}/{name}"]), pa.array([records])],
                                             ["path", "records"])
    return stored(pages.select("url", "html").mapInArrow(write, "path string, records long"), "warc-manifest")


def _member_end(file: io.BufferedReader, start: int) -> int | None:
    """Where the sound gzip member that begins at ``start`` ends; None if it is damaged."""
    file.seek(start)
    member = zlib.decompressobj(GZIP)
    try:
        while not member.eof:
            data = file.read(SLICE)
            if not data:
                return None
            member.decompress(data)
    except zlib.error:
        return None
    return file.tell() - len(member.unused_data)


def _starts_record(file: io.BufferedReader, at: int) -> bool:
    file.seek(at)
    try:
        return zlib.decompressobj(GZIP).decompress(file.read(SLICE), 5) == b"WARC/"
    except zlib.error:
        return False


def _next_record(file: io.BufferedReader, start: int, size: int) -> int:
    """The first place from ``start`` on where a record begins, or the end of the file."""
    while start < size:
        file.seek(start)
        data = file.read(SLICE)
        found = data.find(GZIP_START)
        while found >= 0:
            if _starts_record(file, start + found):
                return start + found
            found = data.find(GZIP_START, found + 1)
        start += max(1, len(data) - len(GZIP_START) + 1)
    return size


def read_records(path: str) -> Iterator[tuple[int, int, str]]:
    """(offset, length, SHA-256 of the stored bytes) of every record, also in damaged files.

    A damaged record reaches to the next place where a record begins. Records are read in slices,
    so their length doesn't matter.
    """
    store, place = filesystem(path)
    with store.open_input_file(place) as raw:
        size, at = raw.size(), 0
        file = io.BufferedReader(raw, BUFFER)
        while at < size:
            end = _member_end(file, at) or _next_record(file, at + 1, size)
            file.seek(at)
            digest = sha256()
            for begin in range(at, end, BUFFER):
                digest.update(file.read(min(BUFFER, end - begin)))
            yield at, end - at, digest.hexdigest()
            at = end


def record_hashes(files: DataFrame) -> DataFrame:
    """(file, offset, length, hash) of the records in the files whose ``path`` is given.

    ``file`` is the name without its folder, which replicas share.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            rows = []
            for row in read_records(path):
                rows.append((path.rpartition("/")[2], *row))
                if len(rows) == 10_000:
                    yield _rows(rows)
                    rows = []
            if rows:
                yield _rows(rows)
    spread = max(1, files.count())
    return files.select("path").where(F.col("path").isNotNull()).repartition(spread).mapInArrow(
        read, "file string, offset long, length long, hash string")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "offset", "length", "hash"])
