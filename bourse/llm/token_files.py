"""Token ids in seekable zstandard files, one independent frame per document.

A file holds, in ascending order of document id: a frame per document with a checksum, whose
content is the document's ids as little-endian unsigned 32-bit numbers; a skippable frame with
the document ids; and the seek table of the public seekable format, with each frame's sizes
and the checksum of its content. A reader needs the table and the frames it asks for, no more.

Tasks write files of unique names, and the manifest lists those that count, so an attempt that is
lost or repeated leaves nothing behind that is read. Folders may be in any store that pyarrow
opens. A null text counts as empty and holds the end id alone; a null id comes first; rows
with the same id are ordered by their text.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.tables import filesystem
from bourse.llm.tokens import library_encoder, to_bytes
from bourse.session import scratch_folder

#: Marks of the seekable format: skippable frames, the seek table's frame, and its end.
SKIPPABLE, SEEK_TABLE, SEEKABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
NO_ID = -(1 << 63)
MANIFEST = "path string, first_id long, documents long, tokens long"


def write_file(path: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int, int]:
    """Writes (id, ids as bytes) pairs; gives the first id and the numbers of documents and tokens."""
    import xxhash
    import zstandard

    store, place = filesystem(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    compress = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True).compress
    entries, keys, tokens = [], [], 0
    with store.open_output_stream(place, compression=None) as out:
        for key, ids in documents:
            frame = compress(ids)
            out.write(frame)
            entries.append(struct.pack("<III", len(frame), len(ids),
                                       xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
            keys.append(NO_ID if key is None else key)
            tokens += len(ids) // 4
        index = np.array(keys, "<i8").tobytes()
        out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        entries.append(struct.pack("<III", len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = b"".join(entries) + struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE_END)
        out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
    return keys[0], len(keys), tokens


def read_file(path: str, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(id, ids before it in the file, its ids as bytes) of each document, or of ``wanted`` ones.

    Only the frames asked for are read. A damaged frame raises an error.
    """
    import xxhash
    import zstandard

    store, place = filesystem(path)
    decompress = zstandard.ZstdDecompressor().decompress
    with store.open_input_file(place) as file:
        size = file.size()
        frames, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
        if mark != SEEKABLE_END:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(file.read_at(12 * frames, size - 9 - 12 * frames), "<u4").reshape(-1, 3)
        at = np.concatenate(([0], np.cumsum(table[:, 0], dtype=np.int64)))
        before = np.concatenate(([0], np.cumsum(table[:, 1] // 4, dtype=np.int64)))
        index = file.read_at(int(table[-1, 0]) - 8, int(at[-2]) + 8)
        for i, key in enumerate(np.frombuffer(index, "<i8").tolist()):
            key = None if key == NO_ID else key
            if wanted is None or key in wanted:
                ids = decompress(file.read_at(int(table[i, 0]), int(at[i])))
                if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != table[i, 2]:
                    raise ValueError(f"frame {i} of {path} is damaged")
                yield key, int(before[i]), ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes every document's ids, with ``end_id`` after each, and gives the manifest.

    The tokenizer must keep blanks (a byte-level vocabulary). Document ids are whole numbers.
    """
    with open(tokenizer_path, encoding="utf-8") as content:
        vocabulary = content.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(vocabulary, blanks=True), to_bytes([end_id])
        rows = ((key.as_py(), ids + end) for batch in batches for key, ids in zip(
            batch.column(0), encoder.encode_many(text.as_py() for text in batch.column(1))))
        first = next(rows, None)
        if first is not None:
            path = f"{folder}/{uuid.uuid4().hex}.tokens.zst"
            found = write_file(path, _chain(first, rows))
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (path, *found)],
                                             ["path", "first_id", "documents", "tokens"])

    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def _chain(first, rest):
    yield first
    yield from rest


def read_token_files(manifest: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, the number of ids before it in all files, and its ids."""
    before = F.sum("tokens").over(Window.orderBy("first_id", "path").rowsBetween(
        Window.unboundedPreceding, -1))  # one row per file
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                for key, at, ids in read_file(path):
                    rows.append((key, start + at, ids))
                    held += len(ids)
                    if held > 1 << 23:
                        yield _rows(rows, id_column)
                        rows, held = [], 0
                if rows:
                    yield _rows(rows, id_column)

    spread = max(1, manifest.count())
    return files.repartition(spread, "path").mapInArrow(
        read, f"`{id_column}` long, start long, token_ids binary")


def _rows(rows: list[tuple], id_column: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
        [id_column, "start", "token_ids"])


def written_and_read(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Where each document lies in freshly written files, with a checksum of its ids."""
    folder = scratch_folder(docs.sparkSession, "tokens")
    found = read_token_files(write_token_files(docs, folder, tokenizer_path, end_id))
    return found.select("doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("token_ids").alias("ids_crc32"))
