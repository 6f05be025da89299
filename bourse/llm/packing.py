"""Packing documents into fixed-length training sequences by minimum bin slack.

A document's tokens and an end id are cut into full sequences; what remains, shorter than a
sequence, waits in its task. Each further sequence starts with the longest waiting piece and takes
the multiset of other pieces that leaves the least slack. A subset-sum dynamic programme over
lengths finds it: the reachable sums are the bits of one integer, and stepping back through the
saved integers gives how many pieces of each length to take. When few pieces wait, the last gap
is filled by cutting a piece, so only the last sequence of each task is short.

Tasks pack what they read: nothing is shuffled and no task holds more than ``WAITING`` pieces.
A null text counts as empty and gives the end id alone. Ids may be null or repeated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bourse.llm.tokens import library_encoder, to_bytes

SEQUENCE = 2048
WAITING = 4096
_COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, given how many there are."""
    reachable, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, unit = min(counts[length], room // length), 1
        while left > 0:  # 1, 2, 4 ... pieces at once cover every count up to ``left``
            unit = min(unit, left)
            steps.append((length, unit, reachable))
            reachable |= reachable << length * unit & mask
            left, unit = left - unit, unit * 2
        if reachable >> room:
            break
    total, take = reachable.bit_length() - 1, defaultdict(int)
    for length, unit, before in reversed(steps):
        if not before >> total & 1:
            take[length] += unit
            total -= length * unit
    return dict(take)


class Packer:
    """Turns documents into rows (id, start, length, doc_tokens, sequence_id, offset, ids)."""

    def __init__(self, first_sequence: int, size: int = SEQUENCE):
        self.sequence, self.size = first_sequence, size
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.count = 0

    def _row(self, piece: tuple, offset: int) -> tuple:
        doc, start, total, ids = piece
        return doc, start, len(ids) // 4, total, self.sequence, offset, ids

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        """Takes one document's ids; gives the rows of the sequences that became full."""
        total, step = len(ids) // 4, self.size * 4
        full = len(ids) // step * step
        for at in range(0, full, step):
            yield self._row((doc, at // 4, total, ids[at:at + step]), 0)
            self.sequence += 1
        if full < len(ids):
            self._wait((doc, full // 4, total, ids[full:]))
        if self.count >= WAITING:
            yield from self.pack(WAITING // 4)

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[3]) // 4].append(piece)
        self.count += 1

    def _next(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.count -= 1
        return piece

    def pack(self, leave: int = 0) -> Iterator[tuple]:
        """Packs until at most ``leave`` pieces wait."""
        while self.count > leave:
            longest = max(self.waiting)
            chosen = [self._next(longest)]
            counts = {length: len(pieces) for length, pieces in self.waiting.items()}
            for length, n in fullest(counts, self.size - longest).items():
                chosen += [self._next(length) for _ in range(n)]
            slack = self.size - sum(len(p[3]) // 4 for p in chosen)
            if slack and self.count:  # every other piece is longer than the gap: cut one
                doc, start, total, ids = self._next(max(self.waiting))
                chosen.append((doc, start, total, ids[:slack * 4]))
                self._wait((doc, start + slack, total, ids[slack * 4:]))
            offset = 0
            for piece in chosen:
                yield self._row(piece, offset)
                offset += len(piece[3]) // 4
            self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    The tokenizer must drop blanks (a vocabulary with word ends). ``token_ids`` holds the piece's
    ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_path, encoding="utf-8") as content:
        vocabulary = content.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(vocabulary, blanks=False), to_bytes([end_id])
        packer = Packer(TaskContext.get().partitionId() << 36, size)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                texts = (text.as_py() for text in batch.column(1))
                for doc, ids in zip(batch.column(0), encoder.encode_many(texts)):
                    yield from packer.add(doc.as_py(), ids + end)
            yield from packer.pack()

        rows: list[tuple] = []
        for row in pieces():
            rows.append(row)
            if len(rows) == 1000:
                yield _batch(rows, id_type)
                rows = []
        if rows:
            yield _batch(rows, id_type)

    source = docs.select(id_column, text_column)
    kind = source.schema[id_column].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return source.mapInArrow(
        pack, f"`{id_column}` {kind}, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, token_ids binary")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, *[pa.int64()] * 5, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["id", *_COLUMNS])
