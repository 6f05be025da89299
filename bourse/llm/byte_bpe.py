"""Byte-level BPE encoding and decoding by backtracking over longest matches.

Bytes are mapped to Latin-1 characters, so that one Aho-Corasick automaton finds every
vocabulary entry inside a piece of text. Encoding takes the longest entry at each position and
steps back to a shorter one where two neighbours are not compatible, that is, where merging
their joined bytes would not give just these two. Compatibility is remembered per pair. A
sequence of pairwise compatible tokens is exactly what the ranked merges produce, and each
position is given up at most once, so the time is linear in the text.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bourse.llm.tokens import ChunkEncoder, to_bytes

#: Splits a text into the pieces that are encoded one by one.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
          r"|\s+(?!\S)|\s+")
REMEMBERED = 1_000_000


class ByteBPE:
    """A vocabulary of ranked byte strings, from the lines of a ``.tiktoken`` file."""

    def __init__(self, rank_lines: bytes):
        import ahocorasick
        import regex

        self.ranks: dict[str, int] = {}
        for line in rank_lines.splitlines():
            token, rank = line.split()
            self.ranks[base64.b64decode(token).decode("latin-1")] = int(rank)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, len(token))
        self.automaton.make_automaton()
        self.find_pieces = regex.compile(PIECES).findall
        self.compatible: dict[tuple[str, str], bool] = {}
        self.chunks = ChunkEncoder(self._encode_all)

    def _merged(self, text: str) -> list[str]:
        """Tokens of a short text by merging the lowest-ranked neighbours first."""
        parts, rank_of, none = list(text), self.ranks.get, 1 << 60
        while len(parts) > 1:
            ranks = [rank_of(a + b, none) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == none:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, pair: tuple[str, str]) -> bool:
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            known = self.compatible[pair] = self._merged(pair[0] + pair[1]) == [*pair]
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Ranks of one piece, given as Latin-1 characters."""
        ranks, size = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        # Matches come in the order of their ends, so the last one of each start is the longest.
        longest = {end - length + 1: length for end, length in self.automaton.iter(piece)}
        given_up: set[int] = set()  # positions where no token can start
        found: list[str] = []
        at, length = 0, longest[0]
        while at < size:
            token = piece[at:at + length]
            if length == 0:  # nothing fits here: give the position up, shorten the token before
                given_up.add(at)
                last = found.pop()
                at -= len(last)
                length = len(last) - 1
            elif (token in ranks and at + length not in given_up
                  and (not found or self._fits((found[-1], token)))):
                found.append(token)
                at += length
                length = longest.get(at, 0)
            else:
                length -= 1
        return [ranks[t] for t in found]

    def _encode_all(self, chunks: list[str]) -> list[bytes]:
        return [to_bytes([i for piece in self.find_pieces(chunk)
                          for i in self.encode_piece(piece.encode("utf-8").decode("latin-1"))])
                for chunk in chunks]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(self.chunks.encode(text), "<u4")

    def decode(self, ids) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.bytes.__getitem__, ids))


_LOADED: dict[int, ByteBPE] = {}


def codec(rank_lines: bytes) -> ByteBPE:
    """The vocabulary's codec; one per vocabulary and Python worker."""
    key = hash(rank_lines)
    if key not in _LOADED:
        _LOADED[key] = ByteBPE(rank_lines)
    return _LOADED[key]


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Each document's id and its token ids (``token_ids array<int>``)."""
    with open(ranks_path, "rb") as lines:
        ranks = lines.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in batches:
            for rows in _slices(batch):
                ids = [np.frombuffer(i, "<u4") for i in bpe.chunks.encode_many(rows.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([rows.column(0), _lists(ids)],
                                                 [id_column, "token_ids"])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(
        encode, f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, token_ids array<int>")


def encoding_digests(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    with open(ranks_path, "rb") as lines:
        ranks = lines.read()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        names = [str(i) for i in range(max(bpe.bytes, default=0) + 1)]
        for batch in batches:
            rows = []
            for cell in batch.column(0):
                ids = cell.values.to_numpy().tolist()
                rows.append((len(ids),
                             hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            counts, of_ids, of_text = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_text, pa.string())],
                [id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = encode_documents(docs, ranks_path, id_column, text_column)
    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select("token_ids", id_column).mapInArrow(
        digest, f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    values = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
