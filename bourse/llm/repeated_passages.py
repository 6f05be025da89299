"""Removing passages that occur more than once, found with suffix automata.

Every window of ``window`` words has an anchor, the word group in it with the lowest hash, so equal
windows have equal anchors. A run of windows with the same anchor is a segment. Anchors that occur
once are done with. If all segments of an anchor are equal, all their windows repeat. The others
form reference shards: their distinct texts go into one suffix automaton, and each text is run
through it for matching statistics. A window repeats where the match is long enough and occurs at
least twice.

The reference grows with the corpus. Automata are therefore built where their shard lies instead
of being broadcast, and each shard meets only the texts that share its anchors. An anchor with more
than ``HOT`` occurrences would make a shard without bound; its windows are counted one by one.

Windows are judged on the input. A null text has no words. Rows that agree in id and text count as
separate documents and get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.tables import stored, whole_rows
from bourse.llm.words import spans, sums, word_hashes

WINDOW = 35
ANCHOR_WORDS = 8
HOT = 200
#: Windows in a segment at most; each is one bit of a 64-bit number.
SEGMENT_WINDOWS = 62
#: Words of all anchors that share one automaton.
SHARD_WORDS = 20_000


class SuffixAutomaton:
    """All substrings of the added word sequences, with how often each occurs."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.seen = [-1], [0], [0]

    def _state(self, length: int, link: int, after: dict) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.seen.append(0)
        return len(self.link) - 1

    def _split(self, state: int, word, target: int) -> int:
        """A state for just the substrings that end here, when ``target`` also holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list, times: int = 1) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                last = self._split(last, word, target)
            else:
                new = self._state(self.length[last] + 1, 0, {})
                while last >= 0 and word not in self.next[last]:
                    self.next[last][word] = new
                    last = self.link[last]
                if last >= 0:
                    self.link[new] = self._split(last, word, self.next[last][word])
                last = new
            self.seen[last] += times

    def count(self) -> None:
        """Passes occurrences on from longer to shorter substrings; call once, after adding."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.seen[self.link[state]] += self.seen[state]

    def repeats(self, words: list, window: int) -> Iterator[int]:
        """Starts of the windows of a text whose words occur at least twice."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if matched >= window and self.seen[state] > 1:
                yield end - window


def _segments(hashes: np.ndarray, window: int):
    """First window, number of windows, anchor and content hash of each segment."""
    groups = min(ANCHOR_WORDS, window)
    prefix = sums(hashes)
    start = np.arange(len(hashes) - groups + 1)
    low = np.lib.stride_tricks.sliding_window_view(spans(prefix, start, start + groups),
                                                   window - groups + 1)
    anchor = np.arange(len(low)) + low.argmin(axis=1)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(first, append=len(anchor))
    if len(count) and count.max() > SEGMENT_WINDOWS:
        first = np.concatenate([np.arange(f, f + n, SEGMENT_WINDOWS) for f, n in zip(first, count)])
        count = np.diff(first, append=len(anchor))
    at = anchor[first]
    content = spans(prefix, first, first + count + window - 1) ^ (at - first).astype(np.uint64)
    return first, count, spans(prefix, at, at + groups), content


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64, copy=False).view(np.int64))


def _find_segments(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = word_hashes((text.as_py() or "").encode())
                if len(hashes) >= window:
                    first, count, anchor, content = _segments(hashes, window)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(first), doc)), pa.array(first.astype(np.int32)),
                         pa.array(count.astype(np.int32)), _long(anchor), _long(content)],
                        ["doc", "first", "windows", "anchor", "content"])
    return find


def _cut_pieces(window: int):
    """Texts of the segments in question; single windows of hot anchors carry no text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                words, prefix = raw.split(), sums(word_hashes(raw))
                for s in found:
                    first, end = s["first"], s["first"] + s["windows"] + window - 1
                    if s["hot"]:
                        start = np.arange(first, first + s["windows"])
                        rows += [(doc, i, h, h, None) for i, h in zip(
                            start.tolist(), spans(prefix, start, start + window).view(np.int64).tolist())]
                    else:
                        whole = spans(prefix, np.array([first]), np.array([end])).view(np.int64)
                        rows.append((doc, first, s["anchor"], int(whole[0]), b" ".join(words[first:end])))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["doc", "first", "shard", "content", "words"])
    return cut


def _match(window: int):
    """Which windows of each distinct text repeat, as the bits of one number."""
    def settle(pieces: list[tuple]) -> Iterator[tuple]:
        automaton = SuffixAutomaton()
        texts = [words.split() for _, _, words, _ in pieces]
        for words, piece in zip(texts, pieces):
            automaton.add(words, piece[3])
        automaton.count()
        for words, (shard, content, _, _) in zip(texts, pieces):
            yield shard, content, sum(1 << i for i in automaton.repeats(words, window))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            waiting: list[tuple] = []
            rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
            for _, group in groupby(rows, key=lambda row: row[0]):
                for row in group:
                    if row[2] is None:
                        yield row[0], row[1], int(row[3] > 1)
                    else:
                        waiting.append(row)
                if len(waiting) * window > SHARD_WORDS:
                    yield from settle(waiting)
                    waiting = []
            yield from settle(waiting)

        out: list[tuple] = []
        for row in results():
            if row[2]:
                out.append(row)
            if len(out) == 10_000:
                yield _bits(out)
                out = []
        if out:
            yield _bits(out)
    return match


def _bits(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      ["shard", "content", "repeats"])


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, first, repeats): bit i of ``repeats`` says that window ``first + i`` of the text with
    the key ``doc`` also starts elsewhere. ``texts`` has the columns doc (long) and text."""
    segments = texts.mapInArrow(
        _find_segments(window), "doc long, first int, windows int, anchor long, content long")
    # Stored first, so that Spark can split an anchor that very many segments share when it joins.
    shared = stored(segments.groupBy("anchor")
                    .agg(F.count("*").alias("n"), F.min("content").alias("a"),
                         F.max("content").alias("b"))
                    .where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("equal"),
                                           (F.col("n") > HOT).alias("hot")), "shared-anchors")
    candidates = stored(segments.drop("content").join(shared, "anchor"), "segments")
    questions = candidates.where("NOT equal").groupBy("doc").agg(
        F.collect_set(F.struct("first", "windows", "anchor", "hot")).alias("found"))
    pieces = stored(texts.join(questions, "doc").select("doc", "text", "found")
                     .mapInArrow(_cut_pieces(window),
                                 "doc long, first int, shard long, content long, words binary"),
                     "pieces")
    distinct = (pieces.groupBy("shard", "content")
                .agg(F.any_value("words").alias("words"), F.count("*").alias("n")))
    found = (distinct.repartition("shard").sortWithinPartitions("shard")
             .select("shard", "content", "words", "n")
             .mapInArrow(_match(window), "shard long, content long, repeats long"))
    mixed = pieces.drop("words").join(found, ["shard", "content"]).select("doc", "first", "repeats")
    whole = candidates.where("equal").select(
        "doc", "first", F.expr("shiftleft(1L, windows) - 1").alias("repeats"))
    return whole.unionByName(mixed)


def _remaining(window: int):
    @F.pandas_udf("kept string, n_words long, n_removed long")
    def remaining(texts: pd.Series, firsts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, bits in zip(texts, firsts, repeats):
            words = (text or "").encode().split()
            if first is not None and len(first):
                starts = np.asarray(first)[:, None] + np.arange(64)
                set_bits = (np.asarray(bits, np.int64)[:, None] >> np.arange(64)) & 1 == 1
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, starts[set_bits], 1)
                np.add.at(edge, starts[set_bits] + window, -1)
                left = [w for w, n in zip(words, np.cumsum(edge).tolist()) if not n]
            else:
                left = words
            rows.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
        return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])
    return remaining


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """``docs`` with the struct ``passages``: kept (the remaining words, joined by one blank),
    n_words and n_removed. A column of that name is replaced; any others stay as they are."""
    doc, text = (F.xxhash64(F.col(id_column), F.col(text_column)).alias("doc"),
                 F.col(text_column).alias("text"))
    found = (repeated_windows(docs.select(doc, text), window).groupBy("doc")
             .agg(F.collect_set(F.struct("first", "repeats")).alias("found")))
    others = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "passages"])
    inside = F.col(f"row.{text_column}")
    rows = whole_rows(others).withColumn("doc", F.xxhash64(F.col(f"row.{id_column}"), inside))
    return rows.join(found, "doc", "left").select("row.*", _remaining(window)(
        inside, F.col("found.first"), F.col("found.repeats")).alias("passages"))
