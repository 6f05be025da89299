"""Groups of near copies: an exact n-gram Jaccard join with a prefix tree.

A text's set holds its distinct shingles of ``WORDS`` words, A-Z in lower case. Two texts link when
their sets' Jaccard similarity is at least ``PERCENT`` / 100. Equal sets count as one from the start.

1. Filter. Four fifths of a set's shingles must occur in any partner. The lowest hashes that two
   linked sets share therefore stand among the lowest quarter of both. Few others share enough there.
2. Prefixes. The remaining sets are ordered by one global order, common shingles last. Linked sets
   share a shingle in the first fifth of each.
3. Join. Each set is compared with the most central set of every group that shares such shingles, where
   enough are shared. The sets to compare with one set form a prefix tree: what two of them share at the start is compared
   once, and a branch is left when even all its remaining shingles could not give a link.
4. What is linked already needs no further comparison, so a large group of copies costs one
   comparison each. Sets that share a shingle but not a group are then compared pair by pair, if
   their sketches differ in few enough bits. A pair meets once for each run of shingles that both
   share, not for each shingle.

A null text, or one without words, has an empty set and links with nothing. A text of fewer words has
its whole sequence as one shingle. Repeated ids are separate rows; null ids never name a group
unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.tables import packed, stored, unpacked, whole_rows
from bourse.llm.words import shingles, sums, word_hashes

WORDS = 5
PERCENT = 80
#: Shingles are ordered by how common they are, which is kept for ranges of 2 ** RANGE_BITS hashes.
RANGE_BITS = 42
#: Sets compared with one other in a task at a time.
BRANCH = 500
#: 64-bit words in the sketch of a set.
SKETCH = 8
SKETCH_COLUMNS = [f"sketch{i}" for i in range(SKETCH)]


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    found = np.sort(shingles(word_hashes((text or "").encode().lower()), WORDS))
    return found[np.diff(found, prepend=~found[:1]) != 0]


def sketch(items: np.ndarray) -> np.ndarray:
    """One bit for each range of hashes: whether the set holds an odd number from it.

    A shingle that only one of two sets holds changes one bit, so sketches never differ in more bits
    than the sets differ in shingles.
    """
    in_range = np.bincount((items >> np.uint64(32)).astype(np.int64) % (64 * SKETCH),
                           minlength=64 * SKETCH)
    return np.packbits(in_range % 2 == 1).view(np.int64)


def may_miss(size: int) -> int:
    """How many of its shingles a set may lack in a partner."""
    return size - -(-PERCENT * size // 100)


def linked(shared: int, a: int, b: int) -> bool:
    return 100 * shared >= PERCENT * (a + b - shared)


class PrefixTree:
    """Sorted sets in order, so that neighbours share their starts like paths of a tree."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())

    def links(self, probe: np.ndarray) -> Iterator[int]:
        """Positions of the sets that link with ``probe``."""
        path, shared, dead = np.zeros(0, np.uint64), np.zeros(1, np.int64), None
        for i in self.order:
            items = self.sets[i]
            n = min(len(path), len(items))
            apart = np.flatnonzero(path[:n] != items[:n])
            depth = int(apart[0]) if len(apart) else n
            if dead is not None and depth > dead[0]:
                best = dead[1] + min(len(items) - dead[0], dead[2])
                if not linked(best, len(items), len(probe)):
                    continue  # below a branch that was left
            position = np.searchsorted(probe, items)
            found = np.take(probe, position[depth:], mode="clip") == items[depth:]
            path, shared = items, np.concatenate(
                (shared[:depth + 1], shared[depth] + np.cumsum(found)))
            best = shared[:-1] + np.minimum(len(items) - np.arange(len(items)), len(probe) - position)
            hopeless = np.flatnonzero(100 * best < PERCENT * (len(items) + len(probe) - best))
            at = int(hopeless[0]) if len(hopeless) else -1
            dead = (at, int(shared[at]), len(probe) - int(position[at])) if at >= 0 else None
            if at < 0 and linked(int(shared[-1]), len(items), len(probe)):
                yield i


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, set id, size and lowest hashes of every text's set."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            found = [shingle_set(t.as_py()) for t in rows.column(1)]
            heads = [s[:len(s) // 4 + 1] for s in found]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([_set_id(s) for s in found], pa.int64()),
                 pa.array([len(s) for s in found], pa.int64()),
                 pa.ListArray.from_arrays(
                     pa.array(np.cumsum([0, *map(len, heads)], dtype=np.int32)),
                     pa.array(np.concatenate(heads).view(np.int64)))],
                ["doc", "set_id", "size", "head"])


def _set_id(items: np.ndarray) -> int | None:
    return int((sums(items)[-1:] ^ np.uint64(len(items))).view(np.int64)[0]) if len(items) else None


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            sets = [shingle_set(unpacked(t.as_py())) for t in rows.column(1)]
            sketches = np.array([sketch(s) for s in sets]).reshape(-1, SKETCH)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([s.tobytes() for s in sets], pa.binary()),
                 *map(pa.array, sketches.T.copy())], ["set_id", "items", *SKETCH_COLUMNS])


def _shingles(chosen, with_set: bool):
    """Rows of single shingles, those that ``chosen`` picks from each set."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                picked = [chosen(np.frombuffer(i.as_py(), np.uint64)) for i in rows.column(1)]
                columns = {"shingle": pa.array(np.concatenate(picked).view(np.int64))}
                if with_set:
                    sizes = [len(np.frombuffer(i.as_buffer(), np.uint64)) for i in rows.column(1)]
                    repeats = [len(p) for p in picked]
                    columns["set_id"] = pa.array(np.repeat(rows.column(0).to_numpy(), repeats))
                    columns["size"] = pa.array(np.repeat(np.array(sizes, np.int64), repeats))
                yield pa.RecordBatch.from_pydict(columns)
    return find


def commonness(counts: DataFrame) -> np.ndarray:
    """For each range of hashes, how often its most common shingle occurs, as a rounded logarithm.

    ``counts`` has a row (shingle, count) for each shingle. However many there are, the table has
    2 ** (64 - RANGE_BITS) bytes. A shingle is never taken for a rarer one than it is.
    """
    levels = (counts.where("count > 1")
              .groupBy(F.expr(f"cast(shiftrightunsigned(shingle, {RANGE_BITS}) AS int)").alias("at"))
              .agg(F.max("count").alias("most"))
              .select("at", F.round(4 * F.log2("most")).cast("int").alias("level")).toArrow())
    table = np.zeros(1 << (64 - RANGE_BITS), np.uint8)
    table[levels["at"].to_numpy()] = levels["level"].to_numpy()
    return table


def _prefix(common: np.ndarray):
    """The start of a set in the global order: by commonness, then by hash."""
    def pick(items: np.ndarray) -> np.ndarray:
        levels = common[items >> np.uint64(RANGE_BITS)]
        return items[np.argsort(levels, kind="stable")[:may_miss(len(items)) + 1]]
    return pick


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each group of rows (probe, block, other, items), the probe's own row first."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for (probe, _), group in groupby(rows, key=lambda row: row[:2]):
        ids, sets = [], []
        for _, _, other, items in group:
            ids.append(other)
            sets.append(np.frombuffer(items, np.uint64))
        found = [ids[i + 1] for i in PrefixTree(sets[1:]).links(sets[0])]
        if found:
            yield pa.RecordBatch.from_pydict({"a": pa.array([probe] * len(found), pa.int64()),
                                              "b": pa.array(found, pa.int64())})


def _links(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets link. Many sets to compare with one are dealt into blocks."""
    pairs = stored(pairs, "pairs")  # read three times below
    blocks = pairs.groupBy("a").agg((F.floor(F.count("*") / BRANCH) + 1).cast("int").alias("blocks"))
    others = (pairs.join(blocks, "a")
              .select("a", F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int").alias("block"), "b")
              .join(whole.withColumnRenamed("set_id", "b"), "b").select("a", "block", "b", "items"))
    probes = (blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .join(whole.withColumnRenamed("set_id", "a"), "a")
              .select("a", "block", F.lit(None).cast("long").alias("b"), "items"))
    return (probes.unionByName(others).repartition("a", "block")
            .sortWithinPartitions("a", "block", F.col("b").asc_nulls_first())
            .mapInArrow(_compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(set_id, component) of every linked set: the smallest set id that links lead to."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("set_id"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        heard = (edges.join(labels, edges.b == labels.set_id).groupBy(F.col("a").alias("set_id"))
                 .agg(F.min("component").alias("near")))
        nearer = labels.join(heard, "set_id").select(
            "set_id", F.least("component", "near").alias("next"), "component")
        # The label of one's label is as near as two steps at once.
        jump = labels.select(F.col("set_id").alias("next"), F.col("component").alias("beyond"))
        moved = stored(nearer.join(jump, "next", "left").select(
            "set_id", F.least("next", "beyond").alias("component"),
            (F.least("next", "beyond") < F.col("component")).alias("moved")), "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def _plausible(met: DataFrame) -> DataFrame:
    """Pairs (a, b) that may link, from one row for each prefix shingle that sets a and b share.

    Up to the end of the shorter prefix, all shared shingles are counted. The rest of that set is
    the most that can still be shared.
    """
    small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    counted = (met.where(100 * small >= PERCENT * large)
               .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
               .agg(F.count("*").alias("shared"), F.first(small).alias("small"),
                    F.first(large).alias("large")))
    after_prefix = F.ceil(F.col("large") * PERCENT / 100) - 1
    most = F.least(F.col("shared") + after_prefix, F.col("small"))
    return counted.where((100 + PERCENT) * most >= PERCENT * (F.col("small") + F.col("large"))
                         ).select("a", "b")


def _sketches_allow_link():
    """Whether sets a and b may be similar enough, as far as their sketches tell."""
    bits = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH_COLUMNS)
    return (100 + PERCENT) * bits <= (100 - PERCENT) * (F.col("a.size") + F.col("b.size"))


def _apart(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different components that share a shingle and may link.

    ``rows`` has each set's shingles. If the last shingle before a shared one, in order of hashes, is
    the same in both sets, the pair has met there already. It is met again only where that differs, so
    similar sets do not give a row for each of very many shingles.
    """
    rows = stored(rows.withColumn("before", F.lag("shingle").over(
        Window.partitionBy("set_id").orderBy("shingle"))), "open-prefixes")
    a, b = rows.alias("a"), rows.alias("b")
    small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    met_before = F.coalesce(F.col("a.before") == F.col("b.before"), F.lit(False))
    return (a.join(b, F.col("a.shingle") == F.col("b.shingle"))
            .where("a.component < b.component").where(~met_before)
            .where(100 * small >= PERCENT * large).where(_sketches_allow_link())
            .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")))


def _first_links(prefixes: DataFrame, whole: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links to one set of each group that shares a shingle, and the components they form.

    That set is one with few shingles of its own, as the text that others were copied from has.
    """
    met = stored(prefixes.groupBy("shingle").count().where("count > 1").select("shingle"), "met")
    rows = stored(prefixes.join(met, "shingle"), "met-prefixes")
    own = stored(rows.groupBy("set_id").agg((F.count("*") / F.first("size")).alias("part")), "parts")
    rows = stored(rows.join(own, "set_id"), "central")
    order = F.struct(F.round("part", 2), F.xxhash64("set_id"), "set_id", "size")
    firsts = stored(rows.groupBy("shingle").agg(F.max(order).alias("a")).select("shingle", "a.*"), "firsts")
    found = _links(_plausible(firsts.alias("a").join(rows.alias("b"), "shingle")
                              .where("a.set_id <> b.set_id")), whole)
    links = stored(found, "links")
    return links, components(links)


def shared_in_heads(size: Column) -> Column:
    """The fewest shingles that the heads of a set of this size and of a partner have in common.

    Of the n // 4 + 1 shingles in a head, the partner may lack ``may_miss(n)``. The others, at least
    n * (PERCENT - 75) / 100 + 1 / 4, are the lowest that both share. The smaller set's head decides,
    and a partner may have as few as PERCENT / 100 of the set's shingles.
    """
    return F.ceil((PERCENT * (PERCENT - 75) * size + 2500) / 10_000)


def _candidates(sets: DataFrame) -> DataFrame:
    """One document key per set that may have a partner."""
    heads = sets.where("size > 0").select("set_id", "size", F.explode("head").alias("shingle"))
    # Stored first, so that Spark can split a shingle that very many sets share when it joins.
    shared = stored(heads.groupBy("shingle").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y"))
                    .where("x <> y").select("shingle"), "shared-shingles")
    enough = (heads.join(shared, "shingle", "left_semi").groupBy("set_id", "size").count()
              .where(F.col("count") >= shared_in_heads(F.col("size"))))
    return sets.groupBy("set_id").agg(F.min("doc").alias("doc")).join(enough, "set_id", "left_semi")


def label_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its key ``doc``, id, n_shingles, component_id (the smallest id of its
    group) and ``stays``, true for the row that stands for the group."""
    texts = docs.select(F.xxhash64(id_column, text_column).alias("doc"),
                        F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sets = stored(texts.select("doc", "text").mapInArrow(
        _sets, "doc long, set_id long, size long, head array<long>"), "sets")
    whole = stored(_candidates(sets).join(texts.select("doc", packed("text").alias("text")), "doc")
                   .dropDuplicates(["doc"]).select("set_id", "text")
                   .mapInArrow(_whole_sets, ", ".join(["set_id long", "items binary",
                                                     *(f"{c} long" for c in SKETCH_COLUMNS)])),
                   "whole-sets")

    counts = whole.mapInArrow(_shingles(lambda s: s, False), "shingle long").groupBy("shingle").count()
    prefixes = stored(whole.mapInArrow(_shingles(_prefix(commonness(counts)), True),
                                       "shingle long, set_id long, size long"), "prefixes")
    links, groups = _first_links(prefixes, whole)

    grouped = prefixes.join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    split = stored(grouped.groupBy("shingle")
                   .agg(F.min("component").alias("x"), F.max("component").alias("y"))
                   .where("x <> y").select("shingle"), "split-shingles")
    open_rows = (grouped.join(split, "shingle", "left_semi")
                 .join(whole.select("set_id", *SKETCH_COLUMNS), "set_id"))
    more = stored(_links(_apart(open_rows).distinct(), whole), "further-links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    rows = (texts.select("doc", "id").join(sets.select("doc", "set_id", "size").distinct(), "doc")
            .join(groups, "set_id", "left")
            .withColumn("label", F.coalesce("component", "set_id", "doc")))
    named = F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc")
    firsts = stored(rows.where("size > 0").groupBy("label").agg(F.min(named).alias("first")), "firsts")
    alone = F.col("size") == 0
    return rows.join(firsts, "label", "left").select(
        "doc", F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("doc") == F.col("first.doc"))).alias("stays"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id."""
    # Few rows leave or are repeated. Only these are looked up, so most often no text is sent anywhere.
    marked = stored(label_near_copies(docs, id_column, text_column).groupBy("doc")
                    .agg(F.max("stays").alias("stays"), F.count("*").alias("rows"))
                    .where("NOT stays OR rows > 1"), "marked")
    doc_id, text = F.col(f"row.`{id_column}`"), F.col(f"row.`{text_column}`")
    keyed = whole_rows(docs).withColumns({"doc": F.xxhash64(doc_id, text), "id": doc_id})
    single = keyed.join(marked, "doc", "left_anti").select("row.*")
    repeated = marked.where("stays AND rows > 1").select("doc")
    if repeated.isEmpty():
        return single
    # Rows are repeats only if their ids are equal too: among very many rows, hashes may meet.
    return single.unionByName(keyed.join(stored(repeated, "repeated-rows"), "doc", "left_semi")
                              .dropDuplicates(["doc", "id"]).select("row.*"))
