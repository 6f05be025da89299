"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Vectors are turned into whole numbers, ``floor(scale * x)``. The index of a block of vectors
holds one posting per vector and dimension, sorted by descending quantised impact, the size of
the number in steps of ``STEP``. A block of queries works through the levels from the highest on
and adds up quantised scores. What a level still leaves open is bounded for every query. Once the
vectors whose bound reaches the k-th best certain score are few, the rest is proven to be out,
and those few are scored exactly. Ties go to the smaller id.

Every vector goes to one block, whose index is built once. The queries go to every block and stream past
its index, so a task holds one block and one batch of queries, and only k rows per query and block go on. Vectors that are null, or hold null or non-finite
components, take no part. Vectors of different lengths are never compared. Repeated ids are
separate candidates, but a query skips every row that carries its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STEP = 8
VECTORS_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 512
#: Exact scoring starts when at most this part of a block can still be among the best.
FEW = 1 / 64


class ImpactIndex:
    """Postings of a block of whole-number vectors by descending quantised impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        level = (np.abs(vectors) + STEP // 2) // STEP
        self.levels = []
        for impact in range(int(level.max(initial=0)), 0, -1):
            at = level == impact
            self.levels.append((impact * STEP, [
                (d, sign, rows) for d in np.flatnonzero(at.any(axis=0)) for sign in (1, -1)
                if len(rows := np.flatnonzero(at[:, d] & (vectors[:, d] * sign > 0)))]))

    def candidates(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Which vectors (rows) can be among the k best of which query (columns)."""
        scores = np.zeros((len(self.vectors), len(queries)), np.int64)
        weight = np.abs(queries).sum(axis=1)
        if len(scores) <= k:
            return np.ones(scores.shape, bool)
        possible = None
        for impact, segments in self.levels:
            for dimension, sign, rows in segments:
                scores[rows] += impact * sign * queries[:, dimension]
            # Postings not yet seen lie below the next half step; those seen are off by half a step.
            open_part = weight * (impact - STEP // 2)
            if impact > STEP * 4 and impact // STEP % 2:
                continue
            certain = np.partition(scores, -k, axis=0)[-k] - open_part
            possible = scores + open_part >= certain
            if possible.sum() <= FEW * scores.size:
                return possible
        return np.ones(scores.shape, bool) if possible is None else possible

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
        """(query position, vector position, exact score) of each query's k best."""
        possible = self.candidates(queries, k + self._repeats(ids, own))
        for q in range(len(queries)):
            rows = np.flatnonzero(possible[:, q] & (ids != own[q]))
            exact = self.vectors[rows] @ queries[q]
            for i in np.lexsort((ids[rows], -exact))[:k]:
                yield q, rows[i], exact[i]

    @staticmethod
    def _repeats(ids: np.ndarray, own: np.ndarray) -> int:
        """The most rows that any query skips because they carry its own id."""
        skipped = ids[np.isin(ids, own)]
        return int(np.unique(skipped, return_counts=True)[1].max()) if len(skipped) else 0


def _whole(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def _by_length(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, ids, vectors) of the rows whose vectors have the same length."""
    for length, part in rows.groupby(rows["v"].map(len)):
        yield length, part["id"].to_numpy(), np.stack(part["v"].to_list()).astype(np.int64)


def _indexes(vectors: pd.DataFrame) -> dict[int, tuple[np.ndarray, ImpactIndex]]:
    return {length: (ids, ImpactIndex(values)) for length, ids, values in _by_length(vectors)}


def _answers(indexes: dict[int, tuple[np.ndarray, ImpactIndex]], queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of one block for each query."""
    out = []
    for length, own, asks in _by_length(queries):
        if length in indexes:
            ids, index = indexes[length]
            out += [(own[q], ids[i], s) for q, i, s in index.search(asks, ids, own, k)]
    return pd.DataFrame(out, columns=["query_id", "id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's k best other rows: query_id, rank (from 1), ``id_column`` and score."""
    vector = F.col(vector_column)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x) == F.lit(float("inf"))))
    rows = vectors.where(F.col(id_column).isNotNull() & vector.isNotNull() & ~bad).select(
        F.col(id_column).alias("id"), _whole(vector, scale).alias("v"), is_query.alias("asks"))
    blocks = max(1, -(-rows.count() // VECTORS_IN_BLOCK))
    vectors_of_block = rows.select(
        F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias("b"), F.lit(False).alias("asks"), "id", "v")
    asking = rows.where("asks").select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"), "asks", "id", "v")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, indexes = None, [], {}
        for batch in batches:
            for (b, asks), part in batch.groupby(["b", "asks"]):
                if b != block:
                    block, held, indexes = b, [], {}
                if not asks:
                    held.append(part)
                    continue
                if held:
                    indexes, held = _indexes(pd.concat(held)), []
                for at in range(0, len(part), QUERIES_IN_BLOCK):
                    yield _answers(indexes, part.iloc[at:at + QUERIES_IN_BLOCK], k)

    best = (vectors_of_block.unionByName(asking).repartition(blocks, "b").sortWithinPartitions("b", "asks")
            .mapInPandas(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
