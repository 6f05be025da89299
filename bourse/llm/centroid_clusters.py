"""Clusters of vectors by Lloyd's method in whole numbers, with exact results on any cluster.

The nearest centroid is found in a tournament: for centroids ``a < b``, one linear test tells which of
them is nearer, ``x . normal(a, b) <= threshold(a, b)`` for ``a``. The normals and thresholds of all
pairs are worked out once a round; k - 1 tests then leave one winner, and a tie favours the smaller
number. Only the winner's distance is worked out.

Each component x counts as ``floor(scale * x)``. Whole numbers of 64 bits wrap around, so the sign of a
test is right whenever the distances themselves fit in 64 bits. Vectors that are null, of another
length, or with null or non-finite components take no part. Repeated ids are vectors of their own.
With fewer vectors than centroids, every vector starts a centroid; without any, the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.tables import stored


def whole_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str,
                  length: int | None = None, *others: str) -> DataFrame:
    """Columns id, v (whole numbers) and ``others`` of the vectors that take part."""
    vector = F.col(vector_column)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(vector.isNotNull() & ~bad)
    if length is not None:
        rows = rows.where(F.size(vector) == length)
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return rows.select(F.col(id_column).alias("id"), whole.alias("v"), *others)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of 64-bit numbers."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


class Tournament:
    """Linear tests between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        lengths = (centroids * centroids).sum(axis=1)
        self.thresholds = lengths[None] - lengths[:, None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the centroid nearest to each vector."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            for holder in np.unique(best):
                rows = np.flatnonzero(best == holder)
                beyond = (vectors[rows] @ self.normals[holder, rival]
                          - self.thresholds[holder, rival])
                best[rows[beyond > 0]] = rival
        return best

    def distances(self, vectors: np.ndarray, winners: np.ndarray) -> np.ndarray:
        """Squared distances of the vectors from their winners."""
        apart = vectors - self.centroids[winners]
        return np.einsum("ij,ij->i", apart, apart)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the rounded-down means of the vectors they win; others stay."""
    tournament = Tournament(centroids)
    k, size = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors = matrix(batch.column("v"))
            won = tournament.winners(vectors)
            counts += np.bincount(won, minlength=k)
            for c in np.unique(won):
                sums[c] += vectors[won == c].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"cluster": np.repeat(used, size), "at": np.tile(np.arange(size), len(used)),
                               "total": sums[used].ravel(), "n": np.repeat(counts[used], size)})

    # One row per centroid and component reaches the driver, however many vectors there are.
    means = (rows.select("v").mapInArrow(totals, "cluster long, at long, total long, n long")
             .groupBy("cluster", "at")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
    moved = centroids.copy()
    for mean in means:
        moved[mean["cluster"], mean["at"]] = int(mean["total"]) // mean["n"]
    return moved


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, length: int = 64,
            seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every vector's cluster (from 0), squared distance, cluster_inertia, inertia and centroid_sha256.

    Centroids start at the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``. The inertia is
    the sum of all distances; the digest is that of the centroid's components joined by commas.
    """
    rows = stored(whole_vectors(vectors, scale, id_column, vector_column, length), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = rows.orderBy(draw, "v").limit(k).collect()
    centroids = np.array([r["v"] for r in start], np.int64).reshape(-1, length)
    for _ in range(rounds if start else 0):
        centroids = _moved(rows, centroids)
    tournament = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch.column("v"))
            won = tournament.winners(found)
            yield pa.record_batch([batch.column("id"), pa.array(won.astype(np.int32)),
                                   pa.array(tournament.distances(found, won))],
                                  ["id", "cluster", "distance"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = stored(rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in
               found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    per_cluster = [(c, inertia.get(c, 0), sum(inertia.values()),
                    hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
                   for c, centre in enumerate(centroids.tolist())]
    described = vectors.sparkSession.createDataFrame(
        per_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid is broadcast.
    return found.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia",
        "centroid_sha256")
