"""Short codes for vectors: one codebook entry for each of several parts of a vector.

The codebooks are fitted by Lloyd's method over all vectors. A part lives with the owner of its entry:
rows are dealt by (position, entry, salt), and the salt splits an entry that very many parts share.
In every round the owners add up the parts they hold, the few new entries reach all of them, and each
finds its parts' nearest entries. Parts that keep their entry stay where they are; only those that
change it are sent on, to tasks that hold the newcomers of the same owners.

Each component x counts as ``floor(scale * x)``. Vectors that are null or hold null or non-finite
components take no part. The others must have one length, a multiple of the number of parts; another
length is an error. Repeated ids are vectors of their own. With fewer vectors than entries, codebooks
are as long as there are vectors; without any, the result is empty.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.centroid_clusters import matrix, whole_vectors
from bourse.llm.tables import stored

#: Vector parts that an owner's task holds, about.
PARTS_IN_TASK = 250_000
#: How many owners share an entry, for each task.
SALTS = 8
OWNER = ["position", "entry", "salt"]


def nearest(codebook: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equals, and its squared distance."""
    lengths = (codebook * codebook).sum(axis=1)
    entry, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), 4096):
        block = parts[at:at + 4096]
        beyond = lengths - 2 * (block @ codebook.T)
        best = beyond.argmin(axis=1)
        entry[at:at + 4096] = best
        error[at:at + 4096] = beyond[np.arange(len(block)), best] + (block * block).sum(axis=1)
    return entry, error


def _with_nearest(parts: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``parts`` with the column found: the nearest entry and the error."""

    @F.arrow_udf("entry int, error long")
    def find(position: pa.Array, part: pa.Array) -> pa.Array:
        at, values = position.to_numpy(zero_copy_only=False), matrix(part)
        entry, error = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for p in np.unique(at):
            entry[at == p], error[at == p] = nearest(codebooks[p], values[at == p])
        return pa.StructArray.from_arrays([pa.array(entry.astype(np.int32)), pa.array(error)],
                                          ["entry", "error"])

    return parts.withColumn("found", find("position", "part"))


def _moved(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the rounded-down mean of its parts; unused ones stay."""
    size = codebooks.shape[2]
    # One row per position and entry reaches the driver, however many vectors there are.
    used = members.groupBy("position", "entry").agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col("part")[i]) for i in range(size)]).alias("total"))
    moved = codebooks.copy()
    for row in used.collect():
        moved[row["position"], row["entry"]] = np.array(row["total"], np.int64) // row["n"]
    return moved


def encode(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
           id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
           ) -> tuple[DataFrame, np.ndarray]:
    """Every vector's codes (entry numbers in part order) and error, with its id and label; and the
    codebooks by part, entry and position. Codebooks start at the vectors with the smallest ids."""
    spark = vectors.sparkSession
    label = F.col(label_column).alias("label")
    rows = stored(whole_vectors(vectors, scale, id_column, vector_column, None, label)
                  .withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    n, shortest, longest = rows.agg(F.count("*"), F.min(F.size("v")), F.max(F.size("v"))).first()
    if n and (shortest != longest or longest % parts or not longest):
        raise ValueError(f"vectors of {shortest} to {longest} components can't be cut into {parts} equal parts")
    size = (longest or parts) // parts
    start = np.array([r["v"] for r in rows.orderBy("id", "v").limit(entries).collect()], np.int64)
    codebooks = start.reshape(-1, parts, size).transpose(1, 0, 2)

    tasks = max(spark.sparkContext.defaultParallelism, -(-n * parts // PARTS_IN_TASK))
    cut = rows.select("row", F.posexplode(F.array(*[F.slice("v", p * size + 1, size) for p in range(parts)]))
                      .alias("position", "part"))
    salted = cut.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(tasks * SALTS)).cast("int"))
    members = (_with_nearest(salted, codebooks).withColumn("entry", F.col("found.entry"))
               .select("row", *OWNER, "part").repartition(tasks, *OWNER))
    held = [_with_nearest(members, codebooks)]
    for _ in range(rounds if n else 0):
        codebooks = _moved(members, codebooks)
        # That has read all of the last round, so the one before it is no longer needed.
        for done in held[:-1]:
            done.unpersist()
        held = [held[-1], _with_nearest(members, codebooks).persist(StorageLevel.DISK_ONLY)]
        stay = held[-1].where("found.entry = entry").select("row", *OWNER, "part")
        move = held[-1].where("found.entry != entry").select("row", "position", "found.entry", "salt", "part")
        members = stay.union(move.repartition(tasks, *OWNER))
    by_position = F.array_sort(F.collect_list(F.struct("position", "found.entry")))
    codes = held[-1].groupBy("row").agg(F.transform(by_position, lambda p: p["entry"]).alias("codes"),
                                        F.sum("found.error").alias("error"))
    coded = stored(rows.select("row", "id", "label").join(codes, "row").drop("row"), "vector-codes")
    for done in held:
        done.unpersist()
    return coded, codebooks


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, code in hexadecimal, error, label_error (of all vectors with that label) and
    codebooks_sha256, of all entries' components joined by commas."""
    coded, codebooks = encode(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
