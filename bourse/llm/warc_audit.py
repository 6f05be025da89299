"""Fixity audit of two replicas of WARC files with Merkle trees.

The stored bytes of each record are hashed, then ordered ranges of file offsets: first ranges of
64 KiB, then ranges 64 times as long each, up to the whole file. The replicas are compared from the
roots down. Only ranges whose hashes differ are opened, so a sound file costs one comparison, and
the work below the roots grows with the damage. A range never holds more than its bytes allow, so
no task gets a whole file.

Damage that changes a record's length moves all later records of its file. They are found again by
their hashes and reported together, so the rows still name the records that are really damaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.tables import stored
from bourse.llm.warc_files import record_hashes

#: Bits of the offset that each level leaves out; a file's root covers all of it.
LEVELS = (16, 22, 28, 62)


def _ranges(nodes: DataFrame, bits: int) -> DataFrame:
    """The next level of both trees: each range's hash over its nodes in order."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("node", "hash"))),
                          lambda n: F.concat_ws(":", n["node"], n["hash"]))
    return (nodes.groupBy("replica", "file", F.shiftright("node", bits).alias("parent"))
            .agg(F.sha2(F.array_join(ordered, "\n"), 256).alias("hash"))
            .withColumnRenamed("parent", "node"))


def _differing(nodes: DataFrame) -> DataFrame:
    """Ranges or offsets (file, node) whose hashes differ, or that one replica lacks."""
    here, there = (F.max(F.when(F.col("replica") == r, F.col("hash"))) for r in ("here", "there"))
    return nodes.groupBy("file", "node").agg(here.alias("here"), there.alias("there")).where(
        "NOT here <=> there").select("file", "node")


def _inside(nodes: DataFrame, ranges: DataFrame, bits: int) -> DataFrame:
    """The nodes that lie in one of the given longer ranges."""
    return (nodes.withColumn("parent", F.shiftright("node", bits))
            .join(ranges.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi")
            .drop("parent"))


def compare_records(here: DataFrame, there: DataFrame) -> DataFrame:
    """What differs between two tables of record hashes (file, offset, length, hash).

    Gives (file, offset, kind, records, moved_by, hash_here, hash_there). The kinds are changed, missing
    and added, one row per record, and moved: sound records that lie ``moved_by`` bytes farther on,
    one row for all of a file that moved equally far, with the first one's offset here. Equal replicas
    and empty tables give no rows. Of equal records in one file, the first counts as the first.
    """
    columns = ["file", F.col("offset").alias("node"), "hash"]
    leaves = stored(here.select(F.lit("here").alias("replica"), *columns).unionByName(
        there.select(F.lit("there").alias("replica"), *columns)), "merkle-leaves")
    levels, below = [leaves], 0
    for bits in LEVELS:
        levels.append(stored(_ranges(levels[-1], bits - below), "merkle-ranges"))
        below = bits
    suspects = stored(_differing(levels.pop()), "merkle-suspects")
    for upper, lower in zip(reversed(LEVELS), (*reversed(LEVELS[:-1]), 0)):
        suspects = stored(_differing(_inside(levels.pop(), suspects, upper - lower)), "merkle-suspects")
    return _explained(leaves.join(suspects, ["file", "node"], "left_semi"))


def _explained(records: DataFrame) -> DataFrame:
    """Tells records that only moved from those that are damaged."""
    def side(value: str, replica: str):
        return F.max(F.when(F.col("replica") == replica, F.col(value)))

    nth = F.row_number().over(Window.partitionBy("replica", "file", "hash").orderBy("node"))
    pairs = stored(records.withColumn("nth", nth).groupBy("file", "hash", "nth").agg(
        side("node", "here").alias("at_here"), side("node", "there").alias("at_there")), "merkle-pairs")
    moved = (pairs.where("at_here IS NOT NULL AND at_there IS NOT NULL")
             .groupBy("file", (F.col("at_there") - F.col("at_here")).alias("moved_by"))
             .agg(F.min("at_here").alias("offset"), F.count("*").alias("records"))
             .select("file", "offset", F.lit("moved").alias("kind"), "records", "moved_by",
                     F.lit(None).cast("string").alias("hash_here"), F.lit(None).cast("string").alias("hash_there")))
    damaged = (pairs.where("at_here IS NULL OR at_there IS NULL")
               .groupBy("file", F.coalesce("at_here", "at_there").alias("offset"))
               .agg(F.max(F.when(F.col("at_here").isNotNull(), F.col("hash"))).alias("hash_here"),
                    F.max(F.when(F.col("at_there").isNotNull(), F.col("hash"))).alias("hash_there")))
    kind = (F.when(F.col("hash_there").isNull(), "missing").when(F.col("hash_here").isNull(), "added")
            .otherwise("changed"))
    return damaged.select("file", "offset", kind.alias("kind"), F.lit(1).cast("long").alias("records"),
                          F.lit(0).cast("long").alias("moved_by"), "hash_here", "hash_there").unionByName(moved)


def audit(here: DataFrame, there: DataFrame) -> DataFrame:
    """Compares two replicas, given as tables of file paths; see ``compare_records``."""
    return compare_records(record_hashes(here), record_hashes(there))
