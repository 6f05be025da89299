"""Exact deduplication by progressive refinement, in DataFrame functions only.

Documents are first grouped by length and prefix hash. Only documents of groups that hold
more than one survive, and only their whole text is hashed. The surviving groups are kept as
a filter of at most ``FILTER_SLOTS`` numbers, so it can always be broadcast and the texts
never leave the tasks that read them. When more groups survive than the filter can tell
apart, further texts are hashed too; the result stays the same. Groups of equal texts are stored
before documents look up theirs. Spark then knows their size: it sends few groups to every task, and
splits a group with very many copies otherwise.

A null text counts as empty. Ids may be null or repeated: of several rows with the id that
stays, one is kept; a null id is smaller than any other. Empty tables give empty results. Other
columns may have any names and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.tables import stored, whole_rows

#: Bound of the broadcast filter: 2**20 numbers, about 20 MB as Spark's hash table.
FILTER_SLOTS = 1 << 20
PREFIX_CHARS = 256


def _text(column: str):
    return F.coalesce(F.col(column), F.lit(""))


def _digest(column: str):
    return F.sha2(_text(column), 256)


def _slot(column: str):
    """Filter slot of a text's length and prefix hash."""
    text = _text(column)
    return F.pmod(F.xxhash64(F.octet_length(text), F.substring(text, 1, PREFIX_CHARS)),
                  F.lit(FILTER_SLOTS)).cast("int")


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of two or more equal texts: digest, keep_id, keep_rows, group_size.

    ``keep_id`` is the largest id of the group and ``keep_rows`` the number of rows that
    carry it (above 1 only where an id is repeated).
    """
    slots = (docs.select(_slot(text_column).alias("slot"))
             .groupBy("slot").count().where("count > 1").select("slot"))
    survivors = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             _slot(text_column).alias("slot"))
                 .join(F.broadcast(slots), "slot", "left_semi"))
    by_id = survivors.select("id", _digest("text").alias("digest")).groupBy("digest", "id").count()
    return stored(by_id.groupBy("digest")
                  .agg(F.max(F.struct("id", "count")).alias("keep"), F.sum("count").alias("group_size"))
                  .where("group_size > 1")
                  .select("digest", F.col("keep.id").alias("keep_id"),
                          F.col("keep.count").alias("keep_rows"), "group_size"), "copy-groups")


def label_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and the SHA-256 of its text."""
    rows = (docs.select(F.col(id_column).alias("id"), _digest(text_column).alias("digest"))
            .groupBy("id", "digest").count())
    joined = rows.join(copy_groups(docs, id_column, text_column), "digest", "left")
    alone = F.col("group_size").isNull()
    # Rows that agree in id and text were counted as one; each becomes a row again.
    return (joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
            .select(F.col("id").alias(id_column),
                    F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)))
                    .alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id."""
    rows, row_id = whole_rows(docs), F.col(f"row.`{id_column}`")
    rows = rows.withColumn("digest", _digest(f"row.`{text_column}`"))
    groups = copy_groups(docs, id_column, text_column)
    stays = rows.join(groups, "digest", "left").where(
        F.col("keep_rows").isNull() | row_id.eqNullSafe(F.col("keep_id")))
    if groups.where("keep_rows > 1").isEmpty():
        return stays.select("row.*")  # all texts meet their groups once
    # Stored first, so that Spark need not send all texts again for a few repeated ids.
    repeated = stored(groups.where("keep_rows > 1").select("digest", "keep_id"), "repeated-ids")
    one_each = (rows.join(repeated, "digest").where(row_id.eqNullSafe(F.col("keep_id")))
                .dropDuplicates(["digest"]))
    single = stays.where(F.coalesce("keep_rows", F.lit(1)) == 1)
    return single.select("row.*").unionByName(one_each.select("row.*"))
