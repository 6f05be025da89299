"""Which items a job works on: rankings, item lists, names and restart bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import HISTORY_FILE_PATTERN
from bourse.operators.history import closed_window, trailing_window


def mean_traded_value(history: DataFrame, as_of, days: int) -> DataFrame:
    """Per-item mean daily traded value over the closed window of ``days + 1`` dates."""
    return (closed_window(history, as_of, days)
            .groupBy("type_id").agg(F.avg("volume_isk").alias("volume_isk")))


def top_n(df: DataFrame, score: str, n: int, key: str = "type_id") -> DataFrame:
    """The ``n`` rows with the highest ``score``, ties to the lower key, ranked 1..n.

    Planned as a per-partition top-k followed by one merge of at most ``n`` rows per
    partition, so the sort never sees the whole input.
    """
    best = df.where(F.col(score).isNotNull()).orderBy(F.desc(score), F.asc(key)).limit(n)
    ranked = Window.orderBy(F.desc(score), F.asc(key))
    return best.withColumn("rank", F.row_number().over(ranked).cast("long"))


def top_liquid_items(history: DataFrame, as_of, days: int = 14, n: int = 100) -> DataFrame:
    """The ``n`` items with the highest mean daily traded value over the window."""
    return top_n(mean_traded_value(history, as_of, days), "volume_isk", n)


def attach_item_names(df: DataFrame, names: DataFrame, key: str = "type_id",
                      as_name: str = "typeName") -> DataFrame:
    """Look up each item's name in the item dimension; unknown items get NULL.

    The dimension is first cut down to the keys present, so the join that keeps every
    row of ``df`` only carries names that are needed.
    """
    keys = df.select(key).distinct()
    wanted = (names.select(F.col("typeID").alias(key), F.col("typeName").alias(as_name))
              .join(keys, key, "left_semi"))
    return df.join(wanted, key, "left")


def restrict_to_items(df: DataFrame, items: DataFrame, key: str = "type_id") -> DataFrame:
    """Keep only rows of the listed items."""
    return df.join(items.select(key), key, "left_semi")


def liquidity_screen(history: DataFrame, names: DataFrame, as_of,
                     min_value: float = 1e9, days: int = 7) -> DataFrame:
    """The watch list: items whose mean traded value from ``as_of - days`` on exceeds
    ``min_value``, with names."""
    means = (trailing_window(history, as_of, days)
             .groupBy("type_id").agg(F.avg("volume_isk").alias("volume_isk"))
             .where(F.col("volume_isk") > F.lit(min_value)))
    return attach_item_names(means, names).select("type_id", "volume_isk", "typeName")


def history_file_sizes(landing_files: DataFrame, folder: str = "landing") -> DataFrame:
    """``(type_id, file_size)`` for every landed file named exactly history_<id>.json."""
    prefix = folder.rstrip("/") + "/"
    pattern = "^" + prefix.replace(".", r"\.") + HISTORY_FILE_PATTERN[1:]
    return landing_files.where(F.col("path").rlike(pattern)).select(
        F.regexp_extract("path", pattern, 1).try_cast("long").alias("type_id"),
        F.col("length").alias("file_size"),
    )


def active_items_by_size(landing_files: DataFrame, min_bytes: int = 40960,
                         folder: str = "landing") -> DataFrame:
    """Items whose landed history file is at least ``min_bytes`` long."""
    return history_file_sizes(landing_files, folder).where(
        F.col("file_size") >= F.lit(min_bytes))


def first_items(items: DataFrame, n: int = 100, key: str = "type_id") -> DataFrame:
    """The ``n`` items with the smallest ids."""
    return items.orderBy(key).limit(n)


def pending_items(watch_list: DataFrame, landing_files: DataFrame,
                  folder: str = "landing") -> DataFrame:
    """Watch-list items whose history or order file has not landed yet, per kind.

    Expected names are built from the ids in plain decimal; a file holding ``[]`` counts
    as landed, other names (``.tmp``, ``.bak`` copies) do not.
    """
    prefix = folder.rstrip("/") + "/"
    kinds = F.explode(F.array(F.lit("history"), F.lit("orders"))).alias("kind")
    expected = watch_list.select("type_id", kinds).withColumn(
        "path", F.concat(F.lit(prefix), F.col("kind"), F.lit("_"),
                         F.col("type_id").cast("string"), F.lit(".json")))
    return (expected.join(landing_files.select("path"), "path", "left_anti")
            .select("type_id", "kind"))
