"""Typed views over the landed market tables.

The landing step stores raw payloads as Parquet tables: one row per element of each
landed history file (``price_days``), one row per order per landed order file
(``market_snapshots``), one row per fetched order envelope (``book_pages``), the wallet
feed as text (``wallet_feed``) and a listing of the landing folder (``landing_files``).
The functions here turn those rows into the typed history, order and transaction rows
every job works on. They are lazy DataFrame transformations: filters and projections
reach the Parquet scan, and no function collects data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse import schemas
from bourse.functions import (
    HISTORY_FILE_PATTERN,
    calendar_date,
    feed_time,
    high_volume,
    iso_timestamp,
    item_id_from_filename,
    low_volume,
    snapshot_time,
    traded_value,
    whole_number,
)
from bourse.functions.columns import decimal_number_sql, feed_time_sql, whole_number_sql
from bourse.session import materialize

LANDED_TABLES = (
    "type_names", "watch_list", "price_days", "market_snapshots", "book_pages",
    "wallet_feed", "wallet_ledger", "landing_files",
)

# A landed order file is identified by its name together with its modification time.
FILE_KEY = ["file_name", "file_modified"]


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------------------- history


def history_rows(price_days: DataFrame) -> DataFrame:
    """Typed daily history from landed history rows (station layout, with ``recorded``).

    Only rows of files named exactly ``history_<digits>.json`` count; the item id comes
    from the name. Stray copies and other names give nothing. Repeated rows stay.
    """
    return (
        price_days
        # startswith is pushed to the Parquet reader; the pattern makes it exact.
        .where(F.expr("startswith(file_name, 'history_') AND file_name RLIKE '"
                      + HISTORY_FILE_PATTERN.replace("\\", "\\\\") + "'"))
        .select(
            item_id_from_filename("file_name").alias("type_id"),
            calendar_date("date").alias("date"),
            "lowPrice", "highPrice", "avgPrice", "volume", "orderCount",
            traded_value().alias("volume_isk"),
            snapshot_time("file_modified").alias("recorded"),
        )
    )


def with_volume_split(history: DataFrame) -> DataFrame:
    """Add ``highVol`` and ``lowVol``, the units traded at the day's high and low."""
    return history.withColumn("highVol", high_volume()).withColumn("lowVol", low_volume())


def hub_history_rows(price_days: DataFrame) -> DataFrame:
    """Typed daily history in the hub layout: traded value and the volume split."""
    return with_volume_split(history_rows(price_days)).select(
        *[f.name for f in schemas.HUB_HISTORY.fields]
    )


def document_history_rows(documents: DataFrame) -> DataFrame:
    """Typed daily history in the hub layout from ``type_id`` and the ``items`` of its files."""
    days = documents.select("type_id", F.explode("items").alias("h")).select("type_id", "h.*")
    typed = days.withColumns({"date": calendar_date("date"), "volume_isk": traded_value()})
    return with_volume_split(typed).select(*[f.name for f in schemas.HUB_HISTORY.fields])


def document_days(documents: DataFrame) -> DataFrame:
    """Typed daily history in the station layout from history files read whole: one row per item and
    date. Of several files that hold a day, the newest counts."""
    days = documents.select("type_id", snapshot_time("file_modified").alias("recorded"),
                            F.explode("items").alias("h")).select("type_id", "recorded", "h.*")
    typed = days.withColumns({"date": calendar_date("date"), "volume_isk": traded_value()}).where(
        "date IS NOT NULL")
    values = ["recorded", "lowPrice", "highPrice", "avgPrice", "volume", "orderCount", "volume_isk"]
    return (typed.groupBy("type_id", "date").agg(F.max(F.struct(*values)).alias("v"))
            .select("type_id", "date", "v.*").select(*[f.name for f in schemas.HISTORY.fields]))


def date_text_bounds(price_days: DataFrame, first: dt.date | None, last: dt.date | None
                     ) -> DataFrame:
    """Keep landed history rows whose ISO date text can fall in ``[first, last]``.

    The text is ISO, so a range on it is a range on the date, and the Parquet reader can
    skip row groups by their statistics. The exact test on the parsed date still follows.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("date") >= F.lit(first.isoformat()))
    if last is not None:
        # Text of any time on ``last`` sorts before the text of the next day.
        cond = cond & (F.col("date") < F.lit((last + dt.timedelta(days=1)).isoformat()))
    return price_days.where(cond)


# ------------------------------------------------------------------------ order files


def unusable_order_row(type_col: str = "type") -> Column:
    """A row that cannot be flattened: no item, or an item id that is not an integer."""
    return F.expr(f"`{type_col}` IS NULL OR ({whole_number_sql(type_col + '.id')}) IS NULL")


def rejected_order_files(market_snapshots: DataFrame) -> DataFrame:
    """Landed order files holding at least one unusable row, with row counts.

    One row per file (name and modification time): ``rows`` counts all its rows,
    ``bad_rows`` those without a usable item.
    """
    bad = unusable_order_row()
    return (
        market_snapshots
        .groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(bad, 1)).alias("bad_rows"))
        .where(F.col("bad_rows") > 0)
    )


def _bad_file_keys(market_snapshots: DataFrame) -> DataFrame:
    # Only the bad rows reach the shuffle, so the key set stays as small as the damage.
    return market_snapshots.where(unusable_order_row()).select(*FILE_KEY).distinct()


def flatten_orders(df: DataFrame, with_recorded: bool = False, keep: tuple[str, ...] = ()
                   ) -> DataFrame:
    """Lift the nested item and station structs into typed columns.

    Ids inside the structs are text and may carry blanks; they are trimmed and cast.
    With ``with_recorded`` the snapshot time of the landed file is added; columns named
    in ``keep`` stay as they are.
    """
    extra = [snapshot_time("file_modified").alias("recorded")] if with_recorded else []
    extra += [F.col(c) for c in keep]
    return df.select(
        "id", "buy", "price", "range",
        iso_timestamp("issued").alias("issued"),
        "duration", "minVolume", "volume", "volumeEntered",
        whole_number("type.id").alias("type_id"),
        F.col("type.name").alias("type_name"),
        whole_number("location.id").alias("location_id"),
        F.col("location.name").alias("location_name"),
        *extra,
    )


def usable_order_rows(market_snapshots: DataFrame) -> DataFrame:
    """Flat typed order rows of every usable landed order file, stamped with ``recorded``.

    A file with any unusable row is dropped whole. Every snapshot and every repeated row
    counts; nothing is de-duplicated.
    """
    good = market_snapshots.join(_bad_file_keys(market_snapshots), FILE_KEY, "left_anti")
    return flatten_orders(good, with_recorded=True)


def usable_order_files(market_snapshots: DataFrame) -> DataFrame:
    """The landed order files without an unusable row, in their order: ``snapshot`` counts
    the usable files of one name from 1 by time, ``next_snapshot`` is the time of the one
    after, NULL for the newest. Reads only the file columns and the item ids."""
    files = (market_snapshots.groupBy(*FILE_KEY)
             .agg(F.max(unusable_order_row().cast("int")).alias("_bad")).where("_bad = 0"))
    in_time = Window.partitionBy("file_name").orderBy("file_modified")
    return files.select(*FILE_KEY, F.row_number().over(in_time).alias("snapshot"),
                        F.lead("file_modified").over(in_time).alias("next_snapshot"))


def drop_helper_columns(df: DataFrame, extra: tuple[str, ...] = ("href", "location", "type")
                        ) -> DataFrame:
    """Drop payload helper columns: every column whose name contains ``_str`` (text
    copies of numbers) and the raw link and structs."""
    return df.drop(*[c for c in df.columns if "_str" in c or c in extra])


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Stack per-file or per-item frames by column name, keeping repeats and filling
    columns a frame lacks with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_order_sides(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """One order book from the buy and the sell side, stacked by column name."""
    return buys.unionByName(sells)


def parse_timestamps(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Parse text columns in place: ``{"issued": "iso", "date": "date",
    "transactiondatetime": "feed"}`` names each column's format."""
    parsers = {"iso": iso_timestamp, "date": calendar_date, "feed": feed_time}
    out = df
    for name, kind in columns.items():
        out = out.withColumn(name, parsers[kind](name))
    return out


def latest_usable_order_rows(market_snapshots: DataFrame) -> DataFrame:
    """Usable order rows of each item's newest snapshot, repeats kept.

    One pass reduces the snapshots to one row per (file, item) with a bad flag, a table
    sized by files and items rather than orders. The usable files, each item's newest
    snapshot time among them and the (file, item) pairs to keep all come from that small
    table; a second pass keeps the matching rows. The large table is read twice,
    however many steps the rule has.
    """
    parsed = market_snapshots.select(
        *FILE_KEY, whole_number("type.id").alias("_item"),
        unusable_order_row().alias("_bad"))
    # Written once: the later steps all read this small table, not the snapshots.
    per_file_item = materialize(parsed.groupBy(*FILE_KEY, "_item").agg(
        F.max(F.col("_bad").cast("int")).alias("_bad")))
    bad_files = per_file_item.where("_bad = 1").select(*FILE_KEY).distinct()
    good = (per_file_item.join(bad_files, FILE_KEY, "left_anti")
            .select(*FILE_KEY, "_item", snapshot_time("file_modified").alias("_recorded")))
    newest = good.groupBy("_item").agg(F.max("_recorded").alias("_recorded"))
    keep = good.join(newest, ["_item", "_recorded"], "left_semi").select(*FILE_KEY, "_item")
    rows = market_snapshots.withColumn("_item", whole_number("type.id"))
    return flatten_orders(rows.join(keep, [*FILE_KEY, "_item"], "left_semi"),
                          with_recorded=True)


# ------------------------------------------------------------------------ order pages


def page_orders(book_pages: DataFrame) -> DataFrame:
    """One flat order per element of every fetched envelope, both sides stacked.

    Empty envelopes give nothing; a repeated envelope gives repeated rows. ``type_id``
    is the element's own item, ``page_type_id`` the item the envelope was fetched for.
    """
    exploded = book_pages.select(
        F.col("type_id").alias("page_type_id"), "side", "fetched_at",
        F.explode("items").alias("o"),
    )
    return exploded.select(
        F.col("o.id").alias("id"),
        F.col("o.buy").alias("buy"),
        F.col("o.price").alias("price"),
        F.col("o.range").alias("range"),
        iso_timestamp("o.issued").alias("issued"),
        F.col("o.duration").alias("duration"),
        F.col("o.minVolume").alias("minVolume"),
        F.col("o.volume").alias("volume"),
        F.col("o.volumeEntered").alias("volumeEntered"),
        whole_number("o.type.id").alias("type_id"),
        F.col("o.type.name").alias("type_name"),
        whole_number("o.location.id").alias("location_id"),
        F.col("o.location.name").alias("location_name"),
        "side", "fetched_at", "page_type_id",
    )


# ------------------------------------------------------------------------ wallet feed


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, as the wallet's attribute names are read."""
    return df.toDF(*[c.lower() for c in df.columns])


def _feed_casts() -> dict[str, str]:
    """SQL of every typed feed column: whole numbers, plain decimals and times, after trimming."""
    parsed = {c: whole_number_sql(c) for c in schemas.LEDGER_WHOLE_NUMBERS}
    parsed.update({c: decimal_number_sql(c) for c in schemas.LEDGER_DECIMALS})
    parsed.update({c: feed_time_sql(c) for c in schemas.LEDGER_TIMES})
    return parsed


def feed_with_checks(wallet_feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The feed with typed columns and a ``bad`` flag per row; columns in ``keep`` stay too.

    A value is bad when it is present but, after trimming, is not a whole number, not a
    plain decimal (``price``) or not a ``YYYY-MM-DD HH:MM:SS`` time.
    """
    feed = lower_case_columns(wallet_feed)
    parsed = _feed_casts()
    bad = " OR ".join(f"(`{c}` IS NOT NULL AND ({sql}) IS NULL)" for c, sql in parsed.items())
    return feed.selectExpr(
        *[f"{sql} AS `{c}`" for c, sql in parsed.items()],
        *[f"CAST(`{c}` AS string) AS `{c}`" for c in schemas.LEDGER_TEXT],
        "batch_id", "fetched_at", *keep,
        f"{bad} AS bad",
    )


def judged_feed_rows(wallet_feed: DataFrame) -> DataFrame:
    """The feed row by row: typed columns, ``faults`` (names of the columns that do not parse,
    NULL for a good row) and ``received``, the row as it came, as JSON."""
    feed = lower_case_columns(wallet_feed)
    parsed = _feed_casts()
    faults = ", ".join(f"CASE WHEN `{c}` IS NOT NULL AND ({sql}) IS NULL THEN '{c}' END"
                       for c, sql in parsed.items())
    return feed.selectExpr(
        *[f"{sql} AS `{c}`" for c, sql in parsed.items()],
        *[f"CAST(`{c}` AS string) AS `{c}`" for c in schemas.LEDGER_TEXT],
        "batch_id", f"nullif(concat_ws(', ', {faults}), '') AS faults",
        "to_json(struct(*)) AS received",
    )


def rejected_feed_batches(wallet_feed: DataFrame) -> DataFrame:
    """Feed batches holding a value that does not parse: all rows and the bad ones."""
    checked = feed_with_checks(wallet_feed)
    return (
        checked.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("bad"), 1)).alias("bad_rows"))
        .where(F.col("bad_rows") > 0)
    )


def parsed_feed(wallet_feed: DataFrame, keep_batch: bool = True) -> DataFrame:
    """Typed transactions of every accepted feed batch; a batch with a bad value is
    rejected whole. Repeats inside a batch stay. ``batch_id`` and ``fetched_at`` are
    kept when ``keep_batch`` is true.
    """
    checked = feed_with_checks(wallet_feed)
    bad_batches = checked.where("bad").select("batch_id").distinct()
    accepted = checked.join(bad_batches, "batch_id", "left_anti")
    cols = schemas.LEDGER_COLUMNS + (["batch_id", "fetched_at"] if keep_batch else [])
    return accepted.select(*cols)
