"""Daily-history operators: windows, per-item means and validation.

All means are plain, NULL-skipping means over the rows present, so a day without trades
does not count as zero. Every per-item result is one ``groupBy('type_id')`` whose partial
aggregation runs before the shuffle, so an item holding a large share of the rows costs
no more than a small one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions import as_date, as_timestamp, high_volume, low_volume

DEFAULT_HORIZONS = (1, 7, 14, 30)


def in_closed_window(as_of, days: int, date_col: str = "date") -> Column:
    """``today - days <= date <= today``: a closed window of ``days + 1`` dates."""
    d = as_date(as_of)
    return F.col(date_col).between(F.date_sub(d, days), d)


def closed_window(history: DataFrame, as_of, days: int) -> DataFrame:
    """History rows dated from ``days`` days before ``as_of``'s date up to that date."""
    return history.where(in_closed_window(as_of, days))


def in_trailing_window(as_of, days: int = 7, date_col: str = "date") -> Column:
    """Dates whose midnight is at or after ``as_of - days``; later dates all count.

    For a fixed clock the test also carries the plain bound ``date >= <cutoff date>``,
    which the Parquet reader can use to skip data; the exact test keeps the result.
    """
    cutoff = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    exact = F.col(date_col).cast("timestamp_ntz") >= cutoff
    if isinstance(as_of, Column):
        return exact
    clock = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    if clock.tzinfo is not None:
        clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
    first_day = (clock - dt.timedelta(days=days)).date()
    return (F.col(date_col) >= F.lit(first_day)) & exact


def trailing_window(history: DataFrame, as_of, days: int = 7) -> DataFrame:
    """History rows from ``as_of - days`` on, with no upper bound."""
    return history.where(in_trailing_window(as_of, days))


def _split(history: DataFrame) -> DataFrame:
    if "highVol" in history.columns and "lowVol" in history.columns:
        return history
    return history.withColumn("highVol", high_volume()).withColumn("lowVol", low_volume())


def volume_averages(history: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per-item means of traded value, units and the low and high volume estimates over
    the closed window of ``days + 1`` dates."""
    return (
        closed_window(_split(history), as_of, days)
        .groupBy("type_id")
        .agg(F.avg("volume_isk").alias("volume_isk"), F.avg("volume").alias("volume"),
             F.avg("lowVol").alias("lowVol"), F.avg("highVol").alias("highVol"))
    )


def n_day_averages(history: DataFrame, as_of, horizons: Iterable[int] = DEFAULT_HORIZONS
                   ) -> DataFrame:
    """Per-item means over several closed windows in one wide row.

    For each horizon ``h``: means of ``volume_isk``, ``volume``, ``lowVol``, ``highVol``,
    ``avgPrice`` and ``limitVol`` (the smaller of the two volume means), named
    ``<col>_<h>day``. One scan and one aggregate serve every horizon: the rows of the
    widest window are read once and each mean looks only at its own window.
    """
    horizons = list(horizons)
    widest = max(horizons)
    base = closed_window(_split(history), as_of, widest)
    day = as_date(as_of)
    base = base.withColumn("_age", F.datediff(day, F.col("date")))
    # Rows of the widest window are read once; each mean keeps to its own window.
    aggs = [F.expr(f"avg(CASE WHEN _age <= {int(h)} THEN `{c}` END) AS `{c}_{h}day`")
            for h in horizons
            for c in ("volume_isk", "volume", "lowVol", "highVol", "avgPrice")]
    cols = ["type_id"]
    for h in horizons:
        cols += [f"`volume_isk_{h}day`", f"`volume_{h}day`", f"`lowVol_{h}day`",
                 f"`highVol_{h}day`", f"`avgPrice_{h}day`",
                 f"least(`lowVol_{h}day`, `highVol_{h}day`) AS `limitVol_{h}day`"]
    return base.groupBy("type_id").agg(*aggs).selectExpr(*cols)


def weekly_volume_averages(history: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Mean daily traded value and units from ``as_of - days`` on (no upper bound)."""
    return (
        trailing_window(history, as_of, days)
        .groupBy("type_id")
        .agg(F.avg("volume_isk").alias("volumeiskavg1week"),
             F.avg("volume").alias("volumeunitsavg1week"))
    )


def repeated_history_days(history: DataFrame) -> DataFrame:
    """Item days that occur more than once among the history rows, with their count."""
    return (
        history.groupBy("type_id", "date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def volume_split_anomalies(history: DataFrame) -> DataFrame:
    """History days whose mean price lies outside the day's range, so one of the
    estimated low or high volumes is negative."""
    return (
        _split(history)
        .where((F.col("lowVol") < 0) | (F.col("highVol") < 0))
        .select("type_id", "date", "lowPrice", "highPrice", "avgPrice", "volume",
                "lowVol", "highVol")
    )


def liquidity_trend(history: DataFrame, as_of, short_days: int = 7, long_days: int = 30
                    ) -> DataFrame:
    """Mean daily traded value over a short and a long closed window and their ratio,
    per item with a row in the long window: above 1 the item is trading more than usual.
    """
    means = n_day_averages(history, as_of, sorted({short_days, long_days}))
    short, long_ = f"volume_isk_{short_days}day", f"volume_isk_{long_days}day"
    return means.selectExpr(
        "type_id", f"`{short}` AS volume_isk_short", f"`{long_}` AS volume_isk_long",
        f"CASE WHEN `{long_}` != 0 THEN `{short}` / `{long_}` END AS trend",
    )
