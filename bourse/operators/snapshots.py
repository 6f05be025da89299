"""What changes between the order snapshots of an item: versions and fills of orders.

An order is followed through the landed files of one name by its id. Every step looks at one
order's own snapshots only, so a busy item is spread over as many tasks as it has orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse import schemas
from bourse.functions import snapshot_time, whole_number
from bourse.sources.landed import FILE_KEY, flatten_orders, usable_order_files

#: What makes up a version of an order, beside its file's name and its id.
ORDER_VALUES = [c for c in schemas.ORDER_COLUMNS if c not in ("id", "recorded")]


def order_versions(market_snapshots: DataFrame) -> DataFrame:
    """The appended snapshots as one row per version of an order, with its time of validity.

    A version is a run of successive usable snapshots that hold the order with the same values.
    It is valid from the run's first snapshot until the next one after the run (``valid_to``,
    NULL if there is none). :func:`snapshot_at` gives every snapshot back. Repeated rows count
    once.
    """
    rows = flatten_orders(
        market_snapshots.join(usable_order_files(market_snapshots), FILE_KEY),
        keep=(*FILE_KEY, "snapshot", "next_snapshot"))
    in_time = Window.partitionBy("file_name", "id").orderBy("snapshot")
    values = F.struct(*ORDER_VALUES)
    follows = ((F.col("snapshot") - F.lag("snapshot").over(in_time) <= 1)
               & F.lag(values).over(in_time).eqNullSafe(values))
    runs = (rows.withColumn("_starts", F.when(follows, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(in_time)))
    # next_snapshot grows within a run and is NULL at most for its last snapshot.
    return (runs.groupBy("file_name", "id", "_run", *ORDER_VALUES)
            .agg(F.min("file_modified").alias("valid_from"),
                 F.expr("CASE WHEN count(next_snapshot) = count(1) THEN max(next_snapshot) END")
                 .alias("valid_to"))
            .select("file_name", "id", "valid_from", "valid_to", *ORDER_VALUES))


def snapshot_at(versions: DataFrame, time) -> DataFrame:
    """The orders of every file as they stood at ``time``, from :func:`order_versions`."""
    time = F.lit(time)
    return versions.where((F.col("valid_from") <= time)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def with_fills(market_snapshots: DataFrame) -> DataFrame:
    """Usable order rows, narrow, with ``filled``: the units by which the order's volume fell
    below its lowest volume so far. A file that lands late can hold more than later ones did;
    measured against the lowest, no unit is counted twice."""
    good = market_snapshots.join(usable_order_files(market_snapshots), FILE_KEY, "left_semi")
    rows = good.select(*FILE_KEY, "id", "buy", "price", "volume", "range",
                       whole_number("type.id").alias("type_id"),
                       whole_number("location.id").alias("location_id"))
    earlier = Window.partitionBy("file_name", "id").orderBy("file_modified").rowsBetween(
        Window.unboundedPreceding, -1)
    fall = F.min("volume").over(earlier) - F.col("volume")
    return rows.withColumn("filled", F.greatest(F.coalesce(fall, F.lit(0)), F.lit(0)))


def order_fills(market_snapshots: DataFrame) -> DataFrame:
    """Units filled between snapshots per item, station, side and snapshot time, with their
    value at the order's price and the number of orders filled."""
    filled = with_fills(market_snapshots).where("filled > 0")
    # An order counts once a minute: first per order, then per item.
    per_order = (filled.withColumn("recorded", snapshot_time("file_modified"))
                 .groupBy("type_id", "location_id", "buy", "recorded", "file_name", "id")
                 .agg(F.sum("filled").alias("units"),
                      F.sum(F.col("filled") * F.col("price")).alias("value")))
    return (per_order.groupBy("type_id", "location_id", "buy", "recorded")
            .agg(F.sum("units").alias("units"), F.sum("value").alias("value"),
                 F.count(F.lit(1)).alias("orders")))


def newest_orders(market_snapshots: DataFrame) -> DataFrame:
    """Price, units and place of every order in the newest usable file of each name; repeated
    rows count once."""
    newest = usable_order_files(market_snapshots).where("next_snapshot IS NULL")
    return (market_snapshots.join(newest, FILE_KEY, "left_semi")
            .select("file_name", "id", "buy", "price", "volume",
                    whole_number("type.id").alias("type_id"),
                    whole_number("location.id").alias("location_id"))
            .distinct().drop("file_name", "id"))
