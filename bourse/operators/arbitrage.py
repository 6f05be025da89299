"""Goods worth hauling: what one station sells and another buys at a profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import SALES_TAX

ROUTE = ["type_id", "from_station", "to_station"]


def station_arbitrage(orders: DataFrame, tax: float = SALES_TAX) -> DataFrame:
    """Units, cost and profit after sales tax per item and pair of stations.

    The cheapest unit on sale at one station meets the best-paid unit sought at the other, the
    next one the next, as long as that pays. Orders of one price form a level, and a level covers
    a range of units: the first 50, the next 30. The ends of both stations' ranges cut the units
    into stretches with one ask and one bid each, so no unit and no pair of orders becomes a row.
    Levels that cannot pay at any other station leave first.

    ``orders`` holds type_id, location_id, buy, price and volume of one snapshot per item. Orders
    without an item or a station don't count.
    """
    levels = (orders.where("type_id IS NOT NULL AND location_id IS NOT NULL AND volume > 0")
              .groupBy("type_id", "location_id", "buy", "price").agg(F.sum("volume").alias("units")))
    net = F.col("price") * (1 - tax)
    # Best prices by station; the best elsewhere is the best of all, or the second at its own station.
    best = (levels.groupBy("type_id", "location_id")
            .agg(F.min(F.when(~F.col("buy"), F.col("price"))).alias("ask"),
                 F.max(F.when(F.col("buy"), net)).alias("bid")))
    lowest = Window.partitionBy("type_id").orderBy(F.asc_nulls_last("ask"), "location_id")
    highest = Window.partitionBy("type_id").orderBy(F.desc_nulls_last("bid"), "location_id")

    def elsewhere(name: str, order: Window):
        own = F.row_number().over(order) == 1
        whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.when(own, F.nth_value(name, 2).over(whole)).otherwise(F.first(name).over(whole))

    limits = best.select("type_id", "location_id", elsewhere("ask", lowest).alias("_ask"),
                         elsewhere("bid", highest).alias("_bid"))
    running = Window.partitionBy("type_id", "location_id", "buy").orderBy(
        F.when(F.col("buy"), -F.col("price")).otherwise(F.col("price"))).rowsBetween(
        Window.unboundedPreceding, 0)
    paying = (levels.join(limits, ["type_id", "location_id"])
              .where(F.when(F.col("buy"), net > F.col("_ask")).otherwise(F.col("_bid") > F.col("price")))
              .withColumn("end", F.sum("units").over(running)))

    # Every level goes to each station that has paying levels on the other side.
    places = paying.groupBy("type_id", "buy").agg(F.collect_set("location_id").alias("others"))
    sides = paying.join(places.withColumn("buy", ~F.col("buy")), ["type_id", "buy"]).withColumn(
        "other", F.explode("others")).where("other != location_id")
    ends = sides.select(
        "type_id", F.when(F.col("buy"), F.col("other")).otherwise(F.col("location_id")).alias("from_station"),
        F.when(F.col("buy"), F.col("location_id")).otherwise(F.col("other")).alias("to_station"),
        "end", F.when(~F.col("buy"), F.col("price")).alias("ask"), F.when(F.col("buy"), net).alias("bid")
    ).groupBy(*ROUTE, "end").agg(F.min("ask").alias("ask"), F.max("bid").alias("bid"))
    # A stretch reaches back to the end before it; its prices are those of the ranges that hold it,
    # which end there or further on.
    back = Window.partitionBy(*ROUTE).orderBy(F.desc("end"))
    held = back.rowsBetween(Window.unboundedPreceding, 0)
    stretches = ends.select(
        *ROUTE, (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("units"),
        F.last("ask", ignorenulls=True).over(held).alias("ask"),
        F.last("bid", ignorenulls=True).over(held).alias("bid"))
    return (stretches.where("bid > ask").groupBy(*ROUTE)
            .agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("ask")).alias("cost"),
                 F.sum(F.col("units") * (F.col("bid") - F.col("ask"))).alias("profit")))
