"""Trading at one station's best prices, snapshot by snapshot: when it paid and what it earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import BROKER_FEE, SALES_TAX, margin_after_fees
from bourse.operators.orderbook import DEFAULT_STATION, buy_at, sell_at
from bourse.operators.snapshots import with_fills

SNAPSHOT = ["type_id", "file_modified"]


def snapshot_quotes(orders: DataFrame, station: int = DEFAULT_STATION, keys: tuple[str, ...] = tuple(SNAPSHOT)
                    ) -> DataFrame:
    """Lowest sell and highest buy price at the station per item and snapshot; NULL for an absent
    side. An item's snapshot counts even if none of its orders compete at the station."""
    return orders.groupBy(*keys).agg(F.min(F.when(sell_at(station), F.col("price"))).alias("min_sell"),
                                     F.max(F.when(buy_at(station), F.col("price"))).alias("max_buy"))


def trade_windows(quotes: DataFrame, fee: float = BROKER_FEE, tax: float = SALES_TAX) -> DataFrame:
    """From when to when each item could be traded with a profit after fees.

    A window is a run of an item's successive snapshots with a positive margin. It closes at the
    item's next snapshot after the run; ``closed_at`` is NULL while there is none.
    """
    in_time = Window.partitionBy("type_id").orderBy("file_modified")
    pays = F.coalesce(F.col("margin") > 0, F.lit(False))
    runs = (quotes.withColumn("margin", margin_after_fees("min_sell", "max_buy", fee, tax))
            .select(*SNAPSHOT, "margin", pays.alias("pays"), F.lead("file_modified").over(in_time).alias("next"),
                    # The number of losing snapshots so far is the same throughout a run.
                    F.count_if(~pays).over(in_time).alias("run"))
            .where("pays"))
    return (runs.groupBy("type_id", "run")
            .agg(F.min("file_modified").alias("opened_at"),
                 F.max(F.struct("file_modified", "next")).getField("next").alias("closed_at"),
                 F.count(F.lit(1)).alias("snapshots"), F.max("margin").alias("best_margin"))
            .drop("run"))


def replay_market_making(market_snapshots: DataFrame, station: int = DEFAULT_STATION,
                         fee: float = BROKER_FEE, tax: float = SALES_TAX) -> DataFrame:
    """What a trader quoting the station's best prices would have bought, sold and earned per item.

    Between two successive snapshots the trader buys at the first one's best bid the units that its
    competitors' buy orders got filled, if the quotes leave a profit after fees. Units filled in sell
    orders are sold at the first one's best ask, but no more than were held then. Units left over
    are valued at the latest best bid.

    Units held never fall below zero, so they equal the running balance of purchases and wished
    sales less the lowest point of that balance: two running aggregates, no loop over snapshots.
    """
    sell, buy = sell_at(station), buy_at(station)
    books = with_fills(market_snapshots).groupBy(*SNAPSHOT).agg(
        F.min(F.when(sell, F.col("price"))).alias("next_ask"), F.max(F.when(buy, F.col("price"))).alias("next_bid"),
        F.coalesce(F.sum(F.when(sell, F.col("filled"))), F.lit(0)).alias("sell_fills"),
        F.coalesce(F.sum(F.when(buy, F.col("filled"))), F.lit(0)).alias("buy_fills"))
    in_time = Window.partitionBy("type_id").orderBy("file_modified")
    income, outlay = F.col("ask") * (1 - fee - tax), F.col("bid") * (1 + fee)
    steps = (books.withColumn("ask", F.lag("next_ask").over(in_time)).withColumn("bid", F.lag("next_bid").over(in_time))
             .withColumn("bought", F.when((F.col("bid") > 0) & (income > outlay), F.col("buy_fills")).otherwise(0))
             .withColumn("wished", F.when(F.col("ask").isNotNull(), F.col("sell_fills")).otherwise(0))
             # What was bought in a step can be sold from the next step on.
             .withColumn("balance", F.sum(F.coalesce(F.lag("bought").over(in_time), F.lit(0)) - F.col("wished"))
                         .over(in_time))
             .withColumn("kept", F.col("balance") - F.least(F.min("balance").over(in_time), F.lit(0)))
             .withColumn("sold", F.coalesce(F.lag(F.col("kept") + F.col("bought")).over(in_time), F.lit(0))
                         - F.col("kept")))
    totals = steps.groupBy("type_id").agg(
        F.sum("bought").alias("bought"), F.sum("sold").alias("sold"),
        F.sum(F.when(F.col("bought") > 0, F.col("bought") * outlay).otherwise(0.0)).alias("spent"),
        F.sum(F.when(F.col("sold") > 0, F.col("sold") * income).otherwise(0.0)).alias("earned"),
        F.max(F.when(F.col("next_bid").isNotNull(), F.struct("file_modified", "next_bid")))
        .getField("next_bid").alias("last_bid"))
    return totals.where("bought > 0").select(
        "type_id", "bought", "sold", "spent", "earned",
        (F.col("earned") - F.col("spent") + (F.col("bought") - F.col("sold")) * F.col("last_bid")).alias("profit"))
