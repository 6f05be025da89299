"""The trader's own account: what it holds, what it is worth, and where its capital should go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import BROKER_FEE, SALES_TAX
from bourse.operators import history as hist
from bourse.operators import orderbook as ob
from bourse.operators.universe import attach_item_names

#: Exact money: sums of it do not depend on how the rows are spread over tasks.
MONEY = "decimal(30,8)"


def counted_trades(ledger: DataFrame) -> DataFrame:
    """Purchases and sales of the ledger; stored copies of a transaction count once."""
    return (ledger.where(F.col("transactiontype").isin("buy", "sell"))
            .select("transactionid", "transactiondatetime", "typeid", "transactiontype", "quantity", "price")
            .dropDuplicates(["transactionid"]))


def open_positions(ledger: DataFrame, newest_orders: DataFrame, station: int = ob.DEFAULT_STATION
                   ) -> DataFrame:
    """Unsold units per item, what they cost, and their value at the station's best bid.

    An item's sales use up its earliest purchases, whenever they took place. So a purchase keeps the
    part of its units that lies above the item's sold units, counted from its first purchase on.
    ``newest_orders`` are the order rows of each item's newest snapshot.
    """
    trades = counted_trades(ledger)
    sold = (trades.where("transactiontype = 'sell'").groupBy("typeid")
            .agg(F.sum("quantity").alias("sold")))
    bought = ob.running_totals_within(trades.where("transactiontype = 'buy'"), ["typeid"],
                                      ["transactiondatetime", "transactionid"], ["quantity"])
    left = F.least(F.col("quantity"), F.col("cum_quantity") - F.coalesce("sold", F.lit(0)))
    held = (bought.join(sold, "typeid", "left").withColumn("left", left).where("left > 0")
            .groupBy(F.col("typeid").alias("type_id"))
            .agg(F.sum("left").alias("units"), F.sum(F.col("left") * F.col("price")).alias("cost")))
    bids = ob.best_quotes(newest_orders, station).select("type_id", "best_bid")
    return held.join(bids, "type_id", "left").withColumn("value", F.col("units") * F.col("best_bid"))


def account_value(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Cash, goods at market price and their total for every date from the first to the last trade.

    The market price of an item is the mean price of its newest history day so far, or else the
    price of its latest trade. Goods sold before they were bought in the ledger count as negative.

    An item's worth changes only on days on which it trades or its price is known anew. Adding up
    these changes by date gives the worth of all goods without a row per item and date.
    """
    trades = counted_trades(ledger).withColumn("date", F.to_date("transactiondatetime"))
    sign = F.when(F.col("transactiontype") == "buy", 1).otherwise(-1)
    traded = trades.groupBy(F.col("typeid").alias("type_id"), "date").agg(
        F.sum(sign * F.col("quantity")).alias("units"),
        F.sum((-sign * F.col("quantity") * F.col("price")).cast(MONEY)).alias("cash"),
        F.max_by("price", F.struct("transactiondatetime", "transactionid")).alias("trade_price"))
    ends = trades.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    priced = (history.join(trades.select(F.col("typeid").alias("type_id")).distinct(), "type_id", "left_semi")
              .where(F.col("date") <= ends.select("last").scalar())
              .groupBy("type_id", "date").agg(F.max("avgPrice").alias("market_price")))

    so_far = Window.partitionBy("type_id").orderBy("date")
    price = F.coalesce(F.last("market_price", ignorenulls=True).over(so_far),
                       F.last("trade_price", ignorenulls=True).over(so_far))
    worth = (traded.join(priced, ["type_id", "date"], "full")
             .withColumn("worth", F.coalesce((F.sum("units").over(so_far) * price).cast(MONEY), F.lit(0))))
    changes = worth.select("date", "cash", (F.col("worth") - F.coalesce(
        F.lag("worth").over(so_far), F.lit(0))).cast(MONEY).alias("stock"))
    by_date = changes.groupBy("date").agg(F.sum("cash").alias("cash"), F.sum("stock").alias("stock"))
    # One row per calendar date is left, few enough to be added up in order by one task.
    days = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("date"))
    upto = Window.orderBy("date")
    totals = days.join(by_date, "date", "full").select(
        "date", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("double").alias(c) for c in ("cash", "stock")])
    # Dates before the first trade only carry prices of goods not held yet.
    return (totals.where(F.col("date") >= ends.select("first").scalar())
            .withColumn("total", F.col("cash") + F.col("stock")))


def trade_plan(history: DataFrame, pages: DataFrame, names: DataFrame, as_of, capital: float = 1e9,
               fee: float = BROKER_FEE, tax: float = SALES_TAX, days: int = 7) -> DataFrame:
    """How many units of each item to trade in a day for the highest total profit after fees.

    Items are bought at their best bid and sold at the best ask of their hub, up to the units that
    trade in a day at the scarcer of the two prices. Those with the most profit per cost are served
    first (the lower id among equals) until ``capital`` is spent, which is the best division because
    fractions of a unit are allowed. Only the last item served can get less than its limit.
    """
    limits = hist.n_day_averages(history, as_of, (days,)).select(
        "type_id", F.col(f"limitVol_{days}day").alias("limit"))
    quotes = ob.hub_summary(pages, fee, tax).select("type_id", "max_buy", "min_sell")
    unit_cost = F.col("max_buy") * (1 + fee)
    offers = (quotes.where("max_buy > 0").join(limits.where("limit > 0"), "type_id")
              .withColumn("unit_cost", unit_cost)
              .withColumn("unit_profit", F.col("min_sell") * (1 - fee - tax) - unit_cost)
              .where("unit_profit > 0")
              .withColumn("rank_by", -F.col("unit_profit") / F.col("unit_cost"))
              # No item can take more than all the capital.
              .withColumn("wanted", F.least(F.col("limit") * F.col("unit_cost"), F.lit(float(capital)))
                          .cast(MONEY)))
    served = ob.running_totals_within(offers, [], ["rank_by", "type_id"], ["wanted"])
    room = (F.lit(float(capital)).cast(MONEY) - F.col("cum_wanted") + F.col("wanted")).cast("double")
    units = F.when(F.col("limit") * F.col("unit_cost") <= F.col("room"), F.col("limit")).otherwise(
        F.col("room") / F.col("unit_cost"))
    plan = served.withColumn("room", room).where("room > 0").withColumn("units", units).select(
        "type_id", "units", (F.col("units") * F.col("unit_cost")).alias("cost"),
        (F.col("units") * F.col("unit_profit")).alias("profit"))
    return attach_item_names(plan, names).select("type_id", "typeName", "units", "cost", "profit")
