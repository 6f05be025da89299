"""Transaction-ledger operators: the high-water mark and the two new-row rules.

The station job appends feed rows whose id is above the stored maximum; a late row with
a lower id is then lost. The sync job appends rows whose id is not stored yet, which
keeps late rows. Neither removes repeats inside one feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse import schemas
from bourse.operators.orderbook import running_totals_within


def high_water_mark(ledger: DataFrame) -> DataFrame:
    """One row: the largest stored transaction id, 0 for an empty ledger."""
    return ledger.agg(F.coalesce(F.max("transactionid"), F.lit(0)).cast("long")
                      .alias("high_water_mark"))


def _mark(ledger: DataFrame) -> Column:
    # A scalar subquery: evaluated once, then compared row by row without a join.
    return high_water_mark(ledger).scalar()


def above_high_water_mark(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows whose transaction id is strictly above the ledger's high-water mark."""
    return batch.where(F.col("transactionid") > _mark(ledger))


def _known_ids(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    # Only ledger ids that also occur in the batch matter; the semi join keeps the
    # comparison as small as the batch.
    return (ledger.select("transactionid")
            .join(batch.select("transactionid").distinct(), "transactionid", "left_semi")
            .distinct())


def unseen_transactions(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows whose transaction id is not stored yet, late ids included.

    An anti join, not ``NOT IN``: one NULL stored id must not empty the result.
    """
    return batch.join(_known_ids(batch, ledger), "transactionid", "left_anti")


def late_transactions(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows the high-water-mark rule loses: not stored, yet not above the mark."""
    return unseen_transactions(batch, ledger).where(F.col("transactionid") <= _mark(ledger))


def first_seen_batches(feed: DataFrame, order: tuple[str, ...] = ("fetched_at", "batch_id")
                       ) -> DataFrame:
    """Rows of the earliest feed batch carrying each transaction id; repeats inside that
    batch stay, later batches' copies go."""
    first = (feed.groupBy("transactionid")
             .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first")))
    cond = [F.col(f"_first.{c}") for c in order]
    keyed = feed.join(first, "transactionid", "inner")
    same = None
    for c, f in zip(order, cond):
        eq = F.col(c).eqNullSafe(f)
        same = eq if same is None else same & eq
    return keyed.where(same).drop("_first")


def merged_transactions(rows: DataFrame) -> DataFrame:
    """One row per transaction id from rows that may each lack some values.

    A value beats NULL. ``conflicts`` names the columns in which the rows of an id hold
    different values, NULL if they agree; then the values of those columns mean nothing.
    """
    others = [c for c in schemas.LEDGER_COLUMNS if c != "transactionid"]
    ends = rows.groupBy("transactionid").agg(
        *[F.min(c).alias(f"_min_{c}") for c in others], *[F.max(c).alias(c) for c in others])
    conflicts = F.concat_ws(", ", *[F.when(F.col(f"_min_{c}") != F.col(c), F.lit(c)) for c in others])
    return ends.select(*schemas.LEDGER_COLUMNS, F.nullif(conflicts, F.lit("")).alias("conflicts"))


def repaired_ledger(judged: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger with every transaction once, and the feed rows that cannot be used.

    ``judged`` comes from :func:`bourse.sources.landed.judged_feed_rows`. Stored transactions keep
    their values. Good rows of ids not stored yet are merged, late ids too. Left out, with the
    reason, are rows with a value that does not parse, rows without an id, and all rows of a new id
    that contradict each other.
    """
    good = judged.where("faults IS NULL AND transactionid IS NOT NULL")
    unseen = unseen_transactions(good, ledger)
    merged = merged_transactions(unseen)
    repaired = ledger.select(*schemas.LEDGER_COLUMNS).dropDuplicates(["transactionid"]).unionByName(
        merged.where("conflicts IS NULL").drop("conflicts"))
    bad = judged.where("faults IS NOT NULL OR transactionid IS NULL").select(
        "transactionid", "batch_id", F.coalesce(F.concat(F.lit("does not parse: "), "faults"),
                                                F.lit("no transaction id")).alias("reason"), "received")
    torn = unseen.join(merged.where("conflicts IS NOT NULL").select("transactionid", "conflicts"),
                       "transactionid").select(
        "transactionid", "batch_id", F.concat(F.lit("rows contradict each other: "), "conflicts")
        .alias("reason"), "received")
    return repaired, bad.unionByName(torn)


def item_trade_summary(ledger: DataFrame) -> DataFrame:
    """Per item: units and value bought and sold, mean buy and sell prices and the
    realised margin, from the stored transactions.

    Stored copies of one transaction (same id) count once. The margin compares the
    quantity-weighted mean sell price with the mean buy price; ``matched_profit`` is that
    difference over the units both bought and sold.
    """
    once = ledger.dropDuplicates(["transactionid"])
    per_item = once.groupBy("typeid").agg(
        F.expr("sum(CASE WHEN transactiontype = 'buy' THEN quantity END) AS units_bought"),
        F.expr("sum(CASE WHEN transactiontype = 'sell' THEN quantity END) AS units_sold"),
        F.expr("sum(CASE WHEN transactiontype = 'buy' THEN quantity * price END)"
               " AS value_bought"),
        F.expr("sum(CASE WHEN transactiontype = 'sell' THEN quantity * price END)"
               " AS value_sold"),
    )
    return per_item.selectExpr(
        "typeid AS type_id", "units_bought", "units_sold", "value_bought", "value_sold",
        "try_divide(value_bought, units_bought) AS mean_buy_price",
        "try_divide(value_sold, units_sold) AS mean_sell_price",
    ).selectExpr(
        "*",
        "CASE WHEN mean_buy_price != 0 THEN mean_sell_price / mean_buy_price - 1 END"
        " AS realised_margin",
        "least(units_bought, units_sold) * (mean_sell_price - mean_buy_price)"
        " AS matched_profit",
    )


def fifo_trade_profit(ledger: DataFrame) -> DataFrame:
    """Realised profit per item with each sale matched to the earliest unmatched buys.

    Stored copies of a transaction count once. With ``M`` the units both bought and sold,
    FIFO matches the first ``M`` units bought with the first ``M`` units sold, so the cost
    is what the first ``M`` bought units cost and the revenue what the first ``M`` sold
    units fetched. Each transaction's share follows from its running total of units, so
    no buy is paired with a sell row by row.
    """
    trades = (ledger.dropDuplicates(["transactionid"])
              .where(F.col("transactiontype").isin("buy", "sell"))
              .select("typeid", "transactiontype", "transactiondatetime", "transactionid",
                      "quantity", "price"))
    running = running_totals_within(trades, ["typeid", "transactiontype"],
                                    ["transactiondatetime", "transactionid"], ["quantity"])
    matched = (running.groupBy("typeid")
               .agg(F.expr("sum(CASE WHEN transactiontype = 'buy' THEN quantity END)"
                           " AS units_bought"),
                    F.expr("sum(CASE WHEN transactiontype = 'sell' THEN quantity END)"
                           " AS units_sold"))
               .selectExpr("typeid", "units_bought", "units_sold",
                           "CASE WHEN units_bought IS NOT NULL AND units_sold IS NOT NULL"
                           " THEN least(units_bought, units_sold) ELSE 0 END AS matched_units")
               .where("units_bought IS NOT NULL OR units_sold IS NOT NULL"))
    share = F.expr("greatest(0, least(cum_quantity, matched_units)"
                   " - (cum_quantity - quantity)) * price")
    valued = running.join(matched.select("typeid", "matched_units"), "typeid", "inner")
    totals = valued.groupBy("typeid").agg(
        F.sum(F.when(F.col("transactiontype") == "buy", share)).alias("fifo_cost"),
        F.sum(F.when(F.col("transactiontype") == "sell", share)).alias("fifo_revenue"))
    return (matched.join(totals, "typeid", "inner")
            .selectExpr("typeid AS type_id", "units_bought", "units_sold", "matched_units",
                        "coalesce(fifo_cost, 0D) AS fifo_cost",
                        "coalesce(fifo_revenue, 0D) AS fifo_revenue",
                        "coalesce(fifo_revenue, 0D) - coalesce(fifo_cost, 0D) AS fifo_profit"))
