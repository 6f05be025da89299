"""Order-book operators: station quotes, competition, ages, hubs, margins and sorting.

Per-item results are conditional aggregates over one scan of the orders, so both sides
of the book are summarised together. Hub margins first shrink the book to one row per
item and station, then pick the hub from those rows, so the big side is never joined
back and a very busy item is split over the partial aggregation like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.session import checkpoint_root, materialize
from bourse.sources.sinks import overwrite_table
from bourse.functions import (
    BROKER_FEE,
    SALES_TAX,
    as_timestamp,
    margin_after_fees,
    margin_ratio,
    minutes_since,
    spread,
)

# Station the station job trades at by default.
DEFAULT_STATION = 60004588


def sell_at_sql(station: int) -> str:
    """SQL condition for competing sells: sell orders at the station."""
    return f"coalesce(NOT `buy` AND `location_id` = {int(station)}, false)"


def buy_at_sql(station: int) -> str:
    """SQL condition for competing buys: buy orders at the station, or region-wide buy
    orders anywhere."""
    return (f"coalesce(`buy` AND coalesce(`location_id` = {int(station)} "
            f"OR `range` = 'region', false), false)")


def sell_at(station: int) -> Column:
    """Competing sells: sell orders at the station."""
    return F.expr(sell_at_sql(station))


def buy_at(station: int) -> Column:
    """Competing buys: buy orders at the station, or region-wide buy orders anywhere."""
    return F.expr(buy_at_sql(station))


def competing_sells(orders: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    return orders.where(sell_at(station))


def competing_buys(orders: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    return orders.where(buy_at(station))


def orders_for_item(orders: DataFrame, type_id: int) -> DataFrame:
    """One item's orders; a point lookup the Parquet reader can push down."""
    return orders.where(F.col("type_id") == F.lit(type_id))


def station_book(orders: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """Orders competing at the station, flagged ``is_sell`` / ``is_buy``."""
    return (orders.selectExpr("*", f"{sell_at_sql(station)} AS is_sell",
                              f"{buy_at_sql(station)} AS is_buy")
                  .where("is_sell OR is_buy"))


def station_summary(orders: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """Per item: best ask and bid, competing counts and latest updates at the station.

    Counts of an absent side are NULL, not 0.
    """
    return (
        station_book(orders, station)
        .groupBy("type_id")
        .agg(
            F.expr("min(CASE WHEN is_sell THEN price END) AS best_ask"),
            F.expr("max(CASE WHEN is_buy THEN price END) AS best_bid"),
            F.expr("nullif(count(CASE WHEN is_sell THEN id END), 0) AS numcompetingsellorders"),
            F.expr("nullif(count(CASE WHEN is_buy THEN id END), 0) AS numcompetingbuyorders"),
            F.expr("max(CASE WHEN is_sell THEN issued END) AS last_sell_update"),
            F.expr("max(CASE WHEN is_buy THEN issued END) AS last_buy_update"),
        )
    )


def best_quotes(orders: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """Lowest competing sell price (``best_ask``) and highest competing buy price
    (``best_bid``) per item at the station; a missing side is NULL."""
    return station_summary(orders, station).select("type_id", "best_ask", "best_bid")


def align_quotes(asks: DataFrame, bids: DataFrame) -> DataFrame:
    """Pair per-item best asks with best bids; an item quoted on one side keeps a NULL
    for the other. The station summary does this inside one aggregate; this form joins
    quotes computed separately."""
    return asks.join(bids, "type_id", "full")


def station_spreads(orders: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """Best ask, best bid, the spread and the spread relative to the bid per item."""
    return station_summary(orders, station).select(
        "type_id", "best_ask", "best_bid",
        spread("best_ask", "best_bid").alias("marginisk"),
        margin_ratio("best_ask", "best_bid").alias("marginpercent"),
    )


def competing_order_counts(orders: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """Numbers of competing sell and buy orders per item; an absent side is NULL."""
    return station_summary(orders, station).select(
        "type_id", "numcompetingsellorders", "numcompetingbuyorders")


def order_book_age(orders: DataFrame, as_of, station: int = DEFAULT_STATION) -> DataFrame:
    """Latest sell and buy update per item and the fractional minutes since each."""
    return station_summary(orders, station).select(
        "type_id", "last_sell_update", "last_buy_update",
        minutes_since("last_sell_update", as_of).alias("minutessincesellupdate"),
        minutes_since("last_buy_update", as_of).alias("minutessincebuyupdate"),
    )


def station_margins_after_fees(orders: DataFrame, station: int = DEFAULT_STATION,
                               fee: float = BROKER_FEE, tax: float = SALES_TAX) -> DataFrame:
    """Station quotes with the margin before and after broker fee and sales tax, for
    items quoted on both sides."""
    return (
        station_summary(orders, station)
        .where(F.col("best_ask").isNotNull() & F.col("best_bid").isNotNull())
        .select(
            "type_id", "best_ask", "best_bid",
            margin_ratio("best_ask", "best_bid").alias("margin"),
            margin_after_fees("best_ask", "best_bid", fee, tax).alias("margin_actual"),
        )
    )


def latest_snapshot(orders: DataFrame) -> DataFrame:
    """Each item's rows from its newest snapshot (largest ``recorded``), repeats kept.

    The newest time per item is a small aggregate; a semi join on (item, time) then
    keeps the rows, so no single task has to hold one item's whole history.
    """
    newest = (orders.where(F.col("recorded").isNotNull())
              .groupBy("type_id").agg(F.max("recorded").alias("recorded")))
    return orders.join(newest, ["type_id", "recorded"], "left_semi")


def crossed_books(orders: DataFrame, station: int = DEFAULT_STATION,
                  latest: bool = False) -> DataFrame:
    """Items whose newest snapshot at the station has a bid at or above the ask.

    ``latest`` says the rows are already each item's newest snapshot.
    """
    book = orders if latest else latest_snapshot(orders)
    return (
        station_summary(book, station)
        .where(F.col("best_bid") >= F.col("best_ask"))
        .select("type_id", "best_ask", "best_bid",
                spread("best_ask", "best_bid").alias("marginisk"))
    )


def station_spread_history(orders: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """Best ask, best bid and spread at the station for every item and snapshot time, to
    see whether a margin holds over time or was a one-off."""
    return (
        station_book(orders, station)
        .groupBy("type_id", "recorded")
        .agg(F.expr("min(CASE WHEN is_sell THEN price END) AS best_ask"),
             F.expr("max(CASE WHEN is_buy THEN price END) AS best_bid"))
        .select("type_id", "recorded", "best_ask", "best_bid",
                spread("best_ask", "best_bid").alias("marginisk"),
                margin_ratio("best_ask", "best_bid").alias("marginpercent"))
    )


def station_order_depth(orders: DataFrame, station: int = DEFAULT_STATION,
                        band: float = 0.05, latest: bool = False) -> DataFrame:
    """Units and orders on offer near the best quotes in each item's newest snapshot.

    Ask depth counts competing sells priced at most ``best_ask * (1 + band)``, bid depth
    competing buys priced at least ``best_bid * (1 - band)``: how much can be traded
    close to the quote before the price moves. ``latest`` says the rows are already each
    item's newest snapshot. The newest station book, read twice, is written once.
    """
    book = materialize(station_book(orders if latest else latest_snapshot(orders), station))
    quotes = (book.groupBy("type_id")
              .agg(F.expr("min(CASE WHEN is_sell THEN price END) AS best_ask"),
                   F.expr("max(CASE WHEN is_buy THEN price END) AS best_bid")))
    near_ask = f"is_sell AND price <= best_ask * {repr(1 + band)}"
    near_bid = f"is_buy AND price >= best_bid * {repr(1 - band)}"
    return (
        book.join(quotes, "type_id", "inner")
        .groupBy("type_id", "best_ask", "best_bid")
        .agg(F.expr(f"sum(CASE WHEN {near_ask} THEN volume END) AS ask_depth_units"),
             F.expr(f"sum(CASE WHEN {near_bid} THEN volume END) AS bid_depth_units"),
             F.expr(f"count(CASE WHEN {near_ask} THEN 1 END) AS ask_orders"),
             F.expr(f"count(CASE WHEN {near_bid} THEN 1 END) AS bid_orders"))
    )


def station_competition(orders: DataFrame, latest: bool = False) -> DataFrame:
    """Per item and station in each item's newest snapshot: sell and buy orders and the
    best prices there, showing where an item's competition sits. ``latest`` says the
    rows are already each item's newest snapshot."""
    book = orders if latest else latest_snapshot(orders)
    return (
        book.where("type_id IS NOT NULL")
        .groupBy("type_id", "location_id")
        .agg(F.expr("count(CASE WHEN NOT buy THEN 1 END) AS sell_orders"),
             F.expr("count(CASE WHEN buy THEN 1 END) AS buy_orders"),
             F.expr("min(CASE WHEN NOT buy THEN price END) AS best_ask"),
             F.expr("max(CASE WHEN buy THEN price END) AS best_bid"))
    )


# --------------------------------------------------------------------------- the hub


def _per_station(orders: DataFrame) -> DataFrame:
    """One row per item and station: order count, best prices and active orders there."""
    return (
        orders.where("type_id IS NOT NULL")
        .groupBy("type_id", "location_id")
        .agg(
            F.expr("count(1) AS n"),
            F.expr("max(CASE WHEN buy THEN price END) AS max_buy"),
            F.expr("min(CASE WHEN NOT buy THEN price END) AS min_sell"),
            F.expr("count(issued) AS n_active"),
        )
    )


def _hub_pick() -> Column:
    # The largest order count wins; among equal counts the lowest station id, hence the
    # negated id. The struct carries the hub's own best sell price along.
    return F.expr("max(CASE WHEN location_id IS NOT NULL THEN named_struct("
                  "'n', n, 'neg_id', -location_id, 'hub_min_sell', min_sell) END) AS pick")


def trade_hubs(orders: DataFrame) -> DataFrame:
    """Each item's trade hub: the station holding most of its orders, both sides counted,
    ties to the lowest id; with the orders at the hub and in all."""
    return (
        _per_station(orders).groupBy("type_id")
        .agg(_hub_pick(), F.sum("n").alias("orders"))
        .select("type_id", (-F.col("pick.neg_id")).alias("hub"),
                F.col("pick.n").alias("hub_orders"), "orders")
    )


def hub_sell_orders(orders: DataFrame) -> DataFrame:
    """Sell orders placed at their item's own trade hub."""
    hubs = trade_hubs(orders).select("type_id", F.col("hub").alias("location_id"))
    return (
        orders.where(F.coalesce(~F.col("buy"), F.lit(False)))
        .join(hubs, ["type_id", "location_id"], "left_semi")
        .select("type_id", "id", "price", "location_id", "volume")
    )


def hub_summary(orders: DataFrame, fee: float = BROKER_FEE, tax: float = SALES_TAX,
                on_cost: bool = False) -> DataFrame:
    """Per item: hub, best bid anywhere, best ask at the hub, margins before and after
    fees, and active orders, all from one reduction of the book to (item, station) rows.
    """
    per_item = (
        _per_station(orders).groupBy("type_id")
        .agg(_hub_pick(), F.expr("max(max_buy) AS max_buy"),
             F.expr("sum(n_active) AS n_active_orders"))
    )
    return per_item.selectExpr(
        "type_id", "-pick.neg_id AS hub", "max_buy", "pick.hub_min_sell AS min_sell",
        "n_active_orders",
    ).select(
        "type_id", "hub", "max_buy", "min_sell",
        margin_ratio("min_sell", "max_buy").alias("margin"),
        margin_after_fees("min_sell", "max_buy", fee, tax, on_cost).alias("margin_actual"),
        "n_active_orders",
    )


def hub_margins(orders: DataFrame, fee: float = BROKER_FEE, tax: float = SALES_TAX,
                on_cost: bool = False) -> DataFrame:
    """Best bid anywhere against best ask at the item's hub, before and after fees.

    ``margin = (min_sell - max_buy) / max_buy``; ``margin_actual`` follows
    :func:`bourse.functions.margin_after_fees`. NULL wherever a side is missing or the
    best bid is 0.
    """
    return hub_summary(orders, fee, tax, on_cost).drop("n_active_orders")


def active_order_count(orders: DataFrame) -> DataFrame:
    """Orders with a known ``issued`` per item, both sides and all stations."""
    return (orders.where(F.col("type_id").isNotNull())
            .groupBy("type_id").agg(F.count("issued").alias("n_active_orders")))


# ----------------------------------------------------------------------- sorted books


def positions_within(df: DataFrame, group: str, order: list[str], name: str = "position"
                     ) -> DataFrame:
    """Add a 1-based place within each ``group`` in ``order``, ties in column order.

    The rows are sorted by range partitioning on (group, order...), so one very large
    group is spread over many tasks instead of one. Each task numbers its own rows; a
    small table of per-task counts per group then gives every task its starting offset.
    The numbered rows are checkpointed so both uses see the very same numbering.
    """
    checkpoint_root(df.sparkSession)
    keys = [group] + list(order)
    tie_break = [c for c in df.columns if c not in keys]
    numbered = (
        df.orderBy(*keys, *tie_break)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = (
        numbered.groupBy("_task", group)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    )
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_task.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    ).select("_task", group, "_first", "_offset")
    return (
        numbered.join(offsets, ["_task", group], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long"))
        .drop("_task", "_row", "_first", "_offset")
    )


def running_totals_within(df: DataFrame, groups: list[str], order: list[str],
                          values: list[str], prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums of ``values`` within each group, in ``order``.

    Like :func:`positions_within`, the rows are sorted by range partitioning, so a very
    large group is spread over many tasks: each task's piece of a group gets its own
    running sum, and a small table of per-task group totals supplies the offset of the
    pieces before it. Ties in ``order`` are broken by the remaining columns.
    """
    checkpoint_root(df.sparkSession)
    keys = list(groups) + list(order)
    tie_break = [c for c in df.columns if c not in keys]
    numbered = (df.orderBy(*keys, *tie_break)
                .withColumn("_task", F.spark_partition_id())
                .checkpoint(eager=True))
    within = Window.partitionBy("_task", *groups).orderBy(*keys, *tie_break).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = numbered.select("*", *[F.sum(v).over(within).alias(f"_local_{v}") for v in values])
    per_task = numbered.groupBy("_task", *groups).agg(
        *[F.sum(v).alias(f"_task_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_task", *groups,
        *[F.coalesce(F.sum(f"_task_{v}").over(earlier), F.lit(0)).alias(f"_offset_{v}")
          for v in values])
    return local.join(offsets, ["_task", *groups], "inner").select(
        *df.columns,
        *[(F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(f"{prefix}{v}") for v in values])


def sorted_order_books(orders: DataFrame) -> DataFrame:
    """Every item's book in ascending price order, sides interleaved, with positions."""
    book = orders.select("type_id", "id", "buy", "price", "location_id", "volume")
    return positions_within(book, "type_id", ["price", "id"]).select(
        "type_id", "position", "id", "buy", "price", "location_id", "volume")


def order_book_for_item(orders: DataFrame, type_id: int) -> DataFrame:
    """One item's book, both sides, in ascending price order with positions."""
    book = (orders.where(F.col("type_id") == F.lit(type_id))
            .select("type_id", "id", "buy", "price", "location_id", "volume", "issued"))
    return positions_within(book, "type_id", ["price", "id"]).select(
        "position", "id", "buy", "price", "location_id", "volume", "issued")


def store_sorted_books(books: DataFrame, table: str, load_id: str) -> None:
    """Store positioned books clustered by item, each item's rows in position order.

    Range partitioning on (item, position) keeps an item's rows together in few files and
    still spreads one very large item over several writers.
    """
    ordered = (books.repartitionByRange("type_id", "position")
               .sortWithinPartitions("type_id", "position"))
    overwrite_table(ordered, table, load_id)


def sort_order_book(orders: DataFrame) -> DataFrame:
    """Cluster the book by item and sort each item's orders by price, for storage."""
    return (orders.repartitionByRange("type_id", "price", "id")
            .sortWithinPartitions("type_id", "price", "id"))


def hub_vs_station_margin(station_orders: DataFrame, hub_orders: DataFrame,
                          station: int = DEFAULT_STATION, fee: float = BROKER_FEE,
                          tax: float = SALES_TAX) -> DataFrame:
    """Per item, the after-fee margin at the trading station beside the hub's, to choose
    where to buy and where to sell. Items quoted in only one place keep NULLs for the
    other."""
    at_station = station_summary(station_orders, station).select(
        "type_id", F.col("best_ask").alias("station_best_ask"),
        F.col("best_bid").alias("station_best_bid"),
        margin_after_fees("best_ask", "best_bid", fee, tax).alias("station_margin_actual"))
    at_hub = hub_margins(hub_orders, fee, tax).select(
        "type_id", "hub", F.col("min_sell").alias("hub_min_sell"),
        F.col("max_buy").alias("hub_max_buy"),
        F.col("margin_actual").alias("hub_margin_actual"))
    return at_station.join(at_hub, "type_id", "full")


def stale_order_share(orders: DataFrame, as_of, max_age_days: int = 7,
                      latest: bool = False) -> DataFrame:
    """Per item and station in each item's newest snapshot: listed units, units whose
    order was last updated more than ``max_age_days`` before ``as_of``, and their share.
    An order without an update time is not counted as stale. ``latest`` says the rows are
    already each item's newest snapshot."""
    book = orders if latest else latest_snapshot(orders)
    cutoff = as_timestamp(as_of) - F.expr(f"INTERVAL {int(max_age_days)} DAYS")
    stale = F.col("issued") < cutoff
    per_station = (
        book.where("type_id IS NOT NULL")
        .groupBy("type_id", "location_id")
        .agg(F.sum("volume").alias("units"),
             F.coalesce(F.sum(F.when(stale, F.col("volume"))), F.lit(0)).alias("stale_units"))
    )
    return per_station.withColumn(
        "stale_share",
        F.when(F.col("units") != 0, F.col("stale_units") / F.col("units")))
