"""Entry points over a folder of landed market tables.

Each function takes a session and the folder holding the landed Parquet tables
(``price_days.parquet``, ``market_snapshots.parquet`` and so on) and returns the lazy
result of one report or job step. ``AS_OF`` and ``STATION`` are the defaults for the
landed tables: the clock just after the last snapshot, and the busiest station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse import schemas
from bourse.functions import BROKER_FEE, SALES_TAX
from bourse.operators import arbitrage, comovement
from bourse.operators import history as hist
from bourse.operators import ledger as led
from bourse.operators import orderbook as ob
from bourse.operators import market_making, outlook, portfolio, snapshots
from bourse.operators import universe as uni
from bourse.operators import validation
from bourse.plans import features as feat
from bourse.plans import jobs
from bourse.plans.jobs import Warehouse, new_run_id, store_features
from bourse.session import materialize, scratch_folder
from bourse.sources import landed, sinks
from bourse.streaming import trade_windows as windows
from bourse.streaming.loads import run_to_end
from bourse.streaming.loads import stream_order_snapshots as stream

# The clock for the landed tables: midnight after the last order snapshot.
AS_OF = "2026-12-01 00:00:00"
# The busiest trading station in the landed order snapshots.
STATION = 61000103


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return landed.read_landed(spark, tables_dir, name)


def _history(spark, tables_dir, as_of=None, days=None, split=False) -> DataFrame:
    """Typed history rows; with a window, the date text is bounded at the scan."""
    raw = _t(spark, tables_dir, "price_days")
    if as_of is not None and days is not None:
        clock = dt.datetime.fromisoformat(str(as_of))
        day = (clock.astimezone(dt.timezone.utc) if clock.tzinfo else clock).date()
        raw = landed.date_text_bounds(raw, day - dt.timedelta(days=days), None)
    rows = landed.history_rows(raw)
    return landed.with_volume_split(rows) if split else rows


def _orders(spark, tables_dir) -> DataFrame:
    return landed.usable_order_rows(_t(spark, tables_dir, "market_snapshots"))


def _latest_orders(spark, tables_dir) -> DataFrame:
    return landed.latest_usable_order_rows(_t(spark, tables_dir, "market_snapshots"))


def _pages(spark, tables_dir) -> DataFrame:
    return landed.page_orders(_t(spark, tables_dir, "book_pages"))


def _feed(spark, tables_dir, keep_batch=False) -> DataFrame:
    return landed.parsed_feed(_t(spark, tables_dir, "wallet_feed"), keep_batch=keep_batch)


def _ledger(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "wallet_ledger")


# --------------------------------------------------------------------- station job


def station_features(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                     station: int = STATION) -> DataFrame:
    """The station feature table over every usable order snapshot."""
    return feat.station_features(_orders(spark, tables_dir),
                                 _history(spark, tables_dir, as_of, 8), as_of, station)


def station_features_latest(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                            station: int = STATION) -> DataFrame:
    """The station feature table over each item's newest snapshot only."""
    return feat.station_features(_latest_orders(spark, tables_dir),
                                 _history(spark, tables_dir, as_of, 8), as_of, station)


def station_spreads(spark, tables_dir, station: int = STATION) -> DataFrame:
    """Best ask and bid per item at the station, the spread and the spread relative to the bid."""
    return ob.station_spreads(_orders(spark, tables_dir), station)


def competing_order_counts(spark, tables_dir, station: int = STATION) -> DataFrame:
    """How crowded each item's book is at the station: competing sell and buy orders."""
    return ob.competing_order_counts(_orders(spark, tables_dir), station)


def order_book_age(spark, tables_dir, as_of=AS_OF, station: int = STATION) -> DataFrame:
    """Latest sell and buy update per item at the station and the minutes since each."""
    return ob.order_book_age(_orders(spark, tables_dir), as_of, station)


def station_margins_after_fees(spark, tables_dir, station: int = STATION,
                               fee: float = BROKER_FEE, tax: float = SALES_TAX) -> DataFrame:
    """Station quotes with the margin after broker fee and sales tax."""
    return ob.station_margins_after_fees(_orders(spark, tables_dir), station, fee, tax)


def latest_order_snapshot(spark, tables_dir) -> DataFrame:
    """Each item's newest landed snapshot, dropping stale snapshots the appending load kept."""
    return _latest_orders(spark, tables_dir).select(*schemas.ORDER_COLUMNS)


def crossed_books(spark, tables_dir, station: int = STATION) -> DataFrame:
    """Items whose newest snapshot at the station has a bid at or above the ask."""
    return ob.crossed_books(_latest_orders(spark, tables_dir), station, latest=True)


def station_spread_history(spark, tables_dir, station: int = STATION) -> DataFrame:
    """Best quotes and spread at the station per item and snapshot time."""
    return ob.station_spread_history(_orders(spark, tables_dir), station)


def station_order_depth(spark, tables_dir, station: int = STATION, band: float = 0.05
                        ) -> DataFrame:
    """Units and orders on offer within a band of the best quotes, newest snapshot."""
    return ob.station_order_depth(_latest_orders(spark, tables_dir), station, band,
                                  latest=True)


def station_competition(spark, tables_dir) -> DataFrame:
    """Sell and buy orders and best prices per item and station, newest snapshot."""
    return ob.station_competition(_latest_orders(spark, tables_dir), latest=True)


def liquidity_trend(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """7-day against 30-day mean traded value per item, and their ratio."""
    return hist.liquidity_trend(_history(spark, tables_dir, as_of, 30, split=True), as_of)


def hub_vs_station_margin(spark, tables_dir, station: int = STATION) -> DataFrame:
    """After-fee margin at the trading station beside the hub's, per item."""
    return ob.hub_vs_station_margin(_orders(spark, tables_dir), _pages(spark, tables_dir),
                                    station)


def stale_order_share(spark, tables_dir, as_of=AS_OF, max_age_days: int = 7) -> DataFrame:
    """Share of listed units per item and station not updated for ``max_age_days``."""
    return ob.stale_order_share(_latest_orders(spark, tables_dir), as_of, max_age_days,
                                latest=True)


def parse_order_files(spark, tables_dir) -> DataFrame:
    """Flat typed order rows of every usable landed order file."""
    return _orders(spark, tables_dir)


def rejected_order_files(spark, tables_dir) -> DataFrame:
    """Quarantine list: landed order files rejected whole, with their bad rows."""
    return landed.rejected_order_files(_t(spark, tables_dir, "market_snapshots"))


def repeated_order_loads(spark, tables_dir) -> DataFrame:
    """Landed order files whose orders appear more than once, as after a rerun."""
    return validation.repeated_order_loads(_t(spark, tables_dir, "market_snapshots"))


def watchlist_order_book(spark, tables_dir) -> DataFrame:
    """Usable order rows of the watch-list items, as the station job fetches them."""
    return uni.restrict_to_items(_orders(spark, tables_dir),
                                 _t(spark, tables_dir, "watch_list")).select(*schemas.ORDER_COLUMNS)


def weekly_volume_averages(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Mean daily traded value and units over the past week, per item."""
    return hist.weekly_volume_averages(_history(spark, tables_dir, as_of, 8), as_of)


def liquidity_screen(spark, tables_dir, as_of=AS_OF, min_value: float = 1e9) -> DataFrame:
    """The watch list: items whose mean weekly traded value exceeds a threshold."""
    return uni.liquidity_screen(_history(spark, tables_dir, as_of, 8),
                                _t(spark, tables_dir, "type_names"), as_of, min_value)


def custom_feature_table(spark, tables_dir, as_of=AS_OF, station: int = STATION) -> DataFrame:
    """The station features plus a few extra registered ones: units on offer on each
    side, the whole book's order count and the week's price range."""
    fs = feat.station_feature_set(as_of)
    fs.register("sellunits", "sells", lambda r: F.sum(r("volume")))
    fs.register("buyunits", "buys", lambda r: F.sum(r("volume")))
    fs.register("bookorders", "orders", lambda r: F.count(r("id")))
    fs.register("pricerange1week", "history",
                lambda r: F.max(r("highPrice")) - F.min(r("lowPrice")))
    return feat.station_features(_orders(spark, tables_dir),
                                 _history(spark, tables_dir, as_of, 8), as_of, station,
                                 features=fs)


def order_fills(spark, tables_dir) -> DataFrame:
    """Units filled between order snapshots, per item, station, side and snapshot time."""
    return snapshots.order_fills(_t(spark, tables_dir, "market_snapshots"))


def station_arbitrage(spark, tables_dir, tax: float = SALES_TAX) -> DataFrame:
    """Goods to haul: units bought at one station and sold at another at a profit after tax."""
    return arbitrage.station_arbitrage(
        snapshots.newest_orders(_t(spark, tables_dir, "market_snapshots")), tax)


def replay_market_making(spark, tables_dir, station: int = STATION, fee: float = BROKER_FEE,
                         tax: float = SALES_TAX) -> DataFrame:
    """What a trader quoting the station's best prices would have bought, sold and earned."""
    return market_making.replay_market_making(_t(spark, tables_dir, "market_snapshots"), station, fee, tax)


# ------------------------------------------------------------------------- history


def co_moving_items(spark, tables_dir, k: int = 5) -> DataFrame:
    """For each item, the ``k`` items whose prices move most closely with it."""
    return comovement.co_moving_items(_history(spark, tables_dir), k)


def backtest_expected_profit(spark, tables_dir, k: int = 10, fee: float = BROKER_FEE,
                             tax: float = SALES_TAX) -> DataFrame:
    """What the items with the highest expected daily profit went on to earn, for every past date."""
    return outlook.backtest_expected_profit(_history(spark, tables_dir), k, fee=fee, tax=tax)


def forecast_traded_value(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Every item's traded value in the coming week, with a check on the past week."""
    return outlook.forecast_traded_value(_history(spark, tables_dir), as_of)


def parse_history_files(spark, tables_dir) -> DataFrame:
    """Typed daily history keyed by the item id in the file name."""
    return _history(spark, tables_dir)


def history_with_volume_split(spark, tables_dir) -> DataFrame:
    """Daily history with traded value and the low/high volume estimates."""
    return _history(spark, tables_dir, split=True).select(
        *[f.name for f in schemas.HUB_HISTORY.fields])


def volume_averages_30d(spark, tables_dir, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Per-item means of value, units and low/high volumes over a closed window."""
    return hist.volume_averages(_history(spark, tables_dir, as_of, days, split=True),
                                as_of, days)


def n_day_averages(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Per-item means over 1, 7, 14 and 30 day windows in one wide row."""
    return hist.n_day_averages(_history(spark, tables_dir, as_of, 30, split=True), as_of)


def repeated_history_days(spark, tables_dir) -> DataFrame:
    """Item days that occur more than once among the landed history rows."""
    return hist.repeated_history_days(_history(spark, tables_dir))


def volume_split_anomalies(spark, tables_dir) -> DataFrame:
    """History days whose mean price lies outside the day's range."""
    return hist.volume_split_anomalies(_history(spark, tables_dir, split=True))


def top_liquid_items(spark, tables_dir, as_of=AS_OF, days: int = 14, n: int = 100
                     ) -> DataFrame:
    """The n most liquid items by mean daily traded value, with names."""
    top = uni.top_liquid_items(_history(spark, tables_dir, as_of, days), as_of, days, n)
    return uni.attach_item_names(top, _t(spark, tables_dir, "type_names")).select(
        "rank", "type_id", "volume_isk", "typeName")


# ----------------------------------------------------------------------- hub job


def trade_hubs(spark, tables_dir) -> DataFrame:
    """Each item's trade hub: the station holding most of its orders."""
    return ob.trade_hubs(_pages(spark, tables_dir))


def hub_margins(spark, tables_dir, fee: float = BROKER_FEE, tax: float = SALES_TAX
                ) -> DataFrame:
    """Best bid anywhere against best ask at the hub, before and after fees."""
    return ob.hub_margins(_pages(spark, tables_dir), fee, tax)


def hub_margins_on_cost(spark, tables_dir, fee: float = BROKER_FEE, tax: float = SALES_TAX
                        ) -> DataFrame:
    """Hub margins with the after-fee margin taken on the full buying cost."""
    return ob.hub_margins(_pages(spark, tables_dir), fee, tax, on_cost=True)


def hub_sell_orders(spark, tables_dir) -> DataFrame:
    """Sell orders placed at their item's own trade hub."""
    return ob.hub_sell_orders(_pages(spark, tables_dir))


def active_order_counts(spark, tables_dir) -> DataFrame:
    """Orders with a known issue time per item, both sides and all stations."""
    return ob.active_order_count(_pages(spark, tables_dir))


def parse_order_pages(spark, tables_dir) -> DataFrame:
    """The fetched order envelopes flattened into one book, both sides stacked."""
    return _pages(spark, tables_dir).drop("page_type_id")


def order_book_for_item(spark, tables_dir, type_id: int = 990001) -> DataFrame:
    """One item's book, both sides, in ascending price order with positions."""
    return ob.order_book_for_item(_pages(spark, tables_dir), type_id)


def sorted_order_books(spark, tables_dir, warehouse: str | None = None) -> DataFrame:
    """Every item's book in ascending price order with positions, stored grouped by item
    in that order; returns the stored book."""


    table = _warehouse(spark, warehouse).table("sorted_books")
    ob.store_sorted_books(ob.sorted_order_books(_pages(spark, tables_dir)), table, "books")
    schema = T.StructType([
        T.StructField("type_id", T.LongType()), T.StructField("position", T.LongType()),
        T.StructField("id", T.LongType()), T.StructField("buy", T.BooleanType()),
        T.StructField("price", T.DoubleType()), T.StructField("location_id", T.LongType()),
        T.StructField("volume", T.LongType()),
    ])
    return sinks.read_table(spark, table, schema)


def hub_feature_rows(spark, tables_dir, as_of=AS_OF, n: int = 100, fee: float = BROKER_FEE,
                     tax: float = SALES_TAX) -> DataFrame:
    """Hub features straight from the landed tables: envelopes fetched for the 30-day
    top ``n`` form the book, the 14-day top ``n`` form the rows."""
    return feat.hub_features(_history(spark, tables_dir, as_of, 30, split=True),
                             _pages(spark, tables_dir), _t(spark, tables_dir, "type_names"),
                             as_of, n, fee, tax, rank_days=14, book_days=30,
                             book_key="page_type_id")


def trade_plan(spark, tables_dir, as_of=AS_OF, capital: float = 1e9, fee: float = BROKER_FEE,
               tax: float = SALES_TAX) -> DataFrame:
    """How to divide the capital among items for the highest daily profit after fees."""
    return portfolio.trade_plan(_history(spark, tables_dir, as_of, 7, split=True), _pages(spark, tables_dir),
                                _t(spark, tables_dir, "type_names"), as_of, capital, fee, tax)


def top_expected_profit(spark, tables_dir, as_of=AS_OF, n: int = 100, k: int = 10
                        ) -> DataFrame:
    """Hub feature rows ranked by expected daily profit, top k."""
    rows = hub_feature_rows(spark, tables_dir, as_of, n)
    return uni.top_n(rows, "margin_isk_7day", k).select(
        "rank", "type_id", "typeName", "margin_actual", "limitVol_7day", "avgPrice_7day",
        "margin_isk_7day")


def top_items_without_orders(spark, tables_dir, as_of=AS_OF, n: int = 100) -> DataFrame:
    """Items of the 14-day top ``n`` whose book is not among the loaded ones.

    Both rankings read one per-item aggregate over the 30-day window, written once, so
    history is scanned once.
    """
    means = materialize(hist.n_day_averages(_history(spark, tables_dir, as_of, 30, split=True),
                                            as_of, (14, 30)))
    top14 = uni.top_n(means, "volume_isk_14day", n).select(
        "type_id", F.col("rank").alias("rank14"))
    top30 = uni.top_n(means, "volume_isk_30day", n).select(
        "type_id", F.lit(True).alias("in_top30"))
    booked = (_t(spark, tables_dir, "book_pages").where(F.size("items") > 0)
              .select("type_id").distinct())
    loaded = uni.restrict_to_items(top30, booked).select("type_id", F.lit(True).alias("_b"))
    return (top14.join(top30, "type_id", "left").join(loaded, "type_id", "left")
            .where(F.col("_b").isNull())
            .select("type_id", "rank14",
                    F.coalesce(F.col("in_top30"), F.lit(False)).alias("in_top30")))


# ----------------------------------------------------------------- item lists, ledger


def active_items_by_size(spark, tables_dir, min_bytes: int = 40960) -> DataFrame:
    """Items whose landed history file is large, a sign of steady trading."""
    return uni.active_items_by_size(_t(spark, tables_dir, "landing_files"), min_bytes)


def first_active_items(spark, tables_dir, n: int = 100, min_bytes: int = 40960) -> DataFrame:
    """The first n active items by id, used to seed order downloads."""
    return uni.first_items(uni.active_items_by_size(
        _t(spark, tables_dir, "landing_files"), min_bytes), n)


def pending_items(spark, tables_dir) -> DataFrame:
    """Watch-list items whose history or order file has not landed yet."""
    return uni.pending_items(_t(spark, tables_dir, "watch_list"),
                             _t(spark, tables_dir, "landing_files"))


def parse_wallet_feed(spark, tables_dir) -> DataFrame:
    """The text wallet feed typed, whole batches with a bad number rejected."""
    return _feed(spark, tables_dir, keep_batch=True).drop("fetched_at")


def rejected_feed_batches(spark, tables_dir) -> DataFrame:
    """Quarantine list: feed batches rejected for a value that does not parse."""
    return landed.rejected_feed_batches(_t(spark, tables_dir, "wallet_feed"))


def ledger_high_water_mark(spark, tables_dir) -> DataFrame:
    """The highest stored transaction id."""
    return led.high_water_mark(_ledger(spark, tables_dir))


def transactions_above_mark(spark, tables_dir) -> DataFrame:
    """Feed transactions above the stored high-water mark."""
    return led.above_high_water_mark(_feed(spark, tables_dir), _ledger(spark, tables_dir))


def late_transactions(spark, tables_dir) -> DataFrame:
    """Feed transactions the high-water-mark rule loses: unseen yet below the mark."""
    return led.late_transactions(_feed(spark, tables_dir), _ledger(spark, tables_dir))


def item_trade_summary(spark, tables_dir) -> DataFrame:
    """Units and value bought and sold per item, mean prices and the realised margin."""
    return led.item_trade_summary(_ledger(spark, tables_dir))


def fifo_trade_profit(spark, tables_dir) -> DataFrame:
    """Realised profit per item with sales matched to the earliest unmatched buys."""
    return led.fifo_trade_profit(_ledger(spark, tables_dir))


def open_positions(spark, tables_dir, station: int = STATION) -> DataFrame:
    """Unsold units per item, at first-in-first-out cost and at the station's best bid."""
    return portfolio.open_positions(_ledger(spark, tables_dir), _latest_orders(spark, tables_dir), station)


def account_value(spark, tables_dir) -> DataFrame:
    """Daily worth of the trading account: cash and goods at market price."""
    return portfolio.account_value(_ledger(spark, tables_dir), _history(spark, tables_dir))


def unseen_transactions(spark, tables_dir) -> DataFrame:
    """Feed transactions not yet in the ledger, late ones included."""
    return led.unseen_transactions(_feed(spark, tables_dir), _ledger(spark, tables_dir))


# ------------------------------------------------- jobs that write stored tables
#
# These write into a warehouse folder: the one given, or a new folder under the
# session's shared checkpoint folder. Each returns what it stored, read back.


def _warehouse(spark, warehouse):
    return Warehouse(warehouse or scratch_folder(spark, "warehouse"))


def station_feature_table(spark, tables_dir, as_of=AS_OF, station: int = STATION,
                          warehouse: str | None = None) -> DataFrame:
    """Build the station feature table and store it, replacing the previous one."""
    wh = _warehouse(spark, warehouse)
    return store_features(station_features(spark, tables_dir, as_of, station), wh.features,
                          new_run_id())


def hub_feature_table(spark, tables_dir, as_of=AS_OF, n: int = 100, fee: float = BROKER_FEE,
                      tax: float = SALES_TAX, warehouse: str | None = None) -> DataFrame:
    """Build the hub feature table from the landed tables and store it."""
    wh = _warehouse(spark, warehouse)
    return store_features(hub_feature_rows(spark, tables_dir, as_of, n, fee, tax),
                          wh.hub_features, new_run_id())


def load_history_table(spark, tables_dir, warehouse: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Replace the stored history table with the typed landed history."""
    wh = _warehouse(spark, warehouse)
    return jobs.load_history_table(_history(spark, tables_dir), wh.history,
                                   run_id or new_run_id())


def append_order_snapshots(spark, tables_dir, warehouse: str | None = None,
                           run_id: str | None = None) -> DataFrame:
    """Append the landed order snapshot to the stored orders table."""
    wh = _warehouse(spark, warehouse)
    return jobs.append_order_snapshots(_orders(spark, tables_dir), wh.orders,
                                       run_id or new_run_id())


def load_top_order_books(spark, tables_dir, as_of=AS_OF, n: int = 100,
                         warehouse: str | None = None) -> DataFrame:
    """Replace history and the orders table with the books of the 30-day top ``n``."""
    wh = _warehouse(spark, warehouse)
    return jobs.load_top_order_books(_t(spark, tables_dir, "price_days"),
                                     _t(spark, tables_dir, "book_pages"),
                                     _t(spark, tables_dir, "type_names"), wh, as_of, n)


def run_hub_features(spark, tables_dir, as_of=AS_OF, n: int = 100, fee: float = BROKER_FEE,
                     tax: float = SALES_TAX, warehouse: str | None = None) -> DataFrame:
    """The whole hub job over the landed tables."""
    wh = _warehouse(spark, warehouse)
    return jobs.run_hub_features(_t(spark, tables_dir, "price_days"),
                                 _t(spark, tables_dir, "book_pages"),
                                 _t(spark, tables_dir, "type_names"), wh, as_of, n, fee, tax)


def order_versions(spark, tables_dir, warehouse: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Compact the appended order snapshots into one stored row per order version."""
    wh = _warehouse(spark, warehouse)
    return jobs.store_order_versions(_t(spark, tables_dir, "market_snapshots"), wh.order_versions,
                                     run_id or new_run_id())


def load_hub_files(spark, tables_dir, as_of=AS_OF, n: int = 100, warehouse: str | None = None
                   ) -> DataFrame:
    """The hub load from raw files, with damaged ones listed and set aside. ``tables_dir`` holds the
    folders ``history`` and ``orders``, each with a folder ``type_id=<id>`` per item, and the table
    of item names."""
    return jobs.load_hub_files(spark, f"{tables_dir}/history", f"{tables_dir}/orders",
                               _t(spark, tables_dir, "type_names"), _warehouse(spark, warehouse), as_of, n)


def repair_ledger(spark, tables_dir, warehouse: str | None = None, run_id: str | None = None
                  ) -> DataFrame:
    """Rebuild the stored ledger from itself and the feed, with every transaction once."""
    wh = _warehouse(spark, warehouse)
    return jobs.repair_ledger(_t(spark, tables_dir, "wallet_feed"), wh.transactions,
                              wh.rejected_transactions, run_id or new_run_id())


def nightly_run(spark, tables_dir, as_of=AS_OF, station: int = STATION, warehouse: str | None = None,
                run_id: str | None = None) -> DataFrame:
    """The station job and the hub job in one warehouse, each with its own tables."""
    return jobs.nightly_run(*[_t(spark, tables_dir, name) for name in (
        "watch_list", "price_days", "market_snapshots", "book_pages", "wallet_feed", "type_names")],
        _warehouse(spark, warehouse), as_of, station, run_id=run_id)


def land_orders_by_item(spark, tables_dir, folder: str | None = None) -> DataFrame:
    """Land the usable order rows as JSON, one folder per item."""
    return jobs.land_orders_by_item(_orders(spark, tables_dir),
                                    folder or scratch_folder(spark, "landed-orders"))


def export_ledger_csv(spark, tables_dir, folder: str | None = None) -> DataFrame:
    """Stage the stored ledger as CSV and read it back."""
    return jobs.export_ledger_csv(_ledger(spark, tables_dir),
                                  folder or scratch_folder(spark, "ledger-csv"))


def first_transaction_load(spark, tables_dir, ledger: str | None = None,
                           run_id: str | None = None) -> DataFrame:
    """Run the transaction sync against a ledger that does not exist yet."""
    return jobs.first_transaction_load(_t(spark, tables_dir, "wallet_feed"),
                                       ledger or scratch_folder(spark, "ledger"),
                                       run_id or new_run_id())


def stream_order_snapshots(spark, tables_dir, orders_table: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Stream the landed snapshot rows into a stored orders table and return the table."""
    table = orders_table or scratch_folder(spark, "stream-orders")
    ckpt = checkpoint or scratch_folder(spark, "stream-orders-progress")
    run_to_end(stream(spark, tables_dir, table, ckpt, pattern="market_snapshots.parquet"))
    return sinks.read_table(spark, table, schemas.ORDERS)


def stream_trade_windows(spark, tables_dir, station: int = STATION, fee: float = BROKER_FEE,
                         tax: float = SALES_TAX, table: str | None = None, checkpoint: str | None = None
                         ) -> DataFrame:
    """Stream the landed snapshot rows into the stored table of trade windows and return it."""
    table = table or scratch_folder(spark, "trade-windows")
    run_to_end(windows.stream_trade_windows(
        spark, tables_dir, table, checkpoint or scratch_folder(spark, "trade-windows-progress"), station,
        fee, tax, pattern="market_snapshots.parquet"))
    return sinks.read_table(spark, table, schemas.TRADE_WINDOWS)


def refresh_history(spark, tables_dir, warehouse: str | None = None, run_id: str | None = None) -> DataFrame:
    """Bring the stored history up to date from raw files; ``tables_dir`` holds the folder ``history``
    with a folder ``type_id=<id>`` per item."""
    return jobs.refresh_history(spark, f"{tables_dir}/history", _warehouse(spark, warehouse), run_id)


def load_landing_folder(spark, tables_dir, warehouse: str | None = None, run_id: str | None = None,
                        transactions_csv: str | None = None,
                        transactions_xml: str | None = None) -> DataFrame:
    """The station load from a folder of raw landed files (``tables_dir`` is the landing
    folder): history and order JSON files, and a transactions CSV or XML export."""
    return jobs.load_landing_folder(spark, tables_dir, _warehouse(spark, warehouse),
                                    run_id or new_run_id(),
                                    transactions_csv, transactions_xml)
