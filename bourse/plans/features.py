"""Per-item feature tables.

A feature is a named aggregate over one source: all usable ``orders``, the station's
competing ``sells`` or ``buys``, or ``history``. A :class:`FeatureSet` keeps features in
registration order and builds the table with one grouped aggregate per source table (the
sides of the book are conditions inside the one orders aggregate, not separate scans),
then aligns the sources with a full outer join on ``type_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import sql_name
from bourse.functions import (
    BROKER_FEE,
    SALES_TAX,
    expected_daily_profit,
    margin_ratio,
    minutes_since,
    spread,
)
from bourse.operators.history import DEFAULT_HORIZONS, n_day_averages, trailing_window
from bourse.operators.orderbook import (
    DEFAULT_STATION,
    buy_at_sql,
    hub_summary,
    latest_snapshot,
    sell_at_sql,
)
from bourse.operators.universe import attach_item_names, restrict_to_items, top_n
from bourse.session import materialize

ORDER_SOURCES = ("orders", "sells", "buys")
SOURCES = ORDER_SOURCES + ("history",)


class Rows:
    """Column access for a feature: ``rows('price')`` is the column on the feature's own
    source rows (NULL elsewhere); ``rows.sells(...)`` and ``rows.buys(...)`` reach the
    two competing sides of the book."""

    def __init__(self, mask: str | None, sells: str | None = None, buys: str | None = None):
        # Masks are SQL conditions, so a masked column is one parsed expression.
        self._mask, self._sells, self._buys = mask, sells, buys

    @staticmethod
    def _on(mask: str | None, name: str | Column) -> Column:
        if isinstance(name, str):
            return F.expr(sql_name(name) if mask is None
                          else f"CASE WHEN {mask} THEN {sql_name(name)} END")
        return name if mask is None else F.when(F.expr(mask), name)

    def __call__(self, name: str | Column) -> Column:
        return self._on(self._mask, name)

    def sells(self, name: str | Column) -> Column:
        return self._on(self._sells, name)

    def buys(self, name: str | Column) -> Column:
        return self._on(self._buys, name)


@dataclass(frozen=True)
class Feature:
    name: str
    source: str
    build: Callable[[Rows], Column]


class FeatureSet:
    """An ordered registry of per-item features."""

    def __init__(self, features: Iterable[Feature] = ()):
        self._features: list[Feature] = list(features)

    def register(self, name: str, source: str, build: Callable[[Rows], Column]) -> FeatureSet:
        if source not in SOURCES:
            raise ValueError(f"source must be one of {SOURCES}, not {source!r}")
        if any(f.name == name for f in self._features):
            raise ValueError(f"feature {name!r} is already registered")
        self._features.append(Feature(name, source, build))
        return self

    def feature(self, source: str, name: str | None = None):
        """Decorator form: the function's lower-cased name names the feature."""
        def wrap(fn: Callable[[Rows], Column]):
            self.register((name or fn.__name__).lower(), source, fn)
            return fn
        return wrap

    def copy(self) -> FeatureSet:
        return FeatureSet(self._features)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self._features]

    def build(self, orders: DataFrame | None, history: DataFrame | None,
              station: int = DEFAULT_STATION) -> DataFrame:
        """One row per item with a row in any source a feature uses."""
        order_feats = [f for f in self._features if f.source in ORDER_SOURCES]
        hist_feats = [f for f in self._features if f.source == "history"]
        parts = []
        if order_feats:
            sells, buys = sell_at_sql(station), buy_at_sql(station)
            used = {f.source for f in order_feats}
            if "orders" in used:
                present, rows = "true", orders
            else:
                present = " OR ".join(
                    f"({m})" for src, m in (("sells", sells), ("buys", buys)) if src in used)
                rows = orders.where(present)
            masks = {"orders": None, "sells": sells, "buys": buys}
            agg = rows.groupBy("type_id").agg(
                *[f.build(Rows(masks[f.source], sells, buys)).alias(f.name) for f in order_feats],
                F.expr(f"count(CASE WHEN {present} THEN 1 END) AS _present"),
            ).where("_present > 0").drop("_present")
            parts.append(agg)
        if hist_feats:
            parts.append(history.groupBy("type_id").agg(
                *[f.build(Rows(None)).alias(f.name) for f in hist_feats]))
        return outer_join_features(parts).select("type_id", *self.names)


def outer_join_features(frames: list[DataFrame], key: str = "type_id") -> DataFrame:
    """Align per-item feature frames over the union of their keys."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, key, "full")
    return out


def left_join_features(spine: DataFrame, frames: list[DataFrame], key: str = "type_id"
                       ) -> DataFrame:
    """Attach per-item feature frames to a spine of items; items without a feature row
    keep NULLs."""
    out = spine
    for f in frames:
        out = out.join(f, key, "left")
    return out


def station_feature_set(as_of) -> FeatureSet:
    """The eight station features, in table order."""
    fs = FeatureSet()

    def best_ask(r: Rows) -> Column:
        return F.min(r.sells("price"))

    def best_bid(r: Rows) -> Column:
        return F.max(r.buys("price"))

    fs.register("marginisk", "sells", lambda r: spread(best_ask(r), best_bid(r)))
    fs.register("marginpercent", "sells", lambda r: margin_ratio(best_ask(r), best_bid(r)))
    fs.register("volumeiskavg1week", "history", lambda r: F.avg(r("volume_isk")))
    fs.register("volumeunitsavg1week", "history", lambda r: F.avg(r("volume")))
    fs.register("numcompetingsellorders", "sells",
                lambda r: F.nullif(F.count(r("id")), F.lit(0)))
    fs.register("numcompetingbuyorders", "buys",
                lambda r: F.nullif(F.count(r("id")), F.lit(0)))
    fs.register("minutessincesellupdate", "sells",
                lambda r: minutes_since(F.max(r("issued")), as_of))
    fs.register("minutessincebuyupdate", "buys",
                lambda r: minutes_since(F.max(r("issued")), as_of))
    return fs


STATION_FEATURE_COLUMNS = [
    "type_id", "marginisk", "marginpercent", "volumeiskavg1week", "volumeunitsavg1week",
    "numcompetingsellorders", "numcompetingbuyorders", "minutessincesellupdate",
    "minutessincebuyupdate",
]


def station_features(orders: DataFrame, history: DataFrame, as_of,
                     station: int = DEFAULT_STATION, latest_only: bool = False,
                     features: FeatureSet | None = None, days: int = 7) -> DataFrame:
    """The station feature table: spread, weekly traded value and units, competing order
    counts and minutes since each side's last update, for every item with a competing
    order or with history from ``as_of - days`` on.

    ``latest_only`` keeps each item's newest snapshot only, so stale prices and repeated
    snapshots do not count.
    """
    book = latest_snapshot(orders) if latest_only else orders
    fs = features or station_feature_set(as_of)
    return fs.build(book, trailing_window(history, as_of, days), station)


HUB_FEATURE_TAIL = ["max_buy", "min_sell", "margin", "margin_actual", "n_active_orders",
                    "margin_isk_7day"]


def hub_feature_columns(horizons=DEFAULT_HORIZONS) -> list[str]:
    cols = ["type_id", "typeName"]
    for h in horizons:
        cols += [f"{c}_{h}day" for c in
                 ("volume_isk", "volume", "lowVol", "highVol", "avgPrice", "limitVol")]
    return cols + HUB_FEATURE_TAIL


def hub_features(history: DataFrame, orders: DataFrame, names: DataFrame, as_of,
                 n: int = 100, fee: float = BROKER_FEE, tax: float = SALES_TAX,
                 rank_days: int = 14, book_days: int | None = None,
                 horizons=DEFAULT_HORIZONS, on_cost: bool = False,
                 book_key: str = "type_id") -> DataFrame:
    """The hub feature table for the ``n`` most liquid items over ``rank_days``.

    One history aggregate gives every horizon's means, and the ranking reads its
    ``volume_isk_<rank_days>day`` column, so history is scanned once. With ``book_days``
    the order book is first cut to the ``n`` most liquid items over that window (the
    books the hub job loads); otherwise ``orders`` is taken as loaded. Items without
    orders keep NULL order columns.
    """
    horizons = sorted(set(horizons) | {rank_days} | ({book_days} if book_days else set()))
    # One row per item, read by the row pick, the book pick and the output: written once
    # so history is scanned once.
    avgs = materialize(n_day_averages(history, as_of, horizons))
    top = top_n(avgs, f"volume_isk_{rank_days}day", n).drop("rank")
    book = orders
    if book_days is not None:
        book_items = top_n(avgs, f"volume_isk_{book_days}day", n).select(
            F.col("type_id").alias(book_key))
        book = restrict_to_items(orders, book_items, book_key)
    book = restrict_to_items(book, top.select("type_id"))
    summary = hub_summary(book, fee, tax, on_cost).drop("hub")
    table = (left_join_features(attach_item_names(top, names), [summary])
             .withColumn("margin_isk_7day", expected_daily_profit()))
    return table.select(*hub_feature_columns(DEFAULT_HORIZONS))
