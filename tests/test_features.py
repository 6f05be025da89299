"""Station and hub features on hand-sized books with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from bourse.operators import history as hist
from bourse.operators import orderbook as ob
from bourse.operators import universe as uni
from bourse.plans import features as feat
from fixtures import AS_OF, H, ORDERS, history_df, orders_df


def by_key(df, key="type_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


STATION_EXPECTED = {
    34: (0.8, 0.153846, 775, 150, 2, 2, 15, 60),
    35: (None, None, 250, 10, 1, None, 180, None),
    36: (None, None, 250, 5, None, None, None, None),
    38: (1, None, None, None, 1, 1, 60, 0.5),
}


def test_station_features_hand_sized(spark):
    table = feat.station_features(orders_df(spark), history_df(spark), AS_OF, H)
    assert table.columns == feat.STATION_FEATURE_COLUMNS
    got = by_key(table)
    assert set(got) == set(STATION_EXPECTED)
    for t, expected in STATION_EXPECTED.items():
        row = [got[t][c] for c in feat.STATION_FEATURE_COLUMNS[1:]]
        assert all(close(a, b) for a, b in zip(row, expected)), (t, row)


def test_counts_are_long_and_null_when_absent(spark):
    table = feat.station_features(orders_df(spark), history_df(spark), AS_OF, H)
    types = dict(table.dtypes)
    assert types["numcompetingsellorders"] == "bigint"
    assert by_key(table)[36]["numcompetingsellorders"] is None


def test_two_snapshots_default_and_latest_only(spark):
    first = orders_df(spark, [r for r in ORDERS if r[1] == 34], "11:56:00")
    second = orders_df(spark, [r for r in ORDERS if r[1] == 34 and r[0] != 1], "12:00:00")
    both = first.unionByName(second)
    hist_rows = history_df(spark)
    default = by_key(feat.station_features(both, hist_rows, AS_OF, H))[34]
    latest = by_key(feat.station_features(both, hist_rows, AS_OF, H, latest_only=True))[34]
    assert close(default["marginisk"], 0.8)
    assert (default["numcompetingsellorders"], default["numcompetingbuyorders"]) == (3, 4)
    assert close(latest["marginisk"], 1.3)
    assert (latest["numcompetingsellorders"], latest["numcompetingbuyorders"]) == (1, 2)


N_DAY_34 = {
    1: (775, 150, 87.5, 62.5, 5.25, 62.5),
    7: (1016.666667, 200, 87.5, 62.5, 5.166667, 62.5),
    14: (1062.5, 250, 125, 108.333333, 4.625, 108.333333),
    30: (1450, 400, 218.75, 206.25, 4.3, 206.25),
}


def test_n_day_averages_item_34(spark):
    row = by_key(hist.n_day_averages(history_df(spark, split=True), AS_OF))[34]
    for h, expected in N_DAY_34.items():
        got = [row[f"{c}_{h}day"] for c in
               ("volume_isk", "volume", "lowVol", "highVol", "avgPrice", "limitVol")]
        assert all(close(a, b) for a, b in zip(got, expected)), (h, got)


def test_volume_split_flat_day_and_negative(spark):
    rows = by_key(history_df(spark, split=True).where("date = '2016-07-08' or type_id = 35"))
    assert rows[34]["highVol"] is None and rows[34]["lowVol"] is None
    assert close(rows[35]["highVol"], 15) and close(rows[35]["lowVol"], -5)


def test_top_liquid_items_windows(spark):
    h = history_df(spark)
    top14 = [r.type_id for r in uni.top_liquid_items(h, AS_OF, 14, 2).orderBy("rank").collect()]
    top30 = [r.type_id for r in uni.top_liquid_items(h, AS_OF, 30, 2).orderBy("rank").collect()]
    assert top14 == [34, 35]
    assert top30 == [37, 34]


def test_top_liquid_items_tie_goes_to_lower_id(spark):
    h = history_df(spark, [(35, "2016-07-14", 1.0, 2.0, 1.5, 10), (36, "2016-07-14", 1.0, 2.0,
                                                                     1.5, 10)])
    assert [r.type_id for r in uni.top_liquid_items(h, AS_OF, 14, 1).collect()] == [35]


HUB_EXPECTED = {
    34: (H, 5.4, 6.0, 0.111111, 0.044004, 6),
    35: (H, None, 30.0, None, None, 1),
    38: (H, 0.0, 1.0, None, None, 2),
    39: (60004600, 7.0, None, None, None, 1),
}


def test_hub_margins_and_active_orders(spark):
    orders = orders_df(spark)
    margins = by_key(ob.hub_margins(orders))
    active = by_key(ob.active_order_count(orders))
    assert set(margins) == set(HUB_EXPECTED)
    for t, (hub, mb, ms, m, ma, n) in HUB_EXPECTED.items():
        r = margins[t]
        assert r["hub"] == hub
        assert close(r["max_buy"], mb) and close(r["min_sell"], ms)
        assert close(r["margin"], m) and close(r["margin_actual"], ma)
        assert active[t]["n_active_orders"] == n


def test_hub_margin_on_cost_law(spark):
    orders = orders_df(spark)
    base = by_key(ob.hub_margins(orders))[34]["margin_actual"]
    on_cost = by_key(ob.hub_margins(orders, on_cost=True))[34]["margin_actual"]
    assert close(on_cost, 0.041802)
    assert close(base, on_cost * 1.026 ** 2)


def test_trade_hub_tie_goes_to_lowest_station(spark):
    hubs = by_key(ob.trade_hubs(orders_df(spark)))
    assert (hubs[34]["hub"], hubs[34]["hub_orders"], hubs[34]["orders"]) == (H, 3, 6)


def test_hub_features_expected_profit(spark):
    names = spark.createDataFrame([(34, "Item 34")], "typeID long, typeName string")
    table = feat.hub_features(history_df(spark, split=True), orders_df(spark), names, AS_OF,
                              n=2)
    rows = by_key(table)
    assert table.columns == feat.hub_feature_columns()
    assert set(rows) == {34, 35}
    assert rows[34]["typeName"] == "Item 34" and rows[35]["typeName"] is None
    assert close(rows[34]["margin_isk_7day"], 14.209625)
    assert rows[35]["max_buy"] is None and rows[35]["n_active_orders"] == 1


def test_custom_feature_registry_adds_columns_in_order(spark):
    fs = feat.station_feature_set(AS_OF)

    @fs.feature("sells")
    def SellUnits(r):
        return F.sum(r("volume"))

    fs.register("bookorders", "orders", lambda r: F.count(r("id")))
    table = feat.station_features(orders_df(spark), history_df(spark), AS_OF, H, features=fs)
    assert table.columns[-2:] == ["sellunits", "bookorders"]
    rows = by_key(table)
    assert rows[34]["sellunits"] == 20 and rows[39]["bookorders"] == 1
    with pytest.raises(ValueError):
        fs.register("bookorders", "orders", lambda r: F.count(r("id")))


def test_station_order_depth_counts_units_near_the_quotes(spark):
    rows = by_key(ob.station_order_depth(orders_df(spark), H))
    r = rows[34]
    assert (r["best_ask"], r["best_bid"]) == (6.0, 5.2)
    assert (r["ask_depth_units"], r["ask_orders"]) == (10, 1)
    assert (r["bid_depth_units"], r["bid_orders"]) == (20, 2)
    assert rows[35]["bid_orders"] == 0 and rows[35]["bid_depth_units"] is None


def test_station_spread_history_one_row_per_snapshot(spark):
    first = orders_df(spark, [r for r in ORDERS if r[1] == 34], "11:56:00")
    second = orders_df(spark, [r for r in ORDERS if r[1] == 34 and r[0] != 1], "12:00:00")
    hist_rows = ob.station_spread_history(first.unionByName(second), H).collect()
    spreads = sorted((r.recorded.minute, round(r.marginisk, 6)) for r in hist_rows)
    assert spreads == [(0, 1.3), (56, 0.8)]


def test_small_operators(spark):
    from bourse.sources import landed
    orders = orders_df(spark)
    assert {r.id for r in ob.orders_for_item(orders, 38).collect()} == {8, 9}
    quotes = by_key(ob.best_quotes(orders, H))
    asks = ob.best_quotes(orders, H).select("type_id", "best_ask").where("best_ask IS NOT NULL")
    bids = ob.best_quotes(orders, H).select("type_id", "best_bid").where("best_bid IS NOT NULL")
    aligned = by_key(ob.align_quotes(asks, bids))
    assert set(aligned) == set(quotes) and aligned[35]["best_bid"] is None
    left = feat.left_join_features(spark.createDataFrame([(34,), (99,)], "type_id long"),
                                   [ob.best_quotes(orders, H)])
    assert by_key(left)[99]["best_ask"] is None
    raw = spark.createDataFrame([(1, "1", "x", 2)], "id long, id_str string, href string, v long")
    assert landed.drop_helper_columns(raw).columns == ["id", "v"]
    both = landed.union_batches([raw.select("id"), raw.select("id", "v")])
    assert sorted(both.columns) == ["id", "v"] and both.count() == 2
    parsed = landed.parse_timestamps(
        spark.createDataFrame([("2016-07-15T11:30:00", "2016-07-15 10:00:00")], "a string, b string"),
        {"a": "iso", "b": "feed"})
    assert dict(parsed.dtypes) == {"a": "timestamp_ntz", "b": "timestamp_ntz"}


def test_stale_order_share_counts_units_older_than_the_age(spark):
    rows = {(r.type_id, r.location_id): r for r in
            ob.stale_order_share(orders_df(spark), AS_OF, max_age_days=0).collect()}
    r = rows[(34, H)]
    assert (r.units, r.stale_units, r.stale_share) == (30, 30, 1.0)
    fresh = {(r.type_id, r.location_id): r for r in
             ob.stale_order_share(orders_df(spark), AS_OF, max_age_days=7).collect()}
    assert fresh[(34, H)].stale_units == 0 and fresh[(34, H)].stale_share == 0.0


def test_hub_vs_station_margin_keeps_one_sided_items(spark):
    orders = orders_df(spark)
    rows = by_key(ob.hub_vs_station_margin(orders, orders, H))
    assert close(rows[34]["hub_margin_actual"], 0.044004)
    assert rows[34]["station_best_ask"] == 6.0 and rows[34]["station_best_bid"] == 5.2
    # Item 39 has only a buy at another station: no station quote, but a hub.
    assert rows[39]["station_best_bid"] is None and rows[39]["hub"] == 60004600
