"""Positions, trade plan, market making and co-movement against brute force. All trades, orders and
prices are made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from bourse.operators import comovement, market_making, portfolio
from bourse.plans import jobs
from bourse.sources import sinks
from bourse import schemas
from test_snapshots import RAW, order

LEDGER = ("transactionid long, transactiondatetime timestamp_ntz, typeid long, transactiontype string, "
          "quantity long, price double")
BOOK = "type_id long, buy boolean, price double, location_id long, range string, id long, issued timestamp_ntz"
DAY = dt.datetime(2016, 7, 15)


def test_positions_keep_the_latest_purchases(spark):
    rnd = random.Random(5)
    trades = [(i, DAY + dt.timedelta(minutes=rnd.randrange(500)), rnd.choice([1, 1, 1, 2, 3]),
               rnd.choice(["buy", "buy", "sell", "Buy", None]), rnd.randint(1, 9), float(rnd.randint(1, 50)))
              for i in range(400)]
    units = defaultdict(list)  # unit by unit, the earliest first
    for _, _, item, kind, n, price in sorted(trades, key=lambda t: (t[1], t[0])):
        if kind == "buy":
            units[item] += [price] * n
    for _, _, item, kind, n, _ in trades:
        if kind == "sell":
            del units[item][:n]
    orders = spark.createDataFrame([(1, True, 7.0, 5, "station", 1, DAY)], BOOK)
    ledger = spark.createDataFrame(trades + trades[:50], LEDGER).repartition(5)
    found = {r.type_id: r for r in portfolio.open_positions(ledger, orders, 5).collect()}
    assert {i: (r.units, r.cost) for i, r in found.items()} == {i: (len(u), sum(u)) for i, u in units.items() if u}
    assert found[1].value == 7.0 * found[1].units and found[2].value is None


def test_account_without_trades_has_no_days(spark):
    history = spark.createDataFrame([(1, DAY.date(), 5.0)], "type_id long, date date, avgPrice double")
    assert portfolio.account_value(spark.createDataFrame([], LEDGER), history).collect() == []


def test_goods_sold_before_they_were_bought_count_as_negative(spark):
    day = dt.timedelta(days=1)
    ledger = spark.createDataFrame([(1, DAY, 1, "sell", 2, 10.0), (2, DAY + 2 * day, 1, "buy", 5, 8.0)], LEDGER)
    history = spark.createDataFrame([(1, (DAY + day).date(), 9.0), (1, (DAY + 9 * day).date(), 99.0)],
                                    "type_id long, date date, avgPrice double")
    assert [tuple(r)[1:] for r in portfolio.account_value(ledger, history).orderBy("date").collect()] == [
        (20.0, -20.0, 0.0), (20.0, -18.0, 2.0), (-20.0, 27.0, 7.0)]


@pytest.mark.parametrize("capital", [0.0, 500.0, 1e9])
def test_plan_spends_the_capital_on_the_best_items(spark, capital):
    items = range(1, 40)
    pages = spark.createDataFrame([(i, buy, 10.0 + (i % 4 if not buy else 0), 5, "region", i, DAY)
                                   for i in items for buy in (True, False)], BOOK)
    history = spark.createDataFrame([(i, DAY.date(), 1.0, 3.0, 2.0, 2 * i) for i in items],
                                    "type_id long, date date, lowPrice double, highPrice double, avgPrice double,"
                                    " volume long").selectExpr("*", "avgPrice * volume AS volume_isk")
    names = spark.createDataFrame([(3, "Three")], "typeID long, typeName string")
    plan = {r.type_id: r for r in portfolio.trade_plan(history, pages, names, DAY, capital, 0.0, 0.0).collect()}
    left, expected = capital, {}
    for i in sorted((i for i in items if i % 4), key=lambda i: (-(i % 4), i)):  # the limit of item i is i
        if left > 0:
            expected[i] = min(float(i), left / 10)
            left -= expected[i] * 10
    assert {i: r.units for i, r in plan.items()} == pytest.approx(expected)
    assert sum(r.units < i for i, r in plan.items()) <= 1
    assert 3 not in plan or plan[3].typeName == "Three"


def test_replayed_trader_never_sells_what_it_lacks(spark):
    rnd = random.Random(2)
    volumes = {1: 900, 2: 900, 3: 900}
    rows, held, bought, sold, money = [], 0, 0, 0, 0.0
    quotes = None
    for minute in range(60):
        fills = {i: rnd.choice([0, 0, 5, 9]) if minute else 0 for i in volumes}
        volumes = {i: volumes[i] - fills[i] for i in volumes}
        ask, bid = float(rnd.randint(9, 14)), float(rnd.randint(6, 11))
        if quotes:
            out = min(held, fills[1])
            into = fills[2] + fills[3] if quotes[0] * 0.9 > quotes[1] * 1.05 else 0
            money += out * quotes[0] * 0.9 - into * quotes[1] * 1.05
            held, bought, sold = held - out + into, bought + into, sold + out
        quotes = ask, bid
        rows += [order(minute, 1, volumes[1], ask), order(minute, 2, volumes[2], bid, buy=True),
                 order(minute, 3, volumes[3], bid - 1, buy=True)]
    found, = market_making.replay_market_making(spark.createDataFrame(rows + rows[:9], RAW), 60004588, 0.05, 0.05
                                                ).collect()
    assert (found.bought, found.sold) == (bought, sold) and 0 < sold < bought
    assert found.profit == pytest.approx(money + held * quotes[1])


@pytest.mark.parametrize("block_items", [7, 1000])
def test_partners_equal_comparing_all_pairs(spark, block_items):
    rnd = random.Random(9)
    prices = {}
    for item in range(30):
        price, days = 100.0, {}
        for day in range(90):
            price *= math.exp(rnd.gauss(0, 0.05))
            if rnd.random() < 0.9:
                days[day] = price
        prices[item] = days
    prices[30] = dict(prices[4])                           # moves exactly like item 4
    prices[31] = {day: 5.0 for day in range(90)}           # never moves
    prices[32] = {day: 5.0 + day for day in range(20)}     # too short
    rows = [(i, (DAY + dt.timedelta(days=d)).date(), p) for i, days in prices.items() for d, p in days.items()]
    history = spark.createDataFrame(rows + rows[:100], "type_id long, date date, avgPrice double")

    changes = {i: {d: math.log(p / days[d - 1]) for d, p in days.items() if d - 1 in days} for i, days in prices.items()}
    expected = {}
    for i in prices:
        partners = []
        for j in prices:
            both = sorted(changes[i].keys() & changes[j].keys())
            a, b = ([changes[x][d] for d in both] for x in (i, j))
            if i != j and len(both) >= 30 and np.ptp(a) > 0 and np.ptp(b) > 0:
                partners.append((-round(float(np.corrcoef(a, b)[0, 1]), 12), j, len(both)))
        for rank, (r, j, n) in enumerate(sorted(partners)[:3], start=1):
            expected[i, rank] = (j, n, pytest.approx(-r))
    found = comovement.co_moving_items(history, 3, block_items=block_items).collect()
    assert {(r.type_id, r.rank): (r.partner_id, r.days, r.correlation) for r in found} == expected


def test_items_are_sent_to_few_tasks():
    blocks = {items: comovement.block_count(items, 230) for items in (400, 5_000, 50_000, 300_000)}
    assert blocks == {400: 1, 5_000: 5, 50_000: 12, 300_000: 35}
    assert comovement.block_count(50_000, 3_650) * comovement.BLOCK_CHANGES >= 50_000 * 3_650


def test_partners_are_the_same_in_several_tiles(spark, monkeypatch):
    rnd = random.Random(4)
    rows = [(i, (DAY + dt.timedelta(days=d)).date(), math.exp(rnd.gauss(0, 0.05))) for i in range(25) for d in range(40)]
    history = spark.createDataFrame(rows, "type_id long, date date, avgPrice double")
    expected = sorted(comovement.co_moving_items(history, 3).drop("correlation").collect())
    monkeypatch.setattr(comovement, "TILE_ITEMS", 4)
    for block_items in (10, 25):
        found = comovement.co_moving_items(history, 3, block_items=block_items).drop("correlation").collect()
        assert sorted(found) == expected and len(found) == 75


def test_refresh_keeps_days_that_no_file_replaces(spark, tmp_folder):
    wh = jobs.Warehouse(f"{tmp_folder}/warehouse")
    day = DAY.date()
    stored = [(i, d, 1.0, 3.0, 2.0, 5, 1, 10.0, DAY) for i in (1, 2, 3) for d in (day, day + dt.timedelta(days=1))]
    sinks.append_table(spark.createDataFrame(stored, schemas.HISTORY), wh.history, "old")
    item = '{"date": "2016-07-16T00:00:00", "lowPrice": 1, "highPrice": 3, "avgPrice": 2, "volume": 8, "orderCount": 1}'
    files = [(1, f'{{"items": [{item}]}}'), (2, f'{{"items": [{item}'), (4, f'{{"items": [{item}]}}')]
    spark.createDataFrame(files, "type_id long, value string").write.partitionBy("type_id").text(f"{tmp_folder}/landed")
    found = jobs.refresh_history(spark, f"{tmp_folder}/landed", wh)
    assert sorted((r.type_id, r.date.day, r.volume) for r in found.collect()) == [
        (1, 15, 5), (1, 16, 8), (2, 15, 5), (2, 16, 5), (3, 15, 5), (3, 16, 5), (4, 16, 8)]
    gaps = sinks.read_table(spark, wh.history_gaps, schemas.HISTORY_GAPS).collect()
    assert {(r.type_id, r.reason) for r in gaps} == {(2, "damaged"), (3, "missing")}
