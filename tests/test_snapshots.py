"""Versions, fills and arbitrage from order snapshots, on books small enough to check by hand. All
orders are made up for the tests."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from bourse.operators import arbitrage, snapshots
from bourse.plans import jobs
from bourse.sources import landed

RAW = ("file_name string, file_modified timestamp_ntz, id long, buy boolean, price double, range string, "
       "issued string, duration long, minVolume long, volume long, volumeEntered long, "
       "type struct<id string, name string>, location struct<id string, name string>")
DAY = dt.datetime(2016, 7, 15)


def order(minute, i, volume, price=5.0, item="34", buy=False, file="orders_34.json"):
    return (file, DAY + dt.timedelta(minutes=minute), i, buy, price, "region", None, 90, 1, volume, 100,
            None if item is None else (item, None), ("60004588", "Home"))


def test_versions_are_runs_of_unchanged_snapshots(spark):
    rows = [order(0, 1, 10), order(0, 2, 7), order(30, 1, 10), order(30, 1, 10),  # a repeated row
            order(60, 1, 9), order(60, 2, 7), order(90, 1, 10), order(90, 3, 1, item=None)]  # unusable file
    found = {(r.id, r.volume, r.valid_from.minute + 60 * r.valid_from.hour):
             r.valid_to and r.valid_to.minute + 60 * r.valid_to.hour
             for r in snapshots.order_versions(spark.createDataFrame(rows, RAW)).collect()}
    assert found == {(1, 10, 0): 60, (1, 9, 60): None, (2, 7, 0): 30, (2, 7, 60): None}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_every_snapshot_can_be_rebuilt(spark, data_root, tmp_folder, tables):
    landed_rows = spark.read.parquet(os.path.join(data_root, tables, "market_snapshots.parquet"))
    versions = jobs.store_order_versions(landed_rows, f"{tmp_folder}/versions", "run").cache()
    good = landed_rows.join(landed.usable_order_files(landed_rows), landed.FILE_KEY, "left_semi")
    flat = landed.flatten_orders(good, keep=tuple(landed.FILE_KEY)).distinct().collect()
    by_file = defaultdict(set)
    for r in flat:
        by_file[r.file_name, r.file_modified].add(tuple(r[c] for c in ("id", *snapshots.ORDER_VALUES)))
    files = random.Random(1).sample(sorted(by_file), 12)
    for name, time in files:
        rebuilt = snapshots.snapshot_at(versions, time).where(versions.file_name == name)
        assert {tuple(r) for r in rebuilt.select("id", *snapshots.ORDER_VALUES).collect()} == by_file[name, time]


def test_fills_count_every_unit_once(spark):
    # The file at minute 40 landed late and still holds the volume of minute 10.
    rows = [order(10, 1, 10), order(20, 1, 7, price=6.0), order(20, 1, 7, price=6.0), order(40, 1, 10),
            order(50, 1, 5, price=4.0), order(10, 2, 3), order(20, 2, 2), order(50, 3, 1)]
    found = snapshots.order_fills(spark.createDataFrame(rows, RAW)).collect()
    assert sorted((r.recorded.minute, r.units, r.value, r.orders) for r in found) == [
        (20, 4, 3 * 6.0 + 5.0, 2), (50, 2, 8.0, 1)]


def unit_by_unit(orders, tax):
    """Pairs single units, the cheapest with the best-paid one."""
    sides = defaultdict(list)
    for item, place, buy, price, volume in orders:
        sides[item, place, buy] += [price * (1 - tax) if buy else price] * volume
    found = {}
    for (item, start, buy), asks in sides.items():
        for (other, end, buys), bids in sides.items():
            if item == other and not buy and buys and start != end:
                pairs = [(a, b) for a, b in zip(sorted(asks), sorted(bids, reverse=True)) if b > a]
                if pairs:
                    found[item, start, end] = (len(pairs), sum(a for a, _ in pairs),
                                               sum(b - a for a, b in pairs))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_arbitrage_equals_pairing_units(spark, seed):
    rnd = random.Random(seed)
    # Item 1 holds most orders.
    orders = [(rnd.choice([1, 1, 1, 2, 3]), rnd.choice([10, 11, 12]), rnd.random() < 0.5,
               float(rnd.randint(8, 14)), rnd.randint(1, 9)) for _ in range(rnd.choice([6, 60, 400]))]
    book = spark.createDataFrame(orders, "type_id long, location_id long, buy boolean, price double, volume long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in arbitrage.station_arbitrage(book, 0.01).collect()}
    expected = unit_by_unit(orders, 0.01)
    assert found.keys() == expected.keys()
    for route, values in expected.items():
        assert found[route] == pytest.approx(values)
