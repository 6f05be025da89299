"""Small reports against rows worked out by hand. All items, orders and files are made up."""

import datetime as dt
import os

import pytest
from fixtures import AS_OF, H, X, history_df, orders_df

from bourse import schemas
from bourse.__main__ import main
from bourse.functions import minutes_since, snapshot_time
from bourse.operators import history as hist
from bourse.operators import orderbook as ob
from bourse.operators import universe as uni
from bourse.operators import validation
from bourse.plans import catalog
from bourse.sources import files, sinks


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def names(spark):
    return spark.createDataFrame([(34, "Tin"), (36, "Zinc")], "typeID long, typeName string")


def test_pending_items_ignores_unfinished_copies(spark):
    watch = spark.createDataFrame([(34,), (35,)], "type_id long")
    landed = spark.createDataFrame(
        [("landing/history_34.json",), ("landing/orders_34.json.tmp",),
         ("landing/orders_35.json",), ("landing/history_350.json",)], "path string")
    assert rows(uni.pending_items(watch, landed)) == [(34, "orders"), (35, "history")]


def test_active_items_by_size_includes_the_bound(spark):
    landed = spark.createDataFrame(
        [("landing/history_34.json", 40960), ("landing/history_35.json", 40959),
         ("landing/history_36.json\n", 50000), ("landing/orders_37.json", 50000)],
        "path string, length long")
    assert rows(uni.active_items_by_size(landed)) == [(34, 40960)]


def test_first_items_by_number_not_text(spark):
    items = spark.createDataFrame([(100,), (9,), (20,)], "type_id long")
    assert [r.type_id for r in uni.first_items(items, 2).collect()] == [9, 20]


def test_liquidity_screen_excludes_the_bound_itself(spark, names):
    # Seven days before noon end at noon of 8 July, which leaves out the row of that midnight.
    # Means: item 34 (550 + 1000) / 2, items 35 and 36 250 each.
    found = uni.liquidity_screen(history_df(spark), names, AS_OF, min_value=250)
    assert [(r.type_id, r.typeName) for r in found.collect()] == [(34, "Tin")]
    assert found.first().volume_isk == 775
    both = uni.liquidity_screen(history_df(spark), names, AS_OF, min_value=249)
    assert sorted((r.type_id, r.typeName) for r in both.collect()) == [
        (34, "Tin"), (35, None), (36, "Zinc")]


def test_volume_averages_take_both_ends_of_the_window(spark):
    # The 30 days before 15 July start on 15 June; the day before, with 9000 units, is outside.
    found = {r.type_id: r for r in hist.volume_averages(history_df(spark, split=True), AS_OF)
             .collect()}
    assert found[34].volume == (100 + 200 + 300 + 400 + 1000) / 5
    assert found[36].lowVol is None and found[36].highVol is None


def test_hub_sell_orders_only_at_the_items_own_hub(spark):
    book = orders_df(spark, [(1, 34, False, 6.0, H, "region", "11:00:00"),
                             (2, 34, False, 7.0, H, "region", "11:00:00"),
                             (3, 34, False, 5.0, X, "region", "11:00:00"),
                             (4, 34, True, 4.0, H, "region", "11:00:00"),
                             (5, 35, False, 9.0, X, "region", "11:00:00")])
    assert sorted(r.id for r in ob.hub_sell_orders(book).collect()) == [1, 2, 5]


def test_crossed_books_include_equal_prices_of_the_newest_snapshot(spark):
    old = orders_df(spark, [(1, 34, False, 1.0, H, "region", "09:00:00"),
                            (2, 34, True, 2.0, H, "region", "09:00:00")], "10:00:00")
    new = orders_df(spark, [(1, 34, False, 3.0, H, "region", "09:00:00"),
                            (2, 34, True, 2.0, H, "region", "09:00:00"),
                            (3, 35, False, 5.0, H, "region", "09:00:00"),
                            (4, 35, True, 5.0, H, "region", "09:00:00")])
    assert rows(ob.crossed_books(old.unionByName(new), H)) == [(35, 5.0, 5.0, 0.0)]


def test_repeated_history_days(spark):
    days = [(34, "2016-07-15", 4.0, 6.0, 5.0, 1), (34, "2016-07-15", 4.0, 6.0, 5.5, 2),
            (34, "2016-07-14", 4.0, 6.0, 5.0, 1), (35, "2016-07-15", 4.0, 6.0, 5.0, 1)]
    assert rows(hist.repeated_history_days(history_df(spark, days))) == [
        (34, dt.date(2016, 7, 15), 2)]


def test_repeated_order_loads_compare_within_one_file(spark):
    time = dt.datetime(2016, 7, 15, 12)
    landed = spark.createDataFrame(
        [("orders_34.json", time, "1"), ("orders_34.json", time, "1"), ("orders_34.json", time, "2"),
         ("orders_35.json", time, "1")], "file_name string, file_modified timestamp_ntz, id string")
    assert rows(validation.repeated_order_loads(landed)) == [("orders_34.json", time, 3, 2)]


def test_times_do_not_follow_the_sessions_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # This half hour does not exist in Los Angeles.
        row = (spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:30:41.5' AS t")
               .select(snapshot_time("t").alias("minute"),
                       minutes_since("t", "2026-03-08 05:00:41.5").alias("later"),
                       minutes_since("t", "2026-03-07 02:30:11.5").alias("earlier")).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.minute == dt.datetime(2026, 3, 8, 2, 30)
    assert (row.later, row.earlier) == (150.0, -1440.5)


def test_damaged_files_are_listed_and_stop_a_load(spark, tmp_folder):
    day = ('{"date": "2016-07-14T00:00:00", "lowPrice": 1.0, "highPrice": 3.0, "avgPrice": 2.0, '
           '"volume": 5, "orderCount": 1}')
    texts = {"history_34.json": f'{{"items": [{day}]}}', "history_35.json": '{"items": []}'}
    warehouse, landing = (os.path.join(tmp_folder, name) for name in ("warehouse", "landing"))
    os.mkdir(landing)
    for name, text in texts.items():
        with open(os.path.join(landing, name), "w") as f:
            f.write(text)
    assert files.damaged_envelope_paths(spark, landing).isEmpty()
    catalog.load_landing_folder(spark, landing, warehouse)
    assert [r.type_id for r in files.read_history_json(spark, landing).collect()] == [34]

    with open(os.path.join(landing, "history_36.json"), "w") as f:
        f.write(f'{{"items": [{day}, {day[:40]}')  # deliberately cut off
    found = files.damaged_envelope_paths(spark, landing).collect()
    assert [r.file_name for r in found] == ["history_36.json"]
    with pytest.raises(Exception, match="damaged file: history_36.json"):
        catalog.load_landing_folder(spark, landing, warehouse)
    stored = catalog.Warehouse(warehouse).history
    assert [r.type_id for r in sinks.read_table(spark, stored, schemas.HISTORY).collect()] == [34]


def test_runner_asks_for_the_clock(capsys):
    with pytest.raises(SystemExit):
        main(["station_features", "--tables", "/data/landed"])
    assert "--as-of" in capsys.readouterr().err


def test_top_items_without_orders_needs_a_filled_book_of_a_ranked_item(spark, tmp_folder):
    # Item 37 is loaded. The book of 34 is empty, and 35 has one but is not among the 30-day top.
    days = [(37, "07-14", 2000), (34, "07-14", 1000), (35, "07-14", 500), (36, "07-14", 10),
            (36, "06-20", 100_000)]
    spark.createDataFrame(
        [(f"history_{item}.json", dt.datetime(2016, 7, 15), f"2016-{day}T00:00:00", 1.0, 1.0, 1.0, n, 1)
         for item, day, n in days],
        "file_name string, file_modified timestamp_ntz, date string, lowPrice double, highPrice double, "
        "avgPrice double, volume long, orderCount long").write.parquet(f"{tmp_folder}/price_days.parquet")
    spark.createDataFrame([(37, [(1,)]), (37, []), (34, []), (35, [(2,)])],
                          "type_id long, items array<struct<id: long>>"
                          ).write.parquet(f"{tmp_folder}/book_pages.parquet")
    found = catalog.top_items_without_orders(spark, tmp_folder, "2016-07-15 12:00:00", n=3)
    assert rows(found) == [(34, 2, True), (35, 3, False)]
