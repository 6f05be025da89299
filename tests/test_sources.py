"""Raw landed files: JSON history and orders, XML transactions, CSV staging, id lists."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from bourse import schemas
from bourse.plans import jobs
from bourse.sources import files, sinks


def write(folder, name, text, mtime=None):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        stamp = mtime.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
    return path


HISTORY_DAY = {"date": "2016-07-15T00:00:00", "lowPrice": 4.0, "highPrice": 6.0,
               "avgPrice": 5.5, "volume": 100, "volume_str": "100", "orderCount": 3,
               "orderCount_str": "3"}


def order(i, type_id="34", location="60004588", buy=False, price=6.0):
    return {"id": i, "id_str": str(i), "href": f"orders/{i}", "buy": buy, "price": price,
            "range": "region", "issued": "2016-07-15T11:30:00", "duration": 90,
            "minVolume": 1, "volume": 40, "volumeEntered": 50,
            "type": None if type_id is None else {"id": type_id, "name": f"Item {type_id}"},
            "location": {"id": location, "name": "Home"}}


def test_history_json_id_from_name_and_recorded_minute(spark, tmp_folder):
    write(tmp_folder, "history_34.json", json.dumps({"items": [HISTORY_DAY]}),
          dt.datetime(2016, 7, 15, 11, 59, 59))
    write(tmp_folder, "history_35.json", json.dumps({"items": []}))
    write(tmp_folder, "history_34 (1).json", json.dumps({"items": [HISTORY_DAY]}))
    write(tmp_folder, "notes.txt", "not a payload")
    rows = files.read_history_json(spark, tmp_folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.type_id, r.date, r.volume_isk) == (34, dt.date(2016, 7, 15), 550.0)
    assert r.recorded == dt.datetime(2016, 7, 15, 11, 59)


def test_files_without_bytes_are_damaged(spark, tmp_folder):
    write(tmp_folder, "history_34.json", json.dumps({"items": [HISTORY_DAY]}))
    write(tmp_folder, "history_35 (1+).json", json.dumps({"items": []}))
    write(tmp_folder, "history_36.json", "")
    write(tmp_folder, "a + b%20é.json", "")
    write(tmp_folder, "notes.txt", "")
    damaged = files.damaged_envelope_paths(spark, tmp_folder).collect()
    assert sorted(r.file_name for r in damaged) == ["a + b%20é.json", "history_36.json"]
    with pytest.raises(Exception, match="damaged file: history_36.json"):
        files.read_history_json(spark, tmp_folder).collect()
    sound = os.path.join(tmp_folder, "sound")
    os.mkdir(sound)
    write(sound, "34.json", json.dumps({"items": [order(1)]}))
    assert files.read_order_envelopes(spark, sound, sound).count() == 2
    write(sound, "35.json", "")
    with pytest.raises(Exception, match="damaged file: 35.json"):
        files.read_order_envelopes(spark, sound, sound).collect()


def test_item_documents_without_bytes_are_damaged(spark, tmp_folder):
    for item, text in ((34, json.dumps({"items": [HISTORY_DAY]})), (35, ""), (36, "\n")):
        os.mkdir(os.path.join(tmp_folder, f"type_id={item}"))
        write(tmp_folder, f"type_id={item}/part-0.txt", text)
    write(tmp_folder, "_SUCCESS", "")
    found = files.read_item_documents(spark, tmp_folder, schemas.HISTORY_ENVELOPE).collect()
    assert sorted((r.type_id, r.damaged, r["items"] is None) for r in found) == [
        (34, False, False), (35, True, True), (36, True, True)]


def test_recorded_is_utc_in_any_session_time_zone(spark, tmp_folder):
    write(tmp_folder, "history_34.json", json.dumps({"items": [HISTORY_DAY]}),
          dt.datetime(2016, 7, 15, 11, 59, 59))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = files.read_history_json(spark, tmp_folder).collect()
        listed = files.landed_listing(spark, tmp_folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows[0].recorded == dt.datetime(2016, 7, 15, 11, 59)
    assert listed[0].modification_time == dt.datetime(2016, 7, 15, 11, 59, 59)


def test_history_by_region_layout_adds_volume_split(spark, tmp_folder):
    os.makedirs(os.path.join(tmp_folder, "10000030"))
    write(os.path.join(tmp_folder, "10000030"), "34.json", json.dumps({"items": [HISTORY_DAY]}))
    r = files.read_history_by_region(spark, tmp_folder, 10000030).collect()[0]
    assert (r.type_id, r.highVol, r.lowVol) == (34, 75.0, 25.0)


def test_order_files_bad_row_or_bad_json_drop_the_whole_file(spark, tmp_folder):
    write(tmp_folder, "orders_34.json", json.dumps([order(1), order(2, " 34 ")]))
    write(tmp_folder, "orders_35.json", json.dumps([order(3, "35"), order(4, None)]))
    write(tmp_folder, "orders_36.json", json.dumps([order(5, "36")])[:-10])
    write(tmp_folder, "orders_37.json", "[]")
    rows = files.read_orders_json(spark, tmp_folder).collect()
    assert sorted((r.id, r.type_id, r.location_id) for r in rows) == [
        (1, 34, 60004588), (2, 34, 60004588)]
    rejected = {r.file_name for r in files.rejected_order_paths(spark, tmp_folder).collect()}
    assert rejected == {"orders_35.json", "orders_36.json"}


def test_order_envelopes_stack_both_sides(spark, tmp_folder):
    buys, sells = os.path.join(tmp_folder, "buy"), os.path.join(tmp_folder, "sell")
    os.makedirs(buys)
    os.makedirs(sells)
    write(buys, "34.json", json.dumps({"items": [order(1, buy=True, price=5.0)]}))
    write(sells, "34.json", json.dumps({"items": [order(2), order(3, price=7.0)]}))
    book = files.project_order_book(files.read_order_envelopes(spark, buys, sells))
    assert book.columns == schemas.HUB_ORDER_COLUMNS
    assert sorted((r.id, r.buy) for r in book.collect()) == [(1, True), (2, False), (3, False)]


def test_transactions_xml_lower_cases_and_casts(spark, tmp_folder):
    # Made-up wallet rows for the test.
    write(tmp_folder, "wallet.xml", """<result><rowset>
  <row transactionID="101" journalTransactionID="9001" clientID="7" clientTypeID="1"
       stationID="60004588" typeID="34" quantity="10" price="5.25" clientName="A B"
       transactionDateTime="2016-07-15 10:00:00" extraNote="kept"/>
  <row transactionID="102" journalTransactionID="9002" clientID="8" clientTypeID="1"
       stationID="60004588" typeID="34" quantity="2" price="6" clientName="C"
       transactionDateTime="2016-07-15 10:05:00" extraNote="x"/>
</rowset></result>""")
    raw = files.read_transactions_xml(spark, tmp_folder)
    assert "transactionid" in raw.columns and "extranote" in raw.columns
    typed = files.cast_transaction_numbers(raw)
    rows = sorted(typed.collect(), key=lambda r: r.transactionid)
    assert [(r.transactionid, r.quantity, r.price) for r in rows] == [(101, 10, 5.25),
                                                                      (102, 2, 6.0)]
    assert rows[0].transactiondatetime == dt.datetime(2016, 7, 15, 10, 0)


def test_ledger_csv_round_trip_keeps_nulls_blanks_and_repeats(spark, tmp_folder):
    t = dt.datetime(2016, 7, 15, 10, 0, 0, 123000)
    # Made-up ledger rows: a NULL name, quotes, a comma, blanks, non-ASCII text, a repeat.
    base = [(1, 2, 3, 4, 5, 6, 7, 1.1, t, None, "Home, \"Main\"", " Ärger ", "buy", ""),
            (9, 2, 3, 4, 5, 6, 7, 0.1 + 0.2, t, "x", "y", "z", "sell", "corp")]
    ledger = spark.createDataFrame(base + base[:1], schemas.LEDGER)
    back = jobs.export_ledger_csv(ledger, os.path.join(tmp_folder, "csv"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, ledger.collect()), key=repr)


def test_item_csv_with_blank_header_and_id_list(spark, tmp_folder):
    wl = spark.createDataFrame([(34, 1234567.123456789, "Item, 34"), (35, 2.5e9, " padded ")],
                               schemas.WATCHLIST)
    folder = os.path.join(tmp_folder, "list")
    (wl.select("type_id", F.col("volume_isk").alias(" volume_isk"),
              F.col("typeName").alias(" typeName")).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    assert spark.read.text(folder).where("value = 'type_id, volume_isk, typeName'").count() >= 1
    back = files.read_item_csv(spark, folder, schemas.WATCHLIST)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, wl.collect()),
                                                                   key=repr)
    ids_folder = os.path.join(tmp_folder, "ids")
    sinks.write_id_list(wl, ids_folder)
    assert sorted(r.type_id for r in files.read_id_list(spark, ids_folder).collect()) == [34, 35]


def test_land_orders_by_item_round_trip(spark, tmp_folder):
    from fixtures import orders_df
    orders = orders_df(spark).withColumn("issued", F.when(F.col("id") == 3, None)
                                         .otherwise(F.col("issued")))
    folder = os.path.join(tmp_folder, "landed")
    counts = {r.type_id: r.rows for r in jobs.land_orders_by_item(orders, folder).collect()}
    assert counts == {34: 6, 35: 1, 38: 2, 39: 1}
    back = jobs.read_landed_orders(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, orders.collect()), key=repr)


def test_landed_listing_sees_empty_order_files(spark, tmp_folder):
    write(tmp_folder, "orders_34.json", "[]")
    write(tmp_folder, "history_34.json", json.dumps({"items": [HISTORY_DAY]}))
    listing = files.landed_listing(spark, tmp_folder)
    lengths = {os.path.basename(r.path): r.length for r in listing.collect()}
    assert lengths["orders_34.json"] == 2


def test_station_load_from_a_landing_folder_is_restart_safe(spark, tmp_folder):
    landing = os.path.join(tmp_folder, "landing")
    os.makedirs(landing)
    write(landing, "history_34.json", json.dumps({"items": [HISTORY_DAY]}))
    write(landing, "orders_34.json", json.dumps([order(1), order(2, " 34 ")]))
    write(landing, "orders_35.json", json.dumps([order(3, "35"), order(4, None)]))
    xml_folder = os.path.join(tmp_folder, "wallet")
    os.makedirs(xml_folder)
    # Made-up wallet rows for the test.
    write(xml_folder, "wallet.xml", """<result><rowset>
  <row transactionID="101" journalTransactionID="9001" clientID="7" clientTypeID="1"
       stationID="60004588" typeID="34" quantity="10" price="5.25"
       transactionDateTime="2016-07-15 10:00:00"/>
</rowset></result>""")
    wh = jobs.Warehouse(os.path.join(tmp_folder, "wh"))
    first = {r.table_name: r.rows_written for r in jobs.load_landing_folder(
        spark, landing, wh, "run-1", transactions_xml=xml_folder).collect()}
    assert first == {"history": 1, "orders": 2, "transactions": 1}
    again = {r.table_name: r.rows_written for r in jobs.load_landing_folder(
        spark, landing, wh, "run-1", transactions_xml=xml_folder).collect()}
    assert again == first
    stored = sinks.read_table(spark, wh.orders, schemas.ORDERS).collect()
    assert sorted(r.id for r in stored) == [1, 2]
    ledger = sinks.read_table(spark, wh.transactions, schemas.LEDGER).collect()
    assert [(r.transactionid, r.clientname) for r in ledger] == [(101, None)]


def test_hub_load_from_landed_files(spark, tmp_folder):
    hist = os.path.join(tmp_folder, "history", "10000030")
    buys, sells = os.path.join(tmp_folder, "buy"), os.path.join(tmp_folder, "sell")
    for folder in (hist, buys, sells):
        os.makedirs(folder)
    day = dict(HISTORY_DAY, date="2016-07-14T00:00:00")
    write(hist, "34.json", json.dumps({"items": [day]}))
    write(hist, "35.json", json.dumps({"items": [dict(day, volume=1)]}))
    write(buys, "34.json", json.dumps({"items": [order(1, buy=True, price=5.0)]}))
    write(sells, "34.json", json.dumps({"items": [order(3, price=7.0), order(2)]}))
    write(sells, "35.json", json.dumps({"items": [order(4, "35")]}))
    names = spark.createDataFrame([(34, "Item 34")], "typeID long, typeName string")
    wh = jobs.Warehouse(os.path.join(tmp_folder, "wh"))
    stored = jobs.load_hub_landing(spark, os.path.join(tmp_folder, "history"), 10000030,
                                   buys, sells, names, wh, "2016-07-15 12:00:00", n=1)
    rows = sorted(stored.collect(), key=lambda r: r.price)
    assert [(r.id, r.type_id, r.type_name, r.station_id) for r in rows] == [
        (1, 34, "Item 34", 60004588), (2, 34, "Item 34", 60004588),
        (3, 34, "Item 34", 60004588)]


def test_replacement_always_takes_the_new_rows(spark, tmp_folder):
    table = os.path.join(tmp_folder, "numbers")
    for top in (3, 5):
        sinks.overwrite_table(spark.range(top), table, "same-name")
        assert sinks.read_table(spark, table, spark.range(1).schema).count() == top
    assert sinks.append_table(spark.range(2), table, "run")
    assert not sinks.append_table(spark.range(2), table, "run")
    assert sinks.read_table(spark, table, spark.range(1).schema).count() == 7


def test_ids_parse_only_as_whole_numbers(spark):
    from bourse.functions.columns import whole_number
    texts = [" 42 ", "12.5", "3 4", "1e3", "", "7"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number("t"))
    assert [r[0] for r in rows.collect()] == [42, None, None, None, None, 7]


def test_orders_land_in_one_file_per_item_and_task(spark, tmp_folder):
    minute = dt.datetime(2016, 7, 15, 11, 59)
    rows = [(i % 3 if i % 7 else None, i, minute if i % 2 else None, 'a "quoted"\nline') for i in range(40)]
    df = spark.createDataFrame(rows, "type_id long, id long, recorded timestamp_ntz, type_name string")
    sinks.write_json_by_item(df, f"{tmp_folder}/landed")
    back = (spark.read.schema(df.schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(f"{tmp_folder}/landed").select(*df.columns))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert set(os.listdir(f"{tmp_folder}/landed")) == {
        "_SUCCESS", "type_id=0", "type_id=1", "type_id=2", "type_id=__HIVE_DEFAULT_PARTITION__"}
    # Hadoop keeps a checksum beside each file that it writes, and starts processes for both.
    assert not [f for _, _, files in os.walk(tmp_folder) for f in files if f.endswith(".crc")]
    with pytest.raises(FileExistsError):
        sinks.write_json_by_item(df, f"{tmp_folder}/landed")


def test_files_are_listed_once(spark, tmp_folder, monkeypatch):
    for item, text in ((1, '{"items": []}'), (2, "")):
        os.makedirs(f"{tmp_folder}/type_id={item}")
        with open(f"{tmp_folder}/type_id={item}/a b.json", "w") as out:
            out.write(text)
    monkeypatch.setattr(type(spark.read), "format", lambda *_: pytest.fail("the folder is listed again"))
    found = files.read_item_documents(spark, tmp_folder, schemas.HISTORY_ENVELOPE).collect()
    assert sorted((r.type_id, r.damaged) for r in found) == [(1, False), (2, True)]
