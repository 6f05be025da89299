"""Transaction loads: the two new-row rules, reruns and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from bourse import schemas
from bourse.operators import ledger as led
from bourse.plans import jobs
from bourse.sources import sinks


def ledger_rows(spark, ids):
    t = dt.datetime(2016, 7, 15, 10, 0, 0)
    data = [(i, 9000 + i, 7, 1, 60004588, 34, 10, 5.25, t, "Client", "Home", "Item 34",
             "buy", "personal") for i in ids]
    return spark.createDataFrame(data, schemas.LEDGER)


def feed_rows(spark, ids, batch=1, fetched="2016-07-15 11:00:00"):
    """A made-up wallet feed: every attribute as text, mixed-case names."""
    data = [(batch, dt.datetime.fromisoformat(fetched), "2016-07-15 10:00:00", f" {i} ", "10",
             "Item 34", "34", "5.25", "7", "Client", "60004588", "Home", "buy", "personal",
             str(9000 + i), "1") for i in ids]
    cols = ("batch_id long, fetched_at timestamp_ntz, transactionDateTime string, "
            "transactionID string, quantity string, typeName string, typeID string, "
            "price string, clientID string, clientName string, stationID string, "
            "stationName string, transactionType string, transactionFor string, "
            "journalTransactionID string, clientTypeID string")
    return spark.createDataFrame(data, cols)


def ids(df):
    return sorted(r.transactionid for r in df.collect())


def test_both_rules_with_no_ledger(spark, tmp_folder):
    feed = feed_rows(spark, [101, 102, 103, 103])
    empty = spark.createDataFrame([], schemas.LEDGER)
    from bourse.sources.landed import parsed_feed
    parsed = parsed_feed(feed)
    assert ids(led.above_high_water_mark(parsed, empty)) == [101, 102, 103, 103]
    assert ids(led.unseen_transactions(parsed, empty)) == [101, 102, 103, 103]
    first = jobs.first_transaction_load(feed, f"{tmp_folder}/ledger", "first")
    assert ids(first) == [101, 102, 103, 103]


def test_high_water_mark_loses_late_rows_anti_join_keeps_them(spark):
    from bourse.sources.landed import parsed_feed
    parsed = parsed_feed(feed_rows(spark, [101, 102, 103, 103]))
    stored = ledger_rows(spark, [100, 102])
    assert ids(led.above_high_water_mark(parsed, stored)) == [103, 103]
    assert ids(led.unseen_transactions(parsed, stored)) == [101, 103, 103]
    assert ids(led.late_transactions(parsed, stored)) == [101]
    assert led.high_water_mark(stored).collect()[0].high_water_mark == 102
    empty = spark.createDataFrame([], schemas.LEDGER)
    assert led.high_water_mark(empty).collect()[0].high_water_mark == 0


def test_sync_rerun_and_restart_append_nothing(spark, tmp_folder):
    table = f"{tmp_folder}/ledger"
    sinks.overwrite_table(ledger_rows(spark, [100, 102]), table, "earlier")
    feed = feed_rows(spark, [101, 102, 103, 103])
    assert ids(jobs.sync_transactions(feed, table, "run-1")) == [101, 103, 103]
    # A restart of the same run finds its load committed and appends nothing more.
    assert ids(jobs.sync_transactions(feed, table, "run-1")) == [101, 103, 103]
    # A later run over the same feed has nothing new.
    assert ids(jobs.sync_transactions(feed, table, "run-2")) == []
    stored = sinks.read_table(spark, table, schemas.LEDGER)
    assert ids(stored) == [100, 101, 102, 103, 103]


def test_above_mark_load_rerun(spark, tmp_folder):
    table = f"{tmp_folder}/ledger"
    sinks.overwrite_table(ledger_rows(spark, [100, 102]), table, "earlier")
    from bourse.sources.landed import parsed_feed
    feed = parsed_feed(feed_rows(spark, [101, 102, 103, 103]), keep_batch=False)
    assert ids(jobs.append_above_mark(feed, table, "run-1")) == [103, 103]
    assert ids(jobs.append_above_mark(feed, table, "run-1")) == [103, 103]
    assert ids(jobs.append_above_mark(feed, table, "run-2")) == []


def test_bad_number_rejects_the_whole_batch(spark):
    from bourse.sources.landed import parsed_feed, rejected_feed_batches
    good = feed_rows(spark, [1, 2], batch=1)
    bad = feed_rows(spark, [3, 4], batch=2).withColumn(
        "quantity", F.when(F.col("transactionID") == " 4 ", "12 units").otherwise("1"))
    feed = good.unionByName(bad)
    assert ids(parsed_feed(feed)) == [1, 2]
    rej = rejected_feed_batches(feed).collect()
    assert [(r.batch_id, r.rows, r.bad_rows) for r in rej] == [(2, 2, 1)]


def test_first_seen_batches_keeps_earliest_batch_with_its_repeats(spark):
    from bourse.sources.landed import parsed_feed
    early = feed_rows(spark, [5, 5, 6], batch=2, fetched="2016-07-15 09:00:00")
    late = feed_rows(spark, [5, 7], batch=1, fetched="2016-07-15 10:00:00")
    kept = led.first_seen_batches(parsed_feed(early.unionByName(late)))
    assert sorted((r.transactionid, r.batch_id) for r in kept.collect()) == [
        (5, 2), (5, 2), (6, 2), (7, 1)]


def test_item_trade_summary_counts_stored_copies_once(spark):
    t = dt.datetime(2016, 7, 15, 10, 0, 0)
    rows = [(1, 1, 7, 1, 60004588, 34, 10, 5.0, t, "A", "Home", "Item", "buy", "personal"),
            (1, 1, 7, 1, 60004588, 34, 10, 5.0, t, "A", "Home", "Item", "buy", "personal"),
            (2, 2, 7, 1, 60004588, 34, 4, 6.0, t, "A", "Home", "Item", "sell", "personal"),
            (3, 3, 7, 1, 60004588, 35, 2, 9.0, t, "A", "Home", "Item", "sell", "personal")]
    summary = {r.type_id: r for r in led.item_trade_summary(
        spark.createDataFrame(rows, schemas.LEDGER)).collect()}
    r = summary[34]
    assert (r.units_bought, r.units_sold, r.value_bought, r.value_sold) == (10, 4, 50.0, 24.0)
    assert abs(r.realised_margin - 0.2) < 1e-12 and abs(r.matched_profit - 4.0) < 1e-12
    assert summary[35].units_bought is None and summary[35].realised_margin is None


def test_interrupted_load_is_not_taken_for_a_complete_one(spark, tmp_folder):
    import os

    import pytest

    table = f"{tmp_folder}/ledger"
    sinks.overwrite_table(ledger_rows(spark, [100]), table, "earlier")
    # A load folder without its commit marker, as an interrupted write leaves it.
    ledger_rows(spark, [101]).write.parquet(f"{table}/version=0/load=run-1")
    os.remove(f"{table}/version=0/load=run-1/_SUCCESS")
    with pytest.raises(RuntimeError, match="incomplete"):
        jobs.sync_transactions(feed_rows(spark, [101]), table, "run-1")


def test_fifo_profit_matches_sells_to_earliest_buys(spark):
    t = dt.datetime(2016, 7, 15, 10, 0, 0)

    def row(i, minutes, side, qty, price, item=34):
        return (i, i, 7, 1, 60004588, item, qty, price, t + dt.timedelta(minutes=minutes),
                "A", "Home", "Item", side, "personal")

    rows = [row(1, 0, "buy", 10, 5.0), row(1, 0, "buy", 10, 5.0),   # a stored copy
            row(2, 1, "buy", 10, 7.0), row(3, 2, "sell", 15, 8.0), row(4, 3, "sell", 10, 9.0),
            row(5, 0, "sell", 3, 2.0, item=35)]
    got = {r.type_id: r for r in led.fifo_trade_profit(
        spark.createDataFrame(rows, schemas.LEDGER)).collect()}
    r = got[34]
    # 20 units bought, 25 sold: the first 20 sold (15 at 8, 5 at 9) against both buys.
    assert (r.units_bought, r.units_sold, r.matched_units) == (20, 25, 20)
    assert (r.fifo_cost, r.fifo_revenue, r.fifo_profit) == (120.0, 165.0, 45.0)
    assert (got[35].matched_units, got[35].fifo_profit) == (0, 0.0)


def test_running_totals_match_brute_force_with_hot_group(spark):
    import random

    from bourse.operators.orderbook import running_totals_within

    rng = random.Random(3)
    rows = [(1 if i % 3 else rng.randint(2, 20), rng.randint(0, 500), i, rng.randint(1, 9))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, t long, i long, q long").repartition(12)
    got = {r.i: r.cum_q for r in running_totals_within(df, ["g"], ["t", "i"], ["q"]).collect()}
    expected, totals = {}, {}
    for g, t_, i, q in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        totals[g] = totals.get(g, 0) + q
        expected[i] = totals[g]
    assert got == expected


def test_replacing_a_table_keeps_earlier_loads_on_disk_but_out_of_reads(spark, tmp_folder):
    import os

    from bourse.plans import jobs
    from fixtures import history_df

    table = f"{tmp_folder}/history"
    jobs.load_history_table(history_df(spark), table, "run-1")
    replaced = jobs.load_history_table(history_df(spark).where("type_id = 34"), table, "run-2")
    assert {r.type_id for r in replaced.collect()} == {34}
    assert {r.type_id for r in sinks.read_table(spark, table, schemas.HISTORY).collect()} == {34}
    assert os.listdir(f"{table}/version=0") == ["load=run-1"]
    # A restart of the latest run reads the same table.
    again = jobs.load_history_table(history_df(spark).where("type_id = 34"), table, "run-2")
    assert again.count() == replaced.count()
