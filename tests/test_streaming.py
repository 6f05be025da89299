"""Streaming loads append each landed row once, across restarts."""

import datetime as dt
import os

from bourse import schemas
from bourse.sources import sinks
from bourse.streaming.loads import run_to_end, stream_order_snapshots, stream_transaction_sync
from test_ledger_jobs import feed_rows, ids, ledger_rows

RAW = ("file_name string, file_modified timestamp_ntz, id long, id_str string, href string, "
       "buy boolean, price double, range string, issued string, duration long, "
       "minVolume long, volume long, volumeEntered long, "
       "type struct<id string, name string>, location struct<id string, name string>")


def snapshot_rows(spark, file_name, modified, ids_and_types):
    m = dt.datetime.fromisoformat(modified)
    data = [(file_name, m, i, str(i), f"/o/{i}", False, 6.0, "region", "2016-07-15T11:30:00",
             90, 1, 5, 5, None if t is None else (t, "Item"), ("60004588", "Home"))
            for i, t in ids_and_types]
    return spark.createDataFrame(data, RAW)


def test_order_stream_skips_bad_files_and_restarts_cleanly(spark, tmp_folder):
    landing = os.path.join(tmp_folder, "landing")
    table, progress = os.path.join(tmp_folder, "orders"), os.path.join(tmp_folder, "progress")
    first = snapshot_rows(spark, "orders_34.json", "2016-07-15 11:56:30", [(1, " 34"), (2, "34")])
    bad = snapshot_rows(spark, "orders_35.json", "2016-07-15 11:56:40", [(3, "35"), (4, None)])
    first.unionByName(bad).coalesce(1).write.parquet(os.path.join(landing, "a"))
    run_to_end(stream_order_snapshots(spark, os.path.join(landing, "a"), table, progress))
    got = sinks.read_table(spark, table, schemas.ORDERS).collect()
    assert sorted(r.id for r in got) == [1, 2]
    assert {r.recorded for r in got} == {dt.datetime(2016, 7, 15, 11, 56)}
    # Restarting from the stream's own progress adds nothing.
    run_to_end(stream_order_snapshots(spark, os.path.join(landing, "a"), table, progress))
    assert len(sinks.read_table(spark, table, schemas.ORDERS).collect()) == 2
    # A new landed file is picked up on the next run.
    snapshot_rows(spark, "orders_34.json", "2016-07-15 12:26:30", [(1, "34")]).coalesce(1) \
        .write.mode("append").parquet(os.path.join(landing, "a"))
    run_to_end(stream_order_snapshots(spark, os.path.join(landing, "a"), table, progress))
    assert sorted(r.id for r in sinks.read_table(spark, table, schemas.ORDERS).collect()) == [
        1, 1, 2]


def test_feed_stream_appends_unseen_once(spark, tmp_folder):
    landing = os.path.join(tmp_folder, "feed")
    table, progress = os.path.join(tmp_folder, "ledger"), os.path.join(tmp_folder, "progress")
    sinks.overwrite_table(ledger_rows(spark, [100, 102]), table, "earlier")
    feed_rows(spark, [101, 102, 103, 103], batch=1).coalesce(1).write.parquet(landing)
    run_to_end(stream_transaction_sync(spark, landing, table, progress))
    later = feed_rows(spark, [103, 104], batch=2, fetched="2016-07-15 12:00:00")
    later.coalesce(1).write.mode("append").parquet(landing)
    run_to_end(stream_transaction_sync(spark, landing, table, progress))
    run_to_end(stream_transaction_sync(spark, landing, table, progress))
    appended = sinks.read_table(spark, table, schemas.LEDGER, exclude_load="earlier")
    assert ids(appended) == [101, 103, 103, 104]
