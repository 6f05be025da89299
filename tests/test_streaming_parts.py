"""Streams whose input arrives in parts: landed files and feed batches are still judged whole, and
input that was already processed adds nothing."""

import os

import pytest
from pyspark.sql import functions as F

from bourse import schemas
from bourse.operators import ledger as led
from bourse.operators.market_making import snapshot_quotes, trade_windows
from bourse.sources import landed, sinks
from bourse.streaming.trade_windows import stream_trade_windows
from bourse.streaming.loads import (landed_stream, run_to_end, start_loading, stream_order_snapshots,
                                    stream_transaction_sync, streamed_transactions)
from compare import bag_diff
from test_snapshots import RAW, order


def bag(df):
    return [tuple(r) for r in df.collect()]


def in_parts(df, folder):
    """Writes the rows dealt over four files, so that landed files and feed batches are split."""
    df.repartition(4, F.rand(3)).write.parquet(folder)
    return folder


@pytest.mark.parametrize("by_file", [True, False])
def test_orders_in_parts_equal_the_batch_load(spark, data_root, tmp_folder, by_file):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "market_snapshots.parquet"))
    in_parts(rows, f"{tmp_folder}/landed")
    table = f"{tmp_folder}/orders"
    # The folder of files is matched by name, or its files one by one.
    source = (f"{tmp_folder}/landed", "*.parquet") if by_file else (tmp_folder, "landed")
    expected = bag(landed.usable_order_rows(rows).select(*schemas.ORDER_COLUMNS))
    for progress in ("first", "first", "replay"):
        run_to_end(stream_order_snapshots(spark, source[0], table, f"{tmp_folder}/{progress}",
                                          pattern=source[1], max_files=1 if by_file else None))
        assert bag_diff(bag(sinks.read_table(spark, table, schemas.ORDERS)), expected) == []


def test_transactions_in_parts_equal_the_batch_sync(spark, data_root, tmp_folder):
    feed, ledger = (spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet"))
                    for name in ("wallet_feed", "wallet_ledger"))
    in_parts(feed, f"{tmp_folder}/landed")
    table = f"{tmp_folder}/ledger"
    sinks.append_table(ledger.select(*schemas.LEDGER_COLUMNS), table, "earlier")
    expected = bag(led.unseen_transactions(led.first_seen_batches(landed.parsed_feed(feed)), ledger)
                   .select(*schemas.LEDGER_COLUMNS))
    for progress in ("first", "first", "replay"):
        run_to_end(stream_transaction_sync(spark, f"{tmp_folder}/landed", table,
                                           f"{tmp_folder}/{progress}", max_files=1))
        assert bag_diff(bag(streamed_transactions(spark, table)), expected) == []
        assert sinks.read_table(spark, table, schemas.LEDGER).count() == ledger.count() + len(expected)


def test_windows_do_not_depend_on_how_files_arrive(spark, data_root, tmp_folder):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "market_snapshots.parquet"))
    in_parts(rows, f"{tmp_folder}/landed")
    station = rows.where("NOT buy").groupBy("location.id").count().orderBy(F.desc("count")).first()["id"]
    good = rows.join(landed.usable_order_files(rows), landed.FILE_KEY, "left_semi")
    expected = bag(trade_windows(snapshot_quotes(landed.flatten_orders(good, keep=("file_modified",)), int(station))))
    assert expected
    for progress in ("first", "first", "replay"):
        run_to_end(stream_trade_windows(spark, f"{tmp_folder}/landed", f"{tmp_folder}/windows",
                                        f"{tmp_folder}/{progress}", int(station), max_files=1))
        assert bag_diff(bag(sinks.read_table(spark, f"{tmp_folder}/windows", schemas.TRADE_WINDOWS)), expected) == []


def test_batches_are_not_cached(spark, tmp_folder):
    spark.range(5).write.parquet(f"{tmp_folder}/landed")
    levels = []
    run_to_end(start_loading(landed_stream(spark, f"{tmp_folder}/landed", "*.parquet", None),
                             lambda rows, load_id: levels.append((rows.storageLevel.useMemory, rows.count())),
                             f"{tmp_folder}/progress", True))
    assert levels == [(False, 5)]


def test_rows_are_not_dealt_by_their_input_file(spark, tmp_folder, monkeypatch):
    in_parts(spark.createDataFrame([order(minute, i, 10) for minute in (0, 30) for i in range(9)], RAW),
             f"{tmp_folder}/landed")
    plans, append = [], sinks.append_table

    def noted(df, table, load_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return append(df, table, load_id)

    monkeypatch.setattr(sinks, "append_table", noted)
    run_to_end(stream_order_snapshots(spark, f"{tmp_folder}/landed", f"{tmp_folder}/orders", f"{tmp_folder}/progress"))
    assert len(plans) == 2 and "hashpartitioning(source_file" not in plans[-1]
