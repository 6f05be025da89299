"""Plan shape: filters reach the scan, one history scan serves every horizon, and no
Python runs in the query plans."""

import os
import re

import pytest

from bourse.plans import catalog


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["station_features", "hub_feature_rows", "n_day_averages",
                                  "sorted_order_books", "parse_wallet_feed"])
def test_no_python_in_plans(spark, data_root, name):
    text = plan(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_history_filters_reach_the_scan(spark, data_root):
    df = catalog.n_day_averages(spark, os.path.join(data_root, "sf0.001"))
    text = plan(df)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "StringStartsWith(file_name,history_)" in text
    assert "GreaterThanOrEqual(date,2026-11-01)" in text


def test_order_scan_reads_only_needed_columns(spark, data_root):
    df = catalog.competing_order_counts(spark, os.path.join(data_root, "sf0.001"))
    text = plan(df)
    assert "href" not in text and "id_str" not in text


def test_stored_history_window_reaches_the_scan(spark, tmp_folder):
    from bourse import schemas
    from bourse.operators.history import trailing_window
    from bourse.plans import jobs
    from bourse.sources import sinks
    from fixtures import AS_OF, history_df

    table = f"{tmp_folder}/history"
    jobs.load_history_table(history_df(spark), table, "run")
    stored = sinks.read_table(spark, table, schemas.HISTORY)
    week = trailing_window(stored, AS_OF, 7)
    assert "GreaterThanOrEqual(date,2016-07-08)" in plan(week)
    assert sorted(r.date.isoformat() for r in week.collect()) == [
        "2016-07-10", "2016-07-14", "2016-07-14", "2016-07-15"]


def test_two_pass_newest_rows_equal_the_general_operator(spark, data_root):
    from bourse import schemas
    from bourse.operators.orderbook import latest_snapshot
    from bourse.sources import landed

    raw = landed.read_landed(spark, os.path.join(data_root, "odd"), "market_snapshots")
    fast = landed.latest_usable_order_rows(raw).select(*schemas.ORDER_COLUMNS)
    general = latest_snapshot(landed.usable_order_rows(raw)).select(*schemas.ORDER_COLUMNS)
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(
        map(tuple, general.collect()), key=repr)
    assert "market_snapshots" in plan(fast)
