"""The traded value forecast and the ledger repair, on made-up histories and feeds."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from bourse import schemas
from bourse.operators import outlook
from bourse.plans import jobs
from bourse.sources import sinks
from fixtures import history_df
from test_ledger_jobs import feed_rows, ledger_rows

AS_OF = "2016-07-15 12:00:00"


def noisy_history(spark, items=150, days=120):
    """Every item trades around a level of its own, with gaps; item 0 stopped long ago, item 1 is
    worthless."""
    rnd, rows = random.Random(4), []
    for item in range(items):
        level = math.exp(rnd.gauss(12, 2)) * (item != 1)
        for back in range(1, days):
            if rnd.random() < 0.8 and (item or back > 60):
                price = level * math.exp(rnd.gauss(0, 1))
                day = dt.date(2016, 7, 15) - dt.timedelta(days=back)
                rows.append((item, day.isoformat(), price, price, price, 10))
    return history_df(spark, rows)


def test_forecast_beats_last_week_and_ignores_what_comes_later(spark):
    history = noisy_history(spark)
    found = {r.type_id: r for r in outlook.forecast_traded_value(history, AS_OF).collect()}
    assert len(found) == 150 and all(r.predicted > 0 and r.forecast > 0 for r in found.values())
    assert found[0].last_week is None and found[0].actual is None
    checked = [r for r in found.values() if r.last_week and r.actual]

    def error(name):
        return sum(abs(math.log(r[name] / r.actual)) for r in checked) / len(checked)
    assert error("predicted") < 0.9 * error("last_week")
    later = F.col("date") >= F.lit("2016-07-08").cast("date")
    changed = history.withColumn("volume_isk", F.when(later, F.lit(1.0)).otherwise(F.col("volume_isk")))
    again = {r.type_id: r.predicted for r in outlook.forecast_traded_value(changed, AS_OF).collect()}
    assert all(math.isclose(again[i], r.predicted) for i, r in found.items())


def test_forecast_without_a_past(spark):
    one = history_df(spark, [(5, "2016-07-02", 2.0, 2.0, 2.0, 3), (6, "2016-07-10", 2.0, 2.0, 2.0, 3)])
    rows = outlook.forecast_traded_value(one, AS_OF).collect()
    assert [r.type_id for r in rows] == [5] and rows[0].predicted > 0 and rows[0].forecast > 0
    assert outlook.forecast_traded_value(one.limit(0), AS_OF).collect() == []
    assert outlook.backtest_expected_profit(one.limit(0)).collect() == []


def test_repair_merges_keeps_and_sets_aside(spark, tmp_folder):
    table, aside = f"{tmp_folder}/ledger", f"{tmp_folder}/aside"
    sinks.append_table(ledger_rows(spark, [100, 100, 104]), table, "earlier")
    feed = feed_rows(spark, [100, 101, 102, 103, 103, 105], batch=1)
    name = next(c for c in feed.columns if c.lower() == "quantity")
    half = feed.where("transactionID = 102").withColumn(name, F.lit(None).cast("string"))
    other = feed.where("transactionID = 103").limit(1).withColumn(name, F.lit("77"))
    bad = feed.where("transactionID = 105").withColumn(name, F.lit("12 units"))
    received = feed.where("transactionID != 105").unionByName(half).unionByName(other).unionByName(bad)

    first = jobs.repair_ledger(received, table, aside, "run-1").collect()
    assert sorted(r.transactionid for r in first) == [100, 101, 102, 104]
    assert next(r for r in first if r.transactionid == 102).quantity is not None
    reasons = sorted((r.transactionid, r.reason) for r in
                     sinks.read_table(spark, aside, schemas.FEED_QUARANTINE).collect())
    assert reasons == [(103, "rows contradict each other: quantity")] * 3 + [(105, "does not parse: quantity")]
    assert sorted(map(repr, jobs.repair_ledger(received, table, aside, "run-2").collect())) == sorted(map(repr, first))
