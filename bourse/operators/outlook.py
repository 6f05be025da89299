"""Looking ahead from the price history: does expected profit come true, and what will trade next week?"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import BROKER_FEE, SALES_TAX, as_date, margin_after_fees
from bourse.functions.columns import limiting_volume
from bourse.session import materialize
from bourse.sources.landed import with_volume_split

MEASURES = ["lowPrice", "highPrice", "avgPrice", "lowVol", "highVol"]


def _daily_sums(history: DataFrame) -> DataFrame:
    """One row per item and date with the sum and count of every measure, so repeated rows keep
    their weight."""
    sums = [F.sum(F.col(m).cast("double")).alias(f"{m}_sum") for m in MEASURES]
    return (with_volume_split(history).where("type_id IS NOT NULL AND date IS NOT NULL")
            .groupBy("type_id", "date").agg(*sums, *[F.count(m).alias(f"{m}_n") for m in MEASURES]))


def _expected_profit(span: Window, fee: float, tax: float) -> Column:
    """Expected daily profit from the means over the days of ``span``; NULL if one is missing."""
    mean = {m: F.try_divide(F.sum(f"{m}_sum").over(span), F.sum(f"{m}_n").over(span)) for m in MEASURES}
    return (margin_after_fees(mean["highPrice"], mean["lowPrice"], fee, tax)
            * limiting_volume(mean["lowVol"], mean["highVol"]) * mean["avgPrice"])


def backtest_expected_profit(history: DataFrame, k: int = 10, days: int = 7, fee: float = BROKER_FEE,
                             tax: float = SALES_TAX) -> DataFrame:
    """For every past date, what the ``k`` items with the highest expected daily profit went on to earn.

    An item's profit comes from its history over ``days`` days up to the date (``expected``), and over
    as many after it (``earned``; an item without trades earns 0). ``earned_all`` is the same for all
    items, to tell whether the ranking helps. Dates too near either end of the history are left out.

    History is read once, into one row per item and day; the spans of all dates slide over those.
    """
    daily = materialize(_daily_sums(history))
    dates = daily.select("date").distinct()
    ends = dates.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if ends["first"] is None:
        inside = dates.limit(0)
    else:
        inside = dates.where(F.col("date").between(F.date_add(F.lit(ends["first"]), days),
                                                   F.date_sub(F.lit(ends["last"]), days)))
    # An item also counts on dates without trades of its own while it has some in the days before.
    by_day = Window.partitionBy("type_id").orderBy("date")
    upto = F.least(F.date_sub(F.lead("date").over(by_day), 1), F.date_add("date", days))
    filled = daily.withColumn("_upto", upto).withColumn("_day", F.explode(F.sequence("date", "_upto")))
    own = F.col("_day") == F.col("date")
    rows = filled.select("type_id", F.col("_day").alias("date"), F.unix_date("_day").alias("_n"),
                         *[F.when(own, F.col(f"{m}_{x}")).alias(f"{m}_{x}")
                           for m in MEASURES for x in ("sum", "n")])
    in_days = Window.partitionBy("type_id").orderBy("_n")
    profits = rows.select(
        "type_id", "date", _expected_profit(in_days.rangeBetween(-days, 0), fee, tax).alias("expected"),
        F.coalesce(_expected_profit(in_days.rangeBetween(1, days), fee, tax), F.lit(0.0)).alias("earned"))
    ranked = (profits.where("expected IS NOT NULL").join(inside, "date", "left_semi")
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy("date").orderBy(F.desc("expected"), "type_id"))))
    picked = F.col("_rank") <= k
    return ranked.groupBy("date").agg(
        F.count_if(picked).alias("picks"), F.avg(F.when(picked, F.col("expected"))).alias("expected"),
        F.avg(F.when(picked, F.col("earned"))).alias("earned"), F.avg("earned").alias("earned_all"))


#: How many weeks back a forecast looks, one mean for each, and the whole past as the last.
SPANS = (1, 4, 12)
SIGNALS = [f"weeks_{n}" for n in SPANS] + ["always"]


def _weeks(history: DataFrame, as_of) -> DataFrame:
    """Traded value per item and week before ``as_of``, numbered backwards from 0, with the logarithms
    of the means over the weeks before it. Week -1 is the coming one."""
    age = F.datediff(as_date(as_of), "date")
    weekly = (history.where((age > 0) & F.col("type_id").isNotNull())
              .withColumn("week", F.floor((age - 1) / 7).cast("int")).groupBy("type_id", "week")
              .agg(F.sum("volume_isk").alias("value"), F.count("volume_isk").alias("days")))
    # Every item gets the last week and the coming one, traded or not, to be forecast.
    ahead = weekly.select("type_id").distinct().select(
        "type_id", F.explode(F.array(F.lit(-1), F.lit(0))).alias("week"),
        F.lit(0.0).alias("value"), F.lit(0).cast("long").alias("days"))
    rows = weekly.unionByName(ahead).groupBy("type_id", "week").agg(
        F.sum("value").alias("value"), F.sum("days").alias("days"))
    before = Window.partitionBy("type_id").orderBy("week")

    def mean(first: int, last: int) -> Column:
        span = before.rangeBetween(first, last)
        return F.try_divide(F.sum("value").over(span), F.sum("days").over(span))

    means = [mean(1, n) for n in SPANS] + [mean(1, Window.unboundedFollowing)]
    return rows.select(
        "type_id", "week", F.try_divide("value", "days").alias("mean"), means[0].alias("week_before"),
        # Only a positive mean has a logarithm; the next longer span stands in for it.
        *[F.coalesce(*[F.when(m > 0, F.ln(m)) for m in means[i:]]).alias(name)
          for i, name in enumerate(SIGNALS)], (F.sum("days").over(before.rangeBetween(
              1, Window.unboundedFollowing)) > 0).alias("known"))


def _forecast(weeks: DataFrame, week: int) -> DataFrame:
    """The expected mean of ``week`` per item known before it, learnt from earlier weeks only."""
    target = weeks.where((F.col("week") == week) & F.col("known"))
    signals = VectorAssembler(inputCols=SIGNALS, outputCol="signals")
    past = weeks.where((F.col("week") > week) & (F.col("mean") > 0) & F.col("always").isNotNull())
    usual = past.agg(F.avg(F.ln("mean"))).first()[0]
    if usual is None:
        # Nothing to learn from: the item's own mean, or 1 if it never traded.
        return target.select("type_id", F.exp(F.coalesce("always", F.lit(0.0))).alias("forecast"))
    model = LinearRegression(featuresCol="signals", labelCol="label", regParam=1e-6, solver="normal").fit(
        signals.transform(past.withColumn("label", F.ln("mean"))))
    value = F.lit(float(model.intercept))
    for name, weight in zip(SIGNALS, model.coefficients):
        value = value + F.col(name) * float(weight)
    return target.select("type_id", F.exp(F.coalesce(value, F.lit(float(usual)))).alias("forecast"))


def forecast_traded_value(history: DataFrame, as_of) -> DataFrame:
    """Every item's mean daily traded value in the coming week, with a check on the past one.

    A linear model of logarithms weighs the item's means over the last week, month, quarter and all its
    past; its sums are taken over all items and weeks. ``forecast`` is learnt from the days before
    ``as_of``. ``predicted`` is what the same method said a week earlier, from the days before that
    only, to hold against ``actual``; ``last_week`` is the plain guess to beat.
    """
    weeks = materialize(_weeks(history, as_of))
    checked = weeks.where("week = 0 AND known").select(
        "type_id", F.col("week_before").alias("last_week"), F.col("mean").alias("actual"))
    return (checked.join(_forecast(weeks, 0).withColumnRenamed("forecast", "predicted"), "type_id")
            .join(_forecast(weeks, -1), "type_id"))
