"""Checks on landed data: repeated loads of order files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.sources.landed import FILE_KEY


def repeated_order_loads(market_snapshots: DataFrame) -> DataFrame:
    """Landed order files in which some order id occurs more than once, as after a rerun
    of the appending load; with the file's rows and distinct ids.

    Counting per (file, id) first keeps both steps partial aggregates, so a very large
    file never has to be held by one task.
    """
    per_id = market_snapshots.groupBy(*FILE_KEY, "id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy(*FILE_KEY)
        .agg(F.sum("n").alias("rows"), F.count("id").alias("distinct_ids"),
             F.max("n").alias("_most"))
        .where(F.col("_most") > 1)
        .drop("_most")
    )
