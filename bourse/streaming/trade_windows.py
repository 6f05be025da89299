"""The table of trade windows, kept current while order files land.

The stream stores the best prices at the station per landed file and item. Taking the lowest and the
highest price again over any parts of a file gives the same result in any order and any number of
times. So the windows, which follow from the stored prices alone, depend neither on how the input is
cut and ordered, nor on restarts and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse import schemas
from bourse.functions import BROKER_FEE, SALES_TAX, whole_number
from bourse.operators.market_making import SNAPSHOT, snapshot_quotes, trade_windows
from bourse.operators.orderbook import DEFAULT_STATION
from bourse.session import materialize
from bourse.sources import sinks
from bourse.sources.landed import FILE_KEY
from bourse.streaming.loads import landed_stream, start_loading


def file_quotes(market_snapshots: DataFrame, station: int) -> DataFrame:
    """Best prices at the station per landed file and item. Rows without a usable item, which spoil
    their whole file, give a row without an item."""
    orders = market_snapshots.select(
        "file_name", F.col("file_modified").cast("timestamp_ntz").alias("file_modified"), "buy", "price",
        "range", whole_number("type.id").alias("type_id"), whole_number("location.id").alias("location_id"))
    return snapshot_quotes(orders, station, (*FILE_KEY, "type_id"))


def stream_trade_windows(spark: SparkSession, folder: str, windows_table: str, checkpoint: str,
                         station: int = DEFAULT_STATION, fee: float = BROKER_FEE, tax: float = SALES_TAX,
                         pattern: str = "*.parquet", max_files: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Stream landed order snapshot rows and keep ``windows_table`` current.

    Each micro-batch works out anew the windows of the items in its files. The prices stand in the
    table ``<windows_table>_quotes``. A landed file with any unusable row counts for nothing, also if
    that row arrives later than the others.
    """
    quotes_table = f"{windows_table.rstrip('/')}_quotes"

    def load(rows: DataFrame, load_id: str) -> None:
        session = rows.sparkSession
        arrived = materialize(file_quotes(rows, station))
        files = arrived.select(*FILE_KEY).distinct()
        before = sinks.read_table(session, quotes_table, schemas.FILE_QUOTES)
        sinks.append_table(arrived.subtract(before.join(files, FILE_KEY, "left_semi")), quotes_table, load_id)

        quotes = sinks.read_table(session, quotes_table, schemas.FILE_QUOTES)
        touched = materialize(quotes.join(files, FILE_KEY, "left_semi").where("type_id IS NOT NULL")
                              .select("type_id").distinct())
        unusable = quotes.where("type_id IS NULL").select(*FILE_KEY)
        usable = quotes.join(touched, "type_id", "left_semi").join(unusable, FILE_KEY, "left_anti")
        best = usable.groupBy(*SNAPSHOT).agg(F.min("min_sell").alias("min_sell"), F.max("max_buy").alias("max_buy"))
        due = materialize(trade_windows(best, fee, tax))

        windows = sinks.read_table(session, windows_table, schemas.TRADE_WINDOWS)
        held = windows.join(touched, "type_id", "left_semi")
        if not (held.exceptAll(due).isEmpty() and due.exceptAll(held).isEmpty()):
            others = windows.join(touched, "type_id", "left_anti")
            sinks.overwrite_table(others.unionByName(due), windows_table, load_id)

    return start_loading(landed_stream(spark, folder, pattern, max_files), load, checkpoint, available_now)
