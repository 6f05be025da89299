"""Streaming forms of the two appending loads.

Both read landed files as a file stream and bring a stored table up to date with every micro-batch.
What a micro-batch changes follows from the tables, not from the stream's own progress: every row is
stored with the input file that brought it. A restart, a replay with a new progress folder and input
that arrives again therefore add nothing.

A landed order file, or a batch of the feed, is judged whole even if its rows arrive in several input
files. If a late part shows that stored rows must go, the table is replaced by one without them. That
writes the whole table, but only then.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bourse import schemas
from bourse.operators import ledger as led
from bourse.session import materialize
from bourse.sources import landed, sinks

#: The input file that brought a row.
SOURCE = ["source_file", "source_modified"]
_SOURCE_FIELDS = [T.StructField("source_file", T.StringType()),
                  T.StructField("source_modified", T.TimestampType())]


def _load_id(checkpoint: str, epoch_id: int) -> str:
    """Named by the stream's progress folder too: another folder counts from 0 again."""
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]
    return f"stream-{stream}-{epoch_id:010d}"


def landed_stream(spark: SparkSession, folder: str, pattern: str, max_files: int | None
            ) -> DataFrame:
    """Rows of the Parquet files in ``folder`` that match the glob ``pattern``, with their file. A
    match can also be a folder of files."""
    # In braces even a plain name is a glob, and Spark streams a single file by a glob only.
    path = f"{folder.rstrip('/')}/{{{pattern}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select("*", F.col("_metadata.file_path").alias(SOURCE[0]),
                                       F.col("_metadata.file_modification_time").alias(SOURCE[1]))


def _taken(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Those of a micro-batch's input files that brought stored rows before.

    Meant to be broadcast, with one small row per file: if rows were dealt by their file, one task
    would get all rows of a file, however large it is.
    """
    # The bounds let the Parquet reader skip what other files brought.
    first, last = files.agg(F.min(SOURCE[1]), F.max(SOURCE[1])).first()
    taken = stored.where(F.col(SOURCE[1]).between(F.lit(first), F.lit(last))).select(*SOURCE).distinct()
    return materialize(taken.join(F.broadcast(files.select(*SOURCE).distinct()), SOURCE, "left_semi"))


def start_loading(stream: DataFrame, load, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Calls ``load`` with the rows and the load id of every micro-batch that has rows.

    The rows are not cached, as they take many times more room than their files. Each use reads the
    files again.
    """
    def loaded(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            load(batch, _load_id(checkpoint, epoch_id))

    writer = stream.writeStream.foreachBatch(loaded).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_order_snapshots(spark: SparkSession, folder: str, orders_table: str,
                           checkpoint: str, pattern: str = "*.parquet",
                           max_files: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Stream landed order snapshot rows into the stored orders table.

    A landed file with any unusable row gives no rows, also if that row arrives later than the
    others. Its name and time stand in the table ``<orders_table>_rejected``.
    """
    rejected_table = f"{orders_table.rstrip('/')}_rejected"

    def load(rows: DataFrame, load_id: str) -> None:
        session = rows.sparkSession
        key = T.StructType([rows.schema[c] for c in landed.FILE_KEY])
        stored = sinks.read_table(session, orders_table, T.StructType(
            [*schemas.ORDERS.fields, *key.fields, *_SOURCE_FIELDS]))
        # One row per input file and unusable landed file in it.
        seen = materialize(rows.select(*SOURCE, F.when(landed.unusable_order_row(), F.struct(*landed.FILE_KEY))
                                       .alias("unusable")).distinct())
        taken = _taken(seen, stored)
        unusable = (seen.where("unusable IS NOT NULL").join(F.broadcast(taken), SOURCE, "left_anti")
                    .select("unusable.*").distinct())
        sinks.append_table(unusable, rejected_table, load_id)
        rejected = sinks.read_table(session, rejected_table, key)
        fresh = rows.join(F.broadcast(taken), SOURCE, "left_anti")
        usable = landed.flatten_orders(fresh.join(rejected, landed.FILE_KEY, "left_anti"),
                                       with_recorded=True, keep=(*landed.FILE_KEY, *SOURCE))
        if stored.join(unusable, landed.FILE_KEY, "left_semi").isEmpty():
            sinks.append_table(usable, orders_table, load_id)
        else:
            remaining = stored.join(unusable, landed.FILE_KEY, "left_anti")
            sinks.overwrite_table(remaining.unionByName(usable), orders_table, load_id)

    return start_loading(landed_stream(spark, folder, pattern, max_files), load, checkpoint, available_now)


def stream_transaction_sync(spark: SparkSession, folder: str, ledger_table: str,
                            checkpoint: str, pattern: str = "*.parquet",
                            max_files: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Stream wallet feed batches into the ledger, appending unseen transactions once.

    A feed batch with a bad number is rejected whole, and a transaction comes from the earliest
    accepted batch that carries it (by fetch time, then batch id), whatever the order in which their
    rows arrive. The rows received so far stand in the table ``<ledger_table>_received``; each
    micro-batch settles the transactions that it touches anew. Transactions that other loads stored
    are never changed. :func:`streamed_transactions` reads what the stream added.
    """
    received_table = f"{ledger_table.rstrip('/')}_received"

    def load(rows: DataFrame, load_id: str) -> None:
        session = rows.sparkSession
        typed = landed.feed_with_checks(rows, keep=tuple(SOURCE))
        arrived = materialize(typed.select(*SOURCE, "batch_id", "transactionid", "bad").distinct())
        before = sinks.read_table(session, received_table, typed.schema)
        fresh = typed.join(F.broadcast(_taken(arrived, before)), SOURCE, "left_anti")
        sinks.append_table(fresh, received_table, load_id)
        received = sinks.read_table(session, received_table, typed.schema)
        rejected = received.where("bad").select("batch_id").distinct()
        # A batch found to be bad also gives up what its earlier parts had brought.
        lost = received.join(arrived.where("bad").select("batch_id"), "batch_id", "left_semi")
        touched = arrived.select("transactionid").union(lost.select("transactionid")).distinct()
        accepted = received.join(touched, "transactionid", "left_semi").join(
            rejected, "batch_id", "left_anti")

        ledger = sinks.read_table(session, ledger_table, STREAMED_LEDGER)
        others, streamed = ledger.where("batch_id IS NULL"), ledger.where("batch_id IS NOT NULL")
        due = led.unseen_transactions(led.first_seen_batches(accepted), others).select(*ledger.columns)
        held = streamed.join(touched, "transactionid", "left_semi")
        if held.exceptAll(due).isEmpty():
            sinks.append_table(due.exceptAll(held), ledger_table, load_id)
        else:
            rest = others.unionByName(streamed.join(touched, "transactionid", "left_anti"))
            sinks.overwrite_table(rest.unionByName(due), ledger_table, load_id)

    return start_loading(landed_stream(spark, folder, pattern, max_files), load, checkpoint, available_now)


#: The ledger with the feed batch of streamed rows; NULL for rows of other loads.
STREAMED_LEDGER = T.StructType([*schemas.LEDGER.fields, T.StructField("batch_id", T.LongType())])


def streamed_transactions(spark: SparkSession, ledger_table: str) -> DataFrame:
    """The ledger's rows that the transaction stream added."""
    return (sinks.read_table(spark, ledger_table, STREAMED_LEDGER).where("batch_id IS NOT NULL")
            .select(*schemas.LEDGER_COLUMNS))


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now stream to finish, raising its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
