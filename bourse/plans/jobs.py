"""Load jobs and end-to-end job runs.

A warehouse is a folder of stored tables (``history``, ``orders``, ``transactions``,
``features``), each written as described in :mod:`bourse.sources.sinks`. Every append
a run makes is the load named by its ``run_id``, and every read that decides what to
append leaves that load out, so a run restarted after a failure, or after it finished,
appends nothing twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse import schemas
from bourse.functions import BROKER_FEE, SALES_TAX
from bourse.operators import ledger as led
from bourse.operators import orderbook as ob
from bourse.operators import snapshots
from bourse.operators import universe as uni
from bourse.plans import features as feat
from bourse.session import materialize
from bourse.sources import landed, sinks
from bourse.sources.files import (
    cast_transaction_numbers,
    project_order_book,
    read_history_by_region,
    read_history_json,
    read_item_documents,
    read_order_envelopes,
    read_orders_json,
    read_staged_csv,
    read_transactions_xml,
)


@dataclass(frozen=True)
class Warehouse:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def history(self) -> str:
        return self.table("history")

    @property
    def history_gaps(self) -> str:
        return self.table("history_gaps")

    @property
    def orders(self) -> str:
        return self.table("orders")

    @property
    def order_versions(self) -> str:
        return self.table("order_versions")

    @property
    def transactions(self) -> str:
        return self.table("transactions")

    @property
    def features(self) -> str:
        return self.table("features")

    @property
    def hub_history(self) -> str:
        return self.table("hub_history")

    @property
    def hub_orders(self) -> str:
        return self.table("hub_orders")

    @property
    def hub_transactions(self) -> str:
        return self.table("hub_transactions")

    @property
    def hub_features(self) -> str:
        return self.table("hub_features")

    @property
    def landed_files(self) -> str:
        return self.table("landed_files")

    @property
    def rejected_transactions(self) -> str:
        return self.table("rejected_transactions")


def new_run_id() -> str:
    """A run id no earlier run has. Pass a run's own id again to restart that run."""
    return f"run-{uuid.uuid4().hex}"


def _count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows_written")).select(
        F.lit(table_name).alias("table_name"), "rows_written")


# ------------------------------------------------------------------- single steps


def load_history_table(history: DataFrame, table: str, run_id: str,
                       schema=schemas.HISTORY) -> DataFrame:
    """Replace the stored history table, clustered by date; returns the new table."""
    sinks.overwrite_table(history.select(*[f.name for f in schema.fields]), table, run_id,
                          cluster_by=("date", "type_id"))
    return sinks.read_table(history.sparkSession, table, schema)


def refresh_history(spark: SparkSession, landing: str, warehouse: Warehouse, run_id: str | None = None
                    ) -> DataFrame:
    """Bring the stored history up to date from ``<landing>/type_id=<item id>/``, losing nothing.

    A landed day replaces the stored one; every other stored day stays, also when an item's file is
    missing, empty or damaged. The table ``history_gaps`` names these items before history is
    replaced. A second run changes nothing. Returns the stored history.
    """
    run_id = run_id or new_run_id()
    documents = read_item_documents(spark, landing, schemas.HISTORY_ENVELOPE)
    stored = sinks.read_table(spark, warehouse.history, schemas.HISTORY)
    files = documents.groupBy("type_id").agg(F.max("damaged").alias("damaged"),
                                             F.sum(F.coalesce(F.size("items"), F.lit(0))).alias("days"))
    reason = (F.when(F.col("damaged").isNull(), "missing").when(F.col("damaged"), "damaged")
              .when(F.col("days") <= 0, "empty"))
    gaps = (stored.select("type_id").distinct().join(files, "type_id", "left")
            .select("type_id", reason.alias("reason")).where("reason IS NOT NULL"))
    sinks.overwrite_table(gaps, warehouse.history_gaps, run_id)
    landed_days = materialize(landed.document_days(documents))
    kept = stored.join(landed_days, ["type_id", "date"], "left_anti")
    return load_history_table(kept.unionByName(landed_days), warehouse.history, run_id)


def append_order_snapshots(orders: DataFrame, table: str, run_id: str) -> DataFrame:
    """Append usable order rows to the stored orders table; returns the rows this run
    appended. Earlier snapshots stay; nothing is de-duplicated."""
    sinks.append_table(orders.select(*schemas.ORDER_COLUMNS), table, run_id)
    return sinks.read_table(orders.sparkSession, table, schemas.ORDERS, only_load=run_id)


def store_order_versions(market_snapshots: DataFrame, table: str, run_id: str) -> DataFrame:
    """Replace the table of order versions by those of the given snapshots, clustered by file
    and time, so that reading one snapshot skips most files; returns the stored table."""
    versions = snapshots.order_versions(market_snapshots)
    sinks.overwrite_table(versions, table, run_id, cluster_by=("file_name", "valid_from"))
    return sinks.read_table(market_snapshots.sparkSession, table, versions.schema)


def append_above_mark(feed: DataFrame, table: str, run_id: str) -> DataFrame:
    """Append parsed feed rows whose id is above the stored maximum (0 if none)."""
    spark = feed.sparkSession
    before = sinks.read_table(spark, table, schemas.LEDGER, exclude_load=run_id)
    new = led.above_high_water_mark(feed, before).select(*schemas.LEDGER_COLUMNS)
    sinks.append_table(new, table, run_id)
    return sinks.read_table(spark, table, schemas.LEDGER, only_load=run_id)


def sync_transactions(wallet_feed: DataFrame, table: str, run_id: str) -> DataFrame:
    """Append every accepted feed row whose transaction id is not stored yet, creating
    the ledger if absent; returns the rows this run appended. A later run over the same
    feed appends nothing."""
    spark = wallet_feed.sparkSession
    feed = landed.parsed_feed(wallet_feed, keep_batch=False)
    before = sinks.read_table(spark, table, schemas.LEDGER, exclude_load=run_id)
    new = led.unseen_transactions(feed, before).select(*schemas.LEDGER_COLUMNS)
    sinks.append_table(new, table, run_id)
    return sinks.read_table(spark, table, schemas.LEDGER, only_load=run_id)


def repair_ledger(wallet_feed: DataFrame, table: str, quarantine: str, run_id: str) -> DataFrame:
    """Rebuild the stored ledger so that it holds every transaction once, with those that earlier
    loads lost to rejected batches or late ids; returns the stored ledger.

    The rows that cannot be used replace the table ``quarantine``, each with its reason. A second
    run over the same feed changes nothing.
    """
    spark = wallet_feed.sparkSession
    judged = materialize(landed.judged_feed_rows(wallet_feed))
    repaired, unusable = led.repaired_ledger(judged, sinks.read_table(spark, table, schemas.LEDGER))
    sinks.overwrite_table(unusable, quarantine, run_id)
    sinks.overwrite_table(repaired, table, run_id, cluster_by=("transactionid",))
    return sinks.read_table(spark, table, schemas.LEDGER)


# --------------------------------------------------------------- the station job


def load_market_data(price_days: DataFrame, market_snapshots: DataFrame,
                     wallet_feed: DataFrame, warehouse: Warehouse, run_id: str,
                     items: DataFrame | None = None) -> DataFrame:
    """The station job's load: replace history, append the order snapshots and append
    transactions above the high-water mark. ``items`` limits history and orders to a
    watch list. Returns rows written per table."""
    spark = price_days.sparkSession
    history = landed.history_rows(price_days)
    orders = landed.usable_order_rows(market_snapshots)
    if items is not None:
        history = uni.restrict_to_items(history, items)
        orders = uni.restrict_to_items(orders, items)
    stored_history = load_history_table(history, warehouse.history, run_id)
    appended_orders = append_order_snapshots(orders, warehouse.orders, run_id)
    feed = landed.parsed_feed(wallet_feed, keep_batch=False)
    appended_txns = append_above_mark(feed, warehouse.transactions, run_id)
    return (_count(stored_history, "history")
            .unionByName(_count(appended_orders, "orders"))
            .unionByName(_count(appended_txns, "transactions")))


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Wallet rows read from XML with the ledger's typed columns; attributes the export
    lacks are NULL and extra ones are left out."""
    typed = cast_transaction_numbers(raw)
    return typed.select(*[
        (F.col(f.name) if f.name in typed.columns else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in schemas.LEDGER.fields
    ])


def load_landing_folder(spark: SparkSession, landing: str, warehouse: Warehouse, run_id: str,
                        transactions_csv: str | None = None,
                        transactions_xml: str | None = None) -> DataFrame:
    """The station job's load straight from a landing folder of raw files.

    History comes from the ``history_<id>.json`` files and the order snapshot from the
    ``orders_<id>.json`` files (unusable files dropped whole); transactions from a staged
    CSV export or a wallet XML export, appended above the stored high-water mark.
    Returns rows written per table.
    """
    history = read_history_json(spark, landing)
    stored_history = load_history_table(history, warehouse.history, run_id)
    appended_orders = append_order_snapshots(read_orders_json(spark, landing),
                                             warehouse.orders, run_id)
    counts = (_count(stored_history, "history")
              .unionByName(_count(appended_orders, "orders")))
    txns = None
    if transactions_csv is not None:
        txns = read_staged_csv(spark, transactions_csv, schemas.LEDGER)
    elif transactions_xml is not None:
        txns = typed_transactions(read_transactions_xml(spark, transactions_xml))
    if txns is not None:
        appended = append_above_mark(txns, warehouse.transactions, run_id)
        counts = counts.unionByName(_count(appended, "transactions"))
    return counts


def run_station_features(watch_list: DataFrame, price_days: DataFrame,
                         market_snapshots: DataFrame, wallet_feed: DataFrame,
                         warehouse: Warehouse, as_of, station: int = ob.DEFAULT_STATION,
                         run_id: str | None = None, latest_only: bool = False) -> DataFrame:
    """The station job: load the watch-list items' landed data, then build and store the
    station feature table from the freshly loaded tables; returns the stored table."""
    spark = price_days.sparkSession
    run_id = run_id or new_run_id()
    load_market_data(price_days, market_snapshots, wallet_feed, warehouse, run_id,
                     items=watch_list.select("type_id"))
    history = sinks.read_table(spark, warehouse.history, schemas.HISTORY)
    orders = sinks.read_table(spark, warehouse.orders, schemas.ORDERS)
    table = feat.station_features(orders, history, as_of, station, latest_only=latest_only)
    return store_features(table, warehouse.features, run_id)


def store_features(table: DataFrame, path: str, run_id: str) -> DataFrame:
    """Replace a stored feature table, keyed by ``type_id``; returns the stored table."""
    sinks.overwrite_table(table, path, run_id)
    return sinks.read_table(table.sparkSession, path, table.schema)


# ------------------------------------------------------------------- the hub job


def store_hub_tables(history: DataFrame, pages: DataFrame, names: DataFrame, warehouse: Warehouse,
                     as_of, n: int, days: int, run_id: str) -> DataFrame:
    """Replace the hub's history, rank its items by mean traded value over ``days`` and replace the
    orders by the books of the top ``n``, sorted by item and price. Returns the stored orders."""
    spark = history.sparkSession
    stored = load_history_table(history, warehouse.hub_history, run_id, schemas.HUB_HISTORY)
    top = uni.top_liquid_items(stored, as_of, days, n).select("type_id")
    book = uni.restrict_to_items(pages, top)
    named = book.drop("type_name").join(
        names.select(F.col("typeID").alias("type_id"), F.col("typeName").alias("type_name"))
        .join(top, "type_id", "left_semi"),
        "type_id", "left")
    sinks.overwrite_table(ob.sort_order_book(project_order_book(named)), warehouse.hub_orders,
                          run_id)
    return sinks.read_table(spark, warehouse.hub_orders, schemas.HUB_ORDERS)


def load_top_order_books(price_days: DataFrame, book_pages: DataFrame, names: DataFrame,
                         warehouse: Warehouse, as_of, n: int = 100, days: int = 30,
                         run_id: str | None = None) -> DataFrame:
    """The hub job's load: replace history, rank items by mean traded value over
    ``days``, and replace the orders table with the fetched books of the top ``n``,
    sorted by item and price. Returns the stored orders."""
    pages = landed.page_orders(book_pages).withColumn("type_id", F.col("page_type_id"))
    return store_hub_tables(landed.hub_history_rows(price_days), pages, names, warehouse, as_of, n,
                            days, run_id or new_run_id())


def load_hub_landing(spark: SparkSession, history_folder: str, region: int | str,
                     buy_folder: str, sell_folder: str, names: DataFrame,
                     warehouse: Warehouse, as_of, n: int = 100, days: int = 30,
                     run_id: str | None = None) -> DataFrame:
    """The hub job's load from raw landed files: history laid out as
    ``<history_folder>/<region>/<item id>.json`` and order envelopes in separate buy and
    sell folders. Replaces history and the orders table with the books of the ``days``
    top ``n``, sorted by item and price; returns the stored orders. A damaged file stops it."""
    return store_hub_tables(read_history_by_region(spark, history_folder, region),
                            read_order_envelopes(spark, buy_folder, sell_folder), names, warehouse,
                            as_of, n, days, run_id or new_run_id())


def load_hub_files(spark: SparkSession, history_folder: str, orders_folder: str, names: DataFrame,
                   warehouse: Warehouse, as_of, n: int = 100, days: int = 30,
                   run_id: str | None = None) -> DataFrame:
    """The hub job's load from raw files, with damaged ones set aside.

    Both folders hold one folder ``type_id=<item id>`` per item, with any number of files. All files
    are judged and the table ``landed_files`` names the damaged ones before history or orders are
    replaced. A damaged file gives no rows and holds up no other. Returns, per kind of file and item,
    the files, the damaged ones and the rows now stored.
    """
    run_id = run_id or new_run_id()
    history = read_item_documents(spark, history_folder, schemas.HISTORY_ENVELOPE)
    orders = read_item_documents(spark, orders_folder, schemas.ORDER_ENVELOPE)
    listed = (history.select(F.lit("history").alias("kind"), "type_id", "path", "damaged")
              .unionByName(orders.select(F.lit("orders").alias("kind"), "type_id", "path", "damaged")))
    sinks.overwrite_table(listed, warehouse.landed_files, run_id)
    pages = landed.page_orders(orders.select("type_id", F.lit(None).cast("string").alias("side"),
                                             F.col("file_modified").alias("fetched_at"), "items"))
    store_hub_tables(landed.document_history_rows(history), pages.withColumn("type_id", F.col("page_type_id")),
                     names, warehouse, as_of, n, days, run_id)

    def stored(kind: str, table: str, schema: T.StructType) -> DataFrame:
        rows = sinks.read_table(spark, table, schema).groupBy("type_id").agg(F.count("*").alias("rows_stored"))
        return rows.withColumn("kind", F.lit(kind))

    rows = stored("history", warehouse.hub_history, schemas.HUB_HISTORY).unionByName(
        stored("orders", warehouse.hub_orders, schemas.HUB_ORDERS))
    return (sinks.read_table(spark, warehouse.landed_files, schemas.LANDED_DOCUMENTS)
            .groupBy("kind", "type_id")
            .agg(F.count("*").alias("files"), F.count_if("damaged").alias("damaged_files"))
            .join(rows, ["kind", "type_id"], "left").fillna(0, ["rows_stored"]))


def run_hub_features(price_days: DataFrame, book_pages: DataFrame, names: DataFrame,
                     warehouse: Warehouse, as_of, n: int = 100, fee: float = BROKER_FEE,
                     tax: float = SALES_TAX, run_id: str | None = None) -> DataFrame:
    """The hub job: load history and the top-``n`` books, then build and store the hub
    feature table over the stored tables; returns the stored feature table."""
    spark = price_days.sparkSession
    run_id = run_id or new_run_id()
    load_top_order_books(price_days, book_pages, names, warehouse, as_of, n, 30, run_id)
    history = sinks.read_table(spark, warehouse.hub_history, schemas.HUB_HISTORY)
    orders = sinks.read_table(spark, warehouse.hub_orders, schemas.HUB_ORDERS).withColumnRenamed(
        "station_id", "location_id")
    table = feat.hub_features(history, orders, names, as_of, n, fee, tax, rank_days=14)
    return store_features(table, warehouse.hub_features, run_id)


# -------------------------------------------------------------------- both jobs


def nightly_run(watch_list: DataFrame, price_days: DataFrame, market_snapshots: DataFrame,
                book_pages: DataFrame, wallet_feed: DataFrame, names: DataFrame, warehouse: Warehouse,
                as_of, station: int = ob.DEFAULT_STATION, n: int = 100, fee: float = BROKER_FEE,
                tax: float = SALES_TAX, run_id: str | None = None) -> DataFrame:
    """The station job and the hub job in one warehouse, each with its own four tables.

    The station job appends the transactions above its ledger's highest id, the hub job all that its
    own ledger lacks. Returns the rows and items that each table holds afterwards.
    """
    run_id = run_id or new_run_id()
    station_table = run_station_features(watch_list, price_days, market_snapshots, wallet_feed,
                                         warehouse, as_of, station, run_id)
    hub_table = run_hub_features(price_days, book_pages, names, warehouse, as_of, n, fee, tax, run_id)
    sync_transactions(wallet_feed, warehouse.hub_transactions, run_id)

    def held(job: str, name: str, table: DataFrame, item: str = "type_id") -> DataFrame:
        return table.agg(F.count("*").alias("rows_stored"), F.countDistinct(item).alias("items")).select(
            F.lit(job).alias("job"), F.lit(name).alias("table_name"), "rows_stored", "items")

    def stored(path: str, schema: T.StructType) -> DataFrame:
        return sinks.read_table(names.sparkSession, path, schema)

    tables = [
        held("station", "history", stored(warehouse.history, schemas.HISTORY)),
        held("station", "orders", stored(warehouse.orders, schemas.ORDERS)),
        held("station", "transactions", stored(warehouse.transactions, schemas.LEDGER), "typeid"),
        held("station", "features", station_table),
        held("hub", "history", stored(warehouse.hub_history, schemas.HUB_HISTORY)),
        held("hub", "orders", stored(warehouse.hub_orders, schemas.HUB_ORDERS)),
        held("hub", "transactions", stored(warehouse.hub_transactions, schemas.LEDGER), "typeid"),
        held("hub", "features", hub_table),
    ]
    return landed.union_batches(tables)


# ------------------------------------------------------------- landing and staging


def land_orders_by_item(orders: DataFrame, folder: str) -> DataFrame:
    """Land order rows as JSON, one folder per item; returns the records per folder as
    read back from the landed files."""
    sinks.write_json_by_item(orders, folder)
    return read_landed_orders(orders.sparkSession, folder).groupBy("type_id").agg(
        F.count(F.lit(1)).alias("rows"))


def read_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read orders landed by :func:`land_orders_by_item` with the stored orders schema."""
    body = T.StructType([f for f in schemas.ORDERS.fields if f.name != "type_id"]
                        + [T.StructField("type_id", T.LongType())])
    return (spark.read.schema(body)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(folder).select(*schemas.ORDER_COLUMNS))


def export_ledger_csv(ledger: DataFrame, folder: str) -> DataFrame:
    """Stage the ledger as CSV with a header and read it back with the ledger schema."""
    sinks.write_csv(ledger.select(*schemas.LEDGER_COLUMNS), folder)
    line_ends = F.concat_ws("", *schemas.LEDGER_TEXT).rlike("[\r\n]")
    return read_staged_csv(ledger.sparkSession, folder, schemas.LEDGER,
                           multi_line=not ledger.where(line_ends).isEmpty())


def first_transaction_load(wallet_feed: DataFrame, table: str, run_id: str) -> DataFrame:
    """The first sync, with no ledger stored yet: every accepted feed row is appended and
    the ledger is created. Both new-row rules agree here."""
    return sync_transactions(wallet_feed, table, run_id)
