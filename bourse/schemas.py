"""Schemas of the stored tables and of the raw payloads.

Stored tables keep the column names traders already use. Every schema is explicit so
no job depends on inference, which drifts from file to file.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID_NAME = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

# One element of a history payload's ``items`` list.
HISTORY_ITEM = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("lowPrice", T.DoubleType()),
    T.StructField("highPrice", T.DoubleType()),
    T.StructField("avgPrice", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("volume_str", T.StringType()),
    T.StructField("orderCount", T.LongType()),
    T.StructField("orderCount_str", T.StringType()),
])

# A history payload: {"items": [...]}.
HISTORY_ENVELOPE = T.StructType([T.StructField("items", T.ArrayType(HISTORY_ITEM))])

# One order as the market returns it; ids inside the structs are text.
ORDER_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("buy", T.BooleanType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("range", T.StringType()),
    T.StructField("issued", T.StringType()),
    T.StructField("duration", T.LongType()),
    T.StructField("minVolume", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("volumeEntered", T.LongType()),
    T.StructField("type", ID_NAME),
    T.StructField("location", ID_NAME),
])

ORDER_ENVELOPE = T.StructType([T.StructField("items", T.ArrayType(ORDER_ITEM))])

# Stored daily history (station job layout, with the snapshot time).
HISTORY = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("lowPrice", T.DoubleType()),
    T.StructField("highPrice", T.DoubleType()),
    T.StructField("avgPrice", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("orderCount", T.LongType()),
    T.StructField("volume_isk", T.DoubleType()),
    T.StructField("recorded", T.TimestampNTZType()),
])

# Stored daily history of the hub job, with the low/high volume split.
HUB_HISTORY = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("lowPrice", T.DoubleType()),
    T.StructField("highPrice", T.DoubleType()),
    T.StructField("avgPrice", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("orderCount", T.LongType()),
    T.StructField("volume_isk", T.DoubleType()),
    T.StructField("highVol", T.DoubleType()),
    T.StructField("lowVol", T.DoubleType()),
])

# Stored order snapshots of the station job: one row per order per snapshot.
ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("buy", T.BooleanType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("range", T.StringType()),
    T.StructField("issued", T.TimestampNTZType()),
    T.StructField("duration", T.LongType()),
    T.StructField("minVolume", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("volumeEntered", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("recorded", T.TimestampNTZType()),
])

# Stored order book of the hub job, in its fixed column order.
HUB_ORDERS = T.StructType([
    T.StructField("buy", T.BooleanType()),
    T.StructField("duration", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("issued", T.TimestampNTZType()),
    T.StructField("minVolume", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("range", T.StringType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("volumeEntered", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("type_name", T.StringType()),
])

# The transaction ledger: lower-case names, typed numbers.
LEDGER = T.StructType([
    T.StructField("transactionid", T.LongType()),
    T.StructField("journaltransactionid", T.LongType()),
    T.StructField("clientid", T.LongType()),
    T.StructField("clienttypeid", T.LongType()),
    T.StructField("stationid", T.LongType()),
    T.StructField("typeid", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("transactiondatetime", T.TimestampNTZType()),
    T.StructField("clientname", T.StringType()),
    T.StructField("stationname", T.StringType()),
    T.StructField("typename", T.StringType()),
    T.StructField("transactiontype", T.StringType()),
    T.StructField("transactionfor", T.StringType()),
])

# Feed rows that a repair of the ledger could not use, as received, with the reason.
FEED_QUARANTINE = T.StructType([
    T.StructField("transactionid", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("received", T.StringType()),
])

# Landed files of the hub job and whether they could be read.
LANDED_DOCUMENTS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("damaged", T.BooleanType()),
])

# Stored items whose history could not be refreshed: file "missing", "empty" or "damaged".
HISTORY_GAPS = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])

# Best prices at a station per landed order file and item. A row without an item marks a file that
# cannot be used.
FILE_QUOTES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_modified", T.TimestampNTZType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("min_sell", T.DoubleType()),
    T.StructField("max_buy", T.DoubleType()),
])

# From when to when an item could be traded with a profit after fees.
TRADE_WINDOWS = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("snapshots", T.LongType()),
    T.StructField("best_margin", T.DoubleType()),
])

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
ORDER_COLUMNS = [f.name for f in ORDERS.fields]
HUB_ORDER_COLUMNS = [f.name for f in HUB_ORDERS.fields]

# Wallet attributes that must parse as whole numbers, and the decimal and time ones.
LEDGER_WHOLE_NUMBERS = [
    "transactionid", "journaltransactionid", "clientid", "clienttypeid",
    "stationid", "typeid", "quantity",
]
LEDGER_DECIMALS = ["price"]
LEDGER_TIMES = ["transactiondatetime"]
LEDGER_TEXT = ["clientname", "stationname", "typename", "transactiontype", "transactionfor"]

# Item lists.
WATCHLIST = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("volume_isk", T.DoubleType()),
    T.StructField("typeName", T.StringType()),
])
ACTIVE_ITEMS = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("file_size", T.LongType()),
])
ITEM_NAMES = T.StructType([
    T.StructField("typeID", T.LongType()),
    T.StructField("typeName", T.StringType()),
])


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
