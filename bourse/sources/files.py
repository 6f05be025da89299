"""Readers for raw landed payload files: JSON history and orders, XML transactions,
staged CSV and item lists.

Each reader is one Spark scan with an explicit schema. File names and modification times
come from the scan's ``_metadata`` column, so the many small per-item files are read in
parallel without listing them on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse import schemas
from bourse.functions import (
    HISTORY_FILE_PATTERN,
    ORDER_FILE_PATTERN,
    calendar_date,
    item_id_from_filename,
    snapshot_time,
    traded_value,
    utc_naive,
    whole_number,
)
from bourse.sources.landed import (
    FILE_KEY,
    flatten_orders,
    lower_case_columns,
    unusable_order_row,
    with_volume_split,
)

# History files laid out as <region>/<item id>.json.
REGION_FILE_PATTERN = r"^(\d+)\.json\z"


def _files_without_bytes(scan: DataFrame) -> DataFrame:
    """The paths, as URLs, of the files of ``scan`` that hold nothing at all.

    Spark lists such files but its readers skip them, so they are the listed files that no row
    comes from.
    """
    spark = scan.sparkSession
    # As one text, because very many paths would take minutes to arrive one by one.
    paths = spark._jvm.org.apache.hadoop.util.StringUtils.join("\n", scan._jdf.inputFiles())
    listed = spark.createDataFrame([(path,) for path in paths.split("\n") if path], "path string")
    return listed.join(scan.select(F.input_file_name().alias("path")), "path", "left_anti")


def _envelopes(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """One row per ``{"items": [...]}`` file, with ``damaged`` true if it cannot be read as one.

    A file without bytes is damaged too; its ``file_modified`` is NULL.
    """
    checked = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
    read = (spark.read.schema(checked).option("multiLine", True)
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("pathGlobFilter", "*.json").json(folder)
            .select("items", F.col("_metadata.file_name").alias("file_name"),
                    utc_naive("_metadata.file_modification_time").alias("file_modified"),
                    (F.col("_corrupt_record").isNotNull() | F.col("items").isNull())
                    .alias("damaged")))
    name = F.regexp_replace(F.substring_index("path", "/", -1), "\\+", "%2B")
    scan = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)  # opens no file
    empty = _files_without_bytes(scan).select(
        F.url_decode(name).alias("file_name"), F.lit(True).alias("damaged"))
    return read.unionByName(empty, allowMissingColumns=True)


def _each_item() -> Column:
    """The elements of an envelope; a damaged file stops the job with an error that names it."""
    error = F.raise_error(F.concat(F.lit("damaged file: "), F.col("file_name")))
    return F.explode(F.when(F.col("damaged"), error).otherwise(F.col("items")))


def damaged_envelope_paths(spark: SparkSession, folder: str,
                           schema: T.StructType = schemas.HISTORY_ENVELOPE) -> DataFrame:
    """Landed history files (or order envelopes, with their ``schema``) that are cut off or hold
    no list of items. Reading any of them stops a load before it replaces a stored table."""
    return _envelopes(spark, folder, schema).where("damaged").select(*FILE_KEY)


def read_history_json(spark: SparkSession, folder: str,
                      pattern: str = HISTORY_FILE_PATTERN) -> DataFrame:
    """Daily history from ``history_<id>.json`` envelopes, one row per ``items`` element.

    The item id is taken from the file name; names outside the pattern and empty
    ``items`` lists give no rows. ``recorded`` is the file's modification time truncated
    to the minute. A damaged file raises; ``damaged_envelope_paths`` lists such files.
    """
    raw = _envelopes(spark, folder, schemas.HISTORY_ENVELOPE)
    rows = raw.where(F.col("file_name").rlike(pattern)).select(
        item_id_from_filename("file_name", pattern).alias("type_id"),
        snapshot_time("file_modified").alias("recorded"),
        _each_item().alias("h"),
    )
    return rows.select(
        "type_id",
        calendar_date(F.col("h.date")).alias("date"),
        F.col("h.lowPrice").alias("lowPrice"),
        F.col("h.highPrice").alias("highPrice"),
        F.col("h.avgPrice").alias("avgPrice"),
        F.col("h.volume").alias("volume"),
        F.col("h.orderCount").alias("orderCount"),
        traded_value(F.col("h.avgPrice"), F.col("h.volume")).alias("volume_isk"),
        "recorded",
    )


def read_history_by_region(spark: SparkSession, folder: str, region: int | str) -> DataFrame:
    """Daily history laid out as ``<folder>/<region>/<item id>.json``, with the volume split."""
    df = read_history_json(spark, f"{folder.rstrip('/')}/{region}", REGION_FILE_PATTERN)
    return with_volume_split(df.drop("recorded"))


def _order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of every ``orders_<id>.json`` file (a bare JSON array), with its file."""
    schema = T.StructType(list(schemas.ORDER_ITEM.fields)
                          + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.schema(schema)
            .option("multiLine", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("pathGlobFilter", "orders_*.json")
            .json(folder)
            .withColumn("file_name", F.col("_metadata.file_name"))
            .withColumn("file_modified", utc_naive("_metadata.file_modification_time")))


def rejected_order_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order files rejected whole: unreadable JSON or a row without a usable item."""
    raw = _order_files(spark, folder)
    bad = F.col("_corrupt_record").isNotNull() | unusable_order_row()
    return raw.where(bad).select(*FILE_KEY).distinct()


def read_orders_json(spark: SparkSession, folder: str) -> DataFrame:
    """Flat typed orders of every usable ``orders_<id>.json`` file, stamped with ``recorded``.

    A file holding invalid JSON or any row without a usable item is dropped whole; a
    file holding ``[]`` gives no rows.
    """
    raw = _order_files(spark, folder).where(F.col("file_name").rlike(ORDER_FILE_PATTERN))
    good = raw.join(rejected_order_paths(spark, folder), FILE_KEY, "left_anti")
    return flatten_orders(good, with_recorded=True)


def read_order_envelopes(spark: SparkSession, buy_folder: str, sell_folder: str) -> DataFrame:
    """The hub order book from separate buy and sell ``{"items": [...]}`` envelopes.

    Both sides are stacked by name; each keeps its own flattened item and station ids. A
    damaged file raises.
    """
    def side(folder: str) -> DataFrame:
        env = (_envelopes(spark, folder, schemas.ORDER_ENVELOPE)
               .select(_each_item().alias("o")).select("o.*"))
        return flatten_orders(env)

    return side(buy_folder).unionByName(side(sell_folder))


def read_item_documents(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """One row per ``{"items": [...]}`` file in ``<folder>/type_id=<item id>/``.

    Each file is judged whole. ``damaged`` marks one that is empty, cut off or without a list of
    items; its ``items`` are NULL, and no other file is held up. Files without bytes have no
    ``file_modified``.
    """
    files = (spark.read.schema("value string, type_id long").option("wholetext", True)
             .text(folder))
    checked = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
    read = F.from_json("value", checked, {"columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = files.select("type_id", F.col("_metadata.file_path").alias("path"),
                          utc_naive("_metadata.file_modification_time").alias("file_modified"),
                          read.alias("doc"))
    whole = F.col("doc._corrupt_record").isNull() & F.col("doc.items").isNotNull()
    judged = parsed.select("type_id", "path", "file_modified", (~whole).alias("damaged"),
                           F.when(whole, F.col("doc.items")).alias("items"))
    item = F.regexp_extract("path", r"/type_id=(\d+)/", 1)
    empty = _files_without_bytes(files).select(
        F.when(item != "", item).cast("long").alias("type_id"), "path", F.lit(True).alias("damaged"))
    return judged.unionByName(empty, allowMissingColumns=True)


def project_order_book(orders: DataFrame) -> DataFrame:
    """The hub order book's fixed twelve columns, with ``station_id`` for the station."""
    return orders.withColumnRenamed("location_id", "station_id").select(
        *schemas.HUB_ORDER_COLUMNS)


def read_transactions_xml(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``<row>`` element, one text column per attribute, names lower-cased.

    Attributes beyond the known ones pass through as text.
    """
    df = (spark.read.format("xml").option("rowTag", "row").option("attributePrefix", "")
          .option("inferSchema", False).load(folder))
    return lower_case_columns(df)


def cast_transaction_numbers(df: DataFrame) -> DataFrame:
    """Type the wallet attributes; any value that does not parse raises (ANSI casts)."""
    out = df
    for c in schemas.LEDGER_WHOLE_NUMBERS:
        if c in df.columns:
            out = out.withColumn(c, F.trim(F.col(c)).cast("long"))
    if "price" in df.columns:
        out = out.withColumn("price", F.trim(F.col("price")).cast("double"))
    if "transactiondatetime" in df.columns:
        out = out.withColumn("transactiondatetime",
                             F.to_timestamp_ntz(F.trim(F.col("transactiondatetime")),
                                                F.lit("yyyy-MM-dd HH:mm:ss")))
    return out


# Stands in for a quoted empty field while reading, so it is not taken for NULL.
_EMPTY_TEXT = "\u0000"


def read_staged_csv(spark: SparkSession, path: str, schema: T.StructType,
                    multi_line: bool = True) -> DataFrame:
    """Read a staged CSV export with a header and an explicit schema.

    An empty field is NULL and a quoted empty field ``""`` is the empty string; blanks
    around text are kept. Quoted text may hold line ends; if there are none,
    ``multi_line=False`` lets Spark split large files over tasks.
    """
    df = (spark.read.schema(schema)
          .option("header", True).option("escape", '"').option("multiLine", multi_line)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("emptyValue", _EMPTY_TEXT)
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
          .option("mode", "FAILFAST")
          .csv(path))
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_TEXT), F.lit("")).otherwise(F.col(f.name))
        .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def read_item_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  multi_line: bool = True) -> DataFrame:
    """Read an item list CSV whose header may have blanks after the commas. Without line ends in
    quoted text, ``multi_line=False`` lets Spark split large files over tasks.

    Header names are trimmed and values are not; the columns are cast to ``schema`` by name.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("multiLine", multi_line).csv(path))
    df = raw.toDF(*[c.strip() for c in raw.columns])
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_id_list(spark: SparkSession, path: str, column: str = "type_id") -> DataFrame:
    """Read a headerless file of one integer id per line; blank lines are skipped."""
    lines = spark.read.text(path)
    return lines.select(whole_number("value").alias(column)).where(
        F.trim(F.col("value")) != "")


def landed_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List a landing folder as ``(path, length, modification_time)``, contents unread."""
    return (spark.read.format("binaryFile").load(folder)
            .select("path", "length",
                    utc_naive("modificationTime").alias("modification_time")))
