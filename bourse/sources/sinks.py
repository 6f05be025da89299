"""Stored tables and file sinks.

A stored table is a folder of partitioned Parquet, ``version=<n>/load=<id>/``. An append adds a load
to the newest version; a replacement starts the next version, and readers take the newest one.
Nothing is deleted. A job restarted with the same load id skips the appends it has already made
instead of repeating them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COLUMN = "load"


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any file system Spark can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(found.getPath()) for found in fs.globStatus(path) or []]


def newest_version(spark: SparkSession, table: str) -> int | None:
    """The number of the version that readers see; None for a table never written.

    A version counts once its first write committed, which leaves a ``_SUCCESS`` marker.
    """
    committed = _matches(spark, f"{table.rstrip('/')}/version=*/{LOAD_COLUMN}=*/_SUCCESS")
    return max((int(path.split("/version=")[-1].split("/")[0]) for path in committed), default=None)


def load_exists(spark: SparkSession, table: str, load_id: str) -> bool:
    """Whether any version of the table already holds a committed load with this id.

    A load folder without the marker is an interrupted write and raises, so it is never
    mistaken for a complete load.
    """
    folders = _matches(spark, f"{table.rstrip('/')}/version=*/{LOAD_COLUMN}={load_id}")
    for folder in folders:
        if not _matches(spark, f"{folder}/_SUCCESS"):
            raise RuntimeError(f"load {load_id!r} of {table} was left incomplete by an "
                               f"interrupted write; remove {folder} to run it again")
    return bool(folders)


def read_table(spark: SparkSession, table: str, schema: T.StructType,
               exclude_load: str | None = None, only_load: str | None = None,
               keep_load: bool = False) -> DataFrame:
    """Scan the newest version of a stored table with its schema; a missing table reads as empty.

    ``exclude_load`` leaves out one load (a job's own, so a restart sees the table as it
    stood before the job), ``only_load`` keeps just one. Both prune partitions.
    """
    full = T.StructType([*schema.fields, T.StructField(LOAD_COLUMN, T.StringType())])
    version = newest_version(spark, table)
    if version is None:
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).parquet(f"{table.rstrip('/')}/version={version}")
    if exclude_load is not None:
        df = df.where(F.col(LOAD_COLUMN) != F.lit(exclude_load))
    if only_load is not None:
        df = df.where(F.col(LOAD_COLUMN) == F.lit(only_load))
    names = [f.name for f in schema.fields] + ([LOAD_COLUMN] if keep_load else [])
    return df.select(*names)


def _write(df: DataFrame, table: str, version: int, load_id: str) -> None:
    df.write.mode("errorifexists").parquet(
        f"{table.rstrip('/')}/version={version}/{LOAD_COLUMN}={load_id}")


def overwrite_table(df: DataFrame, table: str, load_id: str,
                    cluster_by: tuple[str, ...] = ()) -> None:
    """Replace the stored table's content with ``df``, as a new version.

    The rows are always written, and earlier versions are just no longer read, so repeating a
    replacement is safe and ``df`` may read the table it replaces.

    With ``cluster_by`` the rows are range-partitioned and sorted on those columns, so
    each file covers a narrow range of them and a filter on the first one (history by
    ``date``) skips whole files and row groups by their statistics.
    """
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    newest = newest_version(df.sparkSession, table)
    _write(out, table, 0 if newest is None else newest + 1, load_id)


def append_table(df: DataFrame, table: str, load_id: str) -> bool:
    """Append ``df`` to the stored table as load ``load_id``, creating the table if absent.

    Returns False, writing nothing, when that load is already committed.
    """
    if load_exists(df.sparkSession, table, load_id):
        return False
    _write(df, table, newest_version(df.sparkSession, table) or 0, load_id)
    return True


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """``folder`` as a path of a disk that all machines have mounted; None if it is in another store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_text_files(lines: DataFrame, root: str) -> None:
    """Writes rows (file, line) to the text files ``<root>/<file>`` of a mounted disk.

    Made for very many small files: Spark's own writers start several processes for each file that
    they create there. All rows of a file stand together in one partition. A file gets its name when
    it is complete, so an attempt that is lost or repeated leaves nothing that Spark reads.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for name, group in groupby(rows, key=lambda row: row[0]):
            folder, _, file = f"{root}/{name}".rpartition("/")
            os.makedirs(folder, exist_ok=True)
            unfinished = f"{folder}/.{file}-{uuid.uuid4().hex}"
            with open(unfinished, "w", encoding="utf-8", newline="") as out:
                out.writelines(f"{line}\n" for _, line in group)
            os.replace(unfinished, f"{folder}/{file}")
        yield from ()

    os.makedirs(root)
    lines.select("file", "line").mapInArrow(write, "file string").collect()  # no rows
    open(f"{root}/_SUCCESS", "w").close()


def write_json_by_item(df: DataFrame, folder: str, key: str = "type_id",
                       within: str | None = "id") -> None:
    """Land records as JSON in a new folder, one sub-folder ``<key>=<id>`` per item.

    Rows are range-partitioned on the item and then ``within``, so each item lands in few
    files while one very large item is still split over several tasks and files.
    """
    cols = [key] + ([within] if within and within in df.columns else [])
    times = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    dealt = df.repartitionByRange(*cols)
    root = mounted_path(df.sparkSession, folder)
    if root is None or not isinstance(df.schema[key].dataType, T.IntegralType):
        dealt.write.mode("errorifexists").options(**times).partitionBy(key).json(folder)
        return
    item = F.coalesce(F.col(key).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    file = F.concat(F.lit(f"{key}="), item, F.lit("/part-"), F.spark_partition_id(), F.lit(".json"))
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns if c != key]), times)
    write_text_files(dealt.sortWithinPartitions(key).select(file.alias("file"), record.alias("line")), root)


def write_csv(df: DataFrame, folder: str) -> None:
    """Export rows as CSV with a header line, quoting text where needed.

    Blanks around text are kept; NULL is written as an empty field and the empty string
    as ``""``, so :func:`bourse.sources.files.read_staged_csv` can tell them apart.
    """
    (df.write.mode("errorifexists")
       .option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
       .csv(folder))


def write_id_list(ids: DataFrame, folder: str, column: str = "type_id") -> None:
    """Write one id per line in plain decimal, without a header."""
    ids.select(F.col(column).cast("string")).write.mode("errorifexists").text(folder)
