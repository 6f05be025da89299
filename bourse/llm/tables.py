"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from bourse.session import scratch_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder of the cluster's shared scratch space and read again."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``, and its name there."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as the one column ``row``. Selecting ``row.*`` later gives every column back, so that
    no name in it can clash with a helper column."""
    return docs.select(F.struct("*").alias("row"))


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Compressed texts, for joins that send every text to another task. Nulls stay null."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    return pa.array([None if t is None else compress(t) for t in map(_as_bytes, texts)], pa.binary())


def _as_bytes(text: pa.StringScalar) -> pa.Buffer | None:
    return text.as_buffer() if text.is_valid else None


def unpacked(text: bytes | None) -> str | None:
    """The text that ``packed`` compressed."""
    import zstandard

    return None if text is None else zstandard.ZstdDecompressor().decompress(text).decode()
