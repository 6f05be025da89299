"""Prepares a table of documents for training: from raw texts to packed sequences.

Each stage takes the documents its predecessor kept. ``run`` writes every stage's result to the
cluster's shared scratch space and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import exact_copies, language, near_copies, packing, repeated_passages
from bourse.llm.queries import END_OF_PACKED_TEXT
from bourse.llm.tables import read, stored, tokenizer_file, whole_rows


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without letters or far from every language that the labels describe.

    If there are no labels, only documents without letters go.
    """
    found = language.identify(whole_rows(docs), language.fit(docs), "row.text")
    return found.where("NOT lang_rejected").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one of each group of texts that share four fifths of their shingles."""
    return near_copies.drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes passages that occur more than once out of the texts; other texts stay as they are."""
    found = repeated_passages.remove_repeated_passages(whole_rows(docs), id_column="row.doc_id",
                                                       text_column="row.text")
    changed = F.col("passages.n_removed") > 0
    text = F.when(changed, F.col("passages.kept")).otherwise(F.col("row.text"))
    size = F.when(changed, F.length("passages.kept")).otherwise(F.col("row.n_chars"))
    return found.select(F.col("row").withField("text", text).withField("n_chars", size).alias("row")
                        ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the remaining texts into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_PACKED_TEXT)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
