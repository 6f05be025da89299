"""The corpus jobs over a folder of landed tables, each a function of (session, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import (byte_bpe, centroid_clusters, exact_copies, language, near_copies, packing,
                        quality_rules, repeated_passages, token_counts, token_files, top_k, vector_codes)
from bourse.llm.tables import read, tokenizer_file

END_OF_TEXT = 0
END_OF_PACKED_TEXT = 1


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    rows = repeated_passages.remove_repeated_passages(read(spark, tables, "documents"))
    return rows.select("doc_id", "passages.n_words", "passages.n_removed",
                       F.sha2("passages.kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 best other vectors for every fiftieth vector, by inner product."""
    return top_k.top_k(read(spark, tables, "embeddings"), F.pmod(F.col("vec_id"), F.lit(50)) == 0)


def token_totals_by_context(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and tokens that fit, and those cut off, for every context length that matters."""
    return token_counts.totals_by_context(read(spark, tables, "documents"),
                                          tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, with a fourth of them held out of training."""
    return language.language_by_fold(read(spark, tables, "documents"))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    return byte_bpe.encoding_digests(read(spark, tables, "documents"),
                                     tokenizer_file("byte_bpe_50k.tiktoken"))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in seekable files, after writing and reading them."""
    return token_files.written_and_read(read(spark, tables, "documents"),
                                        tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Which piece of which document lies where in sequences of 2048 tokens."""
    pieces = packing.pack_documents(read(spark, tables, "documents"),
                                    tokenizer_file("word_bpe_49k.json"), END_OF_PACKED_TEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def exact_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return exact_copies.label_copies(read(spark, tables, "documents"))


def groups_of_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of texts that share four fifths of their five-word shingles."""
    return near_copies.label_near_copies(read(spark, tables, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is of good quality, with a fifth of them held out of training."""
    return quality_rules.quality_by_fold(read(spark, tables, "documents"), read(spark, tables, "labels"))


def clusters_of_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's cluster of 8, its distance and how tight the clusters are."""
    return centroid_clusters.cluster(read(spark, tables, "embeddings"))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector in four bytes, and what the compression loses."""
    return vector_codes.coded_vectors(read(spark, tables, "embeddings"))
