"""Token totals for every context length, from one exact histogram of encoded lengths.

Documents are encoded once and reduced to a count per length. The histogram has at most as many
rows as there are different lengths, so running sums over it are small however large the corpus
is. Null and empty texts have length 0. An empty table gives no rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.tokens import library_encoder


def length_histogram(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """(n_tokens, documents): how many documents have each encoded length."""
    with open(tokenizer_path, encoding="utf-8") as content:
        vocabulary = content.read()

    @F.pandas_udf("long")
    def encoded_length(texts: pd.Series) -> pd.Series:
        ids = library_encoder(vocabulary, blanks=True).encode_many(texts)
        return pd.Series([len(i) // 4 for i in ids], dtype="int64")

    return (docs.select(encoded_length(text_column).alias("n_tokens")).groupBy("n_tokens")
            .agg(F.count("*").alias("documents")))


def totals_by_context(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """One row per length that occurs, taken as the context limit.

    ``quantile`` is the share of documents that fit. ``tokens_kept`` counts all tokens when longer
    documents are truncated to the limit, and ``tokens_cut`` those lost. Between two listed limits
    the totals change by ``documents_over`` per token.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    histogram = length_histogram(docs, tokenizer_path, text_column)
    tokens = F.col("n_tokens") * F.col("documents")
    totals = histogram.select(
        F.col("n_tokens").alias("context_limit"), "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_over"))
    everything = Window.orderBy("context_limit").rowsBetween(Window.unboundedPreceding, 0)
    within = totals.withColumns({
        "documents_within": F.sum("documents").over(everything),
        "tokens_within": F.sum(F.col("context_limit") * F.col("documents")).over(everything)})
    cut_short = F.col("context_limit") * F.col("documents_over")
    return within.select(
        "context_limit", "documents", "documents_within", "documents_over",
        (F.col("documents_within") / (F.col("documents_within") + F.col("documents_over"))).alias("quantile"),
        (F.col("tokens_within") + cut_short).alias("tokens_kept"),
        (F.col("tokens_over") - cut_short).alias("tokens_cut"))
