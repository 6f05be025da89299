"""Text quality by a sparse ensemble of readable rules.

A text is described by a few statistics, all Spark expressions. A forest of shallow trees, fitted on
labelled texts, proposes conditions: every path from a root to a node is one rule, a conjunction of
bounds on statistics. A logistic regression with an L1 penalty weighs the rules and drops most of
them. What is left is compiled into one Spark expression, so scoring needs no Python.

At most ``LABELLED`` labelled texts are used to fit, those with the smallest hash of their id. Every
text is scored whole. A null text counts as empty, and an empty text has all statistics 0. If there are
no labels, every score is 0.5; if all are equal, it is that label. Columns of the documents stay as
they are; a repeated id is scored row by row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.tables import stored

#: The most labelled texts that a model is fitted on.
LABELLED = 20_000
TREES = 24
DEPTH = 3
#: Strength of the L1 penalty on the rules' weights.
PENALTY = 0.002
#: A text counts as good from this score on.
GOOD = 0.3

#: Shares of a text's characters, by the pattern of what is counted.
SHARES = {
    "letters": r"\p{L}+",
    "capitals": r"\p{Lu}+",
    "digits": r"\p{N}+",
    "sentence_marks": r"[.,;:?]+",
    "other_marks": r"[^\p{L}\p{N}\s.,;:?]+",
    "repeated_words": r"(?<!\S)(\S++)(?=\s+\1(?!\S))",
}
STATISTICS = [*SHARES, "characters", "word_length", "word_variety", "different_lines"]


def statistics(text: Column) -> list[Column]:
    """The columns of ``STATISTICS`` for a text."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text)

    def part(count: Column, whole: Column) -> Column:
        return F.when(size > 0, count / whole).otherwise(0.0)

    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    shares = [part(size - F.length(F.regexp_replace(text, F.lit(p), F.lit(""))), size)
              for p in SHARES.values()]
    # Long texts repeat words of course, so their variety is a ratio of logarithms.
    variety = F.log1p(F.size(F.array_distinct(words))) / F.log1p(F.size(words))
    others = [size.cast("double"), part(size, F.size(words)), F.when(size > 0, variety).otherwise(0.0),
              part(F.size(F.array_distinct(lines)), F.size(lines))]
    return [c.alias(name) for c, name in zip([*shares, *others], STATISTICS)]


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds, such as ``capitals > 0.4 AND characters <= 900.0``, and its weight."""

    condition: str
    weight: float = 0.0


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and the log odds of a text that none of them holds for."""

    rules: tuple[Rule, ...]
    base: float

    def score(self) -> Column:
        """The chance of a good text, from the columns of ``STATISTICS``."""
        odds = F.lit(self.base)
        for rule in self.rules:
            odds = odds + F.when(F.expr(rule.condition), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def tree_paths(description: str) -> list[str]:
    """The condition of every node below a root, from a tree's printed form."""
    found, path = [], []
    for line in description.splitlines():
        bound = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if bound:
            depth = len(bound[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, f"{STATISTICS[int(bound[2])]} {bound[3]} {bound[4]}D"))
            found.append(" AND ".join(condition for _, condition in path))
    return found


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", labelled: int = LABELLED) -> RuleEnsemble:
    """Rules learnt from the texts of ``docs`` that ``labels`` marks 1 (good) or 0.

    ``labels`` holds one row per id; rows with another label or without one are left out.
    """
    sample = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(labelled))
    # At most ``labelled`` rows of an id and a number are broadcast.
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    known = stored(texts.join(F.broadcast(sample), "_id").select("label", *statistics(F.col("_text"))),
                   "labelled-statistics").coalesce(2)
    good, n = known.agg(F.sum("label"), F.count("*")).first()
    if not n or good in (0, n):
        return RuleEnsemble((), 0.0 if not n else 40.0 if good else -40.0)

    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, minInstancesPerNode=5,
                                    featureSubsetStrategy="onethird", seed=11).fit(vectors)
    conditions = sorted({path for tree in forest.trees for path in tree_paths(tree.toDebugString)})
    if not conditions:
        return RuleEnsemble((), 0.0)
    holds = F.array(*[F.expr(c).cast("double") for c in conditions])
    weighed = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                                 maxIter=60).fit(
        stored(known.select("label", holds.alias("holds")), "rules-that-hold").coalesce(2)
        .select("label", array_to_vector("holds").alias("features")))
    return RuleEnsemble(tuple(Rule(c, float(w)) for c, w in zip(conditions, weighed.coefficients) if w),
                        float(weighed.intercept))


def score(docs: DataFrame, model: RuleEnsemble, text_column: str = "text") -> DataFrame:
    """``docs`` with the column quality_score, from 0 to 1, in place of one of that name."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "quality_score"]
    described = docs.select(F.struct(*kept).alias("_row"), *statistics(F.col(f"`{text_column}`")))
    return described.select("_row.*", model.score().alias("quality_score"))


def quality_by_fold(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The quality of every document, learnt without the held-out fifth of them.

    The held-out documents are those whose CRC-32 of the id as text is divisible by 5.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(5)) == 0, F.lit(False))
    model = fit(docs, labels.where(~held_out), id_column)
    return score(docs.select(id_column, "text"), model).select(
        id_column, held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))
