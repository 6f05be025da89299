"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed letter n-grams with unit length. Each language is
described by a few centroids, found by spherical k-means over a sample of labelled texts, and
a text takes the language of the centroid with the highest cosine. A text that is much farther
from that centroid than the language's own texts of its length is rejected. The length is the number
of different n-grams, so that a repeated line counts once.

The sample holds about ``per_language`` texts of each label; everything else reads all rows.
A null text, or one without letters, is ``und`` with score 0 and rejected. If no text has a label,
nothing can be told apart: every text with letters is ``und`` with score 0 and not rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
PER_LANGUAGE = 1000
CENTROIDS = 3
ROUNDS = 20
#: A centroid stands for at least this part of an equal share of its language's sampled texts.
SMALLEST = 0.2
#: The sampled texts of a language are dealt by length into bands of at least so many.
BAND = 20
#: A text is rejected below this part of the cosine that all but ``LOWEST`` of its band's texts reach.
REJECT_BELOW = 0.3
LOWEST = 0.05
DIMENSIONS = 1 << 12
SLICE = 1 << 20

_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the lower-cased text's hashed 2- and 3-byte n-grams; runs of other characters
    count as one blank. Works through the text in slices, so memory does not follow its length."""
    counts = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(text), SLICE):
        raw = (" " + text[at:at + SLICE].lower() + " ").encode("utf-8", "replace")
        codes = np.frombuffer(raw.translate(_LETTERS_ONLY), np.uint8)
        blank = codes == 32
        keep = np.ones(len(codes), bool)
        keep[1:] = ~(blank[1:] & blank[:-1])
        codes = codes[keep].astype(np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
        for grams in (pairs, triples):
            counts += np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    norms = np.linalg.norm(weighted, axis=1, keepdims=True)
    return (weighted / np.where(norms == 0, 1, norms)).astype(np.float32)


def _unit(centres: np.ndarray) -> np.ndarray:
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids by spherical k-means, started from means of small random samples.

    A cluster with too few members starts again; if that does not help, it is left out.
    """
    rnd = np.random.default_rng(17)
    k = min(k, len(vectors))
    least = max(1, int(SMALLEST * len(vectors) / k))

    def start() -> np.ndarray:
        return vectors[rnd.choice(len(vectors), least, replace=False)].mean(axis=0)

    centroids = _unit(np.stack([start() for _ in range(k)]))
    for step in range(ROUNDS):
        member = np.argmax(vectors @ centroids.T, axis=1)
        large = np.bincount(member, minlength=len(centroids)) >= least
        centroids = _unit(np.stack([vectors[member == c].mean(axis=0) if large[c] else start()
                                    for c in range(len(centroids)) if large[c] or step < ROUNDS // 2]))
    return centroids


def _bands(lengths: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shortest length of each band and the longest of all; each band's limit for length 1.

    A short text's cosine grows with the root of its length, so limits do too.
    """
    bands = np.array_split(np.argsort(lengths, kind="stable"), max(1, len(lengths) // BAND))
    return (np.array([*(lengths[band[0]] for band in bands), lengths.max()]),
            np.array([REJECT_BELOW * np.quantile(cosines[band] / lengths[band] ** 0.5, LOWEST)
                      for band in bands]))


def _fit(k: int):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch for batch in batches if len(batch)]
        if not found:
            return
        sample = pd.concat(found, ignore_index=True)
        counts = np.stack([ngram_counts(t) for t in sample["text"]])
        idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        langs = sample["lang"].to_numpy()
        for lang in sorted(set(langs)):
            own = counts[langs == lang]
            vectors = _vectors(own, idf)
            centroids = _cluster(vectors, k)
            lengths, limits = _bands((own > 0).sum(axis=1), (vectors @ centroids.T).max(axis=1))
            yield pd.DataFrame({"lang": lang, "centroid": list(centroids),
                                "lengths": [lengths] * len(centroids),
                                "limits": [limits] * len(centroids)})
        yield pd.DataFrame({"lang": [None], "centroid": [idf], "lengths": [[]], "limits": [[]]})
    return fit


class Centroids:
    """A fitted model: labels, unit centroids, their bands (lengths, limits) and the IDF weights."""

    def __init__(self, labels: list[str], centroids: np.ndarray,
                 bands: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray):
        self.labels, self.centroids, self.bands, self.idf = labels, centroids, bands, idf

    def limit(self, centroid: int, length: int) -> float:
        """The cosine that a text of this length must reach."""
        lengths, limits = self.bands[centroid]
        band = np.searchsorted(lengths[1:-1], length, "right")
        return float(limits[band]) * min(length, int(lengths[-1])) ** 0.5

    def classify(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """(language, cosine, rejected) of each text."""
        out: list[tuple[str, float, bool]] = [(UNKNOWN, 0.0, True)] * len(texts)
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not self.labels:
            for i in known:
                out[i] = (UNKNOWN, 0.0, False)
            return out
        for at in range(0, len(known), 256):
            rows = known[at:at + 256]
            counts = np.stack([ngram_counts(texts[i]) for i in rows])
            similar = _vectors(counts, self.idf) @ self.centroids.T
            best = np.argmax(similar, axis=1)
            lengths = (counts > 0).sum(axis=1)
            for i, c, s, n in zip(rows, best, similar[np.arange(len(rows)), best], lengths):
                out[i] = (self.labels[c], float(min(max(s, 0.0), 1.0)), bool(s < self.limit(c, n)))
        return out


def fit(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
        per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS, seed: int = 17) -> Centroids:
    """Centroids learnt from about ``per_language`` texts of each non-null label."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(
        "lang IS NOT NULL AND text rlike '\\\\p{L}'")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed)
    model = sample.repartition(1).mapInPandas(
        _fit(centroids), "lang string, centroid array<float>, lengths array<long>, limits array<double>"
    ).collect()
    learnt = [r for r in model if r["lang"] is not None]
    idf = next((r["centroid"] for r in model if r["lang"] is None), np.ones(DIMENSIONS))
    return Centroids([r["lang"] for r in learnt],
                     np.array([r["centroid"] for r in learnt], np.float32).reshape(-1, DIMENSIONS),
                     [(np.array(r["lengths"]), np.array(r["limits"])) for r in learnt],
                     np.array(idf, np.float32))


def identify(docs: DataFrame, model: Centroids, text_column: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred, lang_score and lang_rejected, in place of any that have
    these names."""
    schema = "lang_pred string, lang_score double, lang_rejected boolean"

    @F.pandas_udf(schema)
    def classify(texts: pd.Series) -> pd.DataFrame:
        found = model.classify([t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame(found, columns=["lang_pred", "lang_score", "lang_rejected"])

    names = ("lang_pred", "lang_score", "lang_rejected")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    return docs.select(*kept, classify(F.col(text_column)).alias("_language")).select(*kept, "_language.*")


def language_by_fold(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The language of every document, learnt without the held-out fourth of them.

    The held-out documents are those whose CRC-32 of the id as text leaves 2 when divided by 4.
    """
    held_out = F.coalesce(
        F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(4)) == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    found = identify(docs.select(id_column, "text"), model)
    return found.select(id_column, held_out.alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))
