"""Clusters and codes of vectors against brute force, and rules for quality on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import centroid_clusters, quality_rules, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, found string"


def vectors(n, size=64, seed=5):
    """Random vectors, a third of them equal, and a few coarse ones that lead to ties."""
    rnd = np.random.default_rng(seed)
    made = rnd.normal(0, 0.2, (n, size)).astype(np.float32)
    made[::3] = made[0]
    made[1::7] = np.round(made[1::7] * 4) / 4
    return made


def table(spark, made, odd=()):
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3, "own") for i, v in enumerate(made)]
    return spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3)


ODD = [(900, None, 1, None), (901, [float("nan")] * 64, 1, None), (902, [None] + [0.0] * 63, 1, None),
       (903, [float("inf")] * 64, 1, None)]


@pytest.mark.parametrize("n", [500, 5])
def test_clusters_equal_brute_force(spark, n):
    made = vectors(n)
    found = {r["vec_id"]: r for r in centroid_clusters.cluster(
        table(spark, made, [*ODD, (904, [0.5] * 3, 1, None)])).collect()}
    x = np.floor(made.astype(float) * 1024).astype(np.int64)
    order = sorted(range(n), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = x[order[:8]].copy()

    def apart():
        return ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    for _ in range(10):
        won = apart().argmin(axis=1)
        for c in set(won):
            centres[c] = x[won == c].sum(axis=0) // (won == c).sum()
    won, distance = apart().argmin(axis=1), apart().min(axis=1)
    assert sorted(found) == list(range(n))
    for i in range(n):
        digest = hashlib.sha256(",".join(map(str, centres[won[i]])).encode()).hexdigest()
        assert tuple(found[i])[1:] == (won[i], distance[i], distance[won == won[i]].sum(), distance.sum(), digest)


def test_tournament_equals_distances_up_to_the_largest_numbers():
    rnd = np.random.default_rng(2)
    centres = rnd.integers(-2**30, 2**30, (6, 3))
    points = np.concatenate([rnd.integers(-2**30, 2**30, (300, 3)), (centres[:3] + centres[3:]) // 2])
    exact = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, c)) for c in centres] for p in points]
    tests = centroid_clusters.Tournament(centres)
    won = tests.winners(points)
    assert won.tolist() == [row.index(min(row)) for row in exact]
    assert tests.distances(points, won).tolist() == [min(row) for row in exact]


@pytest.mark.parametrize("n", [700, 9])
def test_codes_equal_brute_force(spark, n):
    made = vectors(n)
    found = {r["vec_id"]: r for r in vector_codes.coded_vectors(table(spark, made, ODD)).collect()}
    x = np.floor(made.astype(float) * 1024).astype(np.int64).reshape(n, 4, 16)
    books = x[:256].transpose(1, 0, 2).copy()

    def apart():
        return np.stack([((x[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(4)], axis=1)
    for _ in range(4):
        entry = apart().argmin(axis=2)
        for p in range(4):
            for e in set(entry[:, p]):
                books[p, e] = x[entry[:, p] == e, p].sum(axis=0) // (entry[:, p] == e).sum()
    entry, error = apart().argmin(axis=2), apart().min(axis=2).sum(axis=1)
    label = np.array([-1 if i % 5 == 0 else i % 3 for i in range(n)])
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert sorted(found) == list(range(n))
    for i in range(n):
        assert tuple(found[i])[1:] == (bytes(entry[i].tolist()).hex(), error[i],
                                       error[label == label[i]].sum(), digest)


def test_no_vectors_and_uneven_vectors(spark):
    nothing = spark.createDataFrame(ODD, SCHEMA)
    assert centroid_clusters.cluster(nothing).collect() == []
    assert vector_codes.coded_vectors(nothing).collect() == []
    with pytest.raises(ValueError):
        vector_codes.encode(spark.createDataFrame([(1, [0.5] * 6, 1, "")], SCHEMA))


def made_up_texts(n):
    """Half of the texts are sentences, the others shout, repeat words or hold stray marks."""
    rnd = random.Random(3)
    for i in range(n):
        words = ["".join(rnd.choices("aeinorst", k=rnd.randint(2, 8))) for _ in range(rnd.randint(20, 90))]
        if i % 2:
            yield i, " ".join(words).capitalize() + ".", 1
        else:
            bad = ([w.upper() + "!!" for w in words], [w for w in words for _ in range(6)],
                   [w + " |" for w in words])[i % 3]
            yield i, " ".join(bad), 0


def test_rules_tell_texts_apart_that_they_have_not_seen(spark):
    rows = [*made_up_texts(900), (1000, None, None), (1001, "", 1), (1002, "x" * 300_000, None)]
    docs = spark.createDataFrame([(i, t, "en", 0.1) for i, t, _ in rows], "doc_id long, text string, label string, letters double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    found = quality_rules.quality_by_fold(docs, labels).collect()
    marked = {i: q for i, _, q in rows}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    held_out = [r for r in found if r["held_out"] and r["doc_id"] < 900]
    assert len(held_out) > 100
    assert sum(r["predicted"] == marked[r["doc_id"]] for r in held_out) > 0.97 * len(held_out)


def test_scores_without_labels_and_with_one(spark):
    docs = spark.createDataFrame([(1, "Some text.", "x", 2.0), (2, None, "y", 3.0)],
                                 "doc_id long, text string, `_row.a` string, letters double")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    for marks, expected in [(labels, 0.5), (labels.withColumn("quality", F.lit(1)), 1.0),
                            (labels.withColumn("quality", F.lit(0)), 0.0)]:
        scored = quality_rules.score(docs, quality_rules.fit(docs, marks))
        assert scored.columns == [*docs.columns, "quality_score"]
        assert [round(r["quality_score"], 6) for r in scored.collect()] == [expected] * 2
    assert quality_rules.score(docs.limit(0), quality_rules.fit(docs.limit(0), labels)).collect() == []


def test_tree_paths_are_conjunctions():
    printed = ("Tree\n  If (feature 0 <= 0.5)\n   Predict: 0.0\n  Else (feature 0 > 0.5)\n"
               "   If (feature 1 <= 2.0)\n    Predict: 1.0\n   Else (feature 1 > 2.0)\n    Predict: 0.0\n")
    first, second = quality_rules.STATISTICS[:2]
    assert quality_rules.tree_paths(printed) == [
        f"{first} <= 0.5D", f"{first} > 0.5D", f"{first} > 0.5D AND {second} <= 2.0D",
        f"{first} > 0.5D AND {second} > 2.0D"]
