"""Exact copies, near copies and repeated passages against plain Python over small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from bourse.llm import exact_copies, near_copies, repeated_passages

SCHEMA = "doc_id long, text string, digest string, `count` int"


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, edited copies, a shared passage and odd rows; columns clash on purpose."""
    rnd = random.Random(5)
    words = [rnd.choice("abcdefgh") * rnd.randint(1, 3) + str(i % 40) for i in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice((3, 5, 40, 120)))) for _ in range(60)]
    passage = " ".join(rnd.choices(words, k=40))
    for i in range(25):
        edited = texts[i].split()
        edited[rnd.randrange(len(edited))] = "edited"
        texts.append(" ".join(edited))
    texts += texts[:10] + [t + "\n" + passage for t in texts[20:40]] + ["x " * 80, texts[0].upper()]
    texts += [None, None, "", " \n", "one", "One", "é ü", "one"]
    ids = [*range(len(texts) - 2), None, 3]
    return list(zip(ids, texts, ["clash"] * len(texts), [1] * len(texts))) + [(7, texts[7], "", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def in_order(found):
    return sorted(map(tuple, found), key=lambda row: [(v is not None, v) for v in row])


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(docs, rows):
    sizes = Counter(text or "" for _, text, *_ in rows)
    keep = {}
    for doc, text, *_ in rows:
        keep[text or ""] = max(keep.get(text or "", -1), -1 if doc is None else doc)
    found = exact_copies.label_copies(docs).collect()
    assert in_order(r[:3] + r[4:] for r in found) == in_order(
        (doc, None if keep[text or ""] < 0 else keep[text or ""], sizes[text or ""],
         hashlib.sha256((text or "").encode()).hexdigest()) for doc, text, *_ in rows)
    assert sum(r.kept for r in found) == len(sizes)
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(sizes)


def test_near_copies(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
                for g in group}
    found = near_copies.label_near_copies(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert in_order(found) == in_order((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({g for s, g in zip(sets, group) if s}) + len(
        {r[:2] for r, s in zip(rows, sets) if not s})


def test_texts_are_sent_once_to_meet_their_copies(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(20)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = exact_copies.drop_copies(docs)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in left.collect()) == list(range(1, 20, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(digest") == 2  # the texts and their groups


def test_similar_sets_meet_once_for_each_run_of_shared_shingles(spark):
    rnd = random.Random(3)
    family = [set(rnd.sample(range(200), 190)) for _ in range(12)] + [{500}, {500, 501}, {900}]
    rows = [(s, i, 200, i // 2, *[0] * near_copies.SKETCH) for i, items in enumerate(family) for s in items]
    columns = "shingle long, set_id long, size long, component long, " + ", ".join(
        f"{c} long" for c in near_copies.SKETCH_COLUMNS)
    found = [tuple(r) for r in near_copies._apart(spark.createDataFrame(rows, columns)).collect()]
    pairs = {(i, j) for j, b in enumerate(family) for i, a in enumerate(family[:j])
             if i // 2 != j // 2 and a & b}
    assert set(found) == pairs
    shared = sum(len(family[i] & family[j]) for i, j in pairs)
    assert len(found) < shared / 5


def test_short_texts_with_words_added_at_an_end_link(spark):
    rnd = random.Random(11)
    rows, expected = [], {}
    for length in [*range(8, 61)] * 12:
        words = [str(rnd.randrange(10**9)) for _ in range(length)]
        n = length - 4
        k = rnd.randint(1, n // 4 + 1)
        added = [str(rnd.randrange(10**9)) for _ in range(k)]
        first = len(rows)
        rows += [(first, " ".join(words)),
                 (first + 1, " ".join(rnd.choice((words + added, added + words))))]
        expected |= {first: first, first + 1: first if 100 * n >= 80 * (n + k) else first + 1}
    found = near_copies.label_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_repeated_passages(docs, rows):
    window = 35
    texts = [words_of(text) for _, text, *_ in rows]
    seen = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    expected = []
    for (doc, *_), text in zip(rows, texts):
        gone = {i + k for i in range(len(text) - window + 1) if seen[tuple(text[i:i + window])] > 1
                for k in range(window)}
        expected.append((doc, len(text), len(gone), " ".join(w for i, w in enumerate(text) if i not in gone)))
    found = repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "passages.n_words", "passages.n_removed", "passages.kept")
    assert in_order(found.collect()) == in_order(expected)
    assert any(row[2] for row in expected)


def test_empty_tables(docs):
    none = docs.where("false")
    assert exact_copies.label_copies(none).isEmpty()
    assert near_copies.label_near_copies(none).isEmpty()
    assert repeated_passages.remove_repeated_passages(none).isEmpty()
