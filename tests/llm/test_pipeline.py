"""The whole preparation run, and operators on columns whose names clash with their own. All texts are
made up for the test."""

import random

import pytest

import corpus_pipeline
from bourse.llm import exact_copies, language, near_copies, repeated_passages

CLASHING = ["_digest", "digest", "doc", "row", "_doc", "keep_id", "passages", "lang_pred", "lang_score", "a.b"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(500)]
    texts = [" ".join(rnd.choices(words, k=150)) for _ in range(30)]
    passage = " ".join(rnd.choices(words, k=60))
    near = texts[1].split()
    near[70] = "edited"
    return texts + [texts[0], " ".join(near), f"{texts[2]} {passage}", f"{passage} {texts[3][::-1]}", "12 34", None, ""]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", len(t or ""), *[f"{c} {i}" for c in CLASHING]) for i, t in enumerate(texts)]
    columns = ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, n_chars long, {columns}")


def unchanged(found, docs):
    """The ids left, if every column still holds what it held."""
    rows = found.collect()
    assert found.columns == docs.columns
    assert all(row[c] == f"{c} {row['doc_id']}" for row in rows for c in CLASHING)
    return {row["doc_id"] for row in rows}


def test_stages_keep_columns_of_any_name(spark, docs, texts):
    everything = set(range(len(texts)))
    assert unchanged(corpus_pipeline.keep_known_languages(spark, docs, ""), docs) <= everything - {34, 35, 36}
    assert unchanged(exact_copies.drop_copies(docs), docs) == everything - {0, 35}
    assert unchanged(near_copies.drop_near_copies(docs), docs) == everything - {30, 31}
    assert unchanged(corpus_pipeline.remove_repeated_passages(spark, docs, ""), docs) == everything


def test_own_columns_replace_those_of_the_same_name(docs):
    found = language.identify(docs, language.fit(docs))
    assert found.columns.count("lang_pred") == 1 and found.where("lang_pred LIKE 'lang_pred %'").isEmpty()
    found = repeated_passages.remove_repeated_passages(docs)
    assert found.columns.count("passages") == 1
    changed = {r["doc_id"] for r in found.where("passages.n_removed > 0").collect()}
    assert changed == {0, 30, 1, 31, 2, 32, 33}  # the copies and near copies, and both texts with the passage


def test_long_windows_lose_no_passage(spark):
    rnd = random.Random(8)
    text = " ".join(str(rnd.randrange(10**6)) for _ in range(600))
    other = " ".join(str(rnd.randrange(10**6)) for _ in range(100))
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{other} {text[:2500]} {other}"), (4, other)],
                                 "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(docs, window=200)
    removed = {r["doc_id"]: r["passages"]["n_removed"] for r in found.collect()}
    whole = len(text[:2500].split()) - (text[2499] != " " and text[2500] != " ")
    assert removed == {1: 600, 2: 600, 3: whole, 4: 0}


def test_whole_run_packs_what_is_left(spark, docs, tmp_folder):
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, tmp_folder).collect()
    packed = {p["doc_id"] for p in pieces}
    assert packed and not packed & {0, 34, 35, 36} and len(packed & {1, 31}) == 1
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
