"""Token jobs, language, search and fixity against the libraries or brute force, on made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import byte_bpe, language, packing, token_counts, token_files, top_k
from bourse.llm.tables import tokenizer_file

TEXTS = [None, "", " ", "a  b", "The cat's 12 hats.\n\n Été  déjà!", "\n \n  x", "ab" * 900, " " * 50,
         "<|endoftext|> ok", "漢字 😀 word", "tab\tand\nlines \n", "Don't 'quote' Straße, ÀÉ! e\u0301a (x2)3x x\u0301, cats'",
         "the end " * 1500]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (None, "no id"), (4, "same id")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(2)


def encoder(name):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_byte_bpe_equals_merges_and_round_trips(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        codec = byte_bpe.ByteBPE(lines.read())
    expected = encoder("byte_bpe_50k.json")
    rnd = random.Random(1)
    parts = ["a", "th", "ing", " ", "  ", "\n", "'s", "é", "漢", "1", "!!", "\x1c", "\xa0", "the"]
    for text in TEXTS + ["".join(rnd.choices(parts, k=30)) for _ in range(500)]:
        assert codec.encode(text).tolist() == expected(text)
        assert codec.decode(codec.encode(text).tolist()) == (text or "").encode()
    assert byte_bpe.encoding_digests(docs, path).count() == docs.count()


def test_token_files_give_back_every_document(docs):
    expected, start = [], 0
    encode = encoder("byte_bpe_50k.json")
    for doc, text in sorted(map(tuple, docs.collect()), key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = encode(text) + [0]
        expected.append((doc, start, ids))
        start += len(ids)
    folder = token_files.scratch_folder(docs.sparkSession, "test-tokens")
    manifest = token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), 0)
    found = sorted(map(tuple, token_files.read_token_files(manifest).collect()), key=lambda r: r[1])
    assert [(d, s, np.frombuffer(ids, "<u4").tolist()) for d, s, ids in found] == expected
    wanted = [r for f in manifest.collect() for r in token_files.read_file(f.path, {8})]
    assert [np.frombuffer(r[2], "<u4").tolist() for r in wanted] == [e[2] for e in expected if e[0] == 8]


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1, size=64).collect()
    encode = encoder("word_bpe_49k.json")
    assert sum(r.length for r in rows) == sum(len(encode(t)) + 1 for _, t in docs.collect())
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and len(r.token_ids) == 4 * r.length
        sequences[r.sequence_id] = r.offset + r.length
    assert sum(n < 64 for n in sequences.values()) <= 2 and max(sequences.values()) == 64
    assert packing.fullest({5: 3, 7: 2}, 19) == {5: 1, 7: 2}


def test_top_k_equals_brute_force(spark):
    rnd = np.random.default_rng(2)
    vectors = (rnd.normal(size=(300, 8)) / 3).tolist()
    vectors[5], vectors[6], vectors[7] = vectors[4], None, [float("nan")] * 8
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = top_k.top_k(rows, F.col("vec_id") % 20 == 0, k=4).collect()
    usable = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in enumerate(vectors)
              if v is not None and i != 7}
    expected = [(q, n, i, int(-s)) for q in usable if q % 20 == 0 for n, (s, i) in enumerate(
        sorted((-usable[q] @ v, i) for i, v in usable.items() if i != q)[:4], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_top_k_over_many_blocks_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VECTORS_IN_BLOCK", 40)
    monkeypatch.setattr(top_k, "QUERIES_IN_BLOCK", 3)
    rnd = np.random.default_rng(5)
    vectors = [rnd.integers(-300, 300, size=4 if i % 3 else 6) / 256 for i in range(400)]
    vectors[100:200] = [vectors[100]] * 100
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = top_k.top_k(rows, F.col("vec_id") % 10 == 0).collect()
    whole = [np.floor(256 * v).astype(int) for v in vectors]
    expected = [(q, n, i, -s) for q in range(0, 400, 10) for n, (s, i) in enumerate(sorted(
        (-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q and len(v) == len(whole[q]))[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert top_k.top_k(rows.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language.language_by_fold(docs).join(docs, "doc_id").where("held_out")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_texts_far_from_all_learnt_languages_are_rejected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    rnd = random.Random(3)
    letters = " ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=rnd.randint(2, 9)))
                       for _ in range(400))
    foreign = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
               "Все люди рождаются свободными и равными в своем достоинстве и правах.",
               "人人生而自由,在尊严和权利上一律平等。", letters[:80], letters]
    assert [rejected for *_, rejected in model.classify(foreign)] == [True] * len(foreign)
    clean = [r["text"] for r in docs.where(held_out & F.col("text").rlike("\\p{L}")).collect()]
    assert sum(rejected for *_, rejected in model.classify(clean)) <= 0.005 * len(clean)


def test_every_centroid_stands_for_many_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    english = docs.where("lang = 'en' AND text rlike '\\\\p{L}'")
    model = language.fit(english, centroids=3)
    counts = np.stack([language.ngram_counts(r["text"]) for r in english.select("text").collect()])
    weighted = np.log1p(counts) * model.idf
    nearest = np.argmax(weighted @ model.centroids.T, axis=1)
    sizes = np.bincount(nearest, minlength=3)
    assert len(sizes) == 3 and sizes.min() >= 0.05 * len(counts)


def test_without_labels_texts_with_letters_stay(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    found = language.identify(unlabelled, language.fit(unlabelled)).where("NOT lang_rejected")
    assert found.count() == docs.where(F.col("text").rlike("\\p{L}")).count() > 0
    assert {tuple(r) for r in found.select("lang_pred", "lang_score").collect()} == {("und", 0.0)}


def test_context_totals(spark, docs):
    lengths = [len(encoder("byte_bpe_50k.json")(t)) for _, t in docs.collect()]
    for row in token_counts.totals_by_context(docs, tokenizer_file("byte_bpe_50k.json")).collect():
        assert row.tokens_kept == sum(min(n, row.context_limit) for n in lengths)
        assert row.tokens_cut == sum(lengths) - row.tokens_kept
