"""Language identification, quality, language-model scores and tokens on small invented texts."""

import math
from collections import Counter
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import context_tree, language_id, quality, token_store, word_model
from ledgerlake.llm.tokens import Encoder

LANGS = {"aa": ["lomi", "nalo", "mila", "onal"], "bb": ["krets", "strek", "tserk", "rekst"]}


def invented(lang, seed, words=40):
    pick = random.Random(seed)
    return " ".join(pick.choice(LANGS[lang]) for _ in range(words))


def test_language_profiles(spark):
    rows = [(i, invented(lang, i), lang, "x") for i in range(20) for lang in LANGS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    trained = language_id.train_profiles(docs.where("doc_id < 10"))
    odd = spark.createDataFrame([(100, None, None, "x"), (101, "", None, "x"), (102, "12 !?", "aa", None)], docs.schema)
    got = language_id.identify_language(docs.where("doc_id >= 10").union(odd), trained).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in got if r.doc_id < 100)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 100} == {("und", 0.0)}
    assert language_id.in_known_language(docs.union(odd), trained).columns == docs.columns
    assert language_id.in_known_language(docs.union(odd), trained).count() == docs.count()
    assert language_id.train_profiles(docs.where("false")) == {}


def test_quality_rejects_text_unlike_the_trusted(spark):
    good = [(i, invented("aa", i), "aa") for i in range(60)]
    junk = [(100 + i, invented("aa", i).upper().replace(" ", "%% "), "aa") for i in range(5)]  # made-up markup debris
    docs = spark.createDataFrame(good + junk + [(200, None, "aa"), (201, "", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(1, 1), (101, 0), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.classify_quality(docs, labels, quantile=1.0).where("kept").collect()}
    assert set(range(40)) <= kept and len(kept) > 55 and not {r for r in kept if r >= 100}
    assert quality.classify_quality(docs, labels.where("false")).where("kept").count() == 0


def test_short_trusted_texts_do_not_set_the_limit_of_long_ones(spark):
    good = [(i, invented("aa", i, 200), "aa") for i in range(60)] + [(60, "%Q", "aa")]  # an odd trusted text of two bytes
    foreign = [(100 + i, " ".join(invented("aa", i + j, 3) + " " + invented("bb", i + j, 1) for j in range(50)), "aa") for i in range(3)]
    docs = spark.createDataFrame(good + foreign, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(61)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.classify_quality(docs, labels, quantile=1.0).where("kept").collect()}
    assert kept == set(range(61))


def plain_kneser_ney(texts):
    """``p(byte, context)`` of an interpolated modified Kneser-Ney model, with dictionaries."""
    order = quality.ORDER
    padded = [b"\n" * (order - 1) + t.encode() for t in texts]
    counts = {order: Counter(t[i : i + order] for t in padded for i in range(len(t) - order + 1))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(s[1:] for s in counts[size + 1])
    taken = {}
    for size, found in counts.items():
        times = Counter(found.values())
        taken[size] = [0, *quality.discounts(times)]
    after = {size: {} for size in counts}
    for size, found in counts.items():
        for sequence, n in found.items():
            after[size].setdefault(sequence[:-1], []).append(n)

    def p(sequence):
        if not sequence:
            return 1 / 256
        size, shorter = len(sequence), p(sequence[1:])
        totals = after[size].get(sequence[:-1])
        if totals is None:
            return shorter
        less = taken[size]
        n = counts[size].get(sequence, 0)
        return (n - less[min(n, 3)] + sum(less[min(m, 3)] for m in totals) * shorter) / sum(totals)

    return p


def test_perplexities_equal_a_plain_kneser_ney_model(spark):
    texts = [invented("aa", i, 30) for i in range(12)] + ["Äpfel äße 12", "z", "", None]
    trained = [i % 3 > 0 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(zip(texts, trained))], "n int, text string, trained boolean")
    model = quality.sequence_probabilities(quality.count_sequences(docs))
    p = plain_kneser_ney([t for t, known in zip(texts, trained) if known and t])
    assert math.isclose(sum(p(b"lomi " + bytes([i])) for i in range(256)), 1)
    for broadcast in (quality.BROADCAST_SEQUENCES, 0):
        rows = quality.with_perplexity(docs.drop("trained"), model, broadcast).collect()
        assert len(rows) == len(texts)
        for row in rows:
            data = b"\n" * (quality.ORDER - 1) + (texts[row.n] or "").encode()
            logs = [math.log(p(data[i : i + quality.ORDER])) for i in range(len(data) - quality.ORDER + 1)]
            assert row.perplexity is None if not logs else math.isclose(row.perplexity, math.exp(-sum(logs) / len(logs)), rel_tol=1e-5)


def test_context_tree_is_a_distribution_and_predicts(spark):
    rows = [(i, invented("aa", i)) for i in range(50)] + [(50, None), (51, ""), (99, invented("aa", 99)), (100, invented("bb", 99)), (101, None)]
    texts = spark.createDataFrame(rows, "k int, text string")
    got = {r.k: r for r in context_tree.score_texts(texts, texts.k < 99).collect()}
    assert -got[99].score * math.log2(10) / got[99].n_bytes < 1 < -got[100].score * math.log2(10) / got[100].n_bytes
    assert (got[101].n_words, got[101].n_bytes) == (0, 1)
    joined = {r.k: r for r in context_tree.score_texts(texts, texts.k < 99, broadcast=0).collect()}
    assert joined.keys() == got.keys() and all(joined[k] == got[k] for k in got)

    counts = context_tree.count_sequences(texts, texts.k < 99)
    for context in (b"lomi ", b"xomi ", b"zzzzz"):  # known, known in part, unknown
        start = int.from_bytes(context, "big") << 8
        every = spark.range(start, start + 256).selectExpr("id as code", "0L as n")
        scores = context_tree.sequence_scores(counts.union(every).groupBy("code").agg({"n": "sum"}).toDF("code", "n"))
        total = sum(10.0**r.score for r in scores.where(f"code between {start} and {start + 255}").collect())
        assert 0.9 < total <= 1.01  # the rest lies on unused paths


def test_context_tree_without_training_text(spark):
    texts = spark.createDataFrame([("ab",)], "text string")
    row = context_tree.score_texts(texts, texts.text.isNull()).first()
    assert row.n_bytes == 4 and math.isclose(row.score, -4 * math.log10(256), rel_tol=1e-6)


def test_subtrees_are_weighed_in_whole_parts(monkeypatch):
    monkeypatch.setattr(context_tree, "WEIGHED", 50)
    roots = np.random.default_rng(3).integers(0, 40, 1000)
    codes = np.arange(1000) << 32 | roots << 8
    batches = [pa.RecordBatch.from_arrays([pa.array(c), pa.array(c)], names=["code", "n"]) for c in np.split(codes, 4)]
    parts = [code >> 8 & 0xFFFFFF for code, _ in context_tree._subtrees(iter(batches))]
    assert len(parts) > 10 and sum(map(len, parts)) == 1000
    assert sum(len(set(p.tolist())) for p in parts) == len(set(roots.tolist()))


def test_context_tree_keeps_every_context(spark):
    # 30,000 made-up words, each four times: 200,000 different contexts that all are as rare.
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(30_000)]
    rows = [(-i, " ".join(words)) for i in range(1, 5)] + [(i, words[i]) for i in range(200)]
    rows += [(1000 + i, words[i][:5] + words[i + 1][5]) for i in range(200)]  # the last letter is another word's
    texts = spark.createDataFrame(rows, "k int, text string")
    got = {r.k: r.score for r in context_tree.score_texts(texts, texts.k < 0).collect()}
    assert sum(got[i] - got[1000 + i] for i in range(200)) > 200  # ten times as likely


@pytest.mark.parametrize("frequent", [word_model.FREQUENT, 2, 0])  # all known words, the most frequent one, none
def test_word_scores_match_a_count_by_hand(spark, frequent):
    rows = [(1, "a b a"), (2, "A c"), (3, "a d"), (4, None), (2, "A c")]
    texts = spark.createDataFrame(rows, "key long, text string")
    scores, total = word_model.word_scores(texts, texts.key != 3, frequent)
    assert total == 7 + 4
    count = {"a": 4, "b": 1, "c": 2, "end": 4}

    def score(*words):
        return sum(math.log10((count.get(w, 0) + 0.1) / (11 + 0.1 * 5)) for w in (*words, "end"))

    got = {r.key: (r.n_known, round(r.base_score, 9)) for r in scores.collect()}
    assert got == {1: (4, round(score("a", "b", "a"), 9)), 2: (3, round(score("a", "c"), 9)),
                   3: (2, round(score("a", "d"), 9)), 4: (1, round(score(), 9))}


def test_frequent_words_are_summed_by_text():
    texts = pa.array([b"the cat The rare", None, b"", b"rare rare the"])
    (words, _), = word_model._hashed_words(pa.array([b"the cat"]))
    batch = pa.RecordBatch.from_arrays([pa.array([7, 8, 9, 7]), texts], names=["key", "text"])
    rows = pa.Table.from_batches(word_model._score_words(iter([batch]), np.sort(words), np.array([-1.0, -1.0]))).to_pylist()
    assert sorted((r["key"], r["n"]) for r in rows if not r["texts"]) == [(7, 1), (7, 2)]  # only the rare word is left to join
    sums = [(r["key"], r["n"], r["n_known"], r["score"]) for r in rows if r["texts"]]
    assert sums == [(7, 0, 3, -3), (8, 0, 0, 0), (9, 0, 0, 0), (7, 0, 1, -1)]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoder_equals_the_library(tokenizer):
    encode = Encoder(tokenizer)
    texts = ["", "It's WE'LL don't! 12,3 ÀÉŸŒ ß", "Σας ΟΔΟΣ", "á é x\x1cz", "<|endoftext|> hi", "日本 12", "İstanbul ŉ ×÷"]
    for text in [*texts, *texts]:
        assert encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_codes_give_every_token():
    for ids in ([], [0], [255, 256, 65535, 65536, 2**32 - 1], np.random.default_rng(1).integers(0, 49408, 1000).tolist()):
        codes = token_store.encode_ids(np.array(ids, "<u4"))
        assert token_store.decode_ids(codes).tolist() == ids
        assert [token_store.token_at(codes, i) for i in range(len(ids))] == ids


def test_token_store_round_trip(spark, scratch, tokenizer):
    rows = [(i, invented("aa", i, i % 7)) for i in range(50, 0, -1)] + [(None, "x"), (7, "again"), (99, None)]
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/store", tokenizer, 1)
    got = sorted(token_store.stored_documents(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
