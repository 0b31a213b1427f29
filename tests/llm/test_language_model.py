"""Stupid-backoff scores against plain counting."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.language_model import _pack, score_documents


def plain_scores(texts):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")) for d, t in texts.items()}
    single = Counter(w for ws in words.values() for w in ws)
    pairs = Counter(p for ws in words.values() for p in zip(ws, ws[1:]))
    total = sum(single.values())
    out = {}
    for doc, ws in words.items():
        own, score, known = Counter(zip(ws, ws[1:])), 0.0, 0
        for k, w in enumerate(ws):
            pair = (ws[k - 1], w) if k else None
            others = pairs[pair] - own[pair] if k else 0
            if others:
                known += 1
                score += math.log(others / single[pair[0]])
            else:
                score += math.log(single[w] / total) + (math.log(0.4) if k else 0)
        out[doc] = (len(ws), known, score / len(ws) if ws else None)
    return out


def check(docs, texts):
    rows = score_documents(docs).collect()
    expected = plain_scores(texts)
    assert len(rows) == len(texts)
    for r in rows:
        n, known, score = expected[r["doc_id"]]
        assert (r["n_words"], r["n_known"]) == (n, known) and r["log_score"] == (score if score is None else pytest.approx(score, rel=1e-9))


def test_small_rows(spark):
    texts = {1: "a b a b c", 2: "A B", 3: None, 4: "", 5: "x", 6: "a b c a b c", 7: "rare one", 8: "rare two rare one", 9: "a a a a b b b c c"}
    check(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)
    check(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3), texts)
    assert score_documents(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()["log_score"] is None


def test_every_word_has_its_own_count_in_large_vocabularies(spark):
    # 110,000 words that occur twice, then one that occurs once.
    texts = {k: " ".join(f"w{n}" for n in range(k * 1000, k * 1000 + 1000) for _ in "ab") for k in range(110)} | {110: "once"}
    check(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    check(docs, {r["doc_id"]: r["text"] for r in docs.collect()})


def test_null_and_repeated_ids_stay_apart(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b d"), (2, "")], "doc_id long, text string").coalesce(1)
    found = sorted((r["doc_id"] or 0, r["n_words"], r["n_known"]) for r in score_documents(docs).collect())
    assert found == [(0, 3, 2), (1, 3, 1), (1, 3, 2), (2, 0, 0)]


def test_a_repeated_pair_is_sent_once():
    words, borders = np.array([5, 7] * 100_000, np.uint64), np.array([0, 100_000, 200_000])
    sent = [row for row in _pack("chunk", pa.array([1, 2]), words, borders, 4) if row[-1] is not None]
    # Two words and the pairs in both orders.
    assert sum(int.from_bytes(grams[:8], "little") for *_, grams, _ in sent) == 4


def test_texts_without_words_in_a_part_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string").union(spark.createDataFrame([(2, " "), (3, None)], "doc_id long, text string"))
    assert sorted((r["doc_id"], r["n_words"], r["log_score"] is None) for r in score_documents(docs).collect()) == [(1, 2, False), (2, 0, True), (3, 0, True)]
