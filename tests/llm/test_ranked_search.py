"""Ranked search against scores of every document, in plain Python."""

import math
import re
from collections import Counter

import numpy as np

from tidemark.llm import ranked_search
from tidemark.llm.ranked_search import BallTree, rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranks(documents, queries, wanted=10):
    terms = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in documents]
    n_documents, n_terms = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    held = Counter(t for _, words in terms for t in set(words))
    counted = [(i, len(words), Counter(words)) for i, words in terms]
    out = []
    for item, text in queries:
        asked = Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for i, n, counts in counted:
            m = 25 + 75 * n * n_documents // n_terms if n_terms else 0
            score = sum(times * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m)) for t, times in asked.items() if counts[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:wanted], 1)]
    return sorted(out, key=str)


def ranks(spark, documents, queries, **kw):
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(map(tuple, rank_documents(docs, asked, **kw).collect()), key=str)


def made_up_tables():
    source = np.random.default_rng(8)
    words = [f"w{k}" for k in range(300)]
    share = 1 / np.arange(1, 301)

    def text(n):
        return " ".join(source.choice(words, n, p=share / share.sum()))

    documents = [(k, text(int(source.integers(1, 60)))) for k in range(900)]
    documents += [(2000 - k, "W7 w250, w251! straße") for k in range(300)] + [(3000, "w250 " * 20000), (3001, text(5000))]
    documents += [(4000, None), (4001, ""), (4002, " .,! "), (None, "w250 w251"), documents[0], (5000, "STRASSE ÄÖ äö ÄÖ")]
    queries = [(k, text(12)) for k in range(25)] + [(90, "w250 w251"), (91, None), (92, ""), (93, "unknown"), (94, "Straße ÄÖ ÄÖ"), (0, "w7 w7 w7 w9")]
    return documents, queries


def test_equals_scores_of_all_documents(spark):
    documents, queries = made_up_tables()
    assert ranks(spark, documents, queries) == plain_ranks(documents, queries)


def test_blocks_of_queries_and_flat_trees(spark, monkeypatch):
    documents, queries = made_up_tables()
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 150)
    assert ranks(spark, documents, queries, wanted=3) == plain_ranks(documents, queries, 3)


def test_empty_tables(spark):
    documents, queries = [(1, "a b"), (2, "b")], [(1, "a"), (2, "b b")]
    assert ranks(spark, documents[:0], queries) == []
    assert ranks(spark, documents, queries[:0]) == []
    assert ranks(spark, documents, queries) == plain_ranks(documents, queries)


def test_text_ids(spark):
    docs = spark.createDataFrame([("b", "x y"), ("a", "x y"), ("c", "x x")], "doc_id string, text string")
    asked = spark.createDataFrame([("q", "y")], "item_id string, text string")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, asked).orderBy("rank").collect()] == [("q", 1, "a"), ("q", 2, "b")]


def test_tree_prunes_and_loses_nothing():
    source = np.random.default_rng(9)
    # Twenty topics with terms of their own.
    topics = source.integers(0, 20, 2000)
    vectors = np.zeros((2000, 200), np.int64)
    for row, topic in enumerate(topics):
        vectors[row, topic * 10 + source.integers(0, 10, 6)] = source.integers(1, 1000, 6)
    rows, terms = np.nonzero(vectors)
    borders = np.searchsorted(rows, np.arange(2001))
    tree = BallTree(terms, vectors[rows, terms], borders, np.ones(200))
    query = np.array([31, 32, 35]), np.array([5, 2, 9])
    scores = vectors[:, query[0]] @ query[1]
    found = {int(r): int(s) for part, found in tree.search(*query, 1, 10) for r, s in zip(part, found)}
    assert all(scores[r] == s for r, s in found.items())
    assert sorted(found.values())[-10:] == sorted(scores.tolist())[-10:] and len(found) < 500


def test_stored_tables(spark, sf001):
    docs, asked = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain_ranks([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in asked.collect()])
    assert sorted(map(tuple, rank_documents(docs, asked).collect()), key=str) == expected
