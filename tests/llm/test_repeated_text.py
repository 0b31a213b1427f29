"""Removal of repeated passages against a comparison of all windows."""

import hashlib
import random
from collections import Counter

from tidemark.llm.repeated_text import PIECE_STARTS, remove_repeats


def plain_result(texts, least=400):
    data = {doc: (text or "").encode() for doc, text in texts.items()}
    seen = Counter(d[k:k + least] for d in data.values() for k in range(len(d) - least + 1))
    out = {}
    for doc, d in data.items():
        gone, spans = bytearray(len(d)), 0
        reach = 0
        for k in range(len(d)):
            if k <= len(d) - least and seen[d[k:k + least]] > 1:
                reach = k + least
            gone[k] = k < reach
            spans += gone[k] and not (k and gone[k - 1])
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[doc] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(docs, texts):
    rows = remove_repeats(docs, keep_text=False).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows}
    assert len(rows) == len(texts)
    expected = plain_result(texts)
    wrong = {d: (found[d], expected[d]) for d in texts if found[d] != expected[d]}
    assert not wrong
    return found


def test_passages_at_all_kinds_of_borders(spark):
    chance = random.Random(3)
    letters = lambda n, of="abcdefgh é": "".join(chance.choice(of) for _ in range(n))
    passages = [letters(n) for n in (390, 399, 400, 401, 430, 900, 3000)]
    texts = {1: None, 2: "", 3: "x" * 399, 4: "y" * 400, 5: "z" * 401, 6: "ab" * 900, 7: letters(500), 8: letters(2000, "a"), 9: letters(1500, "ab")}
    for k in range(60):
        parts = []
        for _ in range(chance.randrange(1, 4)):
            passage = chance.choice(passages)
            low = chance.randrange(60)
            parts += [letters(chance.randrange(120)), passage[low if chance.random() < 0.5 else 0:len(passage) - chance.choice([0, 0, 1, 33])]]
        texts[10 + k] = "".join(parts)
    for k in range(20):  # copies with single changes
        words = list(passages[-1])
        for _ in range(k % 7):
            words[chance.randrange(len(words))] = "#"
        texts[100 + k] = "".join(words)
    found = check(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)
    assert found[5][1] == 401 and found[4][1] == 0
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").filter("length(text) < 12000")
    found = check(docs, {r["doc_id"]: r["text"] for r in docs.collect()})
    assert sum(f[1] for f in found.values()) > 0


def test_repeats_across_the_pieces_of_a_long_text(spark):
    chance = random.Random(11)
    letters = lambda n: "".join(chance.choices("abcdefgh \n", k=n))
    passage, piece = letters(2500), PIECE_STARTS
    text = letters(2 * piece + 5000)
    for at in (100, piece - 1200, 2 * piece - 399, 2 * piece + 2400):
        text = text[:at] + passage + text[at + len(passage):]
    texts = {1: text, 2: passage[700:1101], 3: letters(900) + text[piece - 200:piece + 200], 4: passage[:399]}
    found = check(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)
    assert found[1][1] >= 4 * 2400 and found[2][1] == 401 and found[4][1] == 0
