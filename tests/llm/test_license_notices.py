"""License notices: exact places against plain word search, inexact ones on texts written for the test."""

import re

import pytest

from tidemark.llm.jobs import license_labels
from tidemark.llm.license_notices import BASE, find_notices

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_places(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), sorted((label, at) for label, phrase in BASE for at in range(len(words))
                              if words[at:at + len(phrase.split())] == phrase.split())


def scan(spark, texts):
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, notices string")
    return {r["doc_id"]: r for r in find_notices(table.repartition(3)).collect()}


TEXTS = [
    None, "", " \n.", "under the MIT License", "Under\tthe (MIT) licence license", "Released under the mit License. Under the MIT license!",
    "cc by nc cc-by-nc CC BY-NC-SA 4.0 accbync", "under the mit under the mit license", "Apache License, Version 2.0 under the MIT license",
    "É under the mit license ß", "under the mit licenses", "apache license version 2 apache license version 2", "_under_the_mit_license_",
    "x " * 300000 + "under the MIT license", "Under the MIT license. " * 3000, " " * 2000000 + "cc by nc", "apache license version 20",
]


def test_exact_places_equal_word_search(spark):
    found = scan(spark, TEXTS)
    for k, text in enumerate(TEXTS):
        n_words, places = plain_places(text)
        held = sorted((n["label"], n["first_word"]) for n in found[k]["notices"] if n["base"])
        assert (found[k]["n_words"], held) == (n_words, places), (text or "")[:50]


@pytest.mark.parametrize("text, label, words", [
    ("Relased under the MIT Licence, see file", "mit", (1, 4)),
    ("this is Apache Licence Version 2", "apache-2", (2, 5)),
    ("a b GNU Genral Public License", "gpl", (2, 5)),
    ("Creative Commons Attribution-NonComercial", "cc-by-nc", (0, 3)),
    ("GNU Lesser General Public License", "lgpl", (0, 4)),
])
def test_misspelt_notices(spark, text, label, words):
    notices = scan(spark, [text])[0]["notices"]
    assert [(n["label"], n["first_word"], n["last_word"]) for n in notices] == [(label, *words)]
    assert all(n["score"] > 0.9 for n in notices)


def test_other_versions_and_ordinary_text_have_no_notice(spark):
    texts = ["Apache License Version 1", "apache license version 23", "Mozilla Public License Version 1", "under the milk licence of 1990",
             "the general public", "she took the license under the seat", "cc by no means"]
    assert all(not r["notices"] for r in scan(spark, texts).values())


def test_stored_documents(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in license_labels(spark, sf001).collect():
        n_words, places = plain_places(texts[r["doc_id"]])
        at = [p for _, p in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (n_words, len(at), min(at, default=None), max(at, default=None))
        assert r["base_labels"] == ",".join(sorted({label for label, _ in places}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], "doc_id string, text string")).count() == 0
