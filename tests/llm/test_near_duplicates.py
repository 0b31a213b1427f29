"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from tidemark.llm.near_duplicates import near_duplicates


def plain_groups(texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[doc] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    where, parent = {}, {doc: doc for doc in texts}
    for doc, shingles in sets.items():
        for shingle in shingles:
            where.setdefault(shingle, []).append(doc)

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for doc, shingles in sets.items():
        for other in {d for s in shingles for d in where[s] if d < doc}:
            shared = len(shingles & sets[other])
            if 100 * shared >= 75 * (len(shingles) + len(sets[other]) - shared):
                a, b = sorted((root(doc), root(other)))
                parent[b] = a
    return {doc: (len(sets[doc]), root(doc)) for doc in texts}


def found_groups(docs):
    rows = near_duplicates(docs).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_edited_copies_of_all_sizes(spark):
    chance = random.Random(5)
    word = lambda: f"w{chance.randrange(3000)}"
    texts, common = {}, " ".join(word() for _ in range(40))
    for size in (1, 3, 5, 6, 8, 9, 12, 16, 20, 21, 22, 40, 100, 252, 260, 700, 3000):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for copy in range(9):
                words = list(base)
                for _ in range(chance.randrange(1 + size // 25 + (copy > 4))):
                    at = chance.randrange(len(words))
                    words[at:at + 1] = [word() for _ in range(chance.randrange(3))]
                texts[len(texts) + 1] = " \n".join(words).upper() if copy % 2 else " ".join(words) + (" " + common if copy == 8 else "")
    texts |= {-5: None, -4: "", -3: " \t\n", -2: "a b c d e", -1: "A b\x0bc d  e", 0: "é É"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = plain_groups(texts)
    assert len({group for _, group in expected.values()}) < 0.7 * len(texts)
    assert found_groups(docs) == expected
    assert near_duplicates(docs.limit(0)).count() == 0


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    assert found_groups(docs) == plain_groups({r["doc_id"]: r["text"] for r in docs.collect()})


def test_mirrored_words_are_different(spark):
    # Polynomial hashes modulo a power of two can't tell these two words apart.
    word = "a"
    while len(word) < 1024:
        word += word.translate({97: 98, 98: 97})
    texts = {1: word, 2: word.translate({97: 98, 98: 97}), 3: word}
    assert found_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == {1: (1, 1), 2: (1, 2), 3: (1, 1)}


def test_texts_that_only_a_third_one_connects(spark):
    # The texts without the last and without the first word are not similar to each other, but to the whole one.
    texts = {}
    for k in range(60):
        words = [f"w{k}-{at}" for at in range(8)]
        texts |= {3 * k + at: " ".join(part) for at, part in enumerate((words[:7], words[1:], words))}
    found = found_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert found == plain_groups(texts) == {doc: (3 + (doc % 3 == 2), doc // 3 * 3) for doc in texts}
