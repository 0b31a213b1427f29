"""The whole corpus pipeline on stored tables."""

from collections import Counter

import corpus_pipeline
from tidemark.llm import jobs


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.filter("text like '%[EMAIL]%'").count() > 0
    packed = corpus_pipeline.STAGES[4][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    one, two, three = (" ".join(f"{c}{k}" for k in range(40)) for c in "abc")
    rows = [(2, one), (1, one), (2, two), (3, two), (4, ""), (4, None), (None, three), (None, three), (5, one + " end")]
    kept = jobs.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(tuple(r) for r in kept.collect()) == Counter([(1, one), (2, two), (4, ""), (4, None), (None, three)])


def test_one_of_three_texts_that_only_the_last_connects(spark):
    rows = []
    for k in range(60):
        words = [f"w{k}-{at}" for at in range(8)]
        rows += [(3 * k, " ".join(words[:7])), (3 * k + 1, " ".join(words[1:])), (3 * k + 2, " ".join(words))]
    kept = jobs.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 180, 3))
