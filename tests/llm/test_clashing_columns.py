"""Pipeline stages on documents whose own columns have the names of working columns."""

from tidemark.llm import contamination, personal_data

SCHEMA = "doc_id string, text string, version long, _id string, _match string, _ROW long, _m_email string, w string"


def test_stages_leave_clashing_columns_as_they_are(spark):
    passage = " ".join(f"word{k}" for k in "abcdefghijkl")
    other = " ".join(f"other{k}" for k in "abcdefghijkl")
    rows = [("a", passage, 1, "x", "m", 5, "e", None), ("b", other + " me@mail.example", 2, "x", "m", 5, "e", "w"),
            ("c", other + " me@mail.example", 3, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")

    clean = contamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()[1:]))

    redacted = {r["doc_id"]: r for r in personal_data.redact(docs).collect()}
    assert redacted["b"].asDict() == docs.collect()[1].asDict() | {"text": other + " [EMAIL]"}
    assert personal_data.find_spans(docs).columns == [*docs.columns, "pii_spans"]
