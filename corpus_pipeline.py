"""Turns the stored documents into packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; the result is written
as Parquet and read again as the next stage's ``docs``. All stages but the last return the
columns of the documents. ``tables_dir`` holds the other tables a stage needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import jobs
from tidemark.sources.tables import materialize, read_table

STAGES = [
    ("drop toxic documents", jobs.drop_toxic),
    ("keep one of each near-duplicate group", jobs.drop_near_duplicates),
    ("drop documents with benchmark passages", jobs.drop_benchmark_passages),
    ("redact personal data", jobs.redact_personal_data),
    ("pack into training sequences", jobs.pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{number}")
    return docs
