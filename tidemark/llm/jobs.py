"""The language-model data jobs over the stored tables of one folder.

Each job has the signature ``job(spark, tables_dir)`` and returns one row per document, page,
vector or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (clusters, contamination, language_model, lattice, license_notices, near_duplicates, packing, personal_data,
                          ranked_search, repeated_text, toxicity, url_rules, warc)
from tidemark.session import run_folder
from tidemark.sources.tables import materialize, read_table


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, repeated payloads as revisits, and report what the archives hold."""
    folder = run_folder(spark, "archives")
    records = warc.mark_revisits(read_table(spark, tables_dir, "pages"))
    index = materialize(warc.write_archives(records, folder), "archive-index")
    held = warc.read_records(index, folder, payloads=False)
    return held.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of the id's text, that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, having learnt from the labelled ones that are not held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the personal data of every document by kind and list where it stands."""
    found = personal_data.find_spans(read_table(spark, tables_dir, "documents")).withColumnRenamed("pii_spans", "s")
    base = F.filter("s", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    counts = [F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("s")).alias("spans"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words of every document stand in benchmark passages, and of which items."""
    found = contamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 2048 ids."""
    return packing.pack_sequences(packing.token_pieces(read_table(spark, tables_dir, "documents")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages")).drop("url")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not predicted to be toxic."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.keep_ordinary(docs, model)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind."""
    return personal_data.redact(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as pieces placed in training sequences."""
    return packing.pack_sequences(packing.token_pieces(docs))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document to the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    # Ids can be missing or repeated, so each row is grouped by a number of its own.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")).alias("kept"))
    return rows.join(first.select("kept._row"), "_row", "left_semi").select(*docs.columns)


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every embedding to its group of near duplicates and mark one of each group as kept."""
    found = lattice.near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score how well the rest of the corpus predicts every document."""
    return language_model.score_documents(read_table(spark, tables_dir, "documents"))


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report what is left of every document without the passages that occur more than once."""
    return repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"), keep_text=False)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the licenses that each document's notices mention, and where the plain notices stand."""
    found = license_notices.find_notices(read_table(spark, tables_dir, "documents")).withColumn("base", F.filter("notices", lambda n: n["base"]))

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(notices)["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(F.col("base")["first_word"]).alias("first_word"),
        F.array_max(F.col("base")["first_word"]).alias("last_word"), labels("base").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every embedding to one of 16 clusters."""
    return clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
