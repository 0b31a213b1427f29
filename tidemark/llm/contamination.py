"""Benchmark passages in training text, by a broadcast hash set of word windows.

Every ten consecutive words of a benchmark item form a window. The windows are few, so their
hashes go to every task; documents are read once and only words that start a hit leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Letters, digits and everything beyond ASCII belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda w: w != "")


def windows_of(benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows as ``n, window, hash, items``; an item with fewer words is one window."""
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    n = F.least(F.size("w"), F.lit(words))
    starts = items.select("item_id", "w", n.alias("n"), F.explode(F.sequence(F.lit(1), F.size("w") - n + 1)).alias("at"))
    found = starts.select("item_id", "n", F.slice("w", F.col("at"), F.col("n")).alias("window"))
    return (found.groupBy("n", "window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS,
                       broadcast_rows: int = 2_000_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any window that occurs) and ``items``.

    ``items`` holds the ids, as sorted strings, of the items with a window in the document. The
    windows are broadcast up to ``broadcast_rows``; a larger benchmark is joined by hash. Rows
    that share an id and a text are one document. An empty benchmark hits nothing.
    """
    windows = windows_of(benchmark, words).cache()
    size = windows.agg(F.count("*"), F.collect_set("n")).first()
    lengths = sorted(size[1]) or [words]
    known = windows.select(F.col("hash").alias("h"), F.col("window"), F.col("items"))
    known = F.broadcast(known) if size[0] <= broadcast_rows else known.hint("shuffle_hash")
    text = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
                       normalised_words(F.col(text_column)).alias("w"))
    at = text.select("id", "version", F.size("w").alias("n_words"), "w", F.posexplode_outer("w").alias("at", "word"))
    here = [F.slice("w", F.col("at") + 1, n) for n in lengths]
    if len(lengths) == 1:
        tried = at.withColumn("found", here[0])
    else:
        tried = at.withColumn("found", F.explode_outer(F.when(F.col("at").isNotNull(), F.array(*here))))
    tried = tried.withColumn("h", F.xxhash64("found"))
    hits = tried.join(known, (tried["h"] == known["h"]) & (tried["found"] == known["window"]), "left")
    # The first word stands for its document where nothing hits.
    kept = hits.filter(F.col("window").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
    covered = F.when(F.col("window").isNotNull(), F.sequence(F.col("at"), F.col("at") + F.size("window") - 1))
    per_doc = kept.select("id", "version", "n_words", covered.alias("covered"), "items").groupBy("id", "version", "n_words").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return per_doc.select(F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"), "n_hit", "items", "version")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window; columns are unchanged, whatever their names."""
    hit = find_contamination(docs, benchmark, words).filter("n_hit > 0").select("doc_id", "version")
    same = F.col("docs.doc_id").eqNullSafe(F.col("hit.doc_id")) & (F.xxhash64("docs.text") == F.col("hit.version"))
    return docs.alias("docs").join(hit.alias("hit"), same, "left_anti")
