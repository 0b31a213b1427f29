"""Stupid-backoff scores of all documents by the words and word pairs of the whole corpus.

The table of counts is partitioned by hash and never in one place. Documents are taken in chunks:
each sends its distinct words and pairs with their counts to the partitions, packed, and gets back
how often each occurs in all chunks. So a pair costs one entry a chunk, however often it is repeated.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import LOWER_ASCII, PrefixHash, blocks, mix, word_spans
from tidemark.session import ship_package

BACKOFF = 0.4
_CHUNK_WORDS, _CHUNK_DOCS = 2_000_000, 60_000
_SENT = pa.schema([("bucket", pa.int32()), ("chunk", pa.string()), ("ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
                   ("vocabulary", pa.binary()), ("places", pa.binary()), ("grams", pa.binary()), ("counts", pa.binary())])
_OWN = ["bucket", "chunk", "ids", "n_words", "vocabulary", "places"]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the texts' borders in them."""
    data = LOWER_ASCII[data]
    starts, ends, borders = word_spans(data, offsets)
    return mix(PrefixHash(data)(starts, ends) + (ends - starts).astype(np.uint64)), borders


def _squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of their bytes, since the upper ones hold little but zeros."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(len(numbers), 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _expand(squeezed: pa.BinaryScalar) -> np.ndarray:
    held = squeezed.as_buffer()
    n = int.from_bytes(held[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(held[8:], 8 * n, "zstd"), np.uint8).reshape(8, n) if n else np.zeros((8, 0), np.uint8)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(n)


def _count_words(batches):
    for batch in batches:
        for _, _, data, offsets in blocks(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array([len(word_spans(data, offsets)[0])])], names=["n"])


def _grams(words: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and, after them, of all pairs; and the place of each pair's second word."""
    first = np.zeros(len(words), bool)
    first[borders[:-1][np.diff(borders) > 0]] = True
    later = np.flatnonzero(~first)
    return np.concatenate([words, mix(words[later - 1] + np.uint64(1)) ^ words[later]]), later


def _pack(chunk: str, ids: pa.Array, words: np.ndarray, borders: np.ndarray, buckets: int):
    """The chunk's own words, and for each bucket its distinct words and pairs with their counts."""
    vocabulary, places, counts = np.unique(words, return_inverse=True, return_counts=True)
    # Frequent words get small numbers, which take less room.
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    yield zlib.crc32(chunk.encode()) % buckets, chunk, ids, np.diff(borders), vocabulary[order].tobytes(), _squeeze(rank[places]), None, None
    grams, counts = np.unique(_grams(words, borders)[0], return_counts=True)
    edges = np.append(np.searchsorted(grams, np.array([(k << 64) // buckets for k in range(buckets)], np.uint64)), len(grams))
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            yield k, chunk, None, None, None, None, _squeeze(np.diff(grams[a:b], prepend=np.uint64(0))), _squeeze(counts[a:b])


def _add_counts(bucket: pa.Table) -> pa.Table:
    """Answer each chunk's counts by the sums over all chunks, in the same order; the chunks' own rows stay as they are."""
    own, sent = bucket.filter(pc.is_null(bucket["grams"])), bucket.filter(pc.is_valid(bucket["grams"]))
    kept = own.select(_OWN).append_column("totals", pa.nulls(len(own), pa.binary()))
    if not len(sent):
        return kept
    grams = [np.cumsum(_expand(v)) for v in sent["grams"]]
    edges = np.cumsum([0] + [len(g) for g in grams])
    found, at = np.unique(np.concatenate(grams), return_inverse=True)
    counts = np.concatenate([_expand(v) for v in sent["counts"]]).astype(np.int64)
    totals = np.bincount(at, counts, len(found)).astype(np.int64)
    back = pa.array([_squeeze(totals[at[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary())
    return pa.concat_tables([kept, sent.select(_OWN).append_column("totals", back)])


def _score_chunk(chunk: pa.Table, total: int) -> pa.Table:
    """The scores of one chunk's documents by the counts that all buckets sent back."""
    own = chunk.filter(pc.is_valid(chunk["ids"]))
    back = chunk.filter(pc.is_null(chunk["ids"])).sort_by("bucket")
    sums = np.concatenate([np.zeros(0, np.int64)] + [_expand(v).view(np.int64) for v in back["totals"]])
    if len(own) != 1:
        raise RuntimeError("the documents came in another order when a lost task ran again; store them before scoring")
    ids, n_words = own["ids"][0].values, own["n_words"][0].values
    n, words = n_words.to_numpy(), np.frombuffer(own["vocabulary"][0].as_buffer(), np.uint64)[_expand(own["places"][0])]
    grams, later = _grams(words, np.concatenate([[0], np.cumsum(n)]))
    found, at = np.unique(grams, return_inverse=True)
    if len(found) != len(sums):
        raise RuntimeError("the documents came in another order when a lost task ran again; store them before scoring")
    single, pairs = sums[at[:len(words)]], sums[at[len(words):]]
    texts = np.repeat(np.arange(len(ids)), n)
    # Only pairs that also stand in another document count.
    again = np.flatnonzero(pairs > 1)
    _, same, here = np.unique((texts[later[again]] << 32) | at[len(words):][again], return_inverse=True, return_counts=True)
    others = pairs[again] - here[same]
    again, others = later[again[others > 0]], others[others > 0]
    score = np.log(single / total)
    score[later] += np.log(BACKOFF)
    score[again] = np.log(others / single[again - 1])
    return pa.table({"doc_id": ids, "n_words": n_words, "n_known": np.bincount(texts[again], minlength=len(ids)).astype(np.int64),
                     "log_score": pa.array(np.bincount(texts, score, len(ids)) / np.maximum(n, 1), mask=n == 0)})


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_known, log_score`` of every document.

    ``log_score`` is the mean natural logarithm of the words' stupid-backoff scores: the share of
    a word among those that follow its predecessor, if the pair stands in another document too,
    else ``BACKOFF`` times the word's share of all words. A document's own pairs are left out of
    their count, so that copies of a text vouch for it and the text itself does not. ``n_known``
    counts the words scored by a pair. Every word has its own count, however rare it is. Texts
    without words have a null score. Every row is a document of its own, also where ids are null
    or repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    total = docs.select("text").mapInArrow(_count_words, "n long").agg(F.sum("n")).first()[0]
    if not total:
        return docs.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_known"), F.lit(None).cast("double").alias("log_score"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def split(batches):
        held, count, texts, chunks = [], 0, 0, 0

        def flush():
            ids = pa.concat_arrays([i for i, _, _ in held])
            borders = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, _, b in held]))])
            # The checksum tells chunks apart that a repeated task filled in another order.
            chunk = f"{TaskContext.get().partitionId()}-{chunks}-{zlib.crc32(borders.tobytes(), zlib.crc32(str(ids.to_pylist()).encode()))}"
            for row in _pack(chunk, ids, np.concatenate([w for _, w, _ in held]), borders, buckets):
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _SENT.types)], schema=_SENT)

        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for row, end, data, offsets in blocks(batch.column(1)):
                words, borders = _words(data, offsets)
                held.append((ids[row:end], words, borders))
                count, texts = count + len(words), texts + end - row
                if count > _CHUNK_WORDS or texts > _CHUNK_DOCS:
                    yield from flush()
                    held, count, texts, chunks = [], 0, 0, chunks + 1
        if held:
            yield from flush()

    own = "chunk string, ids array<long>, n_words array<long>, vocabulary binary, places binary"
    packed = docs.select("doc_id", "text").mapInArrow(split, f"bucket int, {own}, grams binary, counts binary")
    # One bucket at a time: several may have come to the same task.
    summed = packed.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_add_counts, f"bucket int, {own}, totals binary")
    return summed.groupBy("chunk").applyInArrow(
        lambda chunk: _score_chunk(chunk, total), "doc_id long, n_words long, n_known long, log_score double")
