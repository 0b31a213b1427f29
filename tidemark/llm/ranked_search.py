"""Exact ranked search of documents for a set of queries, with ball trees over sparse vectors.

The score of a document is the inner product of the query's and the document's term weights.
Each task cuts its documents into blocks and builds a ball tree over each: a subtree has a
centroid and a radius, and no document in it can score more than the centroid's product plus
radius times the query's length. Subtrees are visited best first until none can beat the best
documents found so far in the task; documents in the leaves are scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.textblocks import LOWER_ASCII, blocks
from tidemark.session import ship_package
from tidemark.sources.tables import materialize

#: Queries are answered in blocks of about this many terms, which bound what a task holds of them.
BLOCK_TERMS = 1 << 16
LEAF_DOCUMENTS = 32
#: Most numbers in the centroids of one level of a tree; larger vocabularies get flatter trees.
LEVEL_CELLS = 1 << 22
#: Bounds are raised by this share, far more than doubles can be off.
SLACK = 1e-9

_TERM_BYTES = LOWER_ASCII.copy()
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32


def split_terms(texts: pa.Array):
    """Yield ``(first row, end row, terms, borders)``: the terms of runs of texts and the texts' borders in them.

    A term is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased.
    """
    for row, end, data, offsets in blocks(texts):
        data = _TERM_BYTES[data]
        held = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data))
        lists = pc.ascii_split_whitespace(held)
        words, at = lists.flatten(), lists.offsets.to_numpy()
        filled = pc.not_equal(pc.binary_length(words), 0)
        before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        yield row, end, words.filter(filled), before[at - at[0]]


def _term_counts(texts: pa.Array, vocabulary: pa.Array):
    """Yield for runs of texts the number of terms, and those in the vocabulary with their counts."""
    for row, end, words, borders in split_terms(texts):
        known = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(end - row), np.diff(borders))
        keys, counts = np.unique((owner * len(vocabulary) + known)[known >= 0], return_counts=True)
        owner, terms = np.divmod(keys, max(len(vocabulary), 1))
        at = np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32)
        yield row, end, np.diff(borders), *(pa.ListArray.from_arrays(at, pa.array(v.astype(np.int32))) for v in (terms, counts))


class BallTree:
    """Ball tree over sparse vectors, given as ``terms`` and ``weights`` with the ``borders`` of each vector.

    The vectors are put in an order in which every node is a run; a level halves the runs of the
    one above. ``scale`` weighs the terms in all distances, which changes the bounds and no score.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, borders: np.ndarray, scale: np.ndarray):
        n, width = len(borders) - 1, len(scale)
        depth = max(0, min(math.ceil(math.log2(max(n / LEAF_DOCUMENTS, 1))), int(math.log2(max(LEVEL_CELLS / max(width, 1), 1)))))
        self.order, self.levels = np.arange(n), []
        sizes, scaled = np.diff(borders), weights * scale[terms]
        owner = np.repeat(np.arange(n), sizes)
        lengths = np.bincount(owner, scaled ** 2, n)
        for level in range(depth + 1):
            bounds = np.arange((1 << level) + 1) * n >> level
            run = np.empty(n, np.int64)
            run[self.order] = np.repeat(np.arange(1 << level), np.diff(bounds))
            cells = run[owner] * width + terms
            count = np.maximum(np.diff(bounds), 1)
            centres = np.bincount(cells, scaled, width << level).reshape(-1, width) / count[:, None]

            def distances(points):
                far = lengths + (points ** 2).sum(1)[run]
                return np.maximum(far - 2 * np.bincount(owner, scaled * points.ravel()[cells], n), 0) + SLACK * far

            out = distances(centres)
            radii = np.zeros(1 << level)
            np.maximum.at(radii, run, out)
            self.levels.append((bounds, centres, np.sqrt(radii)))
            if level < depth:
                # Each run is cut in half by the distance from its outermost vector.
                by_distance = np.lexsort((out, run))
                outermost = np.zeros(n, bool)
                outermost[by_distance[bounds[1:][np.diff(bounds) > 0] - 1]] = True
                chosen = outermost[owner]
                self.order = np.lexsort((distances(np.bincount(cells[chosen], scaled[chosen], width << level).reshape(-1, width)), run))
        # The vectors in tree order, so that a leaf's are next to each other.
        sizes = sizes[self.order]
        self.borders = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(len(terms)) + np.repeat(borders[:-1][self.order] - self.borders[:-1], sizes)
        self.terms, self.weights, self.scale = terms[places], weights[places], scale

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, wanted: int):
        """Yield ``(vectors, scores)`` of leaves, best first, while a score of ``least`` or more is possible.

        ``least`` rises with the ``wanted``-th best score found.
        """
        usable = self.scale[terms] > 0
        near = terms[usable], weights[usable] / self.scale[terms[usable]]
        length = math.sqrt((near[1] ** 2).sum())
        limits = [(centres[:, near[0]] @ near[1] + radii * length) * (1 + SLACK) + 1 for _, centres, radii in self.levels]
        query = np.zeros(len(self.scale), np.int64)
        query[terms] = weights
        found = np.zeros(0, np.int64)
        waiting = [(-limits[0][0], 0, 0)]
        while waiting and -waiting[0][0] >= least:
            _, level, node = heapq.heappop(waiting)
            if level + 1 < len(self.levels):
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(waiting, (-limits[level + 1][child], level + 1, child))
                continue
            first, end = self.levels[level][0][node:node + 2]
            at = self.borders[first:end + 1]
            sums = np.concatenate([[0], np.cumsum(query[self.terms[at[0]:at[-1]]] * self.weights[at[0]:at[-1]])])[at - at[0]]
            scores = np.diff(sums)
            hits = np.flatnonzero(scores >= least)
            if len(hits):
                yield self.order[first:end][hits], scores[hits]
                found = np.sort(np.concatenate([found, scores[hits]]))[-wanted:]
                if len(found) == wanted:
                    least = max(least, int(found[0]))


def _best(entries: list[tuple], wanted: int) -> list[tuple]:
    """The highest scores, equal ones by id with nulls last."""
    return heapq.nsmallest(wanted, entries, key=lambda e: (-e[0], e[1] is None, e[1]))


def rank_documents(documents: DataFrame, queries: DataFrame, wanted: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``wanted`` best documents for each row of ``item_id, text``.

    Scores follow BM25 in whole numbers. With N documents that have terms, L terms in all of them,
    n in one document, df documents that hold a term and tf its occurrences in one of them, the
    term adds ``w * (10**9 * tf // (1000 * tf + 8 * m))`` for each of its occurrences in the query,
    where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 25 + 75 * n * N // L``.

    Equal scores are ranked by ``doc_id``, null last. Documents without a common term are not
    listed. Null and empty texts have no terms. Repeated rows count as documents, or queries, of
    their own. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def count_query(batches):
        for batch in batches:
            for row, end, words, borders in split_terms(batch.column(2)):
                lists = pa.ListArray.from_arrays(borders.astype(np.int32), words.cast(pa.string()))
                yield pa.RecordBatch.from_arrays([c.slice(row, end - row) for c in batch.columns[:2]] + [lists],
                                                 names=["query", "item_id", "terms"])

    item_type = queries.schema["item_id"].dataType.simpleString()
    asked = materialize(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text")
                        .mapInArrow(count_query, f"query long, item_id {item_type}, terms array<string>"), "queries")
    total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts = -(-total // BLOCK_TERMS)
    ranked = None
    for part in range(parts):
        mine = asked.filter(F.pmod(F.xxhash64("query"), F.lit(parts)) == part)
        found = _search_block(documents, mine, wanted)
        ranked = found if ranked is None else ranked.unionByName(found)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    if ranked is None:
        ranked = spark.createDataFrame([], f"query long, rank int, doc_id {id_type}, score long")
    return asked.select("query", "item_id").join(ranked, "query").select("item_id", "rank", "doc_id", "score")


def _search_block(documents: DataFrame, asked: DataFrame, wanted: int) -> DataFrame:
    """``query, rank, doc_id, score`` for queries whose terms fit into a task."""
    spark = documents.sparkSession
    held = {r["query"]: r["terms"] for r in asked.select("query", "terms").collect()}
    vocabulary = sorted({term for terms in held.values() for term in terms})
    number = {term: k for k, term in enumerate(vocabulary)}
    questions = {query: np.unique([number[t] for t in terms], return_counts=True) for query, terms in held.items() if terms}
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def count(batches):
        known = pa.array(vocabulary, pa.large_string())
        for batch in batches:
            for row, end, sizes, terms, counts in _term_counts(batch.column(1), known):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(sizes), terms, counts],
                                                 names=["doc_id", "n", "terms", "counts"])

    counted = materialize(documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, n long, terms array<int>, counts array<int>"), "term-counts")
    n_documents, n_terms = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))

    def search(batches):
        best = {query: [] for query in questions}
        for batch in batches:
            n, lists, counts = batch.column(1).to_numpy(), batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
            length = 25 + 75 * n * n_documents // n_terms
            borders = lists.offsets.to_numpy().astype(np.int64)
            tree = BallTree(lists.flatten().to_numpy(), 10 ** 9 * counts // (1000 * counts + 8 * np.repeat(length, np.diff(borders))),
                            borders - borders[0], np.sqrt(weights))
            for query, (terms, repeats) in questions.items():
                held = best[query]
                least = held[-1][0] if len(held) == wanted else 1
                for rows, scores in tree.search(terms, repeats * weights[terms], least, wanted):
                    ids = batch.column(0).take(pa.array(rows)).to_pylist()
                    held = _best(held + list(zip(scores.tolist(), ids)), wanted)
                best[query] = held
        rows = [(query, doc_id, score) for query, held in best.items() for score, doc_id in held]
        if rows:
            ids, docs, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(docs, batch.schema.field(0).type), pa.array(scores)],
                                             names=["query", "doc_id", "score"])

    found = counted.filter(F.size("terms") > 0).select("doc_id", "n", "terms", "counts").mapInArrow(
        search, f"query long, doc_id {id_type}, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).filter(F.col("rank") <= wanted).select("query", "rank", "doc_id", "score")
