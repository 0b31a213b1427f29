"""Near-duplicate embeddings by lattice hashing.

Random projections of a unit vector are rounded to points of the E8 lattice, whose cells are
close to balls, so near vectors mostly share a cell. Several tables with own projections, and
the cells next to a vector's own, make up for borders between cells.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.textblocks import mix
from tidemark.session import ship_package
from tidemark.sources.tables import materialize

TABLES, CODES, PROBES, SCALE = 8, 2, 4, 0.6
BLOCK_VECTORS = 1024


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2 != 0)
    gap = x[odd] - near[odd]
    worst = np.abs(gap).argmax(1)
    near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice points: all coordinates whole or all halves, with an even sum."""
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its neighbours."""
    pairs = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [signs for signs in itertools.product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0]
    return np.array(pairs + halves, float)


def cells(units: np.ndarray, table: int, codes: int = CODES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Each unit vector's cell in one table, and after it the ``probes`` cells most likely to hold
    its near neighbours: a step in one code to the lattice point that is closest next."""
    source = np.random.default_rng(table)
    steps = _shortest_vectors()
    points, gains, moved = [], [], []
    for _ in range(codes):
        x = units @ source.normal(size=(units.shape[1], 8)) * scale + source.random(8)
        point = nearest_e8(x)
        # How much farther the neighbour is than the own point: |r - s|^2 - |r|^2 with |s|^2 = 2.
        gain = 2 - 2 * (x - point) @ steps.T
        best = np.argpartition(gain, probes, axis=1)[:, :probes]
        points.append(point), gains.append(np.take_along_axis(gain, best, 1)), moved.append(best)
    weights = np.random.default_rng(1000 + table).integers(1, 1 << 62, (codes, 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    parts = [(2 * p).astype(np.int64).view(np.uint64) @ w for p, w in zip(points, weights)]
    own = sum(parts[1:], parts[0])
    deltas = np.concatenate([((2 * steps).astype(np.int64).view(np.uint64) @ w)[m] for w, m in zip(weights, moved)], axis=1)
    order = np.argsort(np.concatenate(gains, axis=1), axis=1)[:, :probes]
    return mix(np.concatenate([own[:, None], own[:, None] + np.take_along_axis(deltas, order, 1)], axis=1) + np.uint64(table))


def _unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat ** 2).sum(1, keepdims=True))


def _reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``a, b`` but the smallest of each component, and with each that smallest node."""
    nodes, ends = np.unique(np.stack([a, b]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    low, before = np.arange(len(nodes)), None
    while before is None or (low != before).any():
        before = low.copy()
        least = np.minimum(low[x], low[y])
        np.minimum.at(low, x, least), np.minimum.at(low, y, least)
        low = low[low]
    later = low != np.arange(len(nodes))
    return nodes[later], nodes[low[later]]


def _unsettled_links(placed: DataFrame, distinct: DataFrame, found: DataFrame, least_cosine: float) -> DataFrame:
    """Links ``a, b`` that join the components of near vectors which share a cell and are not connected yet.

    Cells are cut into blocks of about ``BLOCK_VECTORS`` members that meet in pairs. Each meeting
    gives at most one link a member, however many pairs are near.
    """
    members = (placed.join(found, "node", "left").join(distinct.select("node", "width"), "node")
               .select("cell", "width", "node", "own", F.coalesce("component", "node").alias("component")))
    # With two members, one was the other's first comparison.
    split = members.groupBy("cell", "width").agg(
        F.count("*").alias("size"), F.max("own").alias("owned"), F.min("component").alias("lo"), F.max("component").alias("hi")
    ).filter("size > 2 AND owned AND lo < hi").select("cell", "width", F.ceil(F.col("size") / BLOCK_VECTORS).alias("blocks"))
    held = members.join(split, ["cell", "width"]).join(distinct.select("node", "embedding"), "node").groupBy(
        "cell", "width", F.pmod(F.xxhash64("node"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("node", "own", "component", "embedding")).alias("held"))
    held = materialize(held, "open-cells")
    left = held.select("cell", "width", F.col("block").alias("i"), F.col("held").alias("one"))
    right = held.select("cell", "width", F.col("block").alias("j"), F.col("held").alias("two"))

    def compare(batches):
        for batch in batches:
            ends = []
            for row in range(batch.num_rows):
                a, b = (batch.column(k)[row].values for k in (0, 1))
                (na, oa, ca), (nb, ob, cb) = ([v.field(k).to_numpy(zero_copy_only=False) for k in ("node", "own", "component")] for v in (a, b))
                near = _unit_rows(a.field("embedding")) @ _unit_rows(b.field("embedding")).T >= least_cosine
                # A cell next to both vectors' own cells is no reason to compare them.
                x, y = np.nonzero(near & (ca[:, None] != cb) & (oa[:, None] | ob))
                if len(x):
                    ends.append(_reached(na[x], nb[y]))
            if ends:
                a, b = (np.concatenate(v) for v in zip(*ends))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    meeting = left.join(right, ["cell", "width"]).filter("i <= j").select("one", "two")
    return meeting.mapInArrow(compare, "a long, b long").distinct()


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95, tables: int = TABLES, codes: int = CODES,
                 probes: int = PROBES, scale: float = SCALE) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vec_id, embedding``.

    Vectors whose cosine is at least ``least_cosine`` are linked if a chain of shared cells finds
    them; with the given settings a pair at exactly that cosine is found in 99 of 100 cases and
    nearer ones more often. ``component_id`` is the smallest ``vec_id`` that links reach and
    ``n_links`` counts the other rows linked directly. Null, empty and zero vectors and those with
    null or non-finite numbers have no link; only vectors of equal length are compared. Larger
    tables want more ``codes``, which make smaller cells.

    Equal vectors count as one. In each cell all are first compared with one of them; then those that
    no link connects yet are compared with each other, so that a crowded cell hides no pair. That
    and the count of links within a component go by blocks of about ``BLOCK_VECTORS``, without
    listing the pairs.
    """
    ship_package(vectors.sparkSession)
    fine = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    distinct = materialize(vectors.filter(fine).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                           .withColumn("width", F.size("embedding")), "vectors")

    def place(batches):
        for batch in batches:
            widths = batch.column(2).to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                units = _unit_rows(part.column(1))
                found = np.stack([cells(units, table, codes, probes, scale) for table in range(tables)], axis=1) + np.uint64(width)
                own = np.zeros(found.shape, bool)
                own[:, :, 0] = True
                nodes = np.repeat(part.column(0).to_numpy(), tables * (probes + 1))
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().view(np.int64)), pa.array(nodes), pa.array(own.ravel())],
                                                 names=["cell", "node", "own"])

    placed = materialize(distinct.select("node", "embedding", "width").mapInArrow(place, "cell long, node long, own boolean"), "cells")
    heads = placed.filter("own").groupBy("cell").agg(F.min("node").alias("head"))
    pairs = placed.join(heads, "cell").filter("node != head").select(F.greatest("node", "head").alias("a"), F.least("node", "head").alias("b")).distinct()

    def near(batches):
        for batch in batches:
            same = pa.compute.equal(pa.compute.list_value_length(batch.column(2)), pa.compute.list_value_length(batch.column(3)))
            part = batch.filter(same)
            widths = pa.compute.list_value_length(part.column(2)).to_numpy()
            for width in np.unique(widths):
                alike = part.filter(pa.array(widths == width))
                cosine = (_unit_rows(alike.column(2)) * _unit_rows(alike.column(3))).sum(1)
                yield alike.select(["a", "b"]).filter(pa.array(cosine >= least_cosine))

    one, two = (distinct.select(F.col("node").alias(k), F.col("embedding").alias("v" + k)) for k in "ab")
    links = pairs.join(one, "a").join(two, "b").select("a", "b", "va", "vb").mapInArrow(near, "a long, b long")
    links = materialize(links, "near-links")
    found = connected_components(links)
    more = materialize(_unsettled_links(placed, distinct, found, least_cosine), "near-links")
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    joined = distinct.join(found, "node")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("size") / BLOCK_VECTORS))
    sized = joined.join(joined.groupBy("component").agg(F.count("*").alias("size")), "component")
    grouped = sized.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).groupBy("component", "block").agg(
        F.collect_list(F.struct("node", "copies", "embedding")).alias("held"))
    grouped = materialize(grouped, "vector-blocks")
    left = grouped.select("component", F.col("block").alias("i"), F.col("held").alias("one"))
    right = grouped.select("component", F.col("block").alias("j"), F.col("held").alias("two"))
    meeting = left.join(right, "component").filter("i <= j").select((F.col("i") == F.col("j")).alias("same"), "one", "two")

    def count(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                (a, b), same = [batch.column(k)[row].values for k in (1, 2)], batch.column(0)[row].as_py()
                linked = _unit_rows(a.field("embedding")) @ _unit_rows(b.field("embedding")).T >= least_cosine
                if same:
                    np.fill_diagonal(linked, False)
                sums = [(a.field("node"), linked @ b.field("copies").to_numpy())]
                if not same:
                    sums.append((b.field("node"), linked.T @ a.field("copies").to_numpy()))
                for nodes, n in sums:
                    yield pa.RecordBatch.from_arrays([nodes, pa.array(n.astype(np.int64))], names=["node", "linked"])

    counted = meeting.mapInArrow(count, "node long, linked long").groupBy("node").agg(F.sum("linked").alias("linked"))
    known = distinct.join(found, "node", "left").join(counted, "node", "left").select(
        "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    return vectors.select("vec_id", "embedding").join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
