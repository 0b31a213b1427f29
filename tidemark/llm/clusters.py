"""Exact k-means over whole-number vectors, with Ptolemaic lower bounds from cached pivot distances.

For any vector x, centroid c and pivots p, q, Ptolemy's inequality bounds the distance of x and c
from below by ``|d(x,p) d(c,q) - d(x,q) d(c,p)| / d(p,q)``. The distances of all vectors to a few
fixed pivots are stored once; each round computes those of the centroids only, rounds the bounds
down and measures exactly, in whole numbers, what they leave open.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package
from tidemark.sources.tables import materialize

PIVOT_PAIRS = 4
#: Larger components would give squared distances that a long can't hold.
LARGEST = float(1 << 21)
#: Share of a bound given up for rounding; doubles err by about 1e-15 in each step.
SLACK = 1e-12


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    gap = x - y
    return np.einsum("...i,...i->...", gap, gap)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A lower bound of each vector's distance to each centroid.

    ``to_pivots`` holds the vectors' distances to ``pivots``, which pair up: first and second,
    third and fourth and so on.
    """
    low = np.zeros((len(to_pivots), len(centroids)))
    between = np.sqrt(_squared(centroids[:, None], pivots[None]))
    for p in range(0, len(pivots) - 1, 2):
        apart = np.sqrt(_squared(pivots[p], pivots[p + 1]))
        if apart:
            one = to_pivots[:, p, None] * between[:, p + 1]
            two = to_pivots[:, p + 1, None] * between[:, p]
            low = np.maximum(low, (np.abs(one - two) - SLACK * (one + two)) / apart)
    return low


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    low = lower_bounds(to_pivots, centroids, pivots)
    first = low.argmin(1)
    found, best = first.copy(), _squared(x, centroids[first])
    low = low ** 2 * (1 - SLACK)
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((low[:, number] <= best) & (first != number))
        distance = _squared(x[open_], centroid)
        closer = (distance < best[open_]) | ((distance == best[open_]) & (number < found[open_]))
        found[open_[closer]], best[open_[closer]] = number, distance[closer]
    return found, best


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each usable row of ``vec_id, embedding``.

    Vectors become whole numbers, ``floor(scale * x)``. The first centroids are the vectors whose
    ids have the smallest hashes; each of the ``rounds`` moves them to the means of their vectors,
    rounded down, and a last pass assigns all vectors. A centroid without vectors stays where it is.

    Null vectors, those of another ``width`` and those with null, non-finite or huge components
    (``2**21`` or more) are left out. Repeated rows each count, with fewer rows than ``clusters``
    each is a centroid, and a null id hashes like an empty text. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = vectors.filter(usable).select("vec_id", whole.alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["x"] for r in kept.orderBy(order, "x").limit(clusters).select("x").collect()], np.int64).reshape(-1, width)
    pivots = np.unique(centroids, axis=0)[:2 * PIVOT_PAIRS]

    def measure(batches):
        for batch in batches:
            x = _rows(batch.column(1), width).astype(np.int64)
            to_pivots = np.sqrt(_squared(x[:, None], pivots[None]))
            cached = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(pivots), to_pivots.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, cached], names=["vec_id", "x", "to_pivots"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    stored = materialize(kept.mapInArrow(measure, f"vec_id {id_type}, x array<int>, to_pivots array<double>"), "measured-vectors")

    def assigned(batch, centroids):
        x = _rows(batch.column("x"), width).astype(np.int64)
        return x, *nearest(x, _rows(batch.column("to_pivots"), len(pivots)), centroids, pivots)

    for _ in range(rounds if len(centroids) else 0):
        def add_up(batches, centroids=centroids):
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                x, found, _ = assigned(batch, centroids)
                counts += np.bincount(found, minlength=len(centroids))
                for number in np.unique(found):
                    sums[number] += x[found == number].sum(0)
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "n": counts, "sums": list(sums)})

        parts = stored.mapInArrow(add_up, "cluster long, n long, sums array<long>")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
            F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]).alias("sums")).filter("n > 0")
        centroids = centroids.copy()
        for row in totals.collect():
            centroids[row["cluster"]] = [int(total) // row["n"] for total in row["sums"]]

    def assign(batches):
        for batch in batches:
            _, found, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    placed = materialize(stored.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "assigned-vectors")
    inertia = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    rows = [(number, total, sum(inertia.values()), names[number]) for number, total in inertia.items()]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row a cluster, so its size is bounded by the setting.
    return placed.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
