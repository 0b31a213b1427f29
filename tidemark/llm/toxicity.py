"""Toxicity scores from two class-conditional Kneser-Ney models over characters.

Both models share the counts they back off to, so an expression that is rare in the examples is
equally likely under both and moves no score. Characters rather than words let the models know
inflected and new forms by their stems.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import LOWER_ASCII, blocks
from tidemark.session import ship_package

ORDER = 4
DISCOUNT = 0.75
#: A text's sum of log ratios is divided by this power of its length: below 1, as the noise of a
#: sum grows slower than the text.
LENGTH_POWER = 0.75
_SLOT_BITS = 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

_LETTERS = LOWER_ASCII.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's ``ORDER``-grams as integers, last byte lowest, and the texts' borders in them.

    Runs of spaces and signs count as one space, and every text begins after spaces.
    """
    data = _LETTERS[data]
    space = data == 32
    kept = np.ones(len(data), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    borders = np.concatenate([[0], np.cumsum(kept)])[offsets]
    data = data[kept].astype(np.uint64)
    grams = data.copy()
    at = np.arange(len(data)) - np.repeat(borders[:-1], np.diff(borders))
    for back in range(1, ORDER):
        before = np.full(len(data), 32, np.uint64)
        before[back:] = np.where(at[back:] >= back, data[:-back], np.uint64(32))
        grams |= before << np.uint64(8 * back)
    return grams, borders


def _shared(keys: np.ndarray, order: int) -> np.ndarray:
    """Probability of each key's last byte after the ``order - 1`` before it, from the number of
    different longer keys that end so."""
    if order == 0:
        return np.full(len(keys), 1 / 256)
    ends, back, kinds = np.unique(keys & np.uint64((1 << 8 * order) - 1), return_inverse=True, return_counts=True)
    _, context = np.unique(ends >> np.uint64(8), return_inverse=True)
    total, types = np.bincount(context, kinds), np.bincount(context)
    found = (kinds - DISCOUNT) / total[context] + DISCOUNT * types[context] / total[context] * _shared(ends, order - 1)
    return found[back]


def log_ratios(keys: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log of toxic over ordinary probability for each counted gram."""
    backoff = _shared(keys, ORDER - 1)
    _, context = np.unique(keys >> np.uint64(8), return_inverse=True)
    logs = []
    for counts in (ordinary, toxic):
        total, types = np.bincount(context, counts)[context], np.bincount(context, counts > 0)[context]
        seen = np.maximum(counts - DISCOUNT, 0) + DISCOUNT * types * backoff
        logs.append(np.log(np.where(total > 0, seen / np.maximum(total, 1), backoff)))
    return logs[1] - logs[0]


@dataclass
class ToxicityModel:
    """Log ratios of known grams, and the logistic curve that turns a text's mean into a score."""

    keys: np.ndarray
    ratios: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        """Most grams have a hash slot of their own; the others are found by binary search."""
        slots = ((self.keys * _SPREAD) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        self.slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slot[slots] = np.arange(len(self.keys), dtype=np.int32)
        self.crowded = np.bincount(slots, minlength=1 << _SLOT_BITS) > 1

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        slots = ((grams * _SPREAD) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        at = self.slot[slots]
        crowded = np.flatnonzero(self.crowded[slots])
        at[crowded] = np.minimum(np.searchsorted(self.keys, grams[crowded]), len(self.keys) - 1)
        return np.where(self.keys[at] == grams, self.ratios[at], 0.0)

    def means(self, texts: pa.Array) -> np.ndarray:
        """Length-normalised log ratio of each text; 0 for empty ones."""
        out = np.zeros(len(texts))
        if len(self.keys):
            for row, end, data, offsets in blocks(texts):
                grams, borders = _grams(data, offsets)
                sums = np.concatenate([[0.0], np.cumsum(self.look_up(grams))])[borders]
                out[row:end] = np.diff(sums) / np.maximum(np.diff(borders), 1) ** LENGTH_POWER
        return out


def _count_grams(batches):
    keys, toxic, counts = [], [], []
    for batch in batches:
        flags = batch.column(1).to_numpy(zero_copy_only=False)
        for row, end, data, offsets in blocks(batch.column(0)):
            grams, borders = _grams(data, offsets)
            marks = np.repeat(flags[row:end], np.diff(borders))
            for flag in (False, True):
                found, n = np.unique(grams[marks == flag], return_counts=True)
                keys.append(found), counts.append(n), toxic.append(np.full(len(found), flag))
    if keys:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(toxic)),
                                          pa.array(np.concatenate(counts))], names=["gram", "toxic", "n"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_docs: int = 4000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) and the documents they name.

    At most ``fit_docs`` labelled documents of each class give the counts, and as many others set
    the curve that makes the mean log ratio a probability at the labels' own share of toxic
    documents. Both samples are chosen by a hash of the id, the same in every run. Without
    examples of both classes every score is 0.
    """
    ship_package(docs.sparkSession)
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, -np.inf)
    if len(sizes) < 2:
        return nothing
    order = F.xxhash64("doc_id", F.lit(7))
    picked = None
    for toxic, size in sizes.items():
        count = min(fit_docs, -(-2 * size // 3))
        ranked = known.filter(F.col("toxic") == toxic).orderBy(order, "doc_id").limit(2 * count)
        part = ranked.select("doc_id", "toxic", F.row_number().over(_by(order)).alias("rank")).withColumn("fit", F.col("rank") <= count)
        picked = part if picked is None else picked.unionByName(part)
    examples = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", (F.col("toxic") == 1).alias("toxic"), "fit")
    counted = (examples.filter("fit").select("text", "toxic").mapInArrow(_count_grams, "gram long, toxic boolean, n long")
               .groupBy("gram").agg(*[F.sum(F.when(F.col("toxic") == flag, F.col("n")).otherwise(0)).alias(name)
                                      for name, flag in (("ordinary", False), ("toxic", True))]).toPandas())
    if not len(counted):
        return nothing
    keys = counted["gram"].to_numpy(np.int64).view(np.uint64)
    sort = np.argsort(keys)
    keys = keys[sort]
    ratios = log_ratios(keys, counted["ordinary"].to_numpy(float)[sort], counted["toxic"].to_numpy(float)[sort])
    model = ToxicityModel(keys, ratios)
    rest = add_means(examples.filter("not fit"), model).select("mean", "toxic").toPandas()
    model.slope, model.offset = _curve(rest["mean"].to_numpy(float), rest["toxic"].to_numpy(bool), sizes)
    return model


def _by(order: Column):
    from pyspark.sql import Window

    return Window.orderBy(order, "doc_id")  # over one class's bounded sample


def _curve(means: np.ndarray, toxic: np.ndarray, sizes: dict[int, int]) -> tuple[float, float]:
    """Logistic regression of the labels on the means, weighted to the classes' true shares."""
    if toxic.all() or not toxic.any():
        return 1.0, 0.0
    weight = np.where(toxic, sizes[1] / toxic.sum(), sizes[0] / (~toxic).sum())
    weight /= weight.sum()
    scale = means.std() or 1.0
    x = np.stack([means / scale, np.ones(len(means))])
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        slope = x @ (weight * (toxic - p)) - 1e-4 * theta
        bend = (x * (weight * p * (1 - p))) @ x.T + 1e-4 * np.eye(2)
        theta = theta + np.linalg.solve(bend, slope)
    return float(theta[0] / scale), float(theta[1])


def add_means(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Replace the text by its length-normalised log ratio ``mean``; other columns stay."""
    others = [c for c in docs.columns if c != text_column]

    def score(batches):
        for batch in batches:
            columns = [pa.array(model.means(batch.column(0))), *batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(columns, names=["mean", *others])

    schema = docs.select(F.lit(0.0).alias("mean"), *[F.col(f"`{c}`") for c in others]).schema
    return docs.select(text_column, *[F.col(f"`{c}`") for c in others]).mapInArrow(score, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row; null and empty texts get the score of a mean of 0."""
    power = F.greatest(F.least(-(F.col("mean") * model.slope + F.lit(model.offset)), F.lit(700.0)), F.lit(-700.0))
    return add_means(docs.select("doc_id", "text"), model).select("doc_id", (1 / (1 + F.exp(power))).alias("score"))


def keep_ordinary(docs: DataFrame, model: ToxicityModel, least_score: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``least_score``, with all their columns, in one pass."""
    keep = np.log(least_score / (1 - least_score)) - model.offset if np.isfinite(model.offset) else np.inf

    def sift(batches):
        for batch in batches:
            at = batch.schema.names.index("text")
            yield batch.filter(pa.array(model.means(batch.column(at)) * model.slope < keep))

    ship_package(docs.sparkSession)
    return docs.mapInArrow(sift, docs.schema)
