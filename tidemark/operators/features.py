"""Training data for the price and direction models.

Silver carries ``seq``, each tick's position in its symbol's time order, so
"the oldest N ticks of a symbol" is a filter on ``seq`` rather than a sort of
the symbol's whole series. Per-symbol windows below run over at most the cap
(4,000 or 3,000 rows), whatever the size of the symbol's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_CAP = 4000
FORECAST_MIN_ROWS = 70
DIRECTION_CAP = 3000
WINDOW = 20
N_FEATURES = 6


def _active(watchlist: DataFrame) -> DataFrame:
    return watchlist.filter(F.col("is_active") == F.lit(True)).select("symbol").distinct()


def training_history(silver_seq: DataFrame, watchlist: DataFrame, cap: int = FORECAST_CAP,
                     min_rows: int = FORECAST_MIN_ROWS, keep: str = "oldest") -> DataFrame:
    """Per active symbol, its first (``keep='oldest'``) or last ``cap`` silver ticks, numbered
    ``seq`` 1.. by time; symbols with fewer than ``min_rows`` such rows are skipped."""
    rows = silver_seq.join(_active(watchlist), "symbol", "left_semi")
    if keep == "oldest":
        capped = rows.filter(F.col("seq") <= cap)
    elif keep == "newest":
        last = rows.groupBy("symbol").agg(F.max("seq").alias("_last"))
        capped = (rows.join(last, "symbol").filter(F.col("seq") > F.col("_last") - cap)
                  .withColumn("seq", F.col("seq") - F.greatest(F.col("_last") - cap, F.lit(0))).drop("_last"))
    else:
        raise ValueError("keep must be 'oldest' or 'newest'")
    sizes = capped.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows)
    return (capped.join(sizes.select("symbol"), "symbol", "left_semi")
            .select("symbol", F.col("seq").cast("int").alias("seq"), "event_time", "price"))


def minmax_scale(history: DataFrame) -> DataFrame:
    """Price scaled to [0, 1] with the symbol's own min and max (0 when they are equal)."""
    bounds = history.groupBy("symbol").agg(F.min("price").alias("p_min"), F.max("price").alias("p_max"))
    span = F.col("p_max") - F.col("p_min")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise(((F.col("price") - F.col("p_min")) / span).cast("double"))
    return history.join(bounds, "symbol").select("symbol", "seq", scaled.alias("scaled"), "p_min", "p_max")


def unscale(scaled, p_min, p_max):
    """Inverse of ``minmax_scale``: p_min + scaled * (p_max - p_min)."""
    return p_min + scaled * (p_max - p_min)


def price_sequences(scaled: DataFrame, length: int = WINDOW) -> DataFrame:
    """Windows of ``length`` consecutive scaled values with the next value as target."""
    w = Window.partitionBy("symbol").orderBy("seq").rowsBetween(-length, -1)
    return (scaled.withColumn("window", F.collect_list("scaled").over(w))
            .filter(F.col("seq") > length)
            .select("symbol", (F.col("seq") - length).cast("int").alias("sample"), "window",
                    F.col("scaled").alias("target")))


def chronological_split(sequences: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """The first floor(fraction x m) samples of each symbol train, the rest test."""
    m = F.max("sample").over(Window.partitionBy("symbol"))
    cut = F.floor(m * F.lit(train_fraction))
    return sequences.withColumn("split", F.when(F.col("sample") <= cut, "train").otherwise("test"))


def feature_vector(df: DataFrame) -> DataFrame:
    """The six direction features of each silver row as ``features`` (array<double>)."""
    price = F.col("price").cast("double")
    ma5 = F.col("ma5").cast("double")
    ma20 = F.col("ma20").cast("double")
    feats = F.array(
        F.col("price_change").cast("double"),
        F.coalesce(F.col("pct_change").cast("double"), F.lit(0.0)),
        ma5 / price,
        ma20 / price,
        F.coalesce(F.col("volume").cast("double") / 1_000_000, F.lit(0.0)),
        F.when(ma20 == 0, F.lit(0.0)).otherwise((ma5 - ma20) / ma20))
    return df.withColumn("features", feats)


def direction_features(silver_seq: DataFrame, watchlist: DataFrame, cap: int = DIRECTION_CAP) -> DataFrame:
    """Samples of the direction classifier, label 1 when the next row's price is strictly higher.

    Rows need price_change, ma5 and ma20. In silver only a symbol's first tick
    lacks price_change (the averages always exist), so the oldest ``cap`` such
    rows are ``seq`` 2 .. cap + 1; the last of them has no next row and gives
    no sample.
    """
    rows = (silver_seq.join(_active(watchlist), "symbol", "left_semi")
            .filter(F.col("price_change").isNotNull() & F.col("ma5").isNotNull() & F.col("ma20").isNotNull()
                    & (F.col("seq") >= 2) & (F.col("seq") <= cap + 1)))
    w = Window.partitionBy("symbol").orderBy("seq")
    labelled = (feature_vector(rows).withColumn("_next", F.lead("price").over(w))
                .filter(F.col("_next").isNotNull())
                .withColumn("label", (F.col("_next") > F.col("price")).cast("int")))
    return labelled.select("symbol", "event_time", "features", "label")


def fit_standardizer(features: DataFrame, n: int = N_FEATURES) -> tuple[list[float], list[float]]:
    """Mean and scale (population sd, or 1 when it is 0) of each feature over all samples."""
    aggs = []
    for k in range(n):
        x = F.col("features")[k]
        aggs += [F.avg(x).alias(f"m{k}"), F.stddev_pop(x).alias(f"s{k}")]
    row = features.agg(*aggs).first()
    mean = [float(row[f"m{k}"] or 0.0) for k in range(n)]
    scale = [float(row[f"s{k}"]) if row[f"s{k}"] not in (None, 0.0) else 1.0 for k in range(n)]
    return mean, scale


def apply_standardizer(df: DataFrame, mean: list[float], scale: list[float], col: str = "features",
                       out: str = "z") -> DataFrame:
    """z_k = (f_k - mean_k) / scale_k."""
    m = F.array(*[F.lit(v) for v in mean])
    s = F.array(*[F.lit(v) for v in scale])
    return df.withColumn(out, F.transform(F.col(col), lambda x, i: (x - m[i]) / s[i]))


def holdout_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """'train' or 'test' from a hash of (seed, symbol, event_time): the same rows
    land in the same split whatever the partitioning or order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("symbol"), F.col("event_time")), F.lit(10_000))
    return df.withColumn("split", F.when(bucket < int(test_fraction * 10_000), "test").otherwise("train"))


def class_weights(samples: DataFrame) -> DataFrame:
    """Per label: its count and weight = total / (2 x count)."""
    counts = samples.groupBy("label").agg(F.count(F.lit(1)).alias("samples"))
    total = F.sum("samples").over(Window.partitionBy(F.lit(0)))
    return counts.select(F.col("label").cast("int").alias("label"), "samples",
                         (total / (2 * F.col("samples"))).cast("double").alias("weight"))
