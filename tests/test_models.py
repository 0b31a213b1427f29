"""Training data boundaries and model quality laws."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tidemark.operators import features as X
from tidemark.operators import models as MD


def watch(spark, symbols):
    return spark.createDataFrame([(i, s, None, None, True, None) for i, s in enumerate(symbols)],
                                 "id long, symbol string, company string, sector string, is_active boolean, "
                                 "added_at timestamp")


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 75 + [(1,)] * 25, "label int")
    got = {r["label"]: round(r["weight"], 4) for r in X.class_weights(df).collect()}
    assert got == {0: 0.6667, 1: 2.0}


def test_holdout_split_stable_and_sized(spark, sf001):
    from tidemark.plans.models import direction_features
    feats = direction_features(spark, sf001)
    a = X.holdout_split(feats).select("symbol", "event_time", "split")
    b = X.holdout_split(feats.repartition(7).orderBy(F.rand(1))).select("symbol", "event_time", "split")
    assert a.exceptAll(b).isEmpty()
    share = a.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert 0.18 <= share <= 0.22


def test_standardizer_uses_population_deviation(spark):
    df = spark.createDataFrame([([1.0, 5.0, 0.0, 0.0, 0.0, 0.0],), ([3.0, 5.0, 0.0, 0.0, 0.0, 0.0],)],
                               "features array<double>")
    mean, scale = X.fit_standardizer(df)
    assert mean[0] == 2.0 and scale[0] == 1.0 and scale[1] == 1.0


def test_forecast_sanity_law(spark, sf001):
    from tidemark.plans.models import _history
    from tidemark.plans.context import Run
    hist = _history(Run(spark, sf001))
    out = {r["symbol"]: r for r in MD.price_forecasts(hist).collect()}
    bounds = {r["symbol"]: (r["lo"], r["hi"], r["cur"]) for r in hist.groupBy("symbol").agg(
        F.min("price").alias("lo"), F.max("price").alias("hi"), F.max_by("price", "seq").alias("cur")).collect()}
    assert set(out) == set(bounds)
    for sym, r in out.items():
        lo, hi, cur = bounds[sym]
        assert lo - (hi - lo) <= r["predicted_price"] <= hi + (hi - lo)
        assert r["current_price"] == cur
        assert r["predicted_direction"] == ("UP" if r["predicted_price"] > cur else "DOWN")
        assert r["model_type"] == "LSTM" and r["test_mae"] >= 0


def test_sentiment_classifier_quality_and_reload(spark, sf001, tmp_path):
    from tidemark.sources.tables import read_table
    labelled = read_table(spark, sf001, "labelled_headlines")
    model = MD.train_sentiment_model(labelled)
    scored = MD.sentiment_probabilities(model, labelled, F.col("text"))
    acc = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.70
    total = F.col("prob_negative") + F.col("prob_neutral") + F.col("prob_positive")
    assert scored.filter(F.abs(total - 1) > 1e-3).isEmpty()
    from pyspark.ml import PipelineModel
    model.write().overwrite().save(str(tmp_path / "m"))
    again = MD.sentiment_probabilities(PipelineModel.load(str(tmp_path / "m")), labelled, F.col("text"))
    cols = ["doc_id", "predicted", "prob_negative", "prob_neutral", "prob_positive"]
    assert scored.select(cols).exceptAll(again.select(cols)).isEmpty()


def test_direction_model_needs_samples_and_learns(spark, sf001, tmp_path):
    import pytest
    from tidemark.plans.models import direction_features
    tiny = spark.createDataFrame([("A", dt.datetime(2026, 1, 1), [0.0] * 6, 0)] * 10,
                                 "symbol string, event_time timestamp, features array<double>, label int")
    with pytest.raises(MD.NotEnoughSamples):
        MD.train_direction_model(tiny)
    model = MD.train_direction_model(direction_features(spark, sf001))
    assert model.holdout_accuracy >= 0.45
    model.save(str(tmp_path / "d"))
    again = MD.DirectionModel.load(str(tmp_path / "d"))
    assert again.mean == model.mean and again.scale == model.scale
    feats = direction_features(spark, sf001).limit(50)
    cols = ["symbol", "event_time", "prob_up", "prob_down", "predicted_dir"]
    before, after = model.score(feats).select(cols), again.score(feats).select(cols)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_score_sentiment_rescores_only_new_headlines(spark, sf001):
    from tidemark.plans.context import Run
    from tidemark.plans.models import score_sentiment
    import tempfile
    out_dir = tempfile.mkdtemp(prefix="scores-")
    run = Run(spark, sf001)
    first = score_sentiment(spark, sf001, output_dir=out_dir)
    scores = run.tables.headline_scores.toPandas()
    done = set(run.tables.learned_scores.toPandas().sentiment_id.dropna().astype(int))
    cutoff = run.as_of - dt.timedelta(days=1)
    expected = {int(i) for i, t in zip(scores.id, scores.analyzed_at)
                if t is not None and t == t and t.tz_localize(None) > cutoff and int(i) not in done}
    rows = first.collect()
    assert {r["sentiment_id"] for r in rows} == expected
    for r in rows:
        total = r["score_negative"] + r["score_neutral"] + r["score_positive"]
        assert abs(total - Decimal(1)) <= Decimal("0.0003")
        assert r["nn_confidence"] == max(r["score_negative"], r["score_neutral"], r["score_positive"])
    assert score_sentiment(spark, sf001, output_dir=out_dir).isEmpty()


def test_direction_model_learns_a_planted_rule(spark):
    import random
    rng = random.Random(5)
    rows = []
    for i in range(600):
        f = [rng.uniform(-1, 1) for _ in range(6)]
        rows.append(("S", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i), f, 1 if f[0] + 0.5 * f[5] > 0 else 0))
    df = spark.createDataFrame(rows, "symbol string, event_time timestamp, features array<double>, label int")
    model = MD.train_direction_model(df)
    assert model.holdout_accuracy >= 0.9
