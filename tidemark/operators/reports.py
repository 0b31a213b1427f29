"""Per-symbol analyst reports: context records, prompt text and generation.

The context of each active symbol is assembled with per-symbol reductions
(``max_by`` for newest rows, a top-3 window for headlines) and left joins, so
no step loops over symbols. Prompts are rendered with built-in string
functions. Only the text generator itself runs Python, in ``mapInPandas``
batches, through an injected client.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordering import newest_order, newest_per_key, top_k_per_key
from tidemark.operators.sentiment import sentiment_rollup
from tidemark.session import ship_package


def report_context(watchlist: DataFrame, snapshot: DataFrame, daily: DataFrame, scores: DataFrame,
                   learned: DataFrame, forecasts: DataFrame, directions: DataFrame, as_of: Column) -> DataFrame:
    """One nested record per active symbol.

    Parts: ``snapshot`` (price, averages, signal, change, volume), ``daily``
    (latest daily row), ``headlines`` (3 newest lexicon scores), ``nn_sentiment``
    (last day's learned rollup), ``forecast`` and ``direction`` (newest calls).
    Each part may be NULL; a NULL change, return or volume reads as 0.
    """
    active = watchlist.filter(F.col("is_active") == F.lit(True)).select("symbol").distinct()
    snap = snapshot.select("symbol", F.struct(
        "price", "ma5", "ma20", "ma5_signal", F.coalesce("pct_change", F.lit(0)).alias("pct_change"),
        F.coalesce("volume", F.lit(0)).alias("volume")).alias("snapshot"))
    last_day = daily.groupBy("symbol").agg(F.max_by(F.struct(
        "date", "open", "high", "low", "close", F.coalesce("daily_return", F.lit(0)).alias("daily_return")),
        "date").alias("daily"))
    heads = (top_k_per_key(scores, ["symbol"], newest_order("analyzed_at"), 3)
             .groupBy("symbol")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("position", "headline", "sentiment", "confidence"))),
                              lambda h: h.dropFields("position")).alias("headlines")))
    roll = sentiment_rollup(learned, as_of).select("symbol", F.struct(
        "avg_positive", "avg_negative", "avg_confidence", "dominant").alias("nn_sentiment"))
    fc = newest_per_key(forecasts, ["symbol"], "predicted_at",
                        ["current_price", "predicted_price", "predicted_change", "predicted_direction"]) \
        .select("symbol", F.struct("current_price", "predicted_price", "predicted_change",
                                   F.col("predicted_direction").alias("direction")).alias("forecast"))
    dr = newest_per_key(directions, ["symbol"], "predicted_at", ["predicted_dir", "confidence", "prob_up", "prob_down"]) \
        .select("symbol", F.struct(F.col("predicted_dir").alias("direction"), "confidence", "prob_up",
                                   "prob_down").alias("direction"))
    out = active
    for part in (snap, last_day, heads, roll, fc, dr):
        out = out.join(part, "symbol", "left")
    return out.select("symbol", "snapshot", "daily", F.coalesce("headlines", F.array()).alias("headlines"),
                      "nn_sentiment", "forecast", "direction")


def _number(value: Column, places: int = 2) -> Column:
    return F.format_number(value.cast("double"), places)


def _percent(value: Column, factor: int = 1) -> Column:
    return F.concat(F.format_number(value.cast("double") * factor, 1), F.lit("%"))


def _facts(title: str, **facts: Column) -> Column:
    """A titled list of the facts that are known, one per line; says so when none is."""
    lines = F.array_compact(F.array(*[
        F.concat(F.lit(f"{name.replace('_', ' ')} = "), value.cast("string")) for name, value in facts.items()]))
    return F.concat(F.lit(f"[{title}]\n"), F.when(F.size(lines) > 0, F.array_join(lines, "\n")).otherwise("nothing known"))


def report_prompts(context: DataFrame) -> DataFrame:
    """A prompt per symbol for a short note to someone who holds the share.

    The request comes first, then what is known about price, news and forecasts. Facts that are
    missing are left out, so no missing figure can empty the prompt.
    """
    now, day = F.col("snapshot"), F.col("daily")
    news, forecast, call = F.col("nn_sentiment"), F.col("forecast"), F.col("direction")
    titles = F.transform(F.filter("headlines", lambda h: h["headline"].isNotNull()), lambda h: F.concat(
        h["headline"], F.coalesce(F.concat(F.lit(" <"), F.lower(h["sentiment"]), F.lit(">")), F.lit(""))))
    blocks = [
        _facts("price", last=_number(now["price"]), average_of_5_ticks=_number(now["ma5"]), average_of_20_ticks=_number(now["ma20"]),
               trend=F.lower(now["ma5_signal"]), change_today=_percent(day["daily_return"]), shares_traded=_number(now["volume"], 0)),
        _facts("news", headlines=F.when(F.size(titles) > 0, F.array_join(titles, "; ")), tone=F.lower(news["dominant"]),
               good=_percent(news["avg_positive"], 100), bad=_percent(news["avg_negative"], 100)),
        _facts("forecast", next_price=_number(forecast["predicted_price"]), expected_change=_percent(forecast["predicted_change"]),
               direction_by_price=F.lower(forecast["direction"]), direction_by_classifier=F.lower(call["direction"]),
               chance_of_rise=_percent(call["prob_up"], 100)),
    ]
    request = F.concat(
        F.lit("Someone who owns "), F.coalesce("symbol", F.lit("this share")),
        F.lit(" wants to know where it stands. Answer in three sentences, one for each list below, with 100 words at most. "
              "Rely on the lists alone and say when one is empty."))
    prompt = F.concat_ws("\n\n", request, *blocks)
    return context.select("symbol", prompt.alias("prompt"), F.to_json(F.struct(*context.columns)).alias("data_snapshot"))


class TemplateWriter:
    """A deterministic report writer used when no language model is configured.

    It reads the JSON snapshot and writes three factual sentences. Any client
    with the same ``name`` attribute and ``__call__(prompt, snapshot)``
    signature can replace it (for example one calling a hosted model).
    """

    name = "template-v1"

    def __call__(self, prompt: str, snapshot: dict) -> str:
        sym = snapshot.get("symbol", "?")
        snap = snapshot.get("snapshot") or {}
        price, signal = snap.get("price"), snap.get("ma5_signal") or "N/A"
        first = (f"{sym} last traded at {float(price):.2f} with a {signal.lower()} five-tick signal."
                 if price is not None else f"{sym} has no recent price.")
        nn = snapshot.get("nn_sentiment") or {}
        heads = snapshot.get("headlines") or []
        if nn.get("dominant"):
            second = f"Recent news reads {str(nn['dominant']).lower()} on balance."
        elif heads:
            second = f"The latest headline scores {str(heads[0].get('sentiment', 'neutral')).lower()}."
        else:
            second = "There is no recent news sentiment."
        fc = snapshot.get("forecast") or {}
        dr = snapshot.get("direction") or {}
        if fc.get("direction") or dr.get("direction"):
            third = (f"Models point {str(fc.get('direction') or dr.get('direction')).lower()} in the short term.")
        else:
            third = "No model outlook is available."
        return " ".join([first, second, third])


REPORT_SCHEMA = "symbol string, report string, model string, data_snapshot string, error string"


class _Call(threading.Thread):
    """One call of a report generator. A call that never ends can't keep the process from ending."""

    def __init__(self, generator: Callable[[str, dict], str], prompt: str, snapshot: str | None):
        super().__init__(daemon=True)
        self.work = generator, prompt, snapshot
        self.report, self.error = "", None

    def run(self) -> None:
        generator, prompt, snapshot = self.work
        try:
            self.report = str(generator(prompt, json.loads(snapshot) if snapshot else {})).strip()
        except Exception as exc:
            self.error = f"{type(exc).__name__}: {exc}"


def _answers(calls: list[_Call], seconds: float, parallel: int) -> Iterator[tuple[str, str | None]]:
    """Report and error of each call, with ``parallel`` calls at a time that get ``seconds`` each."""
    for first in range(0, len(calls), parallel):
        group = calls[first:first + parallel]
        for call in group:
            call.start()
        end = time.monotonic() + seconds
        for call in group:
            call.join(max(0.0, end - time.monotonic()))
            yield ("", f"TimeoutError: no answer within {seconds:g} seconds") if call.is_alive() else (call.report, call.error)


def generate_reports(prompts: DataFrame, generator: Callable[[str, dict], str] | None = None, seconds: float = 120,
                     parallel: int = 4) -> DataFrame:
    """Call ``generator`` once per symbol (in Arrow batches) and keep its trimmed text.

    Each task makes ``parallel`` calls at a time. A call that fails, or gives no answer within
    ``seconds``, yields a row whose ``error`` holds the message and whose report is empty,
    instead of failing or blocking the job.
    """
    gen = generator or TemplateWriter()
    model_name = getattr(gen, "name", type(gen).__name__)
    ship_package(prompts.sparkSession)

    def run(batches):
        for pdf in batches:
            calls = [_Call(gen, *row) for row in zip(pdf["prompt"], pdf["data_snapshot"])]
            answers = pd.DataFrame(list(_answers(calls, seconds, parallel)), columns=["report", "error"], index=pdf.index, dtype=object)
            yield pdf[["symbol", "data_snapshot"]].assign(model=model_name, report=answers["report"], error=answers["error"])

    return prompts.select("symbol", "prompt", "data_snapshot").mapInPandas(run, REPORT_SCHEMA)
