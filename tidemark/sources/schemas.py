"""Declared schemas of the stored tables; schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PX = T.DecimalType(12, 4)      # prices
PCT = T.DecimalType(8, 4)      # percent returns and changes
PROB = T.DecimalType(6, 4)     # probabilities and scores


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TS = T.TimestampType()
STR = T.StringType()
LONG = T.LongType()

WATCHLIST = _s(("id", LONG), ("symbol", STR), ("company", STR), ("sector", STR),
               ("is_active", T.BooleanType()), ("added_at", TS))

PRICE_TICKS = _s(("id", LONG), ("symbol", STR), ("price", PX), ("open", PX), ("high", PX),
                 ("low", PX), ("volume", LONG), ("market_cap", LONG), ("event_time", TS),
                 ("ingested_at", TS))

QUOTE_MESSAGES = _s(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", STR),
                    ("partition", T.IntegerType()), ("offset", LONG), ("timestamp", TS),
                    ("timestampType", T.IntegerType()))

QUOTE_BARS = _s(("symbol", STR), ("bar_interval", STR), ("bar_time", TS), ("open", T.DoubleType()),
                ("high", T.DoubleType()), ("low", T.DoubleType()), ("close", T.DoubleType()),
                ("volume", LONG))

DAILY_SUMMARY = _s(("id", LONG), ("symbol", STR), ("date", T.DateType()), ("open", PX), ("high", PX),
                   ("low", PX), ("close", PX), ("volume", LONG), ("daily_return", PCT),
                   ("created_at", TS))

NEWS_FEEDS = _s(("feed_id", LONG), ("symbol", STR), ("fetched_at", TS), ("xml", STR))

LABELLED_HEADLINES = _s(("doc_id", LONG), ("text", STR), ("label", T.IntegerType()))

HEADLINE_SCORES = _s(("id", LONG), ("symbol", STR), ("headline", STR), ("sentiment", STR),
                     ("score_neg", PROB), ("score_neu", PROB), ("score_pos", PROB),
                     ("confidence", PROB), ("analyzed_at", TS))

LEARNED_SCORES = _s(("id", LONG), ("sentiment_id", LONG), ("symbol", STR), ("headline", STR),
                    ("nn_sentiment", STR), ("nn_confidence", PROB), ("score_negative", PROB),
                    ("score_neutral", PROB), ("score_positive", PROB), ("analyzed_at", TS))

PRICE_FORECASTS = _s(("id", LONG), ("symbol", STR), ("current_price", PX), ("predicted_price", PX),
                     ("predicted_change", PCT), ("predicted_direction", STR), ("actual_price", PX),
                     ("actual_direction", STR), ("price_error", PX), ("direction_correct", T.BooleanType()),
                     ("model_type", STR), ("predicted_at", TS), ("evaluated_at", TS))

DIRECTION_CALLS = _s(("id", LONG), ("symbol", STR), ("current_price", PX), ("predicted_dir", STR),
                     ("confidence", PROB), ("prob_up", PROB), ("prob_down", PROB), ("predicted_at", TS))

ANALYST_REPORTS = _s(("id", LONG), ("symbol", STR), ("report", STR), ("model", STR),
                     ("data_snapshot", STR), ("generated_at", TS))

GOLD_HISTORY = _s(("id", LONG), ("symbol", STR), ("date", T.DateType()), ("open", PX), ("high", PX), ("low", PX),
                  ("close", PX), ("total_volume", LONG), ("tick_count", LONG), ("avg_pct_change", PX),
                  ("price_volatility", T.DoubleType()), ("ma5", PX), ("ma20", PX), ("processed_at", TS))

TABLES: dict[str, T.StructType] = {
    "watchlist": WATCHLIST,
    "price_ticks": PRICE_TICKS,
    "quote_messages": QUOTE_MESSAGES,
    "quote_bars": QUOTE_BARS,
    "daily_summary": DAILY_SUMMARY,
    "news_feeds": NEWS_FEEDS,
    "labelled_headlines": LABELLED_HEADLINES,
    "headline_scores": HEADLINE_SCORES,
    "learned_scores": LEARNED_SCORES,
    "price_forecasts": PRICE_FORECASTS,
    "direction_calls": DIRECTION_CALLS,
    "analyst_reports": ANALYST_REPORTS,
    "gold_history": GOLD_HISTORY,
}
