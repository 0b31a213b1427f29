"""Streams that watch the tick topic: price jumps and the delay of messages.

* ``start_price_alerts`` compares each tick with the one before it, which may have come in an
  earlier micro-batch, so the last tick of every symbol is kept as state.
* ``start_ingest_lag`` keeps one quantile sketch for each topic partition. A micro-batch merges its
  own sketch into that of the batch before it, so a report reads one small row a partition,
  however long the stream has run.

Both write a folder for each batch id. A batch that is repeated after a failure replaces its own
folder, and its state comes from the checkpoint or the batch before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.numeric import round_to
from tidemark.functions.timecols import MICROS_PER_SECOND
from tidemark.sources.messages import accepted_ticks, decode_messages
from tidemark.streaming.ticks import _batch_path, _trigger, read_latest_batch

PRICE_UNITS = 10_000  # prices have four decimal places
SKETCH_SIZE = 2048    # rank error well below 1%, at most a few ten thousand bytes a partition
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def price_jumps(ticks: DataFrame, least_pct: Decimal | int = 2) -> DataFrame:
    """Ticks of a stream whose price differs by ``least_pct`` percent or more from the tick before.

    Each partition's ticks of a symbol are taken in the order of their offsets. Only one later than
    all before it counts, so late and repeated messages give no alert and change no later one.
    Prices are compared as whole numbers. Spark hands over a symbol's ticks of one micro-batch
    together; the stream's trigger options bound how many those are.
    """
    least = int(Decimal(least_pct) * PRICE_UNITS)

    def compare(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches).sort_values("msg_offset", kind="stable")
        newest, last = state.get if state.exists else (np.iinfo(np.int64).min, 0)
        times, prices = rows["event_time"].to_numpy(), rows["price"].to_numpy()
        reached = np.maximum.accumulate(np.concatenate([[newest], times]))
        counting = times > reached[:-1]
        if not counting.any():
            return
        prices = prices[counting]
        before = np.concatenate([[last], prices[:-1]])
        state.update((int(reached[-1]), int(prices[-1])))
        found = rows[counting].assign(previous_price=before)
        yield found[(before > 0) & (np.abs(prices - before) * 100 * PRICE_UNITS >= least * before)]

    units = ticks.filter("price > 0").select("msg_partition", "msg_offset", "symbol", F.unix_micros("event_time").alias("event_time"),
                                             (F.col("price") * PRICE_UNITS).cast("long").alias("price"))
    jumps = units.groupBy("msg_partition", "symbol").applyInPandasWithState(
        compare, "msg_partition int, msg_offset long, symbol string, event_time long, price long, previous_price long",
        "event_time long, price long", "append", GroupStateTimeout.NoTimeout)
    price, previous = ((F.col(c).cast("decimal(16,0)") / PRICE_UNITS).cast("decimal(12,4)") for c in ("price", "previous_price"))
    return jumps.select("msg_partition", "msg_offset", "symbol", F.timestamp_micros("event_time").alias("event_time"),
                        previous.alias("previous_price"), price.alias("price"),
                        round_to((price - previous) * 100 / previous, 4, 22).alias("change_pct"))


def start_price_alerts(messages: DataFrame, alerts_dir: str, checkpoint: str, least_pct: Decimal | int = 2,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each price jump of the topic once to the alerts in ``alerts_dir``."""
    alerts = price_jumps(accepted_ticks(decode_messages(messages), F.current_timestamp()), least_pct)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(alerts_dir, batch_id))

    writer = alerts.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_ingest_lag(messages: DataFrame, lag_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep count, range and quantile sketch of the messages' delay for each topic partition."""
    decoded = decode_messages(messages, "topic", "timestamp").filter("reason IS NULL")
    delays = decoded.select("topic", F.col("msg_partition").alias("partition"),
                            (F.unix_micros("timestamp") - F.unix_micros("event_time")).alias("delay"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("accepted"), F.min("delay").alias("low"), F.max("delay").alias("high"),
            F.kll_sketch_agg_bigint("delay", SKETCH_SIZE).alias("sketch"))
        if batch_id:
            before = batch.sparkSession.read.schema(totals.schema).parquet(_batch_path(lag_dir, batch_id - 1))
            totals = before.unionByName(totals).groupBy("topic", "partition").agg(
                F.sum("accepted").alias("accepted"), F.min("low").alias("low"), F.max("high").alias("high"),
                F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
        totals.coalesce(1).write.mode("overwrite").parquet(_batch_path(lag_dir, batch_id))

    writer = delays.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def lag_report(spark, lag_dir: str) -> DataFrame:
    """Per topic partition: accepted ticks and the least, median, 95th, 99th percentile and greatest delay in seconds."""
    def seconds(micros) -> F.Column:
        return (micros.cast("decimal(20,0)") / MICROS_PER_SECOND).cast("decimal(18,6)")

    quantiles = [seconds(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))).alias(name) for name, rank in QUANTILES.items()]
    return read_latest_batch(spark, lag_dir).select(
        "topic", "partition", "accepted", seconds(F.col("low")).alias("min_delay"), *quantiles, seconds(F.col("high")).alias("max_delay"))
