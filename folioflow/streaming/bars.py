"""Manually entered price bars applied continuously (the streaming form of ``append_bars``).

The state of a symbol is the days on which it has a bar. It is filled from the price history when the
stream first starts, so that no later micro-batch reads the history again: each reads its own commands and
the days of their symbols. Bars of any age are accepted, so there is no watermark and nothing is dropped
as late. The sink's commit log and the checkpoint keep a bar from being added twice after a restart.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BAR_SCHEMA = ("stock_symbol string, ts timestamp_ntz, open_price decimal(12,2), high_price decimal(12,2), low_price decimal(12,2), "
              "close_price decimal(12,2), volume long")
BAR_COLUMNS = [field.split()[0] for field in BAR_SCHEMA.split(", ")]
#: Stands for the day of a command without a time; no date has this number.
NO_DAY = -(1 << 31)
_AS_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class TakenDays(StatefulProcessor):
    """Decides the commands of one symbol in seq order. A symbol without state is not listed."""

    def init(self, handle) -> None:
        self.days = handle.getValueState("days", "days binary")  # day numbers as int32

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.days.update((np.array(initialState["days"].iloc[0], np.int32).tobytes(),))

    def handleInputRows(self, key, rows, timerValues):
        commands = pd.concat(list(rows)).sort_values("seq", kind="stable")
        status = "stock_not_found"
        if self.days.exists():
            taken = np.frombuffer(bytes(self.days.get()[0]), np.int32)
            free = ~(commands["day"].isin(taken) | commands["day"].duplicated())
            status = np.where(free, "ok", "duplicate_day")
            if free.any():
                self.days.update((np.concatenate([taken, commands["day"][free].to_numpy(np.int32)]).tobytes(),))
        yield commands.assign(status=status)[["seq", "status", "bar"]]

    def close(self) -> None:
        pass


def _day(ts: str):
    return F.unix_date(F.to_date(ts))


def stream_bars(commands: DataFrame, history: DataFrame, tickers: DataFrame, out: str) -> None:
    """Apply a stream of bar commands ``(seq, stock_symbol, ts, prices, volume)`` until caught up.

    Writes each command's outcome and bar to ``out/updates``; ``bar_stream_outcomes`` and ``accepted_bars``
    read them. ``history`` and ``tickers`` count as they are when ``out`` is new. A bar passes the state as JSON,
    which keeps every value exact.
    """
    taken = history.groupBy("stock_symbol").agg(F.collect_set(_day("ts")).alias("days"))
    listed = tickers.select("stock_symbol").distinct().join(taken, "stock_symbol", "left").select(
        "stock_symbol", F.coalesce("days", F.array().cast("array<int>")).alias("days"))
    rows = commands.select("stock_symbol", "seq", F.coalesce(_day("ts"), F.lit(NO_DAY)).alias("day"),
                           F.to_json(F.struct(*BAR_COLUMNS), _AS_JSON).alias("bar"))
    decided = rows.groupBy("stock_symbol").transformWithStateInPandas(
        TakenDays(), "seq long, status string, bar string", "append", "none", listed.groupBy("stock_symbol"))
    settings, name = commands.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = settings.get(name)
    settings.set(name, STATE_STORE)  # the only one that serves this kind of state
    try:
        query = (
            decided.writeStream.format("parquet")
            .option("path", os.path.join(out, "updates"))
            .option("checkpointLocation", os.path.join(out, "checkpoint"))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        settings.set(name, before)


def bar_stream_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "updates")).select("seq", "status")


def accepted_bars(spark: SparkSession, out: str) -> DataFrame:
    """The new bars as rows of the price history."""
    bars = spark.read.parquet(os.path.join(out, "updates")).where(F.col("status") == "ok")
    return bars.select(F.col("seq").alias("history_id"), F.from_json("bar", BAR_SCHEMA, _AS_JSON).alias("bar")).select(
        "history_id", "bar.*", F.lit(False).alias("is_history"))
