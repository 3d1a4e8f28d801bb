"""Price time-series operators: latest prices, range scans, paging, forecasts, manual bars.

Every operator answers for all symbols at once. Per-symbol top-k work uses a
rank bound that Spark turns into a partial (map-side) group limit, and
per-symbol counts use partial aggregation, so only small per-symbol results
cross the shuffle however many bars there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import as_ntz

DEFAULT_START = dt.date(2015, 1, 1)
DEFAULT_END = dt.date(2025, 1, 1)


def latest_prices(history: DataFrame) -> DataFrame:
    """Close and time of each symbol's newest bar, manual bars included.

    ``(stock_symbol, ts)`` is unique, so ``max_by`` has no ties. Plans as a
    partial + final hash aggregate: one row per symbol leaves each task.
    """
    return history.groupBy("stock_symbol").agg(
        F.max("ts").alias("latest_ts"),
        F.max_by("close_price", "ts").alias("close_price"),
    )


def in_range(history: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Bars with ``start <= ts <= end``; pushed down to the Parquet scan."""
    return history.filter(F.col("ts").between(as_ntz(start), as_ntz(end)))


def price_history_range(history: DataFrame, start, end, symbols: DataFrame | None = None) -> DataFrame:
    """Loaded history bars (``is_history`` true) in an inclusive range, ranked oldest first per symbol.

    Manual bars and bars with unknown ``is_history`` are hidden. Both bounds
    are required; a date alone means midnight.
    """
    if start is None or end is None:
        raise ValueError("price_history_range needs both start and end")
    bars = in_range(history, start, end).filter(F.col("is_history"))
    if symbols is not None:
        bars = bars.join(symbols.select("stock_symbol").distinct(), "stock_symbol", "left_semi")
    w = Window.partitionBy("stock_symbol").orderBy("ts")
    return bars.withColumn("rank", F.row_number().over(w)).select(
        "history_id", "stock_symbol", "ts", "open_price", "high_price", "low_price", "close_price",
        "volume", "rank",
    )


def symbol_history(history: DataFrame, symbols: DataFrame, day: dt.date | None = None) -> DataFrame:
    """All bars of the requested symbols, optionally for one calendar day, ranked newest first."""
    bars = history.join(symbols.select("stock_symbol").distinct(), "stock_symbol", "left_semi")
    if day is not None:
        start = dt.datetime(day.year, day.month, day.day)
        bars = bars.filter((F.col("ts") >= as_ntz(start)) & (F.col("ts") < as_ntz(start + dt.timedelta(days=1))))
    w = Window.partitionBy("stock_symbol").orderBy(F.col("ts").desc())
    return bars.withColumn("rank", F.row_number().over(w)).select(
        "history_id", "stock_symbol", "ts", "close_price", "volume", "rank"
    )


def newest_bars(history: DataFrame, count: int, offset: int = 0) -> DataFrame:
    """Bars ranked by descending ts per symbol, keeping ranks ``offset+1 .. offset+count``."""
    w = Window.partitionBy("stock_symbol").orderBy(F.col("ts").desc())
    ranked = history.withColumn("rank", F.row_number().over(w))
    # A literal upper bound lets Spark insert a partial group limit before the shuffle.
    ranked = ranked.filter(F.col("rank") <= F.lit(offset + count))
    if offset:
        ranked = ranked.filter(F.col("rank") > F.lit(offset))
    return ranked


def history_page(history: DataFrame, limit: int = 10, offset: int = 0) -> DataFrame:
    """One page of dated OHLCV rows per symbol, newest first."""
    return newest_bars(history, limit, offset).select(
        "stock_symbol", "rank", F.to_date("ts").alias("date"), "ts", "open_price", "high_price",
        "low_price", "close_price", "volume",
    )


def bar_counts(history: DataFrame) -> DataFrame:
    """Per symbol: bar count, newest ts and its close (partial aggregation)."""
    return history.groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.max("ts").alias("latest_ts"),
        F.max_by("close_price", "ts").alias("latest_close"),
    )


def stock_overview(tickers: DataFrame, history: DataFrame, page_size: int = 10) -> DataFrame:
    """Per listed stock: name, newest close and time, bar count and its newest page of closes."""
    listed = tickers.select("stock_symbol", "stock_name")
    bars = history.join(listed.select("stock_symbol"), "stock_symbol", "left_semi")
    page = (
        newest_bars(bars, page_size)
        .groupBy("stock_symbol")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "close_price"))).alias("__page"))
        .select("stock_symbol", F.transform("__page", lambda x: x["close_price"]).alias("page_closes"))
    )
    return (
        listed.join(bar_counts(bars), "stock_symbol", "left")
        .join(page, "stock_symbol", "left")
        .select(
            "stock_symbol", "stock_name", "latest_close", "latest_ts",
            F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
            F.coalesce("page_closes", F.array().cast("array<decimal(12,2)>")).alias("page_closes"),
        )
    )


def moving_average_forecast(history: DataFrame, period: int = 7) -> DataFrame:
    """Next price predicted as the mean close of each symbol's ``period`` newest bars.

    Bars, not calendar days, are counted. A symbol with fewer than ``period``
    bars gets status ``not_enough_data`` and a null forecast.
    """
    if period < 1:
        raise ValueError("period must be at least 1")
    counts = history.groupBy("stock_symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    means = (
        newest_bars(history, period)
        .groupBy("stock_symbol")
        .agg(F.avg(F.col("close_price").cast("double")).alias("__mean"))
    )
    ok = F.col("n_bars") >= F.lit(period)
    return counts.join(means, "stock_symbol", "left").select(
        "stock_symbol",
        F.when(ok, "ok").otherwise("not_enough_data").alias("status"),
        F.when(ok, F.col("__mean")).alias("forecast"),
        F.col("n_bars").cast("bigint").alias("n_bars"),
    )


def stock_page(tickers: DataFrame, history: DataFrame, period: int = 7) -> DataFrame:
    """What a stock's page shows: name, newest close, bar count and the moving-average forecast."""
    listed = tickers.select("stock_symbol", "stock_name")
    bars = history.join(listed.select("stock_symbol"), "stock_symbol", "left_semi")
    forecast = moving_average_forecast(bars, period).select("stock_symbol", "status", "forecast")
    return (
        listed.join(bar_counts(bars), "stock_symbol", "left")
        .join(forecast, "stock_symbol", "left")
        .select(
            "stock_symbol", "stock_name", "latest_close",
            F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
            F.coalesce("status", F.lit("not_enough_data")).alias("status"),
            "forecast",
        )
    )


def append_bars(history: DataFrame, tickers: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply manual-bar commands ``(seq, stock_symbol, ts, prices, volume)`` in seq order.

    Checks: ``stock_not_found`` (symbol not listed, exact), then
    ``duplicate_day`` (the symbol already has a bar that calendar day,
    counting bars accepted from earlier commands: the first write wins).
    Returns ``(outcomes(seq, status), accepted bars with is_history false)``.

    The outcome of a command depends only on its (symbol, day), so a
    first-by-seq rank per (symbol, day) decides the whole batch at once.
    """
    listed = tickers.select("stock_symbol").distinct().withColumn("__listed", F.lit(True))
    days = cmds.select("stock_symbol", F.to_date("ts").alias("__day")).distinct()
    taken = (
        history.select("stock_symbol", F.to_date("ts").alias("__day"))
        .join(days, ["stock_symbol", "__day"], "left_semi").distinct().withColumn("__taken", F.lit(True))
    )
    c = (
        cmds.withColumn("__day", F.to_date("ts"))
        .join(listed, "stock_symbol", "left")
        .join(taken, ["stock_symbol", "__day"], "left")
    )
    first = Window.partitionBy("stock_symbol", "__day").orderBy("seq")
    # Only listed commands compete for a day; unlisted ones are rejected first.
    c = c.withColumn("__first", F.when(F.col("__listed"), F.row_number().over(first) == 1))
    status = (
        F.when(F.col("__listed").isNull(), "stock_not_found")
        .when(F.col("__taken") | ~F.col("__first"), "duplicate_day")
        .otherwise("ok")
    )
    c = c.withColumn("status", status)
    outcomes = c.select("seq", "status")
    accepted = c.filter(F.col("status") == "ok").select(
        F.col("seq").alias("history_id"), "stock_symbol", "ts", "open_price", "high_price", "low_price",
        "close_price", "volume", F.lit(False).alias("is_history"),
    )
    return outcomes, accepted


def forecast_accuracy(history: DataFrame, period: int = 7) -> DataFrame:
    """How far the mean of the last ``period`` closes, and the last close alone, were from the next one.

    Every bar with ``period`` earlier bars of its symbol is a test. A window frame holds the bars before it, so a symbol's
    history streams through its task with ``period`` bars in memory.
    """
    by_time = Window.partitionBy("stock_symbol").orderBy("ts")
    before = by_time.rowsBetween(-period, -1)
    tests = history.select(
        "stock_symbol", F.col("close_price").alias("close"), F.count("close_price").over(before).alias("__n"),
        (F.sum("close_price").over(before).cast("double") / period).alias("__mean"), F.lag("close_price").over(by_time).alias("__last"))
    tested = F.col("__n") == period
    error = F.when(tested, F.col("__mean") - F.col("close").cast("double"))
    last_error = F.when(tested, F.abs(F.col("__last") - F.col("close")).cast("double"))
    return tests.groupBy("stock_symbol").agg(
        F.count_if(tested).alias("n_tests"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(last_error).alias("last_close_abs_error"))
