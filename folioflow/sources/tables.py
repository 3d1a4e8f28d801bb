"""Typed readers and conformers for the app tables and the raw request log."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioflow.sources.schemas import (
    ALL_OPS,
    DEFAULTS,
    REQUIRED_FIELDS,
    SCHEMAS,
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``name``.

    Every declared column is cast to its type; a column the input lacks is
    added as null. Nothing else changes: no trimming, rounding or filtering.
    """
    present = set(df.columns)
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared column types (Parquet, pruned and pushed down)."""
    return typed(spark.read.parquet(table_path(folder, name)), name)


def fill_defaults(df: DataFrame, name: str) -> DataFrame:
    """Replace nulls by the column defaults the table declares."""
    for col, value in DEFAULTS.get(name, {}).items():
        if col in df.columns:
            df = df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))
    return df


def conform_table(df: DataFrame, name: str = "price_bars") -> DataFrame:
    """Typed scan: declared types, declared defaults filled, nothing else changed."""
    return fill_defaults(typed(df, name), name)


@dataclass
class Tables:
    """Lazy handles on the app tables of one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def parse_command_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the raw request log.

    Rows sharing a ``seq`` are redeliveries of one request and are exact
    copies, so one is kept. A request is quarantined with ``reason``
    ``unknown_op`` or ``missing_field`` (a field its op needs is null).
    Returns ``(kept, quarantined)``; values are not otherwise checked.
    """
    cmds = typed(raw, "command_log").dropDuplicates(["seq"])
    missing = F.lit(False)
    for op, fields in REQUIRED_FIELDS.items():
        any_null = F.lit(False)
        for f in fields:
            any_null = any_null | F.col(f).isNull()
        missing = F.when(F.col("op") == op, any_null).otherwise(missing)
    reason = (
        F.when(F.col("op").isNull() | ~F.col("op").isin(ALL_OPS), F.lit("unknown_op"))
        .when(missing, F.lit("missing_field"))
    )
    tagged = cmds.withColumn("reason", reason)
    kept = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return kept, quarantined


def dedupe_commands(cmds: DataFrame, ops: list[str] | None = None) -> DataFrame:
    """Keep one row per ``seq`` (redeliveries are exact copies), optionally of some ops."""
    if ops is not None:
        cmds = cmds.filter(F.col("op").isin(ops))
    return cmds.dropDuplicates(["seq"])


def tag_price_history(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Raw bars with the ``reason`` to quarantine them, null for clean ones.

    Reasons, first match wins: ``null_field`` (a column other than is_history
    is null), ``unknown_symbol`` (symbol not listed, exact), ``duplicate_bar``
    (an earlier row by history_id has the same history_id or the same
    symbol and ts).
    """
    bars = typed(bars, "price_bars")
    required = [c for c in bars.columns if c != "is_history"]
    null_field = F.lit(False)
    for c in required:
        null_field = null_field | F.col(c).isNull()
    known = tickers.select("stock_symbol").distinct().withColumn("__known", F.lit(True))
    by_id = Window.partitionBy("history_id").orderBy("history_id")
    by_bar = Window.partitionBy("stock_symbol", "ts").orderBy("history_id")
    dup = (
        (F.col("history_id").isNotNull() & (F.row_number().over(by_id) > 1))
        | (F.col("stock_symbol").isNotNull() & F.col("ts").isNotNull() & (F.row_number().over(by_bar) > 1))
    )
    return (
        bars.join(known, "stock_symbol", "left")
        .withColumn("__dup", dup)
        .withColumn(
            "reason",
            F.when(null_field, "null_field")
            .when(F.col("__known").isNull(), "unknown_symbol")
            .when(F.col("__dup"), "duplicate_bar"),
        )
        .select(*bars.columns, "reason")
    )


def split_price_history(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean history, with the declared default for is_history, and the quarantined rows."""
    kept = fill_defaults(tagged.filter(F.col("reason").isNull()).drop("reason"), "price_bars")
    return kept, tagged.filter(F.col("reason").isNotNull())


def validate_price_history(bars: DataFrame, tickers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw bars into clean history and quarantined rows with a reason."""
    return split_price_history(tag_price_history(bars, tickers))
