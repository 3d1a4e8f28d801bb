"""Sinks: table snapshots, appends and JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", sort_by: list[str] | None = None,
                partition_by: list[str] | None = None) -> None:
    """Persist ``df`` as Parquet: ``overwrite`` writes a snapshot, ``append`` adds rows.

    ``sort_by`` clusters rows inside each file so Parquet min/max statistics
    prune later range scans (the role indexes play in a database).
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)


def write_price_history(bars: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write price bars in one folder for each year (``bar_year``), in order of symbol and time.

    Bars are dealt by ranges of year, symbol and time, so that a file holds few symbols, a much traded
    one fills several files, and no year or symbol has to fit in one task.
    """
    order = ["bar_year", "stock_symbol", "ts"]
    dated = bars.withColumn("bar_year", F.year("ts")).repartitionByRange(*order)
    write_table(dated, path, mode, sort_by=order, partition_by=["bar_year"])


def read_price_history(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Price bars that ``write_price_history`` wrote, of the years from that of ``start`` to that of ``end`` (ISO dates).

    Files of other years are not read.
    """
    bars = spark.read.parquet(path)
    if start is not None:
        bars = bars.where(F.col("bar_year") >= int(str(start)[:4]))
    if end is not None:
        bars = bars.where(F.col("bar_year") <= int(str(end)[:4]))
    return bars.drop("bar_year")


def export_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write results, nested ones included, as JSON lines with null fields kept."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
