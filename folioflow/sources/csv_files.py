"""Bulk loads of CSV exports with declared types; malformed records are set aside with their text."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow.session import scratch_path
from folioflow.sources.schemas import SCHEMAS, UNIQUE_KEYS
from folioflow.sources.tables import fill_defaults

_RECORD = "__record"


class LoadedCsv(NamedTuple):
    """The typed rows, and the rejected records: their key as far as it could be read, and ``record``, their text."""

    rows: DataFrame
    rejects: DataFrame


def load_csv(spark: SparkSession, path: str, name: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]") -> LoadedCsv:
    """Load the CSV files at ``path``, each with a header, as the table ``name``.

    An unquoted empty field is null and a quoted one is empty text. Quotes inside a quoted field are doubled, and it may
    hold commas and line breaks; text comes back exactly. A record that lacks fields, has too many, or holds a value that is
    not of its column's type is rejected whole. A quoted line break can't be told from the end of a record without reading
    from the start, so a task reads a whole file: export large tables as many files.

    Text is parsed once and written, since a column read on its own would hide what is wrong with the others.
    """
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(_RECORD, T.StringType())])
    parsed = (
        spark.read.schema(schema)
        .options(header=True, mode="PERMISSIVE", multiLine=True, quote='"', escape='"', columnNameOfCorruptRecord=_RECORD,
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampNTZFormat=timestamp_format)
        # Text equal to this mark would become null, so it is one that no file holds.
        .options(nullValue=uuid.uuid4().hex, emptyValue="")
        .csv(path)
    )
    written = scratch_path(spark, f"csv-{name}")
    parsed.write.parquet(written)
    table = spark.read.schema(schema).parquet(written)
    rows = table.where(F.col(_RECORD).isNull()).drop(_RECORD)
    rejects = table.where(F.col(_RECORD).isNotNull()).select(*UNIQUE_KEYS[name][0], F.col(_RECORD).alias("record"))
    return LoadedCsv(fill_defaults(rows, name), rejects)


def load_market_csv(spark: SparkSession, tickers_path: str, prices_path: str, out: str) -> DataFrame:
    """Load the ticker mapping and the price history, and report on every price record.

    Writes ``tickers``, ``price_bars`` and ``rejects`` (the table, and the text of each rejected record) below ``out``.
    Returns a row for each price record with ``status`` loaded or rejected; a rejected one has its id only.
    """
    tickers, bars = load_csv(spark, tickers_path, "tickers"), load_csv(spark, prices_path, "price_bars")
    tickers.rows.write.parquet(f"{out}/tickers")
    bars.rows.write.parquet(f"{out}/price_bars")
    text = [found.rejects.select(F.lit(name).alias("table_name"), "record") for name, found in (("tickers", tickers), ("price_bars", bars))]
    text[0].unionByName(text[1]).write.parquet(f"{out}/rejects")
    names = spark.read.schema(SCHEMAS["tickers"]).parquet(f"{out}/tickers").dropDuplicates(["stock_symbol"])
    loaded = spark.read.schema(SCHEMAS["price_bars"]).parquet(f"{out}/price_bars").join(names, "stock_symbol", "left")
    report = loaded.withColumn("status", F.lit("loaded")).unionByName(
        bars.rejects.select("history_id", F.lit("rejected").alias("status")), allowMissingColumns=True)
    return report.select("history_id", "status", "stock_symbol", "stock_name", "ts", "open_price", "high_price", "low_price", "close_price", "volume", "is_history")
