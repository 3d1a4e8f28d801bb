"""The yearly price layout and the bar stream, on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from folioflow.operators.prices import append_bars
from folioflow.sources.schemas import SCHEMAS
from folioflow.sources.sinks import read_price_history, write_price_history
from folioflow.streaming.bars import accepted_bars, bar_stream_outcomes, stream_bars

PRICE = Decimal("12.34")


def bar(number, symbol, day, hour=0, volume=5):
    ts = None if day is None else dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour, microseconds=1)
    return (number, symbol, ts, PRICE, PRICE, None, PRICE, volume, True)


@pytest.fixture(scope="module")
def history(spark):
    rows = [bar(1, "AAA", "2019-12-31", 23), bar(2, "AAA", "2020-01-01"), bar(3, "BBB", "2020-06-01"), bar(4, "BBB", "2021-01-01"), bar(5, "AAA", None)]
    return spark.createDataFrame(rows, SCHEMAS["price_bars"])


def test_a_range_reads_only_the_files_of_its_years(spark, history, tmp_path):
    path = str(tmp_path / "bars")
    write_price_history(history, path)
    back = read_price_history(spark, path)
    assert back.dtypes == history.dtypes and sorted(back.collect(), key=str) == sorted(history.collect(), key=str)
    year = read_price_history(spark, path, "2020-02-01", "2020-12-31")
    assert sorted(r.history_id for r in year.collect()) == [2, 3]
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bar_year" in plan
    write_price_history(history, path, mode="append")
    assert read_price_history(spark, path).count() == 2 * history.count()


def test_the_bar_stream_equals_the_batch_across_a_restart(spark, history, tmp_path):
    tickers = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "stock_symbol string")
    files = [
        [bar(10, "AAA", "2020-01-01", 9), bar(12, "CCC", "2020-01-02", 9, None), bar(11, "CCC", "2020-01-02", 8), bar(13, "ZZZ", "2020-01-02"), bar(14, None, "2020-01-02")],
        [bar(20, "CCC", "2020-01-02"), bar(21, "AAA", "2018-05-05", 1, 2**60 + 1), bar(22, "BBB", None)],
        [bar(30, "AAA", "2018-05-05"), bar(31, "BBB", "2022-01-01"), bar(32, "BBB", None)],
    ]
    source, out = str(tmp_path / "commands"), str(tmp_path / "out")
    for stop in (2, 3):
        for rows in files[:2] if stop == 2 else files[2:]:
            commands = spark.createDataFrame(rows, SCHEMAS["price_bars"]).withColumnRenamed("history_id", "seq").drop("is_history")
            commands.coalesce(1).write.mode("append").parquet(source)
        stream_bars(spark.readStream.schema(commands.schema).option("maxFilesPerTrigger", 1).parquet(source), history, tickers, out)
        outcomes, accepted = append_bars(history, tickers, spark.read.parquet(source))
        assert sorted(bar_stream_outcomes(spark, out).collect()) == sorted(outcomes.collect())
        assert sorted(accepted_bars(spark, out).collect()) == sorted(accepted.select(*history.columns).collect())
    stream_bars(spark.readStream.schema(commands.schema).parquet(source), history, tickers, out)
    assert bar_stream_outcomes(spark, out).count() == sum(map(len, files))
