"""CSV loads keep text exactly and set malformed records aside whole."""

import datetime as dt
from decimal import Decimal

import pytest

from folioflow.sources.csv_files import load_csv, load_market_csv

TICKERS = '''stock_symbol,stock_name
"AAA","Say ""hi"", Inc"
"BBB","two
lines, one record"
"CCC","  edge spaces  "
"DDD",""
"EEE",
"FFF","one","too many"
"GGG"
HHH,plain text
'''
BARS = '''history_id,stock_symbol,ts,open_price,high_price,low_price,close_price,volume,is_history
1,"BBB",2024-01-02 00:00:00.000000,1.00,2.00,0.50,1.50,100,true
2,"DDD",2024-01-02 13:45:01.123456,1.00,2.00,0.50,1.50,0,
3,"AAA",2024-01-02 00:00:00.000000,1.00,2.00,0.50,1.50,n/a,true
4,"AAA",2024-01-03 00:00:00.000000,1.00,0.90,1.10
5,"bbb",2024-01-04 00:00:00,1,2,0.5,1.5,7,false
x,"AAA",2024-01-05 00:00:00,1,2,0.5,1.5,7,false
'''


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    out = tmp_path_factory.mktemp("csv")
    (out / "tickers.csv").write_text(TICKERS)
    (out / "bars").mkdir()
    header, *records = BARS.splitlines(keepends=True)
    (out / "bars" / "a.csv").write_text(header + "".join(records[:3]))
    (out / "bars" / "b.csv").write_text(header + "".join(records[3:]))
    return out


def test_text_comes_back_exactly(spark, folder):
    found = load_csv(spark, str(folder / "tickers.csv"), "tickers")
    assert {r.stock_symbol: r.stock_name for r in found.rows.collect()} == {
        "AAA": 'Say "hi", Inc', "BBB": "two\nlines, one record", "CCC": "  edge spaces  ", "DDD": "", "EEE": None, "HHH": "plain text"}
    assert sorted((r.stock_symbol, r.record) for r in found.rejects.collect()) == [("FFF", '"FFF","one","too many"'), ("GGG", '"GGG"')]


def test_every_price_record_is_loaded_or_rejected(spark, folder, tmp_path):
    got = load_market_csv(spark, str(folder / "tickers.csv"), str(folder / "bars"), str(tmp_path / "out"))
    rows = {r.history_id: r for r in got.collect()}
    assert {i: r.status for i, r in rows.items()} == {1: "loaded", 2: "loaded", 3: "rejected", 4: "rejected", 5: "loaded", None: "rejected"}
    assert all(v is None for i in (3, 4, None) for c, v in rows[i].asDict().items() if c not in ("history_id", "status"))
    assert rows[1].stock_name == "two\nlines, one record" and rows[2].stock_name == "" and rows[5].stock_name is None
    assert rows[2].ts == dt.datetime(2024, 1, 2, 13, 45, 1, 123456) and rows[2].is_history is True and rows[5].is_history is False
    assert rows[5].close_price == Decimal("1.50")
    rejects = {r.record for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).where("table_name = 'price_bars'").collect()}
    assert rejects == {BARS.splitlines()[i] for i in (3, 4, 6)}
