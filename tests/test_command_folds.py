"""The distributed account and friend folds agree with plain sequential models."""

import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from folioflow.plans import jobs
from tests.models import account_model, friend_model


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _dec(v):
    return None if v is None or pd.isna(v) else Decimal(v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_account_fold_matches_sequential_model(spark, folder):
    want, cash, hold = account_model(_pd(folder, "command_log"), _pd(folder, "portfolios"),
                                     _pd(folder, "holdings"), _pd(folder, "price_bars"), _pd(folder, "tickers"))
    res = jobs.run_account_commands(spark, folder)
    got = {int(r.seq): (r.status, _dec(r.cost) if r.status == "ok" else None, _dec(r.cash_after),
                        _dec(r.quantity_after), _dec(r.to_cash_after))
           for r in res.outcomes.toPandas().itertuples()}
    assert set(got) == set(want)
    bad = [(s, got[s], want[s]) for s in want if got[s] != want[s]]
    assert not bad, bad[:5]
    ports = {int(r.port_id): Decimal(r.cash_dep) for r in res.portfolios.toPandas().itertuples()}
    assert ports == cash
    holds = {(int(r.port_id), r.stock_symbol): Decimal(r.quantity)
             for r in res.holdings.join(res.portfolios.select("port_id"), "port_id", "left_semi")
             .toPandas().itertuples()}
    assert holds == {k: v for k, v in hold.items() if k[0] in cash}


def test_ledger_conserves_cash(spark, folder):
    res = jobs.run_account_commands(spark, folder)
    signed = res.ledger.select(F.when(F.col("record_type").isin("DEPOSIT", "SELL", "TRANSFER_IN"), F.col("amount"))
                               .otherwise(-F.col("amount")).alias("x")).agg(F.sum("x")).first()[0] or 0
    before = spark.read.parquet(os.path.join(folder, "portfolios.parquet")).agg(F.sum("cash_dep")).first()[0]
    after = res.portfolios.agg(F.sum("cash_dep")).first()[0]
    assert Decimal(after) - Decimal(before) == Decimal(signed)
    transfers = res.ledger.filter(F.col("record_type").startswith("TRANSFER")).groupBy("record_type").agg(
        F.sum("amount").alias("s")).collect()
    sums = {r.record_type: r.s for r in transfers}
    assert sums.get("TRANSFER_IN") == sums.get("TRANSFER_OUT")


def test_friend_fold_matches_sequential_model(spark, folder):
    want, edges, _ = friend_model(_pd(folder, "command_log"), _pd(folder, "friend_edges"),
                                  _pd(folder, "friend_log"), _pd(folder, "traders"))
    res = jobs.run_friend_commands(spark, folder)
    got = {int(r.seq): r.status for r in res.outcomes.toPandas().itertuples()}
    assert got == want
    new_edges = {(r.req_friend, r.rec_friend): bool(r.pending) for r in res.edges.toPandas().itertuples()}
    assert new_edges == edges


def test_single_kind_jobs_apply_only_their_op(spark, folder):
    cmds = _pd(folder, "command_log")
    deposits = cmds[cmds.op == "deposit"]
    want, _, _ = account_model(deposits, _pd(folder, "portfolios"), _pd(folder, "holdings"),
                               _pd(folder, "price_bars"), _pd(folder, "tickers"))
    got = {int(r.seq): (r.status, _dec(r.cash_after)) for r in jobs.deposit(spark, folder).toPandas().itertuples()}
    assert got == {s: (v[0], v[2]) for s, v in want.items()}
