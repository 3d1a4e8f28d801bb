"""Named jobs: read the app tables from a folder, run an operator, return its main result.

Each job takes ``(spark, folder)`` where ``folder`` holds one Parquet file
per table (``<table>.parquet``). Jobs that change tables write the new
tables (and the materialised fold behind them) below the shared folder
named by ``spark.checkpoint.dir`` and return their outcome table read back
from storage, so a lost executor never forces the fold to run twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.operators import accounts, friends, integrity, lists, prices, reviews, risk, users, valuation
from folioflow.operators.refresh import refresh_list_statistics
from folioflow.session import scratch_path
from folioflow.sources import sinks, tables
from folioflow.sources.schemas import ACCOUNT_OPS, APP_TABLES, FRIEND_OPS, SCHEMAS

RANGE_START = dt.date(2015, 1, 1)
RANGE_END = dt.date(2024, 12, 31)


def _t(spark: SparkSession, folder: str) -> tables.Tables:
    return tables.load_tables(spark, folder)


def _app(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = _t(spark, folder)
    return {name: t[name] for name in APP_TABLES}


def persist(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``df`` under ``out`` and return it read back (durable, lineage cut)."""
    path = os.path.join(out, name)
    sinks.write_table(df, path)
    return spark.read.parquet(path)


# --- prices ----------------------------------------------------------------------------------

def latest_prices(spark, folder):
    return prices.latest_prices(_t(spark, folder).price_bars)


def price_history_range(spark, folder, start=RANGE_START, end=RANGE_END):
    return prices.price_history_range(_t(spark, folder).price_bars, start, end)


def price_history_by_year(spark, folder, start="2020-01-01", end="2020-12-31"):
    """Lay the price history out by year, then read a range of days from the files of its years alone."""
    path = scratch_path(spark, "price-history-by-year")
    sinks.write_price_history(_t(spark, folder).price_bars, path)
    return prices.price_history_range(sinks.read_price_history(spark, path, start, end), start, end)


def symbol_history(spark, folder, symbols: list[str] | None = None, day=None):
    """The bars of ``symbols``, by default of every listed one."""
    t = _t(spark, folder)
    wanted = t.tickers if symbols is None else spark.createDataFrame([(s,) for s in symbols], "stock_symbol string")
    return prices.symbol_history(t.price_bars, wanted, day)


def history_page(spark, folder, limit=10, offset=0):
    return prices.history_page(_t(spark, folder).price_bars, limit, offset)


def stock_overview(spark, folder):
    t = _t(spark, folder)
    return prices.stock_overview(t.tickers, t.price_bars)


def moving_average_forecast(spark, folder, period=7):
    return prices.moving_average_forecast(_t(spark, folder).price_bars, period)


def forecast_accuracy(spark, folder, period=7):
    return prices.forecast_accuracy(_t(spark, folder).price_bars, period)


def stock_page(spark, folder):
    t = _t(spark, folder)
    return prices.stock_page(t.tickers, t.price_bars)


# --- risk ------------------------------------------------------------------------------------

def simple_returns(spark, folder, start=prices.DEFAULT_START, end=prices.DEFAULT_END):
    return risk.simple_returns(_t(spark, folder).price_bars, start, end)


def market_returns(spark, folder, start=prices.DEFAULT_START, end=prices.DEFAULT_END):
    t = _t(spark, folder)
    return risk.market_returns(t.holdings, t.price_bars, start, end)


def coefficient_of_variation(spark, folder, start=prices.DEFAULT_START, end=prices.DEFAULT_END):
    return risk.coefficient_of_variation(simple_returns(spark, folder, start, end))


def beta(spark, folder, start=prices.DEFAULT_START, end=prices.DEFAULT_END):
    t = _t(spark, folder)
    return risk.beta(t.holdings, t.price_bars, start, end)


def covariance_correlation_matrix(spark, folder, start=risk.MATRIX_START, end=prices.DEFAULT_END):
    t = _t(spark, folder)
    return risk.covariance_correlation_matrix(t.holdings, t.price_bars, start, end)


def run_portfolio_statistics(spark, folder, start=None, end=prices.DEFAULT_END) -> risk.BasketStatistics:
    """Write the statistics and the pair matrix of every portfolio; return both read back."""
    t = _t(spark, folder)
    return _persist_statistics(spark, risk.portfolio_statistics(
        t.portfolios, t.holdings, t.price_bars, start, end))


def run_list_statistics(spark, folder, start=None, end=prices.DEFAULT_END) -> risk.BasketStatistics:
    """Write the statistics and the pair matrix of every stock list; return both read back."""
    t = _t(spark, folder)
    return _persist_statistics(spark, risk.list_statistics(
        t.watchlists, t.watchlist_items, t.price_bars, start, end))


def _persist_statistics(spark, found: risk.BasketStatistics) -> risk.BasketStatistics:
    out = scratch_path(spark, "statistics")
    return risk.BasketStatistics(
        persist(spark, found.members, out, "members"), persist(spark, found.matrix, out, "matrix"))


def portfolio_statistics(spark, folder, start=None, end=prices.DEFAULT_END):
    return run_portfolio_statistics(spark, folder, start, end).members


def portfolio_statistics_matrix(spark, folder, start=None, end=prices.DEFAULT_END):
    return run_portfolio_statistics(spark, folder, start, end).matrix


def list_statistics(spark, folder, start=None, end=prices.DEFAULT_END):
    return run_list_statistics(spark, folder, start, end).members


def list_statistics_matrix(spark, folder, start=None, end=prices.DEFAULT_END):
    return run_list_statistics(spark, folder, start, end).matrix


def refresh_statistics(spark, folder, store: str, start=prices.DEFAULT_START, end=prices.DEFAULT_END):
    """Current statistics of every stock list, computing only what ``store`` lacks or has outdated."""
    t = _t(spark, folder)
    return refresh_list_statistics(spark, store, t.watchlists, t.watchlist_items, t.price_bars, start, end)


# --- valuation -------------------------------------------------------------------------------

def portfolio_summary(spark, folder):
    t = _t(spark, folder)
    return valuation.portfolio_summary(t.portfolios, t.holdings, t.price_bars)


def portfolio_performance(spark, folder):
    t = _t(spark, folder)
    return valuation.portfolio_performance(t.portfolios, t.holdings, t.price_bars)


def portfolio_detail(spark, folder):
    t = _t(spark, folder)
    return valuation.portfolio_detail(t.portfolios, t.holdings, t.price_bars)


def portfolio_page(spark, folder):
    t = _t(spark, folder)
    return valuation.portfolio_page(t.portfolios, t.holdings, t.price_bars)


def portfolio_valuation(spark, folder):
    """Per portfolio: owner, cash, holdings value, total, holding count and unpriced count."""
    t = _t(spark, folder)
    return valuation.portfolio_valuation(t.portfolios, t.holdings, t.price_bars)


def portfolio_value_history(spark, folder, first=dt.date(2015, 1, 1), last=dt.date(2024, 12, 1)):
    t = _t(spark, folder)
    return valuation.portfolio_value_history(t.portfolios, t.holdings, t.price_bars, first, last)


def portfolio_value_at_risk(spark, folder, start=prices.DEFAULT_START, end=prices.DEFAULT_END, level=95):
    t = _t(spark, folder)
    return valuation.portfolio_value_at_risk(t.portfolios, t.holdings, t.price_bars, start, end, level)


def list_data(spark, folder):
    t = _t(spark, folder)
    return valuation.list_data(t.watchlists, t.watchlist_items, t.traders, t.tickers, t.price_bars)


def list_page(spark, folder):
    t = _t(spark, folder)
    return valuation.list_page(t.watchlists, t.watchlist_items, t.list_reviews, t.list_grants, t.traders,
                               t.price_bars)


def export_results_json(spark, folder):
    """Portfolio details (nested holdings) exported as JSON lines with nulls kept, read back."""
    detail = portfolio_detail(spark, folder)
    path = scratch_path(spark, "portfolio-detail-json")
    sinks.export_json(detail, path)
    return spark.read.schema(detail.schema).json(path)


# --- lists and friends (reads) ---------------------------------------------------------------

def public_lists(spark, folder):
    return lists.public_lists(_t(spark, folder).watchlists)


def owned_lists(spark, folder):
    t = _t(spark, folder)
    return lists.owned_lists(t.watchlists, t.traders.select(F.col("id").alias("user_id")))


def shared_lists(spark, folder):
    t = _t(spark, folder)
    return lists.shared_lists(t.list_grants, t.watchlists, t.traders)


def friends_of(spark, folder):
    return friends.friends_of(_t(spark, folder).friend_edges)


def review_feed(spark, folder, k=20):
    t = _t(spark, folder)
    return reviews.review_feed(t.list_reviews, t.watchlists, t.list_grants, t.traders, t.friend_edges, k)


def incoming_requests(spark, folder):
    t = _t(spark, folder)
    return friends.incoming_requests(t.friend_edges, t.traders)


def outgoing_requests(spark, folder):
    t = _t(spark, folder)
    return friends.outgoing_requests(t.friend_edges, t.traders)


def friends_page(spark, folder):
    t = _t(spark, folder)
    return friends.friends_page(t.traders, t.friend_edges)


def friend_suggestions(spark, folder, k=10):
    t = _t(spark, folder)
    return friends.friend_suggestions(t.friend_edges, t.traders, k)


def friend_cooldown(spark, folder, literal=False):
    t = _t(spark, folder)
    attempts = tables.dedupe_commands(t.command_log, ["friend_send"]).select("seq", "a", "b", "ts")
    return friends.friend_cooldown(attempts, t.friend_log, literal)


def search_users(spark, folder, prefix="ka_"):
    return users.search_users(_t(spark, folder).traders, prefix)


# --- integrity and sources -------------------------------------------------------------------

def check_values(spark, folder):
    return integrity.check_values(_app(spark, folder))


def check_unique_keys(spark, folder):
    return integrity.check_unique_keys(_app(spark, folder))


def check_foreign_keys(spark, folder):
    return integrity.check_foreign_keys(_app(spark, folder))


def integrity_audit(spark, folder):
    report = integrity.integrity_audit(_app(spark, folder))
    return persist(spark, report.coalesce(1), scratch_path(spark, "integrity-audit"), "report")


def conform_table(spark, folder):
    return tables.conform_table(spark.read.parquet(tables.table_path(folder, "price_bars")), "price_bars")


def conform_snapshots(spark, folder):
    """Write a conformed snapshot of every app table and the request log; report row counts."""
    out = scratch_path(spark, "conformed")
    counts = []
    for name in APP_TABLES + ["command_log"]:
        df = tables.conform_table(spark.read.parquet(tables.table_path(folder, name)), name)
        sinks.write_table(df, os.path.join(out, name))
        counts.append(spark.read.parquet(os.path.join(out, name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def write_table(spark, folder):
    """Snapshot the price history, append the same rows again, read the table back."""
    bars = tables.read_table(spark, folder, "price_bars")
    path = scratch_path(spark, "price-bars-table")
    sinks.write_table(bars, path, mode="overwrite", sort_by=["stock_symbol", "ts"])
    sinks.write_table(bars, path, mode="append", sort_by=["stock_symbol", "ts"])
    return spark.read.schema(SCHEMAS["price_bars"]).parquet(path)


def parse_command_log(spark, folder):
    kept, bad = tables.parse_command_log(spark.read.parquet(tables.table_path(folder, "command_log")))
    out = scratch_path(spark, "command-log")
    sinks.write_table(bad, os.path.join(out, "quarantine"))
    return kept


def load_price_history(spark, folder):
    t = _t(spark, folder)
    out = scratch_path(spark, "price-history")
    tagged = persist(spark, tables.tag_price_history(
        spark.read.parquet(tables.table_path(folder, "price_bars")), t.tickers), out, "tagged")
    kept, bad = tables.split_price_history(tagged)
    sinks.write_table(bad, os.path.join(out, "quarantine"))
    return persist(spark, kept, out, "history")


# --- account commands ------------------------------------------------------------------------

def run_account_commands(spark, folder, ops=ACCOUNT_OPS) -> accounts.AccountResult:
    """Fold the account requests of ``ops``, write the new tables, return them read back."""
    t = _t(spark, folder)
    cmds = t.command_log.filter(F.col("op").isin(list(ops)))
    out = scratch_path(spark, "accounts")
    folded = accounts.fold_account_commands(cmds, t.portfolios, t.holdings, t.price_bars, t.tickers)
    res = accounts.apply_account_commands(cmds, t.portfolios, t.holdings, t.price_bars, t.tickers, folded=folded)
    outcomes = persist(spark, res.outcomes, out, "outcomes")
    return accounts.AccountResult(
        outcomes,
        persist(spark, res.portfolios, out, "portfolios"),
        persist(spark, res.holdings, out, "holdings"),
        persist(spark, accounts.ledger_entries(outcomes), out, "ledger"),
    )


def deposit(spark, folder):
    return run_account_commands(spark, folder, ["deposit"]).outcomes.select("seq", "status", "port_id", "cash_after")


def withdraw(spark, folder):
    return run_account_commands(spark, folder, ["withdraw"]).outcomes.select(
        "seq", "status", "port_id", "cash_after")


def transfer(spark, folder):
    return run_account_commands(spark, folder, ["transfer"]).outcomes.select(
        "seq", "status", "cash_after", "to_cash_after")


def buy(spark, folder):
    o = run_account_commands(spark, folder, ["buy"]).outcomes
    return o.select("seq", "status", F.when(F.col("status") == "ok", F.col("cost")).alias("cost"),
                    "cash_after", "quantity_after")


def sell(spark, folder):
    o = run_account_commands(spark, folder, ["sell"]).outcomes
    return o.select("seq", "status", F.when(F.col("status") == "ok", F.col("cost")).alias("cost"),
                    "cash_after", "quantity_after")


def apply_account_commands(spark, folder):
    return run_account_commands(spark, folder).outcomes.select("seq", "status")


def account_balances(spark, folder):
    """Closing cash and shares of every portfolio once all account requests are applied."""
    closing = run_account_commands(spark, folder)
    cash = closing.portfolios.select("port_id", F.col("cash_dep").alias("cash"))
    return cash.join(closing.holdings.select("port_id", "stock_symbol", "quantity"), "port_id", "full")


def ledger_entries(spark, folder):
    return run_account_commands(spark, folder).ledger


def cash_statements(spark, folder):
    """Monthly cash statement of every portfolio once all account requests are applied."""
    return accounts.cash_statements(run_account_commands(spark, folder).ledger, _t(spark, folder).portfolios)


# --- friend commands -------------------------------------------------------------------------

def run_friend_commands(spark, folder, ops=FRIEND_OPS) -> friends.FriendResult:
    """Fold the friend requests of ``ops``, write the new tables, return them read back."""
    t = _t(spark, folder)
    cmds = t.command_log.filter(F.col("op").isin(list(ops)))
    out = scratch_path(spark, "friends")
    folded = persist(spark, friends.fold_friend_commands(cmds, t.friend_edges, t.friend_log, t.traders),
                     out, "fold")
    res = friends.apply_friend_commands(cmds, t.friend_edges, t.friend_log, t.traders, folded=folded)
    return friends.FriendResult(
        persist(spark, res.outcomes, out, "outcomes"),
        persist(spark, res.edges, out, "friend_edges"),
        persist(spark, res.log, out, "friend_log"),
    )


def _friend_op(op):
    def job(spark, folder):
        return run_friend_commands(spark, folder, [op]).outcomes.select("seq", "status")
    job.__name__ = op
    job.__doc__ = f"Apply only the {op} requests of the log, in seq order."
    return job


send_friend_requests = _friend_op("friend_send")
accept_friend_requests = _friend_op("friend_accept")
deny_friend_requests = _friend_op("friend_deny")
remove_friends = _friend_op("friend_remove")
withdraw_friend_requests = _friend_op("friend_withdraw")


def apply_friend_commands(spark, folder):
    return run_friend_commands(spark, folder).outcomes.select("seq", "status")


def friend_graph_after_commands(spark, folder):
    """Edge and request-log row of every ordered pair once all friend requests are applied."""
    closing = run_friend_commands(spark, folder)
    edges = closing.edges.select(F.col("req_friend").alias("a"), F.col("rec_friend").alias("b"), "pending")
    log = closing.log.select(F.col("sender_id").alias("a"), F.col("receiver_id").alias("b"),
                             "status", "created_at", "updated_at")
    return edges.join(log, ["a", "b"], "full")


def command_outcome_summary(spark, folder):
    """Outcome counts per op and status after applying both command logs."""
    acc = run_account_commands(spark, folder).outcomes.select("seq", "op", "status")
    fr = run_friend_commands(spark, folder).outcomes.select("seq", "op", "status")
    return acc.unionByName(fr).groupBy("op", "status").agg(F.countDistinct("seq").alias("n"))
