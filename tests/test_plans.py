"""Plan checks: read jobs stay in the JVM and avoid nested-loop joins; scans read only needed columns."""

import pytest

from folioflow.plans import jobs

READ_JOBS = [
    "latest_prices", "history_page", "stock_overview", "moving_average_forecast", "stock_page", "simple_returns",
    "market_returns", "coefficient_of_variation", "beta", "covariance_correlation_matrix", "portfolio_summary",
    "portfolio_performance", "portfolio_detail", "portfolio_page", "list_data", "list_page", "shared_lists",
    "friends_of", "incoming_requests", "outgoing_requests", "friends_page", "friend_cooldown",
    "portfolio_value_at_risk", "review_feed",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_JOBS)
def test_read_jobs_are_jvm_only_without_nested_loops(spark, sf001, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, sf001), capsys)
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_summary_scan_prunes_columns(spark, sf001, capsys):
    plan = _plan(jobs.portfolio_summary(spark, sf001), capsys)
    assert "ReadSchema: struct<stock_symbol:string,ts:timestamp_ntz,close_price:decimal(12,2)>" in plan
    assert "volume" not in plan


def test_history_page_limits_before_shuffle(spark, sf001, capsys):
    plan = _plan(jobs.history_page(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan
