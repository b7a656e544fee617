"""Physical plans: no row leaves the JVM, no pair explosion from a cartesian product."""

import os

import pytest

from quarry.plans import contacts, corpus, friends, landing, people, quotes, trades

QUERIES = [
    (people, "top_oldest_per_sex"), (people, "people_tuple_text"), (quotes, "closing_price_moving_average_job"),
    (corpus, "bigram_relative_frequency_job"), (corpus, "top_next_words"), (friends, "two_hop_candidates"),
    (friends, "common_friends_by_id"), (friends, "triangle_count"), (friends, "friend_suggestions_job"),
    (contacts, "common_friends_job"), (trades, "trade_moving_average"), (trades, "largest_trades"),
    (trades, "daily_trade_bars"), (landing, "landing_file_manifest"),
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("module,name", QUERIES)
def test_plan_stays_in_the_jvm(spark, data_root, module, name):
    df = getattr(module, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scans_read_only_the_columns_they_need(spark, data_root):
    df = friends.friend_edges(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_late_trades_push_nothing_unneeded(spark, data_root):
    df = trades.late_trades(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "venue" not in plan.split("ReadSchema:")[1].split("\n")[0]
