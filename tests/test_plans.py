"""Physical plans: no Python evaluation or Cartesian products, pruned and pushed-down scans."""

import pytest

from starloom import runs
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "top_songs_by_listeners", "recent_plays", "monthly_top_songs", "warehouse_songplays", "upsert_songplays",
    "daily_songplays", "session_item_lookup", "shop_activity_fact", "check_star_constraints"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    plan = _plan(getattr(runs, name)(spark, tables("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_play_filter_and_column_pruning_reach_the_log_scan(spark):
    plan = _plan(runs.warehouse_time(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    scan = [line for line in plan.splitlines() if "listen_events" in line][0]
    assert "userAgent" not in scan and "ts" in scan


def test_per_user_choice_is_reduced_before_the_shuffle(spark):
    plan = _plan(runs.warehouse_users(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_top_k_keeps_only_k_rows_per_task(spark):
    plan = _plan(runs.top_brands(spark, tables("sf0.001")))
    assert "TakeOrderedAndProject" in plan
