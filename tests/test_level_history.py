"""Subscription periods that late events split, lengthen or join (all rows are made up)."""

import datetime as dt
import random

from starloom.plans import level_history
from starloom.sources.staging import stage_activity_log
from starloom.schemas import LOG_RECORDS
from tests.builders import event

T0 = 1704456000000  # 2024-01-05 12:00:00 UTC


def staged(spark, rows):
    """Log rows from (file day, user, minutes after T0, level)."""
    events = [event(f"2024/1/2024-01-{day:02}-events-c000.json", n, T0 + at * 60_000, user=user, level=level) for n, (day, user, at, level) in enumerate(rows)]
    return stage_activity_log(spark.createDataFrame([tuple(e[c] for c in LOG_RECORDS.names) for e in events], LOG_RECORDS))


def held(spark, out):
    start = dt.datetime(2024, 1, 5, 12)
    minutes = lambda t: None if t is None else (t - start).total_seconds() / 60
    return sorted((r.user_id, minutes(r.valid_from), r.level, minutes(r.valid_to), r.is_current) for r in level_history.read_history(spark, out).collect())


def day(n):
    return [dt.date(2024, 1, n)]


def test_late_events_split_lengthen_and_join_periods(spark, scratch):
    log = staged(spark, [(1, "1", 10, "free"), (1, "1", 50, "free"), (1, "2", 10, "paid"), (1, "", 5, "paid"), (2, "1", 30, "paid"),
                         (3, "1", 5, "free"), (3, "2", 20, "paid"), (4, "1", 30, "free")])
    level_history.apply_log_dates(log, day(1), scratch)
    assert held(spark, scratch) == [(1, 10, "free", None, True), (2, 10, "paid", None, True)]
    for _ in range(2):  # the second time changes nothing
        level_history.apply_log_dates(log, day(2), scratch)
        assert held(spark, scratch)[:-1] == [(1, 10, "free", 30, False), (1, 30, "paid", 50, False), (1, 50, "free", None, True)]
    level_history.apply_log_dates(log, day(3), scratch)
    assert held(spark, scratch)[0] == (1, 5, "free", 30, False)
    level_history.apply_log_dates(log, day(4), scratch)  # of two levels at one moment the smaller counts
    assert held(spark, scratch) == [(1, 5, "free", None, True), (2, 10, "paid", None, True)]


def test_days_in_any_order_give_what_one_run_gives(spark, scratch):
    rng = random.Random(5)
    log = staged(spark, [(rng.randint(1, 4), str(rng.randint(1, 6)), rng.randint(0, 9000), rng.choice(["free", "paid"])) for _ in range(250)])
    level_history.apply_log_dates(log, [d for n in range(1, 5) for d in day(n)], f"{scratch}/whole")
    for n in (3, 1, 4, 2):
        level_history.apply_log_dates(log, day(n), f"{scratch}/daily")
    assert held(spark, f"{scratch}/daily") == held(spark, f"{scratch}/whole")
