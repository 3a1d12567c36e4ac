"""Commits before a bad one stay, checks plan their figures once, daily jobs read one date (all rows are made up)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.keys import sequence_numbers
from starloom.plans import daily
from starloom.sources.dated import stage_dated_log, store_dated_log
from starloom.sources.landed import read_log_records
from tests.builders import event, song, write_tables

T0 = 1704456000000  # 2024-01-05 12:00:00 UTC


def play(day, line, user="1"):
    return event(f"log_data/2024/1/2024-01-0{day}-events-c000.json", line, T0 + (day - 5) * 86400000 + line * 1000, user=user, song="Gold", artist="Solo", length=9.5)


@pytest.fixture
def tables(spark, scratch):
    """The third file holds a matching play of a guest, which the play fact forbids."""
    rows = [play(5, 0), play(6, 0, "2"), play(6, 1), play(7, 0, ""), play(8, 0)]
    return write_tables(spark, f"{scratch}/tables", [song("S1", "Gold", "A1", "Solo", 9.5)], rows)


def test_daily_job_reads_only_its_date(spark, scratch, tables):
    store_dated_log(read_log_records(spark, f"{tables}/listen_events.parquet"), f"{scratch}/log")
    log = stage_dated_log(spark, f"{scratch}/log", dt.date(2024, 1, 6), "dated")
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_date" in plan and log.count() == 2
    facts = [daily.run_daily_load(spark, path, f"{tables}/song_files.parquet", "2024-01-06", f"{scratch}/{fmt}", log_format=fmt).collect()
             for path, fmt in ((f"{scratch}/log", "dated"), (f"{tables}/listen_events.parquet", "landed"))]
    assert sorted(map(str, facts[0])) == sorted(map(str, facts[1])) and len(facts[0]) == 2


def test_numbers_run_across_gathered_blocks(spark):
    values = random.Random(1).sample(range(100_000), 500)
    rows = spark.createDataFrame([(v,) for v in values], "v int")
    for coarse in (None, F.floor(F.col("v") / 9000)):
        numbered = sequence_numbers(rows, "n", [F.col("v")], [F.floor(F.col("v") / 100)], coarse=coarse).collect()
        assert [r.v for r in sorted(numbered, key=lambda r: r.n)] == sorted(values) and sorted(r.n for r in numbered) == list(range(1, 501))


def test_backfill_takes_a_log_kept_by_date(spark, scratch, tables):
    store_dated_log(read_log_records(spark, f"{tables}/listen_events.parquet"), f"{scratch}/log")
    facts = [sorted(map(str, daily.run_daily_backfill(spark, path, f"{tables}/song_files.parquet", f"{scratch}/{fmt}", log_format=fmt).collect()))
             for path, fmt in ((f"{scratch}/log", "dated"), (f"{tables}/listen_events.parquet", "landed"))]
    assert facts[0] == facts[1] and facts[0]
