"""The daily job over raw JSON log files named by date (lines are made up)."""

import datetime as dt
import json
import os

import pytest

from starloom import schemas
from starloom.plans import daily
from starloom.sources.dated import render_template
from tests.builders import event, song, write_tables

T0 = 1704456000000  # 2024-01-05 12:00:00 UTC


def _write(path, text):
    path = path.replace("file:", "")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_template_month_is_not_padded():
    import datetime as dt

    assert render_template("log_data/{year}/{month}/{date}-events.json", dt.date(2024, 1, 5)) == \
        "log_data/2024/1/2024-01-05-events.json"


def test_daily_load_from_json_files_replaces_its_partition(spark, scratch):
    write_tables(spark, f"{scratch}/tables", [song("S1", "Gold", "A1", "Solo", 99.4)], None)
    fields = schemas.LOG_JSON_FIELDS.names
    lines = [event("f", i, T0 + i * 1000, user=str(i + 1), song="Gold", artist="Solo", length=99.2) for i in range(3)]
    lines.append(event("f", 3, T0 + 9000, song="Other", artist="Solo", length=5.0))
    _write(f"{scratch}/logs/log_data/2024/1/2024-01-05-events.json",
           "\n".join(json.dumps({k: e[k] for k in fields}) for e in lines) + "\n")
    template = f"{scratch}/logs/log_data/{{year}}/{{month}}/{{date}}-events.json"
    out = f"{scratch}/star"
    first = daily.run_daily_load(spark, template, f"{scratch}/tables/song_files.parquet", "2024-01-05", out,
                                 log_format="json").count()
    again = daily.run_daily_load(spark, template, f"{scratch}/tables/song_files.parquet", "2024-01-05", out,
                                 log_format="json")
    assert first == again.count() == 4
    assert sorted((r.songid or "-") for r in again.collect()) == ["-", "S1", "S1", "S1"]
    assert spark.read.parquet(f"{out}/time").count() == 4


def test_unknown_format_raises(spark, scratch):
    with pytest.raises(ValueError):
        daily.run_daily_load(spark, "x", "y", "2024-01-05", scratch, log_format="xml")


def test_daily_load_from_event_csv_export(spark, scratch):
    header = ",".join(schemas.CSV_EVENT_FIELDS)
    line = lambda i, song_title: ",".join(["Solo", "Logged In", "Ann", "F", str(i), "Lee", "99.2", "free", '"Town, ST"',
                                           "PUT", "NextSong", "1700000000000.0", "5", song_title, "200",
                                           str(T0 + i * 1000), "7"])
    _write(f"{scratch}/events/2024-01-05/part.csv", "\n".join([header, line(0, "Gold"), line(1, "Other")]) + "\n")
    write_tables(spark, f"{scratch}/tables", [song("S1", "Gold", "A1", "Solo", 99.4)], None)
    got = daily.run_daily_load(spark, f"{scratch}/events/{{date}}", f"{scratch}/tables/song_files.parquet",
                               "2024-01-05", f"{scratch}/star", log_format="csv").collect()
    assert sorted((r.songid or "-", r.location, r.userid) for r in got) == [("-", "Town, ST", 7), ("S1", "Town, ST", 7)]


def test_backfill_from_files_reports_every_date(spark, scratch):
    """Made-up log files: two for the first date, none for the second, guests only on the third."""
    def deliver(day, part, events):
        path = f"{scratch}/log/2024/1/2024-01-0{day}-events-c00{part}.json".replace("file:", "")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write("".join(json.dumps({k: e[k] for k in schemas.LOG_JSON_FIELDS.names}) + "\n" for e in events))

    play = lambda n, **more: event("", n, 1704456000000 + n * 1000, song="Gold", artist="Solo", length=9.5, **more)
    write_tables(spark, f"{scratch}/tables", [song("S1", "Gold", "A1", "Solo", 9.5)])
    deliver(5, 0, [play(0), play(1, page="Home")])
    deliver(5, 1, [play(2)])
    deliver(7, 0, [play(3, user="")])
    sources = f"{scratch}/log/{{year}}/{{month}}/{{date}}-events-*.json", f"{scratch}/tables/song_files.parquet"
    day = lambda n: dt.date(2024, 1, n)
    rows = [(day(5), 2, 3, 2, "passed"), (day(6), 0, 0, 0, "missing"), (day(7), 1, 1, 1, "failed")]
    for _ in range(2):
        assert sorted(map(tuple, daily.run_file_backfill(spark, *sources, None, None, f"{scratch}/star").collect())) == rows
    deliver(5, 1, [play(2, page="Home")])
    deliver(7, 0, [play(3, page="Home")])
    again = daily.run_file_backfill(spark, *sources, day(7), day(8), f"{scratch}/star").collect()
    assert sorted(map(tuple, again)) == [(day(7), 1, 1, 0, "failed"), (day(8), 0, 0, 0, "missing")]
    assert spark.read.schema(daily.FACT_SCHEMA).parquet(f"{scratch}/star/songplays").count() == 2
