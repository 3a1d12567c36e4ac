"""Jobs give the same result from source files as from landed tables (all rows are made up)."""

import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from starloom import schemas, storage
from starloom.plans import daily, lookup, shop, warehouse
from tests.builders import event, song, write_tables

DAY = 86400000
T0 = 1704456000000  # 2024-01-05 12:00:00 UTC


def _local(path):
    return path.replace("file:", "")


def _open(path):
    os.makedirs(os.path.dirname(_local(path)), exist_ok=True)
    return open(_local(path), "w", newline="")


def _json_file(path, rows, fields, case=str):
    with _open(path) as out:
        out.write("".join(json.dumps({case(k): r[k] for k in fields}) + "\n" for r in rows))


def _csv_file(path, header, rows):
    with _open(path) as out:
        csv.writer(out).writerows([header, *rows])


def _play(day, line, **more):
    return event(f"2024/1/2024-01-0{day}-events-c000.json", line, T0 + (day - 5) * DAY + line * 1000, user=str(line + 1),
                 song="Gold", artist="Solo", length=99.4, session=line, **more)


@pytest.fixture
def music(spark, scratch):
    """The same catalog and log as landed tables and as trees of JSON files."""
    songs = [song("S1", "Gold", "A1", "Solo", 99.4, file_path="A/S1.json"), song("S2", "Tin", "A2", "Duo", 50.0, file_path="B/C/S2.json")]
    logs = {5: [_play(5, 0), _play(5, 1)], 6: [_play(6, 0), _play(6, 2, level="paid")]}
    write_tables(spark, f"{scratch}/landed", songs, [e for es in logs.values() for e in es])
    for s in songs:
        _json_file(f"{scratch}/songs/{s['file_path']}", [s], schemas.SONG_JSON_FIELDS.names)
    for events in logs.values():
        _json_file(f"{scratch}/logs/{events[0]['log_file']}", events, schemas.LOG_JSON_FIELDS.names)
    return {"landed": (f"{scratch}/landed/song_files.parquet", f"{scratch}/landed/listen_events.parquet"),
            "json": (f"{scratch}/songs", f"{scratch}/logs")}


def _rows(df):
    return sorted(map(str, df.collect()))


def test_daily_job_reads_a_json_catalog(spark, scratch, music):
    landed = daily.run_daily_load(spark, music["landed"][1], music["landed"][0], "2024-01-05", f"{scratch}/one")
    template = music["json"][1] + "/{year}/{month}/{date}-events-*.json"
    files = daily.run_daily_load(spark, template, music["json"][0], "2024-01-05", f"{scratch}/two", log_format="json", catalog_format="json")
    assert files.count() == 2 and _rows(files) == _rows(landed)


def test_warehouse_keeps_its_typed_sources(spark, scratch, music):
    warehouse.run_warehouse_load(spark, *music["landed"], f"{scratch}/out")
    staged = spark.read.parquet(f"{scratch}/out/staging_events")
    assert staged.count() == 4 and dict(staged.dtypes)["user_id"] == "bigint"


def test_lookups_load_from_a_csv_folder(spark, scratch):
    blank = dict.fromkeys(schemas.CSV_EVENT_FIELDS, "")
    play = lambda item, **more: list((blank | {"artist": "Solo", "song": "Gold\nand more", "sessionId": "7", "itemInSession": str(item),
                                              "userId": "1", "length": "9.5", "firstName": "Ann", "lastName": "Lee"} | more).values())
    _csv_file(f"{scratch}/events/a/1.csv", schemas.CSV_EVENT_FIELDS, [play(0), play(1), play(2, artist="")])
    _csv_file(f"{scratch}/events/2.csv", schemas.CSV_EVENT_FIELDS, [play(3)])
    kept = lookup.run_lookup_files(spark, f"{scratch}/events", f"{scratch}/out")
    assert [r.song for r in kept.collect()] == ["Gold\nand more"] * 3
    stored = lookup.read_lookup(spark, f"{scratch}/out/session_item", "session_item")
    assert sorted(r.item_in_session for r in stored.collect()) == [0, 1, 3]


def test_shop_month_loads_from_csv_feeds(spark, scratch):
    values = {"event_time": "2024-01-05 10:00:00 UTC", "event_type": "view", "product_id": "5", "order_id": "9", "quantity": "1",
              "category_id": "1", "category_code": "a.b", "brand": "acme, inc", "price": "1.50", "user_id": "7", "user_session": "s"}
    folders = []
    for second, (feed, schema) in enumerate((("multi", schemas.SHOP_BEHAVIOR_RECORDS), ("electronics", schemas.SHOP_ELECTRONICS_RECORDS),
                                             ("jewelry", schemas.SHOP_JEWELRY_RECORDS))):
        names = [n for n in schema.names if n != "source_file"]
        for month in ("Jan", "Feb"):
            row = values | {"event_time": f"2024-0{1 + (month == 'Feb')}-05 10:00:0{second} UTC"}
            _csv_file(f"{scratch}/{feed}/2024-{month}-c000.csv", names, [[row.get(n, "") for n in names]])
        folders.append(f"{scratch}/{feed}")
    fact = shop.run_shop_monthly_load(spark, shop.read_feeds(spark, *folders, source_format="csv"), "2024-Jan", f"{scratch}/star")
    assert sorted((r.ts, r.brand_name) for r in fact.collect()) == [(20240105100000 + s, "acme, inc") for s in range(3)]


    for _ in range(2):  # a committed batch still archives what is missing
        shop.run_shop_monthly_load(spark, {}, "2024-Jan", f"{scratch}/star", dict(zip(shop.FEEDS, folders)), f"{scratch}/archive")
        assert {n for n in storage.relative_files(spark, f"{scratch}/archive") if n.endswith(".csv")} == {f"{f}/2024-Jan-c000.csv" for f in shop.FEEDS}


@pytest.mark.parametrize("column", ["product_id", "price"])
def test_bad_numbers_stop_jobs_that_do_not_use_them(spark, column):
    row = dict.fromkeys(schemas.SHOP_BEHAVIOR_RECORDS.names, "1") | {column: "abc"}
    feeds = {"multi": spark.createDataFrame([tuple(row.values())], schemas.SHOP_BEHAVIOR_RECORDS)}
    with pytest.raises(Exception, match=f"column {column} cannot be typed"):
        shop.staged(feeds).groupBy("brand").count().collect()


def test_commits_of_ten_thousand_runs_are_readable(spark, scratch):
    rows = spark.createDataFrame([(1, "kept", 1), (2, "kept", 2), (3, "lost", 2)], "n int, run string, commit int")
    for run in ("kept", "lost"):
        storage.write_deltas(rows.where(f"run = '{run}'").drop("run"), scratch, "t", run)
    done = [(1, {"run": "kept"}), (2, {"run": "kept"})] + [(n, {"run": f"run{n}"}) for n in range(3, 10_000)]
    found = storage.read_deltas(spark, scratch, "t", schemas.ddl("n int"), done)
    assert sorted(r.n for r in found.collect()) == [1, 2]


def test_commits_of_a_run_share_their_files(spark, scratch):
    rows = spark.range(200).selectExpr("int(id) n", "int(id) + 1 commit").coalesce(2)
    storage.write_deltas(rows, scratch, "t", "new")
    assert len(storage.list_files(spark, f"{scratch}/t", ".parquet")) <= 2
    # A folder per commit, as earlier versions wrote.
    rows.where("commit < 4").withColumn("commit", F.col("commit") + 500).write.partitionBy("commit").parquet(f"{scratch}/t/run=old")
    done = [(n, {"run": "new"}) for n in (1, 2, 5)] + [(502, {"run": "old"})]
    found = storage.read_deltas(spark, scratch, "t", schemas.ddl("n int"), done)
    assert sorted((r.commit, r.n) for r in found.collect()) == [(1, 0), (2, 1), (5, 4), (502, 1)]
