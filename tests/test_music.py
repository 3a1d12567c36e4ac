"""The music stars differ as their models say, on hand-built catalogs and logs."""

from starloom import runs
from starloom.plans import upsert
from tests.builders import event, song, write_tables

DAY1 = "log_data/2024/1/2024-01-05-events-c000.json"
DAY2 = "log_data/2024/1/2024-01-06-events-c000.json"
T0 = 1704456000000  # 2024-01-05 12:00:00 UTC


def _catalog():
    return [
        song("S1", "Blue", "A1", "Band", 200.1),
        song("S2", "Twin", "A1", "Band", 150.0),
        song("S3", "Twin", "A1", "Band", 150.0),
        song("S4", "Gold", "A2", "Solo", 99.0),
    ]


def test_level_changes_within_one_file(spark, scratch):
    events = [
        event(DAY1, 0, T0, level="free", song="Gold", artist="Solo", length=99.0),
        event(DAY1, 1, T0 + 1000, level="paid", song="Gold", artist="Solo", length=99.0),
        event(DAY1, 2, T0 + 2000, level="free", song="Gold", artist="Solo", length=99.0),
    ]
    folder = write_tables(spark, scratch, _catalog(), events)
    assert [r.level for r in runs.upsert_users(spark, folder).collect()] == ["paid"]
    assert [r.level for r in runs.warehouse_users(spark, folder).collect()] == ["free"]
    assert [r.level for r in runs.lake_users(spark, folder).collect()] == ["free"]
    assert sorted(r.level for r in runs.daily_users(spark, folder).collect()) == ["free", "paid"]


def test_other_pages_change_only_the_warehouse_user(spark, scratch):
    events = [event(DAY1, 0, T0, level="free", song="Gold", artist="Solo", length=99.0),
              event(DAY1, 1, T0 + 5000, level="paid", page="Home")]
    folder = write_tables(spark, scratch, _catalog(), events)
    assert [r.level for r in runs.warehouse_users(spark, folder).collect()] == ["paid"]
    assert [r.level for r in runs.lake_users(spark, folder).collect()] == ["free"]


def test_matching_rules_per_star(spark, scratch):
    events = [event(DAY1, 0, T0, song="Twin", artist="Band", length=150.0),
              event(DAY1, 1, T0 + 1000, song="Blue", artist="Band", length=200.4),
              event(DAY1, 2, T0 + 2000, song="Nowhere", artist="Band", length=10.0)]
    folder = write_tables(spark, scratch, _catalog(), events)
    assert sorted(r.song_id for r in runs.warehouse_songplays(spark, folder).collect()) == ["S2", "S3"]
    assert [r.song_id for r in runs.upsert_songplays(spark, folder).collect()] == ["S2"]
    daily = sorted((r.songid or "-") for r in runs.daily_songplays(spark, folder).collect())
    assert daily == ["-", "S1", "S2", "S3"]


def test_top_songs_rank_by_distinct_listeners(spark, scratch):
    events = [event(DAY1, i, T0 + i * 1000, user="1", song="Gold", artist="Solo", length=99.0) for i in range(10)]
    events += [event(DAY1, 10, T0 + 20000, user="2", first="Bo", song="Twin", artist="Band", length=150.0),
               event(DAY1, 11, T0 + 21000, user="3", first="Cy", song="Twin", artist="Band", length=150.0)]
    folder = write_tables(spark, scratch, _catalog(), events)
    top = runs.top_songs_by_listeners(spark, folder).collect()
    assert [(r.title, r.listeners) for r in top] == [("Twin", 2), ("Gold", 1)]


def test_namesakes_add_up_in_top_listeners(spark, scratch):
    events = [event(DAY1, 0, T0, user="1", first="Ann", last="Lee", song="Gold", artist="Solo", length=99.0),
              event(DAY1, 1, T0 + 1000, user="2", first="Ann", last="Lee", song="Blue", artist="Band", length=200.1),
              event(DAY1, 2, T0 + 2000, user="3", first="Cy", last="Ho", song="Gold", artist="Solo", length=99.0)]
    folder = write_tables(spark, scratch, _catalog(), events)
    assert [(r.user_name, r.songs) for r in runs.top_listeners(spark, folder).collect()] == [("Ann Lee", 2), ("Cy Ho", 1)]


def test_month_filter_keeps_only_the_month(spark, scratch):
    dec = 1704067199000  # 2023-12-31 23:59:59 UTC
    events = [event(DAY1, 0, dec, song="Gold", artist="Solo", length=99.0),
              event(DAY1, 1, dec + 1000, user="2", song="Blue", artist="Band", length=200.1)]
    folder = write_tables(spark, scratch, _catalog(), events)
    assert [r.title for r in runs.top_songs_by_listeners(spark, folder).collect()] == ["Blue"]


def test_restart_equals_one_run(spark, scratch):
    events = []
    for d, f in enumerate([DAY1, DAY2, "log_data/2024/1/2024-01-07-events-c000.json"]):
        events += [event(f, 0, T0 + d * 86400000, user="1", level=["free", "paid", "free"][d], song="Gold",
                         artist="Solo", length=99.0),
                   event(f, 1, T0 + d * 86400000 + 1000, user=str(2 + d), first=f"N{d}", song="Twin",
                         artist="Band", length=150.0)]
    folder = write_tables(spark, f"{scratch}/in", _catalog(), events)
    songs, logs = f"{folder}/song_files.parquet", f"{folder}/listen_events.parquet"
    upsert.run_upsert_load(spark, songs, logs, f"{scratch}/once")
    upsert.run_upsert_load(spark, songs, logs, f"{scratch}/steps", per_file=True, max_files=1)
    upsert.run_upsert_load(spark, songs, logs, f"{scratch}/steps", per_file=True)
    upsert.run_upsert_load(spark, songs, logs, f"{scratch}/steps", per_file=True)
    once, steps = upsert.read_upsert_star(spark, f"{scratch}/once"), upsert.read_upsert_star(spark, f"{scratch}/steps")
    for name in once:
        assert sorted(map(tuple, once[name].collect())) == sorted(map(tuple, steps[name].collect())), name
    assert [tuple(r) for r in steps["users"].where("user_id = 1").collect()] == [(1, "Ann", "Lee", "F", "free")]
    assert steps["songplays"].count() == 6
