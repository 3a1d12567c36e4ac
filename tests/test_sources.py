"""File sources and layouts: JSON and CSV readers, quoted CSV, partitioned and clustered Parquet."""

import json
import os

import pytest

from starloom import schemas
from starloom.sources.csv_files import scan_event_csv_folder, stage_csv
from starloom.sources.json_files import first_song_records, land_log_files, land_song_files
from starloom.sources.staging import stage_activity_log


def _local(path):
    return path.replace("file:", "")


def _write(path, text):
    os.makedirs(os.path.dirname(_local(path)), exist_ok=True)
    with open(_local(path), "w") as fh:
        fh.write(text)


def test_json_keys_bind_ignoring_case(spark, scratch):
    lines = [{"userId": "7", "ts": 1, "page": "NextSong"}, {"USERID": 8, "TS": 2, "Page": "Home"},
             {"userId": "", "ts": 3, "page": "Home", "extra": True}]
    _write(f"{scratch}/log_data/2024/1/2024-01-01-events.json", "\n".join(json.dumps(x) for x in lines) + "\n")
    landed = land_log_files(spark, f"{scratch}/log_data", root=scratch)
    got = stage_activity_log(landed).orderBy("line_no").select("log_file", "line_no", "user_id", "ts", "page").collect()
    assert [tuple(r) for r in got] == [
        ("log_data/2024/1/2024-01-01-events.json", 0, 7, 1, "NextSong"),
        ("log_data/2024/1/2024-01-01-events.json", 1, 8, 2, "Home"),
        ("log_data/2024/1/2024-01-01-events.json", 2, None, 3, "Home")]


def test_song_tree_at_any_depth_and_first_record_only(spark, scratch):
    rec = lambda sid: json.dumps({"song_id": sid, "title": f"T{sid}", "artist_id": "A", "artist_name": "N",
                                  "duration": 1.5, "year": 0, "num_songs": 2})
    _write(f"{scratch}/song_data/A/B/C/TR1.json", rec("S1") + "\n" + rec("S2") + "\n")
    _write(f"{scratch}/song_data/A/TR3.json", rec("S3") + "\n")
    landed = land_song_files(spark, f"{scratch}/song_data").select("file_path", "record_no", "song_id").collect()
    assert sorted(tuple(r) for r in landed) == [("A/B/C/TR1.json", 0, "S1"), ("A/B/C/TR1.json", 1, "S2"),
                                                 ("A/TR3.json", 0, "S3")]
    first = first_song_records(spark, f"{scratch}/song_data").select("song_id").collect()
    assert sorted(r.song_id for r in first) == ["S1", "S3"]


def test_stage_csv_pads_short_rows_and_fails_on_long_or_bad_rows(spark, scratch):
    schema = schemas.ddl("a string, b int, c decimal(10,2)")
    _write(f"{scratch}/ok/f.csv", "a,b,c\nx,1,2.50\ny\n")
    rows = stage_csv(spark, f"{scratch}/ok", schema).orderBy("a").collect()
    assert [tuple(r) for r in rows][1] == ("y", None, None)
    _write(f"{scratch}/long/f.csv", "a,b,c\nx,1,2.5,extra\n")
    with pytest.raises(Exception, match="more fields"):
        stage_csv(spark, f"{scratch}/long", schema).collect()
    _write(f"{scratch}/bad/f.csv", "a,b,c\nx,one,2.5\n")
    with pytest.raises(Exception):
        stage_csv(spark, f"{scratch}/bad", schema).collect()


def test_event_csv_folder_reads_every_subfolder_with_line_numbers(spark, scratch):
    header = ",".join(schemas.CSV_EVENT_FIELDS)
    row = lambda artist: ",".join([artist] + [""] * 12 + ["song", "200", "1", "7"])
    _write(f"{scratch}/events/2024-01-01/a.csv", f"{header}\n{row('X')}\n{row('Y')}\n")
    _write(f"{scratch}/events/2024-01-02/b.csv", f"{header}\n{row('Z')}\n")
    got = scan_event_csv_folder(spark, f"{scratch}/events").select("csv_file", "line_no", "artist", "auth").collect()
    assert sorted(tuple(r) for r in got) == [("2024-01-01/a.csv", 1, "X", ""), ("2024-01-01/a.csv", 2, "Y", ""),
                                             ("2024-01-02/b.csv", 1, "Z", "")]


def test_json_tree_inference_reads_every_depth(spark, scratch):
    from starloom.sources.json_files import infer_json_tree

    _write(f"{scratch}/tree/a/b/one.json", json.dumps({"song_id": "S1", "year": 1999}) + "\n")
    _write(f"{scratch}/tree/two.json", json.dumps({"song_id": "S2", "year": 0}) + "\n")
    _write(f"{scratch}/tree/notes.txt", "not json\n")
    rows = infer_json_tree(spark, f"{scratch}/tree").orderBy("song_id").collect()
    assert [(r.song_id, r.year) for r in rows] == [("S1", 1999), ("S2", 0)]
