"""Landing folders of source files (all rows are made up)."""

import json
import os

import pytest

from starloom import storage


def write(path, text):
    path = path.replace("file:", "")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(text.encode() if isinstance(text, str) else text)


@pytest.fixture
def inbox(scratch):
    root = f"{scratch}/inbox"
    songs = [{"song_id": "S1", "TITLE": "Gold", "Artist_Name": "A,b", "duration": 10.0, "year": 0}, {"song_id": "S2", "title": "", "duration": 10, "artist_latitude": -0.0}]
    write(f"{root}/song_data/A/B/x.json", "\n".join(map(json.dumps, songs)))
    write(f"{root}/song_data/y.json", json.dumps({"song_id": "S3", "title": "Zwölf", "artist_latitude": 0}) + "\n")
    write(f"{root}/log_data/2024/1/2024-01-05-events-c000.json", json.dumps({"page": "NextSong", "ts": 5, "userid": "7", "song": "Gold"}) + "\n")
    write(f"{root}/event_data/2024-01-05-events-c000.csv", "artist,auth\n\"a \"\"b\"\"\nc\",x\n")
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
    write(f"{root}/multi_category/2024-Jan-c000.csv", header + "t1,view,1,,,\"two\nlines\",1.5,7,s\n" + "t1,view,1,,,,1.50,7,s\n")
    write(f"{root}/electronics/deep/er/2024-Jan-c000.csv", "event_time\nt1\n")
    write(f"{root}/jewelry/2024-Jan-c000.csv", "event_time\nt1\n")
    write(f"{root}/jewelry/2024-Feb-c000.csv", "")
    return root


def test_copies_keep_every_byte(spark, scratch):
    """Also of files that end in no line break, in half a character, or hold nothing."""
    bodies = {"a b/1.bin": b"x\r\n\r\n", "2.bin": b"\xc3\n", "3.bin": b"\xff\xfe", "4": b"", "5": "é".encode(), "6": b"\n", "7": b"}"}
    for name, body in bodies.items():
        write(f"{scratch}/in/{name}", body)
    storage.copy_files(spark, f"{scratch}/in/", set(bodies), f"{scratch}/out")
    assert {n: open(f"{scratch}/out/{n}".replace("file:", ""), "rb").read() for n in bodies} == bodies
    assert not [n for n in storage.list_files(spark, f"{scratch}/out") if "_copies" in n]


def test_copies_are_cut_into_pieces(spark, scratch, monkeypatch):
    """Files are read in splits and their lines put back in order; none is held whole, which binary files would be."""
    write(f"{scratch}/in/long.csv", "".join(f"{i},\r\n" for i in range(50_000)))
    write(f"{scratch}/in/marked.csv", b"\xef\xbb\xbfa,b\n")
    whole = []
    monkeypatch.setattr(type(spark.read), "format", lambda reader, name: whole.append(name))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        storage.copy_files(spark, f"{scratch}/in", {"long.csv", "marked.csv"}, f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    both = [[open(f"{scratch}/{side}/{name}".replace("file:", ""), "rb").read() for name in ("long.csv", "marked.csv")] for side in ("in", "out")]
    assert both[0] == both[1] and whole == []
