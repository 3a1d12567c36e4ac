"""Shards on virtual slots (all texts are made up)."""

import random
import zlib
from collections import Counter

from starloom.llm import sharding

DOCS = "doc_id long, text string, shard string, row_key int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "clash", n) for n, (i, t) in enumerate(rows)], DOCS)


def lengths(rng, n):
    return [(i, "é" * rng.randint(0, 30) + "x" * rng.randint(0, 300)) for i in range(n)]


def test_rows_are_placed_once_and_evenly(spark, scratch):
    rows = [*lengths(random.Random(1), 3000), (3001, None), (3002, ""), (3003, "y" * 9000)]
    found = sharding.assign(table(spark, rows), 16, scratch).collect()
    texts = {i: (t or "").encode() for i, t in rows}
    assert len(found) == len(rows) and {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    held, places = Counter(), {}
    for r in found:
        held[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.place)
    assert sorted(places) == list(range(16)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(held.values()) - min(held.values()) <= 0.01 * sum(held.values()) / 16
    assert sharding.assign(table(spark, []), 16, f"{scratch}-empty").count() == 0


def test_a_new_shard_takes_its_share_and_nothing_else_moves(spark, scratch):
    docs = table(spark, lengths(random.Random(2), 4000))
    before = {r.doc_id: r.shard for r in sharding.assign(docs, 8, scratch).collect()}
    assert {r.doc_id: r.shard for r in sharding.assign(docs, 8, scratch).collect()} == before
    assert sharding.read_map(spark, scratch)[0] == 1  # an unchanged map is no new version
    grown = sharding.assign(docs, 9, scratch).collect()
    assert all(r.shard in (before[r.doc_id], 8) for r in grown)
    held = Counter()
    for r in grown:
        held[r.shard] += r.size
    assert max(held.values()) <= 1.02 * min(held.values())
    shrunk = {r.doc_id: r.shard for r in sharding.assign(docs, 8, scratch).collect()}
    assert all(shrunk[r.doc_id] == r.shard for r in grown if r.shard != 8)
    assert sharding.read_map(spark, scratch)[0] == 3
    assert sharding.read_map(spark, scratch, 1)[1] != sharding.read_map(spark, scratch)[1]


def test_rows_without_an_id_of_their_own_are_spread(spark, scratch):
    rows = [(None, "same text")] * 2000 + [(7, "x" * 20)] * 1000 + [(i, "y" * 9) for i in range(3000)]
    docs = table(spark, rows).repartition(7)
    found = sharding.assign(docs, 4, scratch).collect()
    held = Counter()
    for r in found:
        held[r.shard] += r.size
    assert len(found) == len(rows) and max(held.values()) <= 1.02 * min(held.values())


def test_shards_are_written_as_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "FILE_BYTES", 20_000)
    rows = [*lengths(random.Random(3), 1000), (None, None), (5, "again"), (5, "again")]
    docs = table(spark, rows)
    sharding.write_shards(docs, 4, scratch, f"{scratch}-out")
    back = spark.read.parquet(f"{scratch}-out")
    shard_of = {r.doc_id: r.shard for r in sharding.assign(docs, 4, scratch).collect()}
    read = back.collect()
    assert Counter((r.doc_id, r.text, r.row_key) for r in read) == Counter((i, t, n) for n, (i, t) in enumerate(rows))
    assert {r.doc_id: r.shard for r in read} == shard_of
    assert len(back.inputFiles()) > 4
