"""Stored lookup tables: one part per key, merged batch by batch (all rows are made up)."""

from starloom import schemas, storage
from starloom.plans import lookup


def export(spark, rows):
    """Event rows from (file, line, session, item, song)."""
    blank = dict.fromkeys(schemas.CSV_EVENT_RECORDS.names, "")
    rows = [blank | {"csv_file": f, "line_no": n, "sessionId": str(s), "itemInSession": str(i), "song": song, "artist": "Solo", "userId": "1"} for f, n, s, i, song in rows]
    return spark.createDataFrame([tuple(r.values()) for r in rows], schemas.CSV_EVENT_RECORDS)


def test_a_batch_rewrites_only_the_parts_it_touches(spark, scratch):
    first = [("d1", n, n, 0, "old") for n in range(200)]
    lookup.run_lookup_incremental(spark, export(spark, first), scratch)
    before = set(storage.list_files(spark, f"{scratch}/session_item", ".parquet"))
    rows = export(spark, [*first, ("d2", 1, 7, 0, "new"), ("d2", 2, 7, 1, "more"), ("d3", 1, 7, 1, "last")])
    for _ in range(2):  # the second run finds nothing new
        found = {(r.session_id, r.item_in_session): r.song_title for r in lookup.run_lookup_incremental(spark, rows, scratch).collect()}
        assert found == {(n, 0): "old" for n in range(200)} | {(7, 0): "new", (7, 1): "last"}
    after = set(storage.list_files(spark, f"{scratch}/session_item", ".parquet"))
    assert len(before - after) == 1 and len(after) == len(before)
    lookup.run_lookup_incremental(spark, rows, scratch, files=["d3"])  # again on purpose
    assert lookup.read_lookup(spark, f"{scratch}/session_item", "session_item").count() == 201


def test_a_lookup_reads_one_part(spark, scratch):
    rows = [("d1", n, n % 50, n, f"s{n}") for n in range(500)]
    lookup.run_lookup_incremental(spark, export(spark, rows), scratch)
    one = lookup.read_lookup(spark, f"{scratch}/session_item", "session_item", (7,))
    assert sorted(r.item_in_session for r in one.collect()) == list(range(7, 500, 50))
    plan = one._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    assert scan.metrics().get("numPartitions").get().value() == 1
    assert [r.song_title for r in lookup.song_at_position(one, 7, 57).collect()] == ["s57"]
