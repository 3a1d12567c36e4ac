"""Operators on small hand-built rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.joins import catalog_match, lowest_id_per_match_key
from starloom.operators.keys import assign_surrogate_keys, sequence_numbers
from starloom.operators.ranking import latest_per_key, top_k
from starloom.schemas import ddl


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_sequence_numbers_equal_a_global_row_number(spark, partitions):
    rng = random.Random(partitions)
    rows = [(f"f{rng.randint(0, 4)}", rng.randint(0, 5000)) for _ in range(2000)]
    rows = list({r: None for r in rows})  # (file, line) is a key
    df = spark.createDataFrame(rows, "file string, line long").repartition(partitions)
    got = sequence_numbers(df, "n", [F.col("line").asc()], [F.col("file"), F.floor(F.col("line") / 700)])
    want = df.withColumn("m", F.row_number().over(Window.orderBy("file", "line")))
    bad = got.join(want, ["file", "line"]).where(F.col("n") != F.col("m")).count()
    assert bad == 0 and got.count() == len(rows)


def test_sequence_numbers_restart_within_groups(spark):
    df = spark.createDataFrame([("a", 5), ("a", 1), ("b", 9), ("b", 2), ("b", 4)], "g string, x long")
    got = sequence_numbers(df, "n", [F.col("x").asc()], [F.lit(0)], start=0, within=["g"])
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, 0), ("a", 5, 1), ("b", 2, 0), ("b", 4, 1), ("b", 9, 2)]


def test_surrogate_keys_are_distinct_and_above_the_stored_maximum(spark):
    df = spark.createDataFrame([(f"brand{i}",) for i in range(300)], "b string")
    keys = [r[0] for r in assign_surrogate_keys(df, "id", ["b"], after=41).select("id").collect()]
    assert len(set(keys)) == 300 and min(keys) == 42 and max(keys) == 341


def test_latest_per_key_breaks_ties_by_smallest_values_nulls_first(spark):
    df = spark.createDataFrame([(1, 10, "b"), (1, 10, None), (1, 5, "a"), (2, 1, "z")], "k int, ts int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "ts", ["v"]).collect())
    assert got == [(1, 10, None), (2, 1, "z")]


def test_top_k_orders_ties_by_columns(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "t string, n long")
    assert [r.t for r in top_k(df, "n", 3, ["t"]).collect()] == ["c", "a", "b"]


def test_catalog_match_nulls_duplicates_and_whole_seconds(spark):
    plays = spark.createDataFrame([("s", "a", 200.4), (None, "a", 1.0), ("t", "a", 7.0)],
                                  "song string, artist string, length double")
    catalog = spark.createDataFrame([("s", "a", 200.1, "S1"), (None, "a", 1.0, "S2"), ("t", "a", 7.0, "S3"),
                                     ("t", "a", 7.0, "S4")], "title string, artist_name string, duration double, song_id string")
    exact = catalog_match(plays, catalog)
    assert sorted(r.song_id for r in exact.collect()) == ["S3", "S4"]
    rounded = catalog_match(plays, catalog, how="left", whole_seconds=True)
    assert sorted((r.song, r.song_id) for r in rounded.collect() if r.song) == [("s", "S1"), ("t", "S3"), ("t", "S4")]
    assert rounded.count() == 4
    one = lowest_id_per_match_key(catalog, "song_id", [])
    assert [r.song_id for r in one.where("title = 't'").collect()] == ["S3"]
