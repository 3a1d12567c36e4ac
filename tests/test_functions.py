"""Column functions on hand-written edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import (
    blank_to_unknown,
    calendar_parts,
    day_name,
    day_number,
    epoch_ms_to_second,
    epoch_ms_to_text,
    epoch_ms_to_timestamp,
    full_name,
    is_weekday,
    parse_utc_text,
    play_hash,
    split_category,
    subscription_label,
    text_to_number,
    time_key,
)


def test_epoch_conversions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(1541106106796,)], "ms long").select(
            epoch_ms_to_timestamp("ms").alias("t"), epoch_ms_to_second("ms").alias("s"),
            epoch_ms_to_text("ms").alias("x"), time_key(epoch_ms_to_second("ms")).alias("k")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.t == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert row.s == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert row.x == "2018-11-01 21:01:46"
    assert row.k == 20181101210146


def test_day_numbers_names_and_weekday_flag(spark):
    days = spark.createDataFrame([(dt.datetime(2018, 11, d, 12),) for d in (3, 4, 5)], "t timestamp_ntz")
    rows = days.select(day_number("t").alias("n"), day_name("t").alias("name"), is_weekday("t").alias("w")).collect()
    assert [(r.n, r.name, r.w) for r in rows] == [(6, "Saturday", False), (0, "Sunday", False), (1, "Monday", True)]


def test_iso_week_at_year_end(spark):
    row = spark.createDataFrame([(dt.datetime(2018, 12, 31),)], "t timestamp_ntz").select(
        *calendar_parts("t", ("week", "year", "quarter"))).first()
    assert (row.week, row.year, row.quarter) == (1, 2018, 4)


def test_split_category_codes(spark):
    codes = spark.createDataFrame([("a.b.c.d",), ("a.b",), ("",), (None,)], "code string")
    rows = codes.select(blank_to_unknown("code").alias("c")).select("c", *split_category("c")).collect()
    assert [tuple(r) for r in rows] == [
        ("a.b.c.d", "a", "b", "c"), ("a.b", "a", "b", ""), ("Unknown", "Unknown", "NA", "NA"),
        ("Unknown", "Unknown", "NA", "NA")]


def test_blank_to_unknown_keeps_case_and_spaces(spark):
    rows = spark.createDataFrame([("LUMIO ",), ("lumio",)], "b string").select(blank_to_unknown("b")).collect()
    assert [r[0] for r in rows] == ["LUMIO ", "lumio"]


def test_full_name_and_subscription(spark):
    df = spark.createDataFrame([("Ann", "Lee", "paid"), (None, "Lee", "free"), ("Bo ", "Ek", None)],
                               "f string, l string, level string")
    rows = df.select(full_name("f", "l").alias("n"), subscription_label("level").alias("s")).collect()
    assert [(r.n, r.s) for r in rows] == [("Ann Lee", "Yes"), (None, "No"), ("Bo  Ek", "No")]


def test_parse_utc_text_and_play_hash(spark):
    row = spark.createDataFrame([("2024-01-01 05:14:37 UTC", 866)], "t string, s long").select(
        parse_utc_text("t").alias("ts"), play_hash("s", parse_utc_text("t")).alias("h")).first()
    assert row.ts == dt.datetime(2024, 1, 1, 5, 14, 37)
    assert row.h == "7a04e8acc1cd08b9c376f9c6475434a6"


def test_text_to_number_keeps_25_digits(spark):
    row = spark.createDataFrame([("1234567890123456789012345", "")], "a string, b string").select(
        text_to_number("a", "decimal(25,0)").alias("a"), text_to_number("b", "decimal(25,0)").alias("b")).first()
    assert str(row.a) == "1234567890123456789012345" and row.b is None


def test_rounding_half_away_from_zero(spark):
    row = spark.createDataFrame([(218.935, 1.005, -2.5)], "a double, b double, c double").select(
        F.col("a").cast("decimal(10,2)"), F.col("b").cast("decimal(10,2)"), F.col("c").cast("decimal(18,0)")).first()
    assert [str(v) for v in row] == ["218.94", "1.01", "-3"]
