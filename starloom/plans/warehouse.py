"""The warehouse music star and its reports.

Every catalog record is a song row (republished songs repeat), artists are
distinct raw records, a user's row comes from their newest event on any
page, time has one row per play keyed by the second as yyyyMMddHHmmss, and
the play fact keeps one row per exact catalog match, numbered by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import full_name, subscription_label
from starloom.functions.time import calendar_parts, epoch_ms_to_second, is_weekday, time_key
from starloom.operators.filters import plays
from starloom.operators.joins import catalog_match
from starloom.operators.keys import sequence_numbers
from starloom.operators.ranking import latest_per_key, top_k, top_k_per_group
from starloom.plans.music import MusicSources, load_music_sources


def warehouse_songs(catalog: DataFrame) -> DataFrame:
    """Every catalog record; duration rounded half away from zero to two decimals."""
    return catalog.select("song_id", "title", F.col("duration").cast("decimal(10,2)").alias("duration"),
                          "year", "artist_id")


def warehouse_artists(catalog: DataFrame) -> DataFrame:
    """Distinct raw artist records, coordinates rounded to two decimals afterwards."""
    distinct = catalog.select("artist_id", "artist_name", "artist_latitude", "artist_longitude",
                              "artist_location").distinct()
    return distinct.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_latitude").cast("decimal(5,2)").alias("latitude"),
        F.col("artist_longitude").cast("decimal(5,2)").alias("longitude"),
        F.col("artist_location").alias("location"),
    )


def warehouse_users(log: DataFrame) -> DataFrame:
    """Each user's attributes from their newest event on any page."""
    known = log.where(F.col("user_id").isNotNull())
    newest = latest_per_key(known, ["user_id"], "ts", ["first_name", "last_name", "gender", "level"])
    return newest.select("user_id", "first_name", "last_name", "gender", "level")


def warehouse_time(log: DataFrame) -> DataFrame:
    """One row per play: its second as yyyyMMddHHmmss, calendar parts and a weekday flag."""
    second = epoch_ms_to_second("ts")
    return plays(log).select(
        time_key(second).alias("start_time"), *calendar_parts(second), is_weekday(second).alias("is_weekday"))


def warehouse_songplays(log: DataFrame, catalog: DataFrame, numbered: bool = True) -> DataFrame:
    """One row per (play, exact catalog match), numbered by ts, log_file, line_no, song_id.

    Reports that never read ``songplay_id`` pass ``numbered=False`` and skip
    the numbering (``songplay_id`` is then null).
    """
    p = plays(log).select("ts", "log_file", "line_no", "user_id", "session_id", "location", "user_agent",
                          "song", "artist", "length")
    c = catalog.select("title", "artist_name", "duration", "song_id", "artist_id", "file_path", "record_no")
    matched = catalog_match(p, c)
    if numbered:
        order = [F.col(x).asc() for x in ("ts", "log_file", "line_no", "song_id", "artist_id", "file_path", "record_no")]
        matched = sequence_numbers(matched, "songplay_id", order, [F.floor(F.col("ts") / 1000)], coarse=F.floor(F.col("ts") / 86_400_000))
    else:
        matched = matched.withColumn("songplay_id", F.lit(None).cast("long"))
    return matched.select(
        "songplay_id",
        time_key(epoch_ms_to_second("ts")).alias("start_time"),
        "user_id",
        "song_id",
        "artist_id",
        F.col("session_id").cast("long").alias("session_id"),
        "location",
        "user_agent",
    )


def build_warehouse_star(src: MusicSources, numbered: bool = True) -> dict[str, DataFrame]:
    return {
        "songs": warehouse_songs(src.catalog),
        "artists": warehouse_artists(src.catalog),
        "users": warehouse_users(src.log),
        "time": warehouse_time(src.log),
        "songplays": warehouse_songplays(src.log, src.catalog, numbered),
    }


# --- reports -------------------------------------------------------------------
#
# The time key is the calendar (yyyyMMddHHmmss), so the reports read the
# year and month from the fact's own key rather than joining the time table,
# which has one row per play and would double the shuffle for no new
# information.  Dimension tables with repeated keys are reduced to the
# columns a report needs before joining, and the fact is pre-aggregated to
# the report's grain first, so hot songs and users shrink map-side.


def _key_year(col: str = "start_time"):
    return (F.col(col) / F.lit(10_000_000_000)).cast("int")


def _key_month(col: str = "start_time"):
    return F.pmod((F.col(col) / F.lit(100_000_000)).cast("long"), F.lit(100)).cast("int")


def _month_key_range(year: int, month: int):
    lo = (year * 100 + month) * 100_000_000
    return (F.col("start_time") >= F.lit(lo)) & (F.col("start_time") < F.lit(lo + 100_000_000))


def song_titles(songs: DataFrame) -> DataFrame:
    return songs.select("song_id", "title").distinct()


def month_listener_pairs(star: dict[str, DataFrame], year: int, month: int) -> DataFrame:
    """Distinct (title, user_id) pairs of one month's plays."""
    fact = star["songplays"].where(_month_key_range(year, month)).select("song_id", "user_id").distinct()
    return fact.join(song_titles(star["songs"]), "song_id").select("title", "user_id").distinct()


def top_songs_by_listeners(star: dict[str, DataFrame], year: int = 2024, month: int = 1, k: int = 5) -> DataFrame:
    """The k titles of a month with the most distinct listeners; ties by title."""
    pairs = month_listener_pairs(star, year, month)
    counts = pairs.groupBy("title").agg(F.count(F.lit(1)).alias("listeners"))
    return top_k(counts, "listeners", k, ["title"])


def top_listeners(star: dict[str, DataFrame], year: int = 2024, month: int = 1, k: int = 5) -> DataFrame:
    """The k listener names of a month with the most distinct songs; namesakes add up."""
    pairs = month_listener_pairs(star, year, month)
    users = star["users"].select("user_id", full_name("first_name", "last_name").alias("user_name"))
    counts = pairs.join(users, "user_id").groupBy("user_name").agg(F.count(F.lit(1)).alias("songs"))
    return top_k(counts, "songs", k, ["user_name"])


def monthly_top_songs(star: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """For every month with plays, its top k titles by distinct listeners, ranked 1..k."""
    fact = star["songplays"].select(_key_year().alias("year"), _key_month().alias("month"), "song_id",
                                    "user_id").distinct()
    pairs = fact.join(song_titles(star["songs"]), "song_id").select("year", "month", "title", "user_id").distinct()
    counts = pairs.groupBy("year", "month", "title").agg(F.count(F.lit(1)).alias("listeners"))
    ranked = top_k_per_group(counts, ["year", "month"], "listeners", k, ["title"])
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"), "title", "listeners")


def recent_plays(star: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The k newest distinct (song, artist, location, user, subscription) combinations."""
    grain = ["song_id", "artist_id", "location", "user_id"]
    latest = star["songplays"].groupBy(*grain).agg(F.max("start_time").alias("last_played"))
    artists = star["artists"].select("artist_id", F.col("name").alias("artist_name")).distinct()
    users = star["users"].select(
        "user_id", full_name("first_name", "last_name").alias("user_name"),
        subscription_label("level").alias("subscribed")).distinct()
    rows = (latest.join(song_titles(star["songs"]), "song_id").join(artists, "artist_id").join(users, "user_id")
            .select(F.col("title").alias("song_title"), "artist_name", F.col("location").alias("user_location"),
                    "user_name", "subscribed", "last_played"))
    cols = ["song_title", "artist_name", "user_location", "user_name", "subscribed"]
    newest = rows.groupBy(*cols).agg(F.max("last_played").alias("last_played"))
    return top_k(newest, "last_played", k, cols)


def listener_sessions(log: DataFrame) -> DataFrame:
    """Per user and session: plays, distinct titles, first and last play, and the span in seconds.

    Sessions are the log's own session ids; only plays count.  One partial
    aggregation per session, so a long session never sits in one task whole.
    """
    p = plays(log).where(F.col("user_id").isNotNull())
    agg = p.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("song").alias("titles"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return agg.select(
        "user_id", F.col("session_id").cast("long").alias("session_id"), "plays", "titles",
        epoch_ms_to_second("first_ts").alias("first_play"), epoch_ms_to_second("last_ts").alias("last_play"),
        ((F.col("last_ts") - F.col("first_ts")) / 1000).cast("long").alias("span_seconds"))


# --- whole job -----------------------------------------------------------------


def run_warehouse_load(spark: SparkSession, catalog_path: str, log_path: str, out: str, source_format: str = "landed") -> DataFrame:
    """Stage both sources typed, write the four dimensions and the play fact; return the fact read back.

    ``source_format`` is ``landed`` for landed tables, ``json`` for folders of
    source files.  The typed sources are stored as ``staging_songs`` and
    ``staging_events``, and the star is built from these.  Dimensions keep
    repeated keys as the model defines them.
    """
    src = load_music_sources(spark, catalog_path, log_path, source_format)
    for name, df in (("staging_songs", src.catalog), ("staging_events", src.log)):
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    star = build_warehouse_star(MusicSources(catalog=spark.read.schema(src.catalog.schema).parquet(f"{out}/staging_songs"),
                                             log=spark.read.schema(src.log.schema).parquet(f"{out}/staging_events")))
    for name, df in star.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/songplays")
