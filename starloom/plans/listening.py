"""Reports on what listeners play: gaps of the catalog, returning users, what follows a song, and peak hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.filters import plays
from starloom.operators.ranking import top_k_per_group


def catalog_gaps(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played songs with plays that no catalog record matches: which records to add or correct.

    Takes landed records.  A record matches if title, artist name and
    duration are all equal.  ``in_catalog`` tells songs whose length alone
    differs from songs that are missing.  Plays are counted per song, length
    and listener before any join, so a hit song is a few rows there.
    """
    played = plays(log).groupBy("song", "artist", "length", "userId").agg(F.count(F.lit(1)).alias("n"))
    records = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    unmatched = (played.join(records.distinct(), ["song", "artist", "length"], "left_anti")
                 .groupBy("song", "artist", F.nullif("userId", F.lit("")).alias("listener")).agg(F.sum("n").alias("n"))
                 .groupBy("song", "artist").agg(F.sum("n").alias("unmatched"), F.count("listener").alias("listeners")))
    titles = records.select("song", "artist").distinct().withColumn("known", F.lit(True))
    return unmatched.join(titles, ["song", "artist"], "left").select(
        "song", "artist", "unmatched", "listeners", F.coalesce("known", F.lit(False)).alias("in_catalog"))


def _month(ms: str) -> Column:
    return F.trunc(epoch_ms_to_timestamp(ms).cast("date"), "month")


def listener_retention(log: DataFrame) -> DataFrame:
    """Per registration month, the share of users who play in each later month.

    Takes the typed log.  Months in which nobody plays are left out; a month
    in which only others play counts with a share of 0.
    """
    users = (log.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("registration").alias("since"))
             .where(F.col("since").isNotNull()).select("user_id", _month("since").alias("registration_month")))
    active = plays(log).select("user_id", _month("ts").alias("play_month")).distinct()
    months = active.select("play_month").distinct()
    last = months.agg(F.max("play_month")).scalar()
    later = F.explode(F.sequence(F.add_months("registration_month", 1), last, F.expr("INTERVAL 1 MONTH")))
    cohorts = users.groupBy("registration_month").agg(F.count(F.lit(1)).alias("users"))
    grid = cohorts.where(F.col("registration_month") < last).select("registration_month", "users", later.alias("play_month"))
    playing = active.join(users, "user_id").groupBy("registration_month", "play_month").agg(F.count(F.lit(1)).alias("playing"))
    n = F.coalesce("playing", F.lit(0))
    return (grid.join(months, "play_month", "left_semi").join(playing, ["registration_month", "play_month"], "left")
            .select("registration_month", "play_month", "users", n.alias("playing"), (n / F.col("users")).alias("share")))


def single_plays(log: DataFrame) -> DataFrame:
    """Landed play records, each once however often it was delivered."""
    return plays(log).dropDuplicates([c for c in log.columns if c not in ("log_file", "line_no")])


def songs_played_next(log: DataFrame, k: int = 5) -> DataFrame:
    """For every song, the ``k`` songs that listeners most often play right after it in a session.

    Takes landed records.  Pairs of songs are counted before they are
    ranked, so a hit song is as many rows as it has followers.
    """
    session = Window.partitionBy("sessionId").orderBy("ts", "itemInSession", "song", "artist")
    followed = (single_plays(log).where("song IS NOT NULL AND artist IS NOT NULL")
                .select("song", "artist", F.lead("song").over(session).alias("next_song"), F.lead("artist").over(session).alias("next_artist"))
                .where(F.col("next_song").isNotNull()).groupBy("song", "artist", "next_song", "next_artist").agg(F.count(F.lit(1)).alias("times")))
    totals = followed.groupBy("song", "artist").agg(F.sum("times").alias("total"))
    best = top_k_per_group(followed, ["song", "artist"], "times", k, ["next_song", "next_artist"])
    return best.join(totals, ["song", "artist"]).select("song", "artist", "rank", "next_song", "next_artist", "times", (F.col("times") / F.col("total")).alias("share"))


HOUR_MS = 3_600_000


def peak_listening(log: DataFrame) -> DataFrame:
    """Per hour, the most plays running at one moment and the first such moment.

    Takes landed records.  A play counts in every hour that it reaches.  The
    starts and ends of an hour meet per millisecond before they are added up in
    order, so the busiest hour is at most as many rows as it has milliseconds.
    """
    length = F.col("length").cast("decimal(18,0)").cast("long") * 1000  # whole seconds, half up
    runs = single_plays(log).select("ts", (F.col("ts") + length).alias("until")).where(F.col("until") > F.col("ts"))
    hours = F.sequence(F.expr(f"ts div {HOUR_MS}L"), F.expr(f"(until - 1) div {HOUR_MS}L"))
    reached = runs.select("ts", "until", F.explode(hours).alias("hour"))
    changes = F.array(F.struct(F.greatest("ts", F.col("hour") * HOUR_MS).alias("at"), F.lit(1).alias("change")),
                      F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    moments = (reached.select("hour", F.inline(changes)).where(F.col("at") < (F.col("hour") + 1) * HOUR_MS)
               .groupBy("hour", "at").agg(F.sum("change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peak = moments.withColumn("running", running).groupBy("hour").agg(F.max(F.struct("running", (-F.col("at")).alias("earliest"))).alias("most"))
    return peak.select(epoch_ms_to_timestamp(F.col("hour") * HOUR_MS).alias("hour"), F.col("most.running").alias("peak"),
                       epoch_ms_to_timestamp(-F.col("most.earliest")).alias("peak_at"))
