"""The daily music star: one run per date, facts partitioned by run date.

Every play is kept: it is left-joined to the catalog on title, artist name
and length after both lengths are rounded to whole seconds, so near matches
succeed and unmatched plays keep null song and artist.  The fact key is an
MD5 hash of the session and second and may repeat.  Dimensions are
reloaded on every run (replace by default, append on request) and gated:
a dimension whose row count equals the forbidden count, or with a null id,
fails the run.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starloom import storage
from starloom.functions.text import play_hash
from starloom.functions.time import calendar_parts, day_number, epoch_ms_to_second
from starloom.operators.filters import plays
from starloom.operators.joins import catalog_match
from starloom.operators.quality import CheckFailed, check_constraints, check_dimension, dimension_figures, gate, judge_dimension, union_checks
from starloom.plans.music import MusicSources
from starloom.schemas import DAILY_STAR, ddl
from starloom.session import new_work_dir
from starloom.sources.dated import FILE_DATE_PATTERN, file_date, read_dated_log, render_template, stage_dated_log
from starloom.sources.json_files import land_log_files
from starloom.sources.landed import read_log_records, read_song_records
from starloom.sources.staging import stage_activity_log, stage_song_catalog

FACT_SCHEMA = ddl(
    "playid string, start_time timestamp_ntz, userid bigint, level string, songid string, artistid string, "
    "sessionid bigint, location string, user_agent string, run_date date"
)


def daily_songs(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows with duration rounded half up to whole seconds."""
    return catalog.select("song_id", "title", "artist_id", "year",
                          F.col("duration").cast("decimal(18,0)").alias("duration")).distinct()


def daily_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist records with coordinates rounded to whole degrees."""
    return catalog.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("decimal(18,0)").alias("latitude"),
        F.col("artist_longitude").cast("decimal(18,0)").alias("longitude"),
    ).distinct()


def daily_users(log: DataFrame) -> DataFrame:
    """Distinct user tuples among plays, so a user appears once per level seen."""
    p = plays(log).where(F.col("user_id").isNotNull())
    return p.select("user_id", "first_name", "last_name", "gender", "level").distinct()


def daily_songplays(log: DataFrame, catalog: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every play, left-joined to the catalog on whole-second lengths, with a hashed key.

    ``carry`` names extra log columns to keep on each fact row.
    """
    p = plays(log).select("ts", "user_id", "level", "session_id", "location", "user_agent", "song", "artist", "length",
                          *carry)
    c = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    start = epoch_ms_to_second("ts")
    return catalog_match(p, c, how="left", whole_seconds=True).select(
        play_hash("session_id", start).alias("playid"),
        start.alias("start_time"),
        F.col("user_id").alias("userid"),
        "level",
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
        F.col("session_id").cast("long").alias("sessionid"),
        "location",
        "user_agent",
        *carry,
    )


def daily_time(fact: DataFrame) -> DataFrame:
    """One row per fact row: calendar parts, month and weekday (Sunday 0) as text."""
    ts = F.col("start_time")
    parts = calendar_parts(ts, ("hour", "day", "week", "month", "year"))
    return fact.select(
        "start_time", parts[0], parts[1], parts[2], parts[3].cast("string").alias("month"), parts[4],
        day_number(ts).cast("string").alias("weekday"))


def build_daily_star(src: MusicSources) -> dict[str, DataFrame]:
    fact = daily_songplays(src.log, src.catalog)
    return {
        "songs": daily_songs(src.catalog),
        "artists": daily_artists(src.catalog),
        "users": daily_users(src.log),
        "time": daily_time(fact),
        "songplays": fact,
    }


DIMENSION_IDS = {"songs": "song_id", "artists": "artist_id", "users": "user_id", "time": None}


def dimension_checks(star: dict[str, DataFrame], forbidden_count: int = 0) -> DataFrame:
    """Row-count and null-id checks of the four dimensions (time has no id test)."""
    return union_checks([check_dimension(star[name], name, idc, forbidden_count) for name, idc in DIMENSION_IDS.items()])


def star_constraints(star: dict[str, DataFrame]) -> DataFrame:
    """Not-null, primary-key and text-length rules of the declared daily tables."""
    return union_checks([check_constraints(star[s.name], s) for s in DAILY_STAR])


# --- whole job -----------------------------------------------------------------


def _load_dimension(df: DataFrame, path: str, mode: str, id_col: str | None = None) -> DataFrame:
    """``replace`` empties the table and loads it; ``append`` adds the rows as they are.

    Returns the figures that its checks need.  A replaced table is counted
    while it is written, not read again.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"dimension mode must be replace or append, not {mode!r}")
    if mode == "append":
        df.write.mode("append").parquet(path)
        return df.sparkSession.read.parquet(path).agg(*dimension_figures(id_col))
    seen = Observation()
    df.observe(seen, *dimension_figures(id_col)).write.mode("overwrite").parquet(path)
    return df.sparkSession.createDataFrame([(seen.get["n"], seen.get["nulls"])], "n long, nulls long")


def run_daily_load(spark: SparkSession, log_template: str, catalog_path: str, run_date: str | dt.date, out: str,
                   dimension_mode: str = "replace", forbidden_count: int = 0, log_format: str = "landed",
                   catalog_format: str = "landed") -> DataFrame:
    """Load one run date: stage its log files, replace its fact partition, reload and gate dimensions.

    The fact partition is written first and the dimensions after it (time is
    derived from the stored fact); the gate then raises ``CheckFailed`` if a
    dimension is empty or has null ids, leaving the loaded partition in
    place.  A rerun for the same date replaces the same partition, so it
    leaves the same state.  ``catalog_format`` is ``landed`` for a landed
    table, ``json`` for a folder of song files.  Returns the fact rows of the
    run date as stored.
    """
    day = dt.date.fromisoformat(str(run_date))
    log = stage_dated_log(spark, log_template, day, log_format)
    catalog = stage_song_catalog(read_song_records(spark, catalog_path, catalog_format))
    # The partition's own folder is overwritten, so a rerun without plays leaves it empty.
    daily_songplays(log, catalog).write.mode("overwrite").parquet(f"{out}/songplays/run_date={day}")
    stored = spark.read.schema(FACT_SCHEMA).parquet(f"{out}/songplays")
    dims = {
        "songs": daily_songs(catalog),
        "artists": daily_artists(catalog),
        "users": daily_users(log),
        "time": daily_time(stored),
    }
    figures = {name: _load_dimension(df, f"{out}/{name}", dimension_mode, DIMENSION_IDS[name]) for name, df in dims.items()}
    gate(union_checks([judge_dimension(figures[name], name, id_col, forbidden_count) for name, id_col in DIMENSION_IDS.items()]))
    return stored.where(F.col("run_date") == F.lit(day))


def log_dates(log_records: DataFrame) -> list[dt.date]:
    """The distinct dates named by the log file names, ascending (one small row per date)."""
    rows = log_records.select(file_date("log_file").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def run_daily_backfill(spark: SparkSession, log_path: str, catalog_path: str, out: str,
                       dates: list | None = None, rerun: bool = True, stop_on_failure: bool = False,
                       catalog_format: str = "landed", log_format: str = "landed") -> DataFrame:
    """Load every run date, as the daily job would one date after another, in one pass.

    Each log row lands in the fact partition of the date its file names, and
    every date's partition is replaced, never appended to.  The dimensions
    end as the last run leaves them (users of the last date in replace
    mode), and each run's dimension gate is evaluated for its own date in
    one grouped check, written to ``checks``.  As with independently
    scheduled runs, a date that fails its gate keeps its facts and does not
    stop the others unless ``stop_on_failure``.  With ``rerun``, the middle
    date is then loaded again by the daily job itself, which must leave the
    same state.  Returns the whole fact table.  ``log_format`` is ``landed``,
    or ``dated`` for a landed log kept by ``file_date``.
    """
    records = read_dated_log(spark, log_path) if log_format == "dated" else read_log_records(spark, log_path).withColumn("file_date", file_date("log_file"))
    days = sorted(dates or log_dates(records))
    chosen = records.where(F.col("file_date").isin(days))
    log = stage_activity_log(chosen, carry=("file_date",)).withColumnRenamed("file_date", "run_date")
    catalog = stage_song_catalog(read_song_records(spark, catalog_path, catalog_format))
    fact = daily_songplays(log, catalog, carry=("run_date",))
    (fact.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(f"{out}/songplays"))
    # A date that has lost all its plays keeps no old ones.
    for day in set(days) - {r.run_date for r in plays(log).select("run_date").distinct().collect()}:
        fact.drop("run_date").limit(0).write.mode("overwrite").parquet(f"{out}/songplays/run_date={day}")
    stored = spark.read.schema(FACT_SCHEMA).parquet(f"{out}/songplays")
    last = days[-1]
    dims = {
        "songs": daily_songs(catalog),
        "artists": daily_artists(catalog),
        "users": daily_users(log.where(F.col("run_date") == F.lit(last))),
        "time": daily_time(stored),
    }
    for name, df in dims.items():
        _load_dimension(df, f"{out}/{name}", "replace")
    checks = backfill_checks(spark, out, log, stored, days)
    checks.write.mode("overwrite").parquet(f"{out}/checks")
    if stop_on_failure:
        gate(spark.read.parquet(f"{out}/checks"))
    if rerun and days:
        try:
            run_daily_load(spark, log_path, catalog_path, days[len(days) // 2], out, log_format=log_format, catalog_format=catalog_format)
        except CheckFailed:
            if stop_on_failure:
                raise
    return spark.read.schema(FACT_SCHEMA).parquet(f"{out}/songplays")


def backfill_checks(spark: SparkSession, out: str, log: DataFrame, fact: DataFrame, days: list) -> DataFrame:
    """The dimension gate of every run date at once.

    Songs and artists are the same for every run; users are that date's
    distinct play tuples; time holds every fact row loaded up to that date.
    """
    songs = dimension_checks({n: spark.read.parquet(f"{out}/{n}") for n in DIMENSION_IDS}).where(
        F.col("subject").isin("songs", "artists"))
    day_list = spark.createDataFrame([(d,) for d in days], "run_date date")
    tuples = plays(log).where("user_id IS NOT NULL").select("run_date", "user_id", "first_name", "last_name", "gender", "level").distinct()
    users = (tuples.groupBy("run_date").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("user_id").isNull()).alias("nulls")))
    per_day_users = day_list.join(users, "run_date", "left").select(
        "run_date", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("nulls", F.lit(0)).alias("nulls"))
    rows_per_day = fact.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    time_rows = day_list.join(rows_per_day, "run_date", "left").select(
        "run_date", F.sum(F.coalesce("rows", F.lit(0))).over(upto).alias("n"))
    label = lambda what: F.concat(F.lit(what + "@"), F.col("run_date").cast("string"))
    return union_checks([
        songs,
        per_day_users.select(F.lit("row_count").alias("check"), label("users").alias("subject"),
                             F.col("n").cast("long").alias("observed"), (F.col("n") != 0).alias("passed")),
        per_day_users.select(F.lit("null_id").alias("check"), label("users").alias("subject"),
                             F.col("nulls").cast("long").alias("observed"), (F.col("nulls") == 0).alias("passed")),
        time_rows.select(F.lit("row_count").alias("check"), label("time").alias("subject"),
                         F.col("n").cast("long").alias("observed"), (F.col("n") != 0).alias("passed")),
    ])


def run_file_backfill(spark: SparkSession, log_template: str, catalog_path: str, first: dt.date | None, last: dt.date | None,
                      out: str, catalog_format: str = "landed") -> DataFrame:
    """Backfill the star from log files named by date, and report on every date from ``first`` to ``last``.

    ``log_template`` names a date's JSON files, as for the daily job.  The
    files of all dates are parsed once and landed, then loaded as
    ``run_daily_backfill`` does.  The report has a row per date, also without
    files: ``run_date``, ``files``, ``events`` (records in them), ``facts``
    stored, and ``outcome``: ``missing`` without files, ``failed`` if the
    date's users dimension is empty, else ``passed``.  It is kept in
    ``out/backfill_report``.  Running dates again replaces them.  Without
    ``first`` or ``last``, the range ends at the files' own dates.
    """
    if first is None or last is None:
        anywhere = log_template.replace("{date}", "*").replace("{year}", "*").replace("{month}", "*").replace("{day}", "*")
        named = [m[1] for f in storage.matching_files(spark, anywhere) if (m := re.search(FILE_DATE_PATTERN, f))]
        first, last = first or dt.date.fromisoformat(min(named)), last or dt.date.fromisoformat(max(named))
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    files = {day: storage.matching_files(spark, render_template(log_template, day)) for day in days}
    named_days = [day for day in days if files[day]]
    listed = spark.createDataFrame([(day, len(files[day])) for day in days], "run_date date, files long")
    if not named_days:
        return listed.select("*", F.lit(0).cast("long").alias("events"), F.lit(0).cast("long").alias("facts"), F.lit("missing").alias("outcome"))
    landed = new_work_dir(spark, "landed-log")
    # Kept by date, so that no later step has to find the date in each row's file name.
    records = land_log_files(spark, [f for day in named_days for f in files[day]])
    records.withColumn("file_date", file_date("log_file")).write.partitionBy("file_date").parquet(landed)
    run_daily_backfill(spark, landed, catalog_path, out, named_days, rerun=False, catalog_format=catalog_format, log_format="dated")
    events = read_dated_log(spark, landed).groupBy(F.col("file_date").alias("run_date")).agg(F.count(F.lit(1)).alias("events"))
    facts = spark.read.schema(FACT_SCHEMA).parquet(f"{out}/songplays").groupBy("run_date").agg(F.count(F.lit(1)).alias("facts"))
    empty = spark.read.parquet(f"{out}/checks").where("NOT passed AND subject LIKE 'users@%'")
    empty = empty.select(F.to_date(F.substring_index("subject", "@", -1)).alias("run_date"), F.lit("failed").alias("failed")).distinct()
    outcome = F.when(F.col("files") == 0, "missing").otherwise(F.coalesce("failed", F.lit("passed"))).alias("outcome")
    report = listed.join(events, "run_date", "left").join(facts, "run_date", "left").join(empty, "run_date", "left")
    report.select("run_date", "files", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "facts")], outcome).write.mode("overwrite").parquet(f"{out}/backfill_report")
    return spark.read.parquet(f"{out}/backfill_report")
