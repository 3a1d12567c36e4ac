"""The upsert music star: a constrained star merged file by file.

Only each catalog file's first record is read.  Songs and artists keep the
first record per id, users keep the names they were first seen with while
their level follows the last file that played them, time holds unique play
timestamps, and each play is matched to at most one catalog song (the
lowest song id) and numbered in (log_file, line_no) order.  The job checks
not-null, key and foreign-key rules before anything is committed, and can
apply the log one file at a time with a per-file commit record, so a
stopped run resumes where it stopped.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import storage
from starloom.functions.time import calendar_parts, day_name, epoch_ms_to_timestamp
from starloom.operators.filters import plays
from starloom.operators.joins import lowest_id_per_match_key, new_members
from starloom.operators.keys import line_blocks, sequence_numbers
from starloom.operators.quality import CheckFailed, check_constraints, check_foreign_keys, gate, union_checks
from starloom.operators.ranking import first_per_key
from starloom.plans.music import load_music_sources
from starloom.schemas import UPSERT_STAR


def first_records(catalog: DataFrame) -> DataFrame:
    """Catalog records that are the first record of their file."""
    return catalog.where(F.col("record_no") == 0)


def upsert_songs(catalog: DataFrame) -> DataFrame:
    """First record per song id among the files' first records."""
    first = first_per_key(first_records(catalog), ["song_id"], [F.col("file_path").asc(), F.col("record_no").asc()])
    return first.select("song_id", "title", "artist_id", "year", "duration")


def upsert_artists(catalog: DataFrame) -> DataFrame:
    """First record per artist id among the files' first records."""
    first = first_per_key(first_records(catalog), ["artist_id"], [F.col("file_path").asc(), F.col("record_no").asc()])
    return first.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


USER_TUPLE = ["user_id", "first_name", "last_name", "gender", "level"]


def user_tuples(log: DataFrame) -> DataFrame:
    """Distinct user tuples per log file with the line where each first appears."""
    p = plays(log).where(F.col("user_id").isNotNull())
    return p.groupBy("log_file", *USER_TUPLE).agg(F.min("line_no").alias("first_line"))


def upsert_users(log: DataFrame) -> DataFrame:
    """Users as if each file's distinct tuples were upserted in order.

    A new user is inserted whole; a known user only takes the tuple's level.
    So names and gender come from the user's first tuple overall, and the
    level from the tuple applied last: the latest first appearance in the
    last file that played the user.
    """
    t = user_tuples(log)
    applied = F.struct("log_file", "first_line")
    per_user = t.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"), applied).alias("_first"),
        F.max_by("level", applied).alias("level"),
    )
    return per_user.select("user_id", "_first.first_name", "_first.last_name", "_first.gender", "level")


def upsert_time(log: DataFrame) -> DataFrame:
    """Unique play timestamps (milliseconds kept) with calendar parts and day name."""
    ts = plays(log).select("ts").distinct()
    start = epoch_ms_to_timestamp("ts")
    return ts.select(start.alias("start_time"), *calendar_parts(start), day_name(start).alias("weekday"))


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Kept songs joined to their kept artist, one row (lowest song id) per match key."""
    joined = songs.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    return lowest_id_per_match_key(joined, "song_id", ["artist_id"])


def upsert_songplays(log: DataFrame, songs: DataFrame, artists: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Matched plays only, one song each, numbered 1..n in (log_file, line_no) order.

    ``carry`` names extra log columns to keep on each fact row.
    """
    lookup = song_lookup(songs, artists)
    p = plays(log)
    matched = p.join(lookup, (p["song"] == lookup["title"]) & (p["artist"] == lookup["artist_name"])
                     & (p["length"] == lookup["duration"]))
    numbered = sequence_numbers(matched, "songplay_id", [F.col("line_no").asc()], line_blocks("log_file", "line_no"))
    return numbered.select(
        "songplay_id",
        epoch_ms_to_timestamp("ts").alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("session_id").cast("long").alias("session_id"),
        "location",
        "user_agent",
        *carry,
    )


def build_upsert_star(catalog: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    songs = upsert_songs(catalog)
    artists = upsert_artists(catalog)
    return {
        "songs": songs,
        "artists": artists,
        "users": upsert_users(log),
        "time": upsert_time(log),
        "songplays": upsert_songplays(log, songs, artists),
    }


def foreign_key_checks(star: dict[str, DataFrame], children: dict[str, DataFrame] | None = None) -> DataFrame:
    """Orphan references: songs to artists, and plays to songs, artists, users and time.

    With ``children``, only those child rows are checked (against the full
    parent tables of ``star``).
    """
    c = children or star
    return check_foreign_keys([
        (c["songs"], "artist_id", star["artists"], "artist_id", "songs.artist_id"),
        (c["songplays"], "song_id", star["songs"], "song_id", "songplays.song_id"),
        (c["songplays"], "artist_id", star["artists"], "artist_id", "songplays.artist_id"),
        (c["songplays"], "user_id", star["users"], "user_id", "songplays.user_id"),
        (c["songplays"], "start_time", star["time"], "start_time", "songplays.start_time"),
    ])


def songs_by_user(star: dict[str, DataFrame]) -> DataFrame:
    """Distinct (user, song title, artist name): what each user listens to."""
    grain = star["songplays"].select("user_id", "song_id", "artist_id").distinct()
    return (grain.join(star["songs"].select("song_id", "title"), "song_id")
            .join(star["artists"].select("artist_id", F.col("name").alias("artist_name")), "artist_id")
            .select("user_id", "title", "artist_name").distinct())


# --- whole job -----------------------------------------------------------------
#
# Stored layout: commit deltas (``starloom.storage``).  Each commit adds the
# songs, artists and timestamps it saw first, the users it changed and its
# new facts; its marker names the run that wrote it, the log files it applied
# and the last fact id.  One pass computes the rows of every pending commit,
# each tagged with its commit number, exactly as if the files were applied
# one after another; the markers are then written in file order.  A run that
# stops before a marker leaves that commit and later ones invisible, and the
# next run computes them again.


def read_upsert_star(spark: SparkSession, out: str, done: list[tuple[int, dict]] | None = None) -> dict[str, DataFrame]:
    """The committed upsert star: the union of committed deltas, users by latest commit.

    ``done`` holds the commits if they are known already.
    """
    done = storage.commits(spark, out) if done is None else done
    star = {}
    for s in UPSERT_STAR:
        rows = storage.read_deltas(spark, out, s.name, s.schema, done)
        if s.name == "users":
            rows = first_per_key(rows, ["user_id"], [F.col("commit").desc()])
        star[s.name] = rows.drop("commit")
    return star


def plan_commits(stored: dict[str, DataFrame], catalog: DataFrame, log: DataFrame, files: list[str],
                 first: int, last_id: int, per_file: bool) -> dict[str, DataFrame]:
    """The rows each pending commit adds, tagged with ``commit``, in one pass.

    The catalog belongs to the first commit.  A timestamp belongs to the
    first commit that plays it, unless stored.  A user gets a row in every
    commit that plays them: names as stored (else from their first tuple in
    the run), level from that commit's last applied tuple.  Facts are
    numbered after ``last_id`` in (log_file, line_no) order.
    """
    spark = log.sparkSession
    numbering = spark.createDataFrame(
        [(f, first + i if per_file else first) for i, f in enumerate(files)], "log_file string, commit int")
    batch = log.join(numbering, "log_file")
    p = plays(batch)
    songs = new_members(upsert_songs(catalog), stored["songs"], ["song_id"]).withColumn("commit", F.lit(first))
    artists = new_members(upsert_artists(catalog), stored["artists"], ["artist_id"]).withColumn("commit", F.lit(first))

    first_play = p.groupBy("ts").agg(F.min("commit").alias("commit"))
    start = epoch_ms_to_timestamp("ts")
    time = new_members(
        first_play.select(start.alias("start_time"), *calendar_parts(start), day_name(start).alias("weekday"), "commit"),
        stored["time"], ["start_time"])

    tuples = (p.where(F.col("user_id").isNotNull())
              .groupBy("commit", "log_file", *USER_TUPLE).agg(F.min("line_no").alias("first_line")))
    applied = F.struct("log_file", "first_line")
    run_names = tuples.groupBy("user_id").agg(F.min_by(F.struct("first_name", "last_name", "gender"), applied).alias("_n"))
    levels = tuples.groupBy("user_id", "commit").agg(F.max_by("level", applied).alias("level"))
    old = stored["users"].select("user_id", F.struct("first_name", "last_name", "gender").alias("_s"))
    names = run_names.join(old, "user_id", "left").select("user_id", F.coalesce("_s", "_n").alias("_names"))
    users = levels.join(names, "user_id").select(
        "user_id", "_names.first_name", "_names.last_name", "_names.gender", "level", "commit")

    all_songs = stored["songs"].unionByName(songs.drop("commit"))
    all_artists = stored["artists"].unionByName(artists.drop("commit"))
    facts = upsert_songplays(batch, all_songs, all_artists, carry=("commit",)).withColumn(
        "songplay_id", F.col("songplay_id") + F.lit(last_id))
    return {"songs": songs, "artists": artists, "users": users, "time": time, "songplays": facts}


def commit_checks(stored: dict[str, DataFrame], delta: dict[str, DataFrame]) -> DataFrame:
    """Rules for the rows the pending commits add; stored rows passed them when committed.

    Not-null and unique keys among the new rows (a user once per commit), no
    new key already stored (users excepted: their rows replace the stored
    ones), and every reference from a new row resolving to a stored or new
    parent.
    """
    parts = []
    for s in UPSERT_STAR:
        rule = replace(s, primary_key=("commit",) + s.primary_key) if s.name == "users" else s
        parts.append(check_constraints(delta[s.name], rule))
    tagged = lambda t, name, key: t.select(F.lit(name).alias("t"), F.col(key).cast("string").alias("k"))
    # New fact ids start above the largest stored one, so only these tables can clash.
    keyed = [s for s in UPSERT_STAR if s.name not in ("users", "songplays")]
    new_keys = union_checks([tagged(delta[s.name], s.name, s.primary_key[0]) for s in keyed])
    old_keys = union_checks([tagged(stored[s.name], s.name, s.primary_key[0]) for s in keyed])
    clash = new_keys.join(old_keys, ["t", "k"], "left_semi").agg(F.count(F.lit(1)).alias("n"))
    parts.append(clash.select(F.lit("stored_key").alias("check"), F.lit("songs,artists,time").alias("subject"),
                              F.col("n").cast("long").alias("observed"), (F.col("n") == 0).alias("passed")))
    new = {name: df.drop("commit") for name, df in delta.items()}
    full = {name: stored[name].unionByName(new[name]) for name in stored}
    parts.append(foreign_key_checks(full, new))
    return union_checks(parts)


def sound_commits(stored: dict[str, DataFrame], delta: dict[str, DataFrame], first: int, count: int) -> tuple[int, CheckFailed | None]:
    """How many of the pending commits hold before the first that breaks a rule, and what it breaks.

    A commit's rows don't depend on later ones, so the first bad one is found by halving.
    """
    def problem(commits: int) -> CheckFailed | None:
        try:
            gate(commit_checks(stored, {name: rows.where(F.col("commit") < first + commits) for name, rows in delta.items()}))
        except CheckFailed as failed:
            return failed
        return None

    good, bad, found = 0, count, problem(count)
    if found is None:
        return count, None
    while bad - good > 1:
        middle = (good + bad) // 2
        earlier = problem(middle)
        good, bad, found = (middle, bad, found) if earlier is None else (good, middle, earlier)
    return good, found


def run_upsert_load(spark: SparkSession, catalog_path: str, log_path: str, out: str,
                    per_file: bool = False, max_files: int | None = None, source_format: str = "landed") -> DataFrame:
    """Merge the catalog, then the log files not yet applied, into the star at ``out``.

    Log files are applied in ascending name order, all in one commit or, with
    ``per_file``, one commit each; ``max_files`` stops after that many files
    (a later run resumes with the rest).  Each commit is checked for
    not-null, key and foreign-key rules before its marker is written.  The first
    that breaks one stops the load; those before it stay committed.
    ``source_format`` is ``landed`` for landed tables, ``json`` for folders of
    source files.
    Returns the committed play facts.
    """
    src = load_music_sources(spark, catalog_path, log_path, source_format)
    markers = storage.commits(spark, out)
    applied = {f for _, m in markers for f in m["files"]}
    last_id = markers[-1][1]["last_songplay_id"] if markers else 0
    first = (markers[-1][0] if markers else 0) + 1
    # One small row per log file: file names are metadata, not data.
    files = [r[0] for r in src.log.select("log_file").distinct().orderBy("log_file").collect()]
    pending = [f for f in files if f not in applied]
    if max_files is not None:
        pending = pending[:max_files]
    if not pending and markers:
        return read_upsert_star(spark, out, markers)["songplays"]
    run = uuid.uuid4().hex[:12]
    stored = read_upsert_star(spark, out, markers)
    for name, df in plan_commits(stored, src.catalog, src.log, pending, first, last_id, per_file).items():
        storage.write_deltas(df, out, name, run)
    delta = {s.name: storage.read_run(spark, out, s.name, s.schema, run) for s in UPSERT_STAR}
    commit_files = [[f] for f in pending] if per_file else [pending]
    good, problem = sound_commits(stored, delta, first, max(1, len(commit_files)))
    last_ids = dict(delta["songplays"].groupBy("commit").agg(F.max("songplay_id")).collect())
    for i, group in enumerate(commit_files[:good]):
        number = first + i
        last_id = last_ids.get(number, last_id)
        markers.append((number, {"run": run, "files": group, "last_songplay_id": last_id}))
        storage.mark_commit(spark, out, *markers[-1])
    if problem:
        raise problem
    return read_upsert_star(spark, out, markers)["songplays"]
