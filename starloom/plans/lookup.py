"""Query-shaped lookup tables over the event CSV export.

Each table answers one question by key: what played at a session position,
what a user played in a session, and who played a song.  Rows with an
artist are applied in (csv_file, line_no) order and the last write per key
wins, as in a key-value store.  Tables are stored in parts by their partition
key's hash, sorted by key, so a lookup opens one part and skips most of
it.  Batches of new files are merged into the parts that they touch, so a
lookup costs the same after many batches; the result equals one load of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import storage
from starloom.functions.text import full_name, text_to_number
from starloom.operators.loads import key_part, merge_rows, read_csv_quoted, write_clustered, write_csv_quoted
from starloom.operators.ranking import first_per_key
from starloom.schemas import CONSOLIDATED_EVENT_FIELDS, ddl
from starloom.sources.landed import read_csv_event_records

ORDER = ["csv_file", "line_no"]
# Folders of a stored lookup table.
PARTS = 64

LOOKUPS = {
    "session_item": {
        "schema": ddl("session_id int, item_in_session int, artist string, song_title string, song_length float"),
        "key": ["session_id", "item_in_session"],
        "cluster": ["session_id"],
    },
    "user_session": {
        "schema": ddl("user_id int, session_id int, item_in_session int, artist string, song string, username string"),
        "key": ["user_id", "session_id", "item_in_session"],
        "cluster": ["user_id", "session_id"],
    },
    "song_user": {
        "schema": ddl("song string, user_id int, username string"),
        "key": ["song", "user_id"],
        "cluster": ["song"],
    },
}


def played_rows(events: DataFrame) -> DataFrame:
    """Event rows that name an artist (outer spaces kept)."""
    return events.where(F.col("artist") != F.lit(""))


def _session_item_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        text_to_number("sessionId", "int").alias("session_id"),
        text_to_number("itemInSession", "int").alias("item_in_session"),
        "artist", F.col("song").alias("song_title"),
        text_to_number("length", "float").alias("song_length"), *ORDER)


def _user_session_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        text_to_number("userId", "int").alias("user_id"),
        text_to_number("sessionId", "int").alias("session_id"),
        text_to_number("itemInSession", "int").alias("item_in_session"),
        "artist", "song", full_name("firstName", "lastName").alias("username"), *ORDER)


def _song_user_rows(rows: DataFrame) -> DataFrame:
    return rows.select("song", text_to_number("userId", "int").alias("user_id"),
                       full_name("firstName", "lastName").alias("username"), *ORDER)


ROW_BUILDERS = {"session_item": _session_item_rows, "user_session": _user_session_rows, "song_user": _song_user_rows}


def lookup_rows(events: DataFrame, table: str) -> DataFrame:
    """One table's candidate rows with their write order."""
    return ROW_BUILDERS[table](played_rows(events))


def last_write_wins(rows: DataFrame, table: str) -> DataFrame:
    """The last row per key in (csv_file, line_no) order."""
    spec = LOOKUPS[table]
    newest = first_per_key(rows, spec["key"], [F.col(c).desc() for c in ORDER])
    return newest.select(*spec["schema"].names)


# --- lookups ----------------------------------------------------------------------
#
# Each takes a lookup table, or what ``read_lookup`` reads of it for one key.


def song_at_position(session_item: DataFrame, session_id: int | None = None, item: int | None = None) -> DataFrame:
    """Artist, title and length (to four decimals) at one session position.

    Without arguments, the smallest session and its smallest item.
    """
    if session_id is None:
        session_id = session_item.agg(F.min("session_id")).first()[0]
    if item is None:
        item = session_item.where(F.col("session_id") == session_id).agg(F.min("item_in_session")).first()[0]
    hit = session_item.where((F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item)))
    return hit.select("artist", "song_title", F.bround(F.col("song_length").cast("double"), 4).alias("song_length"))


def busiest_session(user_session: DataFrame) -> tuple[int, int]:
    """The (user, session) with the most rows, ties to the smallest user then session."""
    return tuple(user_session.groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.col("n").desc(), F.col("user_id").asc_nulls_first(), F.col("session_id").asc_nulls_first()).first()[:2])


def session_playlist(user_session: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """What one user played in one session, in item order."""
    rows = user_session.where(F.col("user_id").eqNullSafe(F.lit(user_id)) & F.col("session_id").eqNullSafe(F.lit(session_id)))
    return rows.select("item_in_session", "artist", "song", "username").orderBy("item_in_session")


def song_listeners(song_user: DataFrame, title: str = "Glass Harbor Lights") -> DataFrame:
    """The users who played one exact title, one name per user id."""
    return song_user.where(F.col("song") == F.lit(title)).select("user_id", "username").orderBy("user_id")


# --- whole jobs ------------------------------------------------------------------


def _sort(table: str) -> list[str]:
    return [c for c in LOOKUPS[table]["key"] if c not in LOOKUPS[table]["cluster"]]


def write_lookup(df: DataFrame, path: str, table: str) -> None:
    write_clustered(df, path, LOOKUPS[table]["cluster"], _sort(table), parts=PARTS)


def read_lookup(spark: SparkSession, path: str, table: str, key: tuple | None = None) -> DataFrame:
    """A stored lookup table, or only the rows of one partition ``key``, read from the part that holds it."""
    schema = LOOKUPS[table]["schema"]
    rows = spark.read.schema(T.StructType([*schema, T.StructField("part", T.IntegerType())])).parquet(path)
    if key is not None:
        values = [F.lit(v).cast(schema[c].dataType) for c, v in zip(LOOKUPS[table]["cluster"], key)]
        rows = rows.where(F.col("part") == key_part(values, PARTS))
        for column, value in zip(LOOKUPS[table]["cluster"], values):
            rows = rows.where(F.col(column).eqNullSafe(value))
    return rows.select(*schema.names)


def run_lookup_load(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Consolidate rows with an artist into one quoted CSV, then fill the three lookups.

    ``events`` holds the export's rows as text with their file and line.
    Every field is quoted, so a missing value is written, and read back, as
    ``''``.  Returns the consolidated CSV read back.
    """
    kept = played_rows(events)
    write_csv_quoted(kept.select(*CONSOLIDATED_EVENT_FIELDS), f"{out}/event_datafile")
    consolidated = read_csv_quoted(spark, f"{out}/event_datafile", CONSOLIDATED_EVENT_FIELDS)
    for table in LOOKUPS:
        write_lookup(last_write_wins(lookup_rows(events, table), table), f"{out}/{table}", table)
    return consolidated


def run_lookup_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """``run_lookup_load`` over every event-export CSV file at any depth under ``folder``."""
    return run_lookup_load(spark, read_csv_event_records(spark, folder, "csv"), out)


def run_lookup_incremental(spark: SparkSession, events: DataFrame, out: str, files: list[str] | None = None) -> DataFrame:
    """Merge the export's new CSV files into the stored lookups, in name order.

    A later file's row replaces that of an earlier one, whichever run brought
    it.  The files of a run are merged together: their last row per key is
    written into the parts that it belongs to, and all other parts stay as
    they are.  The run is then marked as done; one that stopped before is
    repeated, which changes nothing that it had merged.  Without ``files``,
    every file not yet merged is loaded.  Returns the final session/item lookup.
    """
    markers = storage.commits(spark, out)
    if files is None:
        applied = {name for _, run in markers for name in run["files"]}
        files = [r[0] for r in events.select("csv_file").distinct().collect() if r[0] not in applied]
    if files:
        batch = events.where(F.col("csv_file").isin(files))
        for table, spec in LOOKUPS.items():
            merge_rows(last_write_wins(lookup_rows(batch, table), table), f"{out}/{table}", spec["cluster"], _sort(table), PARTS)
        number = (markers[-1][0] if markers else 0) + 1
        storage.mark_commit(spark, out, number, {"run": str(number), "files": sorted(files)})
    return read_lookup(spark, f"{out}/session_item", "session_item")
