"""Entry points over a folder of landed tables.

Each function takes a session and a folder holding the landed tables
(``song_files``, ``listen_events``, ``csv_event_rows``, ``shop_behavior``,
``shop_electronics``, ``shop_jewelry``, each as ``<name>.parquet``) and
returns the job's result as a DataFrame.  Jobs that store tables write them
to a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``)
and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import gate
from starloom.plans import daily, erasure, lake, level_history, listening, lookup, shop, upsert, warehouse
from starloom.plans.music import MusicSources, load_music_sources
from starloom.session import new_work_dir, prepare
from starloom.sources.landed import read_csv_event_records, read_log_records, read_song_records
from starloom.sources import staging


def _path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def _music(spark: SparkSession, tables: str) -> MusicSources:
    prepare(spark)
    return load_music_sources(spark, _path(tables, "song_files"), _path(tables, "listen_events"))


def _catalog(spark, tables):
    prepare(spark)
    return staging.stage_song_catalog(read_song_records(spark, _path(tables, "song_files")))


def _log(spark, tables):
    prepare(spark)
    return staging.stage_activity_log(read_log_records(spark, _path(tables, "listen_events")))


def _events(spark, tables):
    prepare(spark)
    return read_csv_event_records(spark, _path(tables, "csv_event_rows"))


def _feeds(spark, tables):
    prepare(spark)
    return shop.read_feeds(spark, _path(tables, "shop_behavior"), _path(tables, "shop_electronics"),
                           _path(tables, "shop_jewelry"))


# --- staging --------------------------------------------------------------------

def stage_activity_log(spark: SparkSession, tables: str) -> DataFrame:
    return _log(spark, tables)


def stage_song_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return _catalog(spark, tables)


def first_record_per_file(spark: SparkSession, tables: str) -> DataFrame:
    from starloom.operators.filters import first_record_per_file as first

    prepare(spark)
    rows = read_song_records(spark, _path(tables, "song_files"))
    return first(rows).select("file_path", "song_id", "artist_id", "artist_name", "artist_location",
                              "artist_latitude", "artist_longitude", "title", "duration", "year")


def stage_shop_feeds(spark: SparkSession, tables: str) -> DataFrame:
    return staging.stage_shop_feeds(_feeds(spark, tables)).select(*staging.SHOP_COLUMNS)


# --- upsert star ----------------------------------------------------------------------

def _upsert_star(spark, tables):
    src = _music(spark, tables)
    return upsert.build_upsert_star(src.catalog, src.log)


def upsert_songs(spark: SparkSession, tables: str) -> DataFrame:
    return upsert.upsert_songs(_catalog(spark, tables))


def upsert_artists(spark: SparkSession, tables: str) -> DataFrame:
    return upsert.upsert_artists(_catalog(spark, tables))


def upsert_users(spark: SparkSession, tables: str) -> DataFrame:
    return upsert.upsert_users(_log(spark, tables))


def upsert_time(spark: SparkSession, tables: str) -> DataFrame:
    return upsert.upsert_time(_log(spark, tables))


def upsert_songplays(spark: SparkSession, tables: str) -> DataFrame:
    return _upsert_star(spark, tables)["songplays"]


def check_foreign_keys(spark: SparkSession, tables: str) -> DataFrame:
    return upsert.foreign_key_checks(_upsert_star(spark, tables))


def songs_by_user(spark: SparkSession, tables: str) -> DataFrame:
    return upsert.songs_by_user(_upsert_star(spark, tables))


def music_upsert_load(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    out = new_work_dir(spark, "upsert")
    return upsert.run_upsert_load(spark, _path(tables, "song_files"), _path(tables, "listen_events"), out)


def music_upsert_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the log file by file, stop after half of the files, restart and finish; return users."""
    prepare(spark)
    out = new_work_dir(spark, "upsert-restart")
    songs, logs = _path(tables, "song_files"), _path(tables, "listen_events")
    files = read_log_records(spark, logs).select("log_file").distinct().count()
    upsert.run_upsert_load(spark, songs, logs, out, per_file=True, max_files=files // 2)
    upsert.run_upsert_load(spark, songs, logs, out, per_file=True)
    return upsert.read_upsert_star(spark, out)["users"]


def reset_star_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Drop and recreate the upsert star's tables from the schema list, fill them, and count rows."""
    from starloom.operators.loads import conform, reset_tables
    from starloom.schemas import UPSERT_STAR

    prepare(spark)
    out = new_work_dir(spark, "reset")
    made = reset_tables(spark, "music_upsert", UPSERT_STAR, out, drop=True)
    star = _upsert_star(spark, tables)
    for s in UPSERT_STAR:
        conform(star[s.name], s.schema).write.insertInto(f"music_upsert.{s.name}", overwrite=True)
    counts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"),
                                                                                 "row_count") for t in made]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# --- warehouse star ----------------------------------------------------------------

def _warehouse_star(spark, tables):
    # The reports never read the fact's sequence key, so it is not assigned here.
    return warehouse.build_warehouse_star(_music(spark, tables), numbered=False)


def warehouse_songs(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse.warehouse_songs(_catalog(spark, tables))


def warehouse_artists(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse.warehouse_artists(_catalog(spark, tables))


def warehouse_users(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse.warehouse_users(_log(spark, tables))


def warehouse_time(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse.warehouse_time(_log(spark, tables))


def warehouse_songplays(spark: SparkSession, tables: str) -> DataFrame:
    src = _music(spark, tables)
    return warehouse.warehouse_songplays(src.log, src.catalog)


def recent_plays(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse.recent_plays(_warehouse_star(spark, tables))


def top_songs_by_listeners(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse.top_songs_by_listeners(_warehouse_star(spark, tables))


def top_listeners(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse.top_listeners(_warehouse_star(spark, tables))


def monthly_top_songs(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse.monthly_top_songs(_warehouse_star(spark, tables))


def listener_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse.listener_sessions(_log(spark, tables))


def catalog_gaps(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return listening.catalog_gaps(read_log_records(spark, _path(tables, "listen_events")),
                                  read_song_records(spark, _path(tables, "song_files")))


def listener_retention(spark: SparkSession, tables: str) -> DataFrame:
    return listening.listener_retention(_log(spark, tables))


def music_warehouse_load(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    out = new_work_dir(spark, "warehouse")
    return warehouse.run_warehouse_load(spark, _path(tables, "song_files"), _path(tables, "listen_events"), out)


# --- lake star ---------------------------------------------------------------------

def _lake_roundtrip(spark, df: DataFrame, name: str) -> DataFrame:
    out = new_work_dir(spark, f"lake-{name}")
    lake.write_lake_table(df, out, name)
    return lake.read_lake_table(spark, out, name)


def lake_songs(spark: SparkSession, tables: str) -> DataFrame:
    return _lake_roundtrip(spark, lake.lake_songs(_catalog(spark, tables)), "songs")


def lake_artists(spark: SparkSession, tables: str) -> DataFrame:
    return lake.lake_artists(_catalog(spark, tables))


def lake_users(spark: SparkSession, tables: str) -> DataFrame:
    return lake.lake_users(_log(spark, tables))


def lake_time(spark: SparkSession, tables: str) -> DataFrame:
    return _lake_roundtrip(spark, lake.lake_time(_log(spark, tables)), "time")


def music_lake_load(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    out = new_work_dir(spark, "lake")
    return lake.run_lake_load(spark, _path(tables, "song_files"), _path(tables, "listen_events"), out)


def erase_listeners(spark: SparkSession, tables: str, user_ids: list[str] | None = None) -> DataFrame:
    """Store the log, load the lake from it, then erase listeners (default: who cancelled) from both; the plays left."""
    prepare(spark)
    root = new_work_dir(spark, "erasure")
    records = read_log_records(spark, _path(tables, "listen_events"))
    erasure.store_log(records, f"{root}/log")
    lake.run_lake_load(spark, _path(tables, "song_files"), f"{root}/log", f"{root}/lake")
    users = erasure.cancelled_listeners(records) if user_ids is None else spark.createDataFrame([(u,) for u in user_ids], "userId string")
    erasure.erase_listeners(spark, users, f"{root}/log", f"{root}/lake")
    return lake.read_lake_table(spark, f"{root}/lake", "songplays")


# --- daily star ----------------------------------------------------------------------

def _daily_star(spark, tables):
    return daily.build_daily_star(_music(spark, tables))


def daily_songs(spark: SparkSession, tables: str) -> DataFrame:
    return daily.daily_songs(_catalog(spark, tables))


def daily_artists(spark: SparkSession, tables: str) -> DataFrame:
    return daily.daily_artists(_catalog(spark, tables))


def daily_users(spark: SparkSession, tables: str) -> DataFrame:
    return daily.daily_users(_log(spark, tables))


def daily_songplays(spark: SparkSession, tables: str) -> DataFrame:
    src = _music(spark, tables)
    return daily.daily_songplays(src.log, src.catalog)


def daily_time(spark: SparkSession, tables: str) -> DataFrame:
    src = _music(spark, tables)
    return daily.daily_time(daily.daily_songplays(src.log, src.catalog))


def check_dimension_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The daily star's dimension checks; raises ``CheckFailed`` if one did not pass."""
    return gate(daily.dimension_checks(_daily_star(spark, tables)))


def check_star_constraints(spark: SparkSession, tables: str) -> DataFrame:
    return daily.star_constraints(_daily_star(spark, tables))


def music_daily_load(spark: SparkSession, tables: str, run_date: str = "2024-02-15") -> DataFrame:
    prepare(spark)
    out = new_work_dir(spark, "daily")
    return daily.run_daily_load(spark, _path(tables, "listen_events"), _path(tables, "song_files"), run_date, out)


def music_daily_backfill(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    out = new_work_dir(spark, "daily-backfill")
    return daily.run_daily_backfill(spark, _path(tables, "listen_events"), _path(tables, "song_files"), out)


# --- lookup tables -------------------------------------------------------------------

def _stored_lookup(spark: SparkSession, tables: str, table: str) -> str:
    """Store one lookup table; its folder."""
    path = new_work_dir(spark, f"lookup-{table}")
    lookup.write_lookup(lookup.last_write_wins(lookup.lookup_rows(_events(spark, tables), table), table), path, table)
    return path


def session_item_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return lookup.read_lookup(spark, _stored_lookup(spark, tables, "session_item"), "session_item")


def user_session_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return lookup.read_lookup(spark, _stored_lookup(spark, tables, "user_session"), "user_session")


def song_user_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return lookup.read_lookup(spark, _stored_lookup(spark, tables, "song_user"), "song_user")


def song_at_position(spark: SparkSession, tables: str, session_id: int | None = None, item: int | None = None) -> DataFrame:
    """What played at one session position; by default the smallest session's smallest item."""
    path = _stored_lookup(spark, tables, "session_item")
    if session_id is None:
        session_id = lookup.read_lookup(spark, path, "session_item").agg(F.min("session_id")).first()[0]
    return lookup.song_at_position(lookup.read_lookup(spark, path, "session_item", (session_id,)), session_id, item)


def session_playlist(spark: SparkSession, tables: str, user_id: int | None = None, session_id: int | None = None) -> DataFrame:
    """What one user played in one session; by default the longest playlist."""
    path = _stored_lookup(spark, tables, "user_session")
    if user_id is None or session_id is None:
        user_id, session_id = lookup.busiest_session(lookup.read_lookup(spark, path, "user_session"))
    return lookup.session_playlist(lookup.read_lookup(spark, path, "user_session", (user_id, session_id)), user_id, session_id)


def song_listeners(spark: SparkSession, tables: str, title: str = "Glass Harbor Lights") -> DataFrame:
    """Who played one title."""
    path = _stored_lookup(spark, tables, "song_user")
    return lookup.song_listeners(lookup.read_lookup(spark, path, "song_user", (title,)), title)


def music_lookup_load(spark: SparkSession, tables: str) -> DataFrame:
    out = new_work_dir(spark, "lookup")
    return lookup.run_lookup_load(spark, _events(spark, tables), out)


def lookup_incremental_load(spark: SparkSession, tables: str) -> DataFrame:
    out = new_work_dir(spark, "lookup-incremental")
    return lookup.run_lookup_incremental(spark, _events(spark, tables), out)


def songs_played_next(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    prepare(spark)
    return listening.songs_played_next(read_log_records(spark, _path(tables, "listen_events")), k)


def peak_listening(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return listening.peak_listening(read_log_records(spark, _path(tables, "listen_events")))


def listener_level_history(spark: SparkSession, tables: str, single_days: int = 3) -> DataFrame:
    """Subscription periods per listener: a first run takes the backlog, then one run per log date, the last one twice."""
    out = new_work_dir(spark, "level-history")
    log = _log(spark, tables)
    dates = daily.log_dates(log)
    backlog = max(1, len(dates) - single_days)
    for run in [dates[:backlog], *[[d] for d in dates[backlog:]], dates[-1:]]:
        if run:
            level_history.apply_log_dates(log, run, out)
    return level_history.read_history(spark, out)


# --- shop star -------------------------------------------------------------------------

def _shop_star(spark, tables):
    return shop.build_shop_star(shop.staged(_feeds(spark, tables)))


def _shop_activity(spark, tables):
    return shop.distinct_activity(shop.staged(_feeds(spark, tables)))


def shop_cleanup(spark: SparkSession, tables: str) -> DataFrame:
    return shop.cleanup_report(shop.staged(_feeds(spark, tables)))


def split_category_codes(spark: SparkSession, tables: str) -> DataFrame:
    return shop.category_split(shop.staged(_feeds(spark, tables)))


def shop_product_dim(spark: SparkSession, tables: str) -> DataFrame:
    return _shop_star(spark, tables)["dim_product"]


def shop_brand_dim(spark: SparkSession, tables: str) -> DataFrame:
    return _shop_star(spark, tables)["dim_brand"]


def shop_time_dim(spark: SparkSession, tables: str) -> DataFrame:
    return _shop_star(spark, tables)["dim_time"]


def shop_activity_fact(spark: SparkSession, tables: str) -> DataFrame:
    return _shop_star(spark, tables)["fact"]


def check_staging_not_empty(spark: SparkSession, tables: str) -> DataFrame:
    return shop.not_empty_checks(shop.staged(_feeds(spark, tables)))


def check_shop_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    rows = shop.staged(_feeds(spark, tables))
    star = shop.build_shop_star(rows)
    return shop.reconciliation(rows, star["dim_product"], star["dim_brand"])


def top_brands(spark: SparkSession, tables: str) -> DataFrame:
    return shop.top_brands(_shop_activity(spark, tables))


def viewed_never_bought(spark: SparkSession, tables: str) -> DataFrame:
    return shop.viewed_never_bought(_shop_activity(spark, tables))


def top_viewed_products(spark: SparkSession, tables: str) -> DataFrame:
    return shop.top_viewed_products(_shop_activity(spark, tables))


def shop_conversion_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return shop.conversion_funnel(_shop_activity(spark, tables))


def shop_abandoned_carts(spark: SparkSession, tables: str) -> DataFrame:
    return shop.abandoned_carts(staging.stage_shop_feed(_feeds(spark, tables)["multi"], "multi"))


def shop_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    feeds = _feeds(spark, tables)
    return shop.bought_together(staging.stage_shop_feeds({f: feeds[f] for f in shop.PURCHASE_FEEDS}))


def shop_revenue_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every month batch in calendar order, the last one twice; return the stored revenue."""
    out = new_work_dir(spark, "shop-revenue")
    rows = shop.staged(_feeds(spark, tables))
    batches = shop.batch_order([r[0] for r in rows.select("batch_id").distinct().collect()])
    for batch in batches + batches[-1:]:
        shop.refresh_revenue(rows, batch, out)
    return shop.read_revenue(spark, out)


def shop_monthly_load(spark: SparkSession, tables: str, batch: str = "2024-Feb") -> DataFrame:
    out = new_work_dir(spark, "shop")
    return shop.run_shop_monthly_load(spark, _feeds(spark, tables), batch, out)


def shop_two_batch_load(spark: SparkSession, tables: str) -> DataFrame:
    out = new_work_dir(spark, "shop-batches")
    shop.run_shop_all_batches(spark, _feeds(spark, tables), out)
    return shop.brand_history(spark, out)
