"""Landed source records.

A landed table holds one row per source record exactly as read, before
typing, together with the file it came from and its position in that file
(``file_path``/``record_no``, ``log_file``/``line_no``, ``csv_file``/
``line_no``, ``source_file``).  Reading uses the declared schema, so nothing
is inferred and only the columns a plan uses are scanned.

Each reader also takes a folder of the source files themselves (``fmt`` json
or csv).  These are scanned once and landed in the shared work folder, so the
steps of a job never parse them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom import schemas
from starloom.session import new_work_dir
from starloom.sources.csv_files import scan_event_csv_folder, stage_csv
from starloom.sources.json_files import land_log_files, land_song_files

FEED_SCHEMAS = {
    "multi": schemas.SHOP_BEHAVIOR_RECORDS,
    "electronics": schemas.SHOP_ELECTRONICS_RECORDS,
    "jewelry": schemas.SHOP_JEWELRY_RECORDS,
}


def _records(spark: SparkSession, path: str, schema: T.StructType, fmt: str, files: str, scan: Callable[[], DataFrame]) -> DataFrame:
    """The landed table at ``path``, or what ``scan`` reads if ``fmt`` is the ``files`` format."""
    if fmt not in ("landed", files):
        raise ValueError(f"unsupported source format {fmt!r}; use landed or {files}")
    if fmt == files:
        path = new_work_dir(spark, "landed")
        scan().write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_song_records(spark: SparkSession, path: str, fmt: str = "landed") -> DataFrame:
    return _records(spark, path, schemas.SONG_RECORDS, fmt, "json", lambda: land_song_files(spark, path))


def read_log_records(spark: SparkSession, path: str, fmt: str = "landed") -> DataFrame:
    return _records(spark, path, schemas.LOG_RECORDS, fmt, "json", lambda: land_log_files(spark, path, path))


def read_csv_event_records(spark: SparkSession, path: str, fmt: str = "landed") -> DataFrame:
    return _records(spark, path, schemas.CSV_EVENT_RECORDS, fmt, "csv", lambda: scan_event_csv_folder(spark, path))


def read_shop_feed(spark: SparkSession, path: str, feed: str, fmt: str = "landed") -> DataFrame:
    schema = FEED_SCHEMAS[feed]
    fields = T.StructType([f for f in schema.fields if f.name != "source_file"])
    return _records(spark, path, schema, fmt, "csv", lambda: stage_csv(spark, path, fields, file_col="source_file"))


def read_shop_feeds(spark: SparkSession, behavior: str, electronics: str, jewelry: str, fmt: str = "landed") -> dict[str, DataFrame]:
    """The three shop feeds by feed name: multi, electronics, jewelry."""
    return {
        "multi": read_shop_feed(spark, behavior, "multi", fmt),
        "electronics": read_shop_feed(spark, electronics, "electronics", fmt),
        "jewelry": read_shop_feed(spark, jewelry, "jewelry", fmt),
    }
