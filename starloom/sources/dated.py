"""Staging the log files of one run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.sources.landed import read_log_records
from starloom.sources.staging import stage_activity_log

# Date named in a log file name such as log_data/2024/1/2024-01-05-events-c000.json.
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})-events"


def file_date(col: str) -> Column:
    """The date a log file's name carries, or null."""
    return F.to_date(F.nullif(F.regexp_extract(F.col(col), FILE_DATE_PATTERN, 1), F.lit("")))


def render_template(template: str, day: dt.date) -> str:
    """Fill ``{year}``, ``{month}`` (not zero-padded), ``{day}`` and ``{date}`` (yyyy-MM-dd)."""
    return template.format(year=day.year, month=day.month, day=day.day, date=day.isoformat())


def store_dated_log(records: DataFrame, path: str) -> None:
    """Keep landed log records by the date in their file's name, so a daily job lists and reads its own date alone.

    Storing files of some dates again replaces these dates.
    """
    dated = records.select(*schemas.LOG_RECORDS.names, file_date("log_file").alias("file_date"))
    dated.hint("rebalance", "file_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(path)


def read_dated_log(spark: SparkSession, path: str) -> DataFrame:
    """Landed log records kept by ``file_date``."""
    return spark.read.schema(T.StructType([*schemas.LOG_RECORDS, T.StructField("file_date", T.DateType())])).parquet(path)


def stage_dated_log(spark: SparkSession, template: str, day: dt.date, fmt: str = "landed") -> DataFrame:
    """Typed log records of the files named for ``day``.

    ``landed``: ``template`` is a landed log table and rows are chosen by the
    date in ``log_file``.  ``dated``: it is a log kept by ``store_dated_log``.  ``json``: ``template`` is rendered to the day's
    file path or glob and the files are read with the declared fields.
    ``csv``: the rendered folder holds event-export CSV files, read by
    position.  Other formats raise.
    """
    if fmt == "landed":
        records = read_log_records(spark, template).where(file_date("log_file") == F.lit(day))
        return stage_activity_log(records)
    if fmt == "dated":
        return stage_activity_log(read_dated_log(spark, template).where(F.col("file_date") == F.lit(day)))
    if fmt == "json":
        from starloom.sources.json_files import land_log_files

        return stage_activity_log(land_log_files(spark, render_template(template, day)))
    if fmt == "csv":
        from starloom.sources.csv_files import scan_event_csv_folder

        return stage_activity_log(export_as_log(scan_event_csv_folder(spark, render_template(template, day))))
    raise ValueError(f"unsupported log format {fmt!r}; use landed, dated, json or csv")


def export_as_log(records: DataFrame) -> DataFrame:
    """Event-export CSV records (all text, ``''`` for missing) in the landed log layout."""
    number = lambda c, t: F.nullif(F.col(c), F.lit("")).cast(t)
    text = lambda c: F.nullif(F.col(c), F.lit(""))
    return records.select(
        F.col("csv_file").alias("log_file"), "line_no", text("artist").alias("artist"), "auth",
        text("firstName").alias("firstName"), text("gender").alias("gender"),
        number("itemInSession", "bigint").alias("itemInSession"), text("lastName").alias("lastName"),
        number("length", "double").alias("length"), "level", text("location").alias("location"), "method", "page",
        number("registration", "double").alias("registration"), number("sessionId", "bigint").alias("sessionId"),
        text("song").alias("song"), number("status", "bigint").alias("status"), number("ts", "bigint").alias("ts"),
        F.lit(None).cast("string").alias("userAgent"), F.col("userId"))
