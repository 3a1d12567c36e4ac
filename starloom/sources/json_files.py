"""Line-delimited JSON sources: song-catalog trees and activity-log files.

Records are read as text and each line is parsed into a string map whose
keys are lower-cased, so fields bind to the declared columns by
case-insensitive name, missing keys give null, extra keys are ignored, and
text such as ``"7"`` still types as a number.  Each record keeps the file it
came from and its position in that file, computed from the scan (file,
split offset, row order inside the split) without one task per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas, storage
from starloom.operators.keys import sequence_numbers


def relative_path(spark: SparkSession, root: str | None) -> Column:
    """The path of the file a row came from, relative to ``root`` if that is given."""
    path = F.col("_metadata.file_path")
    if not root:
        return path
    prefix = storage.qualified(spark, root).rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)


def read_json_lines(spark: SparkSession, paths, root: str | None = None, recursive: bool = True) -> DataFrame:
    """Every non-blank line of the ``*.json`` files under ``paths`` with its file and 0-based position."""
    reader = spark.read.option("pathGlobFilter", "*.json")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    raw = reader.text(paths).select(
        "value", relative_path(spark, root).alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    lines = raw.where(F.trim(F.col("value")) != F.lit(""))
    numbered = sequence_numbers(lines, "position", [F.col("_seq").asc()], [F.col("_block")], start=0, within=["file"])
    return numbered.drop("_block", "_seq")


def bind_fields(lines: DataFrame, fields: T.StructType, value: str = "value") -> list:
    """Columns of ``fields`` taken from each JSON line by case-insensitive key, cast to their types."""
    parsed = F.transform_keys(F.from_json(F.col(value), T.MapType(T.StringType(), T.StringType())),
                              lambda k, v: F.lower(k))
    out = []
    for f in fields.fields:
        text = F.element_at(parsed, F.lit(f.name.lower()))
        typed = text if isinstance(f.dataType, T.StringType) else F.nullif(text, F.lit("")).cast(f.dataType)
        out.append(typed.alias(f.name))
    return out


def land_song_files(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Song-catalog JSON files at any depth under ``root`` as landed catalog records; paths are relative to ``base`` or ``root``."""
    lines = read_json_lines(spark, root, base or root)
    return lines.select(
        F.col("file").alias("file_path"), F.col("position").cast("int").alias("record_no"),
        *bind_fields(lines, schemas.SONG_JSON_FIELDS)).select(*schemas.SONG_RECORDS.names)


def land_log_files(spark: SparkSession, paths, root: str | None = None) -> DataFrame:
    """Activity-log JSON files (a folder, file, glob or list of files) as landed log records."""
    lines = read_json_lines(spark, paths, root, recursive=isinstance(paths, str) and not any(ch in paths for ch in "*?["))
    return lines.select(
        F.col("file").alias("log_file"), F.col("position").alias("line_no"),
        *bind_fields(lines, schemas.LOG_JSON_FIELDS)).select(*schemas.LOG_RECORDS.names)


def first_song_records(spark: SparkSession, root: str) -> DataFrame:
    """Only the first record of every song file under ``root`` (a file is read whole; song files are small)."""
    files = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
             .text(root, wholetext=True)
             .select(F.col("value"), relative_path(spark, root).alias("file_path")))
    first = files.select("file_path", F.substring_index(F.ltrim(F.col("value")), "\n", 1).alias("value"))
    return first.select("file_path", F.lit(0).alias("record_no"), *bind_fields(first, schemas.SONG_JSON_FIELDS))


def infer_json_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` record at any depth under ``root``, with inferred types (for exploration)."""
    return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").json(root)
