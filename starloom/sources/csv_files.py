"""CSV sources: typed positional staging and the event-export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.operators.keys import sequence_numbers
from starloom.sources.json_files import relative_path

_SPARE = "_beyond_last_column"


def _read_text_columns(spark: SparkSession, paths, names: list[str], recursive: bool = True) -> DataFrame:
    fields = [T.StructField(n, T.StringType()) for n in names] + [T.StructField(_SPARE, T.StringType())]
    reader = (spark.read.schema(T.StructType(fields)).option("header", True).option("mode", "PERMISSIVE")
              .option("quote", '"').option("escape", '"').option("enforceSchema", True)
              .option("multiLine", True)  # a quoted field may hold line breaks
              .option("pathGlobFilter", "*.csv"))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.csv(paths)


def stage_csv(spark: SparkSession, paths, schema: T.StructType, file_col: str | None = None, base: str | None = None) -> DataFrame:
    """Typed positional load of CSV files with a header.

    Columns bind by position, the header is skipped, short rows are padded
    with nulls, and a row with more fields than declared, or a value that
    does not type, fails the job.  Empty fields of typed columns are null.
    ``file_col`` adds each row's file, relative to ``base``, or to ``paths`` if that is one folder.
    """
    raw = _read_text_columns(spark, paths, schema.names)
    too_long = F.col(_SPARE).isNotNull()
    cols = []
    for f in schema.fields:
        text = F.col(f.name)
        typed = text if isinstance(f.dataType, T.StringType) else F.nullif(text, F.lit("")).cast(f.dataType)
        cols.append(F.when(too_long, F.raise_error(F.concat(F.lit("CSV row has more fields than declared in "),
                                                             F.col("_metadata.file_path"))).cast(f.dataType))
                    .otherwise(typed).alias(f.name))
    if file_col:
        cols.append(relative_path(spark, base or (paths if isinstance(paths, str) else None)).alias(file_col))
    return raw.select(*cols)


def scan_event_csv_folder(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Every event-export CSV file at any depth under ``root`` as landed text records.

    Each row keeps its file (relative to ``base`` or ``root``) and its line number, 1
    being the first line after the header.  Missing values are ``''``.
    """
    raw = _read_text_columns(spark, root, schemas.CSV_EVENT_FIELDS).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.CSV_EVENT_FIELDS],
        relative_path(spark, base or root).alias("csv_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    numbered = sequence_numbers(raw, "line_no", [F.col("_seq").asc()], [F.col("_block")], start=1, within=["csv_file"])
    return numbered.select(*schemas.CSV_EVENT_RECORDS.names)
