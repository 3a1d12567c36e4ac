"""Row filters shared by the star builders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import first_per_key

PLAY_PAGE = "NextSong"


def plays(log: DataFrame, page: str = "page") -> DataFrame:
    """Log rows that record a song play (page exactly ``NextSong``)."""
    return log.where(F.col(page) == F.lit(PLAY_PAGE))


def delete_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove rows where any of ``cols`` is null."""
    return df.dropna(how="any", subset=cols)


def first_record_per_file(records: DataFrame, file_col: str = "file_path", order_col: str = "record_no") -> DataFrame:
    """Each file's record with the smallest position, all columns kept."""
    return first_per_key(records, [file_col], [F.col(order_col).asc()])
