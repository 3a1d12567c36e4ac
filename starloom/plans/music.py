"""Inputs shared by the four music stars: the typed catalog and the typed log.

The stars differ on purpose (which plays match, which user row wins, how
time is keyed), so each has its own module; they share these inputs and the
operators in ``starloom.operators``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.landed import read_log_records, read_song_records
from starloom.sources.staging import stage_activity_log, stage_song_catalog


@dataclass
class MusicSources:
    """Typed song catalog and activity log."""

    catalog: DataFrame
    log: DataFrame


def load_music_sources(spark: SparkSession, catalog_path: str, log_path: str, source_format: str = "landed") -> MusicSources:
    """The typed catalog and log, from landed tables or (``json``) from folders of their source files."""
    return MusicSources(
        catalog=stage_song_catalog(read_song_records(spark, catalog_path, source_format)),
        log=stage_activity_log(read_log_records(spark, log_path, source_format)),
    )
