"""Joins used to build facts and resolve dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def catalog_match(plays: DataFrame, catalog: DataFrame, how: str = "inner", whole_seconds: bool = False) -> DataFrame:
    """Pair plays with catalog rows equal on title, artist name and length.

    ``plays`` carries ``song``, ``artist`` and ``length``; ``catalog`` carries
    ``title``, ``artist_name`` and ``duration``.  Nulls never match, and a
    play matching k catalog rows gives k rows.  With ``whole_seconds`` both
    lengths are first rounded half up to whole seconds.  A hot song becomes
    one hot join key; adaptive execution splits that partition.
    """
    if whole_seconds:
        left_len = F.col("length").cast("decimal(18,0)")
        right_len = F.col("duration").cast("decimal(18,0)")
        plays = plays.withColumn("_len", left_len)
        catalog = catalog.withColumn("_dur", right_len)
        cond = [plays["song"] == catalog["title"], plays["artist"] == catalog["artist_name"],
                plays["_len"] == catalog["_dur"]]
        return plays.join(catalog, cond, how).drop("_len", "_dur")
    cond = [plays["song"] == catalog["title"], plays["artist"] == catalog["artist_name"],
            plays["length"] == catalog["duration"]]
    return plays.join(catalog, cond, how)


def lowest_id_per_match_key(lookup: DataFrame, id_col: str, carry: list[str]) -> DataFrame:
    """Reduce a song lookup to one row per (title, artist_name, duration): the lowest ``id_col``.

    After this, joining plays to the lookup can never multiply them.
    """
    best = F.min(F.struct(F.col(id_col), *[F.col(c) for c in carry])).alias("_best")
    return (
        lookup.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
        .groupBy("title", "artist_name", "duration")
        .agg(best)
        .select("title", "artist_name", "duration", *[F.col(f"_best.{c}").alias(c) for c in [id_col, *carry]])
    )


def new_members(rows: DataFrame, dim: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key the dimension does not hold yet."""
    return rows.join(dim.select(*key), key, "left_anti")
