"""Per-key selection and top-k ranking.

``first_per_key`` is written as ``row_number() == 1`` so that Spark plans a
partial ``WindowGroupLimit`` before the shuffle: every map task keeps only
its best row per key, so a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list, order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (a total order makes it deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: list, newest: str, ties: list[str]) -> DataFrame:
    """One row per key from its greatest ``newest``; ties go to the smallest ``ties``, nulls first."""
    return first_per_key(df, keys, [F.col(newest).desc()] + [F.col(c).asc_nulls_first() for c in ties])


def top_k(df: DataFrame, measure: str, k: int, ties: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties ascending by ``ties``, nulls first.

    Spark plans this as ``TakeOrderedAndProject``: each task keeps its own
    top ``k`` and only those reach the final merge.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_first() for c in ties]).limit(k)


def top_k_per_group(df: DataFrame, groups: list[str], measure: str, k: int, ties: list[str],
                    rank: str = "rank") -> DataFrame:
    """The top ``k`` rows of every group, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_first() for c in ties])
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
