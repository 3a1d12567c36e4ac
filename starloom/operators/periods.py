"""Dated periods: how long each value of an attribute held, built from single observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changes(rows: DataFrame, within: list[str], at: str, value: str) -> DataFrame:
    """Rows whose value differs from the one before; the first row of each group always stays."""
    order = Window.partitionBy(*within).orderBy(at)
    marked = rows.withColumn("_first", F.row_number().over(order) == 1).withColumn("_before", F.lag(value).over(order))
    return marked.where(F.col("_first") | ~F.col(value).eqNullSafe(F.col("_before"))).drop("_first", "_before")


def dated_periods(observed: DataFrame, key: str, at: str, value: str, block: Column) -> DataFrame:
    """One row per stretch of equal values: ``key``, ``value``, ``valid_from``, ``valid_to`` and ``is_current``.

    Of several values at one moment the smallest counts.  ``block`` groups
    neighbouring moments (a day, say): each block first shrinks to its
    changes, so a key with very many observations never sorts in one task.
    """
    moments = observed.groupBy(key, at).agg(F.min(value).alias(value)).withColumn("_block", block)
    changes = _changes(_changes(moments, [key, "_block"], at, value), [key], at, value)
    following = F.lead(at).over(Window.partitionBy(key).orderBy(at))
    return changes.select(key, value, F.col(at).alias("valid_from"), following.alias("valid_to"), following.isNull().alias("is_current"))
