"""Text and labelling functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_to_number(text, type_name: str) -> Column:
    """Text to a number of ``type_name``; ``''`` and null give null, bad text raises."""
    return F.nullif(_c(text), F.lit("")).cast(type_name)


def blank_to_unknown(text) -> Column:
    """Null and ``''`` become ``Unknown``; other values are kept exactly."""
    return F.coalesce(F.nullif(_c(text), F.lit("")), F.lit(UNKNOWN))


def split_category(code) -> list[Column]:
    """A dotted category code's first three levels as category, sub_cat1, sub_cat2.

    A missing level is ``''``.  The code ``Unknown`` gives ``Unknown, NA, NA``.
    """
    code = _c(code)
    unknown = code == F.lit(UNKNOWN)
    part = lambda i, dflt: F.when(unknown, F.lit(dflt)).otherwise(F.split_part(code, F.lit("."), F.lit(i)))
    return [part(1, UNKNOWN).alias("category"), part(2, "NA").alias("sub_cat1"), part(3, "NA").alias("sub_cat2")]


def full_name(first, last) -> Column:
    """First name, one space, last name; null if either is null."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def subscription_label(level) -> Column:
    """``Yes`` for the paid level, ``No`` otherwise (null included)."""
    return F.when(_c(level) == F.lit("paid"), F.lit("Yes")).otherwise(F.lit("No"))


def play_hash(session, start_time) -> Column:
    """Lower-case MD5 hex of the session id text directly followed by the second as text."""
    return F.md5(F.concat(_c(session).cast("string"), F.date_format(_c(start_time), "yyyy-MM-dd HH:mm:ss")))
