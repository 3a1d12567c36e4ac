"""Time functions.

Every function here yields UTC wall-clock values whatever the session time
zone: epoch milliseconds are added to the epoch as a ``timestamp_ntz``, so no
zone conversion ever happens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz``, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _c(ms), F.expr(_EPOCH))


def epoch_ms_to_second(ms) -> Column:
    """Epoch milliseconds cut down to the whole second, as a UTC ``timestamp_ntz``."""
    ms = _c(ms)
    seconds = ((ms - F.pmod(ms, F.lit(1000))) / 1000).cast("long")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def epoch_ms_to_text(ms) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    return F.date_format(epoch_ms_to_second(ms), "yyyy-MM-dd HH:mm:ss")


def parse_utc_text(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss UTC`` text to a ``timestamp_ntz`` of whole seconds."""
    return F.to_timestamp_ntz(F.regexp_replace(_c(text), r"\s*UTC$", ""), F.lit("yyyy-MM-dd HH:mm:ss"))


def time_key(ts) -> Column:
    """The second of ``ts`` as the 14-digit number yyyyMMddHHmmss."""
    ts = _c(ts)
    return (
        F.year(ts).cast("long") * 10_000_000_000
        + F.month(ts).cast("long") * 100_000_000
        + F.dayofmonth(ts).cast("long") * 1_000_000
        + F.hour(ts).cast("long") * 10_000
        + F.minute(ts).cast("long") * 100
        + F.second(ts).cast("long")
    )


def calendar_parts(ts, parts=("hour", "day", "week", "month", "year")) -> list[Column]:
    """Named calendar parts of ``ts``: minutes, hour, day of month, ISO week, month, quarter, year."""
    ts = _c(ts)
    exprs = {
        "minutes": F.minute(ts),
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "quarter": F.quarter(ts),
        "year": F.year(ts),
    }
    return [exprs[p].cast("int").alias(p) for p in parts]


def day_name(ts) -> Column:
    """Full English day name, such as Monday."""
    return F.date_format(_c(ts), "EEEE")


def day_number(ts) -> Column:
    """Day of the week as a number, Sunday 0 to Saturday 6."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def weekday_flag(ts, weekend_days=(1, 7)) -> Column:
    """True unless the day is one of ``weekend_days`` (Spark numbering, Sunday 1 to Saturday 7)."""
    return ~F.dayofweek(_c(ts)).isin(*weekend_days)


def is_weekday(ts) -> Column:
    """True Monday to Friday, false on Saturday and Sunday."""
    return weekday_flag(ts)
