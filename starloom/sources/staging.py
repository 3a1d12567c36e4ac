"""Typed staging: landed records to declared column types, every row kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import text_to_number


def stage_song_catalog(records: DataFrame) -> DataFrame:
    """Catalog records with declared types; text copied unchanged."""
    return records.select(
        "file_path",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("num_songs").cast("int").alias("num_songs"),
        "artist_id",
        F.col("artist_latitude").cast("double").alias("artist_latitude"),
        F.col("artist_longitude").cast("double").alias("artist_longitude"),
        "artist_location",
        "artist_name",
        "song_id",
        "title",
        F.col("duration").cast("double").alias("duration"),
        F.col("year").cast("int").alias("year"),
    )


def stage_activity_log(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Log records with declared types and snake_case names.

    ``userId`` becomes a bigint with ``''`` as null; ``registration`` becomes
    whole epoch milliseconds.  ``carry`` names extra columns to keep.
    """
    return records.select(
        "log_file",
        F.col("line_no").cast("long").alias("line_no"),
        "artist",
        "auth",
        F.col("firstName").alias("first_name"),
        "gender",
        F.col("itemInSession").cast("smallint").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        F.col("length").cast("double").alias("length"),
        "level",
        "location",
        "method",
        "page",
        F.col("registration").cast("long").alias("registration"),
        F.col("sessionId").cast("int").alias("session_id"),
        "song",
        F.col("status").cast("int").alias("status"),
        F.col("ts").cast("long").alias("ts"),
        F.col("userAgent").alias("user_agent"),
        text_to_number("userId", "long").alias("user_id"),
        *carry,
    )


# Numeric columns of the shop feeds and their declared types.
SHOP_NUMERIC = {
    "order_id": "decimal(25,0)",
    "product_id": "decimal(25,0)",
    "quantity": "smallint",
    "category_id": "decimal(25,0)",
    "price": "decimal(10,2)",
    "user_id": "decimal(25,0)",
}
SHOP_TEXT = ["source_file", "event_time", "event_type", "category_code", "brand", "user_session"]
SHOP_COLUMNS = ["feed", "source_file", "event_time", "event_type", "order_id", "product_id", "quantity",
                "category_id", "category_code", "brand", "price", "user_id", "user_session"]


def _typed(column: str) -> Column:
    return F.nullif(F.col(column), F.lit("")).try_cast(SHOP_NUMERIC[column])


def _numbers_are_valid(feed: str, columns: list[str]) -> Column:
    """True; text that is not a valid number fails the job, naming feed and column."""
    checks = []
    for c in columns:
        message = F.concat(F.lit(f"shop feed {feed}: column {c} cannot be typed as {SHOP_NUMERIC[c]}: '"), F.col(c), F.lit("'"))
        checks.append(F.when((F.col(c) != F.lit("")) & _typed(c).isNull(), F.raise_error(message).cast("boolean")))
    return F.coalesce(*checks, F.lit(True))


def stage_shop_feed(records: DataFrame, feed: str) -> DataFrame:
    """One feed with declared types, text unchanged, absent columns null.

    Numbers are checked in a filter, so a bad one stops every job that reads
    the feed, whether or not the job uses its column.
    """
    cols = [F.lit(feed).alias("feed")]
    for c in SHOP_COLUMNS[1:]:
        if c not in records.columns:
            cols.append(F.lit(None).cast(SHOP_NUMERIC.get(c, "string")).alias(c))
        else:
            cols.append(_typed(c).alias(c) if c in SHOP_NUMERIC else F.col(c))
    return records.where(_numbers_are_valid(feed, [c for c in SHOP_NUMERIC if c in records.columns])).select(*cols)


def stage_shop_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """The three feeds typed into one table, repeated rows kept."""
    return reduce(DataFrame.unionByName, [stage_shop_feed(df, name) for name, df in feeds.items()])
