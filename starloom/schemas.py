"""Declared schemas: landed source records and the star tables built from them.

Landed records are what a job holds after reading the source files and before
any typing: one row per JSON or CSV record, with the file it came from and
its position there.  Star tables are declared once in ``STARS`` and that one
list drives table creation, dropping and the constraint checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_ATOMIC = {
    "string": T.StringType(), "binary": T.BinaryType(), "boolean": T.BooleanType(), "smallint": T.ShortType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
}


def _atomic(name: str) -> T.DataType:
    if name.startswith("decimal(") and name.endswith(")"):
        precision, scale = name[8:-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _ATOMIC[name]


def ddl(text: str) -> T.StructType:
    """A flat StructType from ``"name type, name type, ..."`` with atomic Spark type names.

    Built without a session, so schemas can be declared at import time.
    """
    fields = []
    for item in text.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _atomic(type_name.strip())))
    return T.StructType(fields)


# --- landed source records -------------------------------------------------

SONG_RECORDS = ddl(
    "song_id string, file_path string, record_no int, num_songs bigint, artist_id string, "
    "artist_latitude double, artist_longitude double, artist_location string, artist_name string, "
    "title string, duration double, year bigint"
)

LOG_RECORDS = ddl(
    "log_file string, line_no bigint, artist string, auth string, firstName string, gender string, "
    "itemInSession bigint, lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status bigint, ts bigint, "
    "userAgent string, userId string"
)

CSV_EVENT_RECORDS = ddl(
    "csv_file string, line_no bigint, artist string, auth string, firstName string, gender string, "
    "itemInSession string, lastName string, length string, level string, location string, method string, "
    "page string, registration string, sessionId string, song string, status string, ts string, userId string"
)

SHOP_BEHAVIOR_RECORDS = ddl(
    "event_time string, event_type string, product_id string, category_id string, category_code string, "
    "brand string, price string, user_id string, user_session string, source_file string"
)

SHOP_ELECTRONICS_RECORDS = ddl(
    "event_time string, order_id string, product_id string, category_id string, category_code string, "
    "brand string, price string, user_id string, source_file string"
)

SHOP_JEWELRY_RECORDS = ddl(
    "event_time string, order_id string, product_id string, quantity string, category_id string, "
    "category_code string, brand string, price string, user_id string, gender string, color string, "
    "metal string, gem string, source_file string"
)

# --- raw file layouts --------------------------------------------------------

# Fields of one song-catalog JSON record, bound by case-insensitive key.
SONG_JSON_FIELDS = ddl(
    "num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, duration double, year bigint"
)

# Fields of one activity-log JSON record, bound by case-insensitive key.
LOG_JSON_FIELDS = ddl(
    "artist string, auth string, firstName string, gender string, itemInSession bigint, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId bigint, song string, status bigint, ts bigint, userAgent string, userId string"
)

# Columns of the event CSV export, by position after the header.
CSV_EVENT_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]

# The eleven columns the consolidated event CSV keeps, in file order.
CONSOLIDATED_EVENT_FIELDS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]

# Typed shop staging: one table for the three feeds.
SHOP_STAGED = ddl(
    "feed string, source_file string, event_time string, event_type string, order_id decimal(25,0), "
    "product_id decimal(25,0), quantity smallint, category_id decimal(25,0), category_code string, "
    "brand string, price decimal(10,2), user_id decimal(25,0), user_session string"
)

# --- star tables ---------------------------------------------------------------


@dataclass(frozen=True)
class TableSpec:
    """One declared star table: columns, not-null columns, primary key, text limit."""

    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    max_text: int | None = None
    partition_by: tuple[str, ...] = field(default=())


# Not-null columns and keys as the upsert star declares them.
UPSERT_STAR = [
    TableSpec("songs", ddl("song_id string, title string, artist_id string, year int, duration double"),
              ("song_id", "artist_id"), ("song_id",)),
    TableSpec("artists", ddl("artist_id string, name string, location string, latitude double, longitude double"),
              ("artist_id",), ("artist_id",)),
    TableSpec("users", ddl("user_id bigint, first_name string, last_name string, gender string, level string"),
              ("user_id",), ("user_id",)),
    TableSpec("time", ddl("start_time timestamp_ntz, hour int, day int, week int, month int, year int, "
                          "weekday string"), ("start_time",), ("start_time",)),
    TableSpec("songplays", ddl("songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, "
                               "song_id string, artist_id string, session_id bigint, location string, "
                               "user_agent string"),
              ("songplay_id", "song_id", "start_time", "user_id", "artist_id"), ("songplay_id",)),
]

WAREHOUSE_STAR = [
    TableSpec("songs", ddl("song_id string, title string, duration decimal(10,2), year int, artist_id string"),
              ("song_id",)),
    TableSpec("artists", ddl("artist_id string, name string, latitude decimal(5,2), longitude decimal(5,2), "
                             "location string"), ("artist_id",)),
    TableSpec("users", ddl("user_id bigint, first_name string, last_name string, gender string, level string"),
              ("user_id",)),
    TableSpec("time", ddl("start_time bigint, hour int, day int, week int, month int, year int, "
                          "is_weekday boolean"), ("start_time",)),
    TableSpec("songplays", ddl("songplay_id bigint, start_time bigint, user_id bigint, song_id string, "
                               "artist_id string, session_id bigint, location string, user_agent string"),
              ("songplay_id",), ("songplay_id",)),
]

DAILY_STAR = [
    TableSpec("songs", ddl("song_id string, title string, artist_id string, year int, duration decimal(18,0)"),
              ("song_id",), ("song_id",), 256),
    TableSpec("artists", ddl("artist_id string, name string, location string, latitude decimal(18,0), "
                             "longitude decimal(18,0)"), ("artist_id",), (), 256),
    TableSpec("users", ddl("user_id bigint, first_name string, last_name string, gender string, level string"),
              ("user_id",), ("user_id",), 256),
    TableSpec("time", ddl("start_time timestamp_ntz, hour int, day int, week int, month string, year int, "
                          "weekday string"), ("start_time",), ("start_time",), 256),
    TableSpec("songplays", ddl("playid string, start_time timestamp_ntz, userid bigint, level string, "
                               "songid string, artistid string, sessionid bigint, location string, "
                               "user_agent string"), ("playid", "start_time", "userid"), ("playid",), 256),
]

SHOP_STAR = [
    TableSpec("dim_product", ddl("product_id bigint, category_code string, category string, sub_cat1 string, "
                                 "sub_cat2 string"), ("product_id", "category_code"), ("category_code",)),
    TableSpec("dim_brand", ddl("brand_id bigint, brand_name string"), ("brand_id", "brand_name"), ("brand_name",)),
    TableSpec("dim_time", ddl("ts1 bigint, ts timestamp_ntz, minutes int, hour int, day int, week int, "
                              "is_weekday boolean, month int, quarter int, year int"), ("ts1",), ("ts1",)),
    TableSpec("fact_shopping_activity", ddl("f_id bigint, ts bigint, event_type string, product_id bigint, "
                                            "brand_id bigint, price decimal(10,2), user_id decimal(25,0), "
                                            "user_session string"), ("f_id", "ts"), ("f_id",)),
]

STARS = {"upsert": UPSERT_STAR, "warehouse": WAREHOUSE_STAR, "daily": DAILY_STAR, "shop": SHOP_STAR}


def spec(star: str, table: str) -> TableSpec:
    for t in STARS[star]:
        if t.name == table:
            return t
    raise KeyError(f"{star}.{table}")
