"""Declared schemas of the raw inputs and of the star-schema tables.

Every reader in the library passes one of these schemas instead of letting
Spark infer one: inference costs an extra pass over the input, and it turns a
whole column into a string as soon as one record carries text in a numeric
field.  With a declared schema only the offending value becomes null.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The ten fields of one catalog record, in the order the catalog files use.
SONG_FIELDS = _schema(
    ("num_songs", LongType()),
    ("artist_id", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()),
    ("artist_location", StringType()),
    ("artist_name", StringType()),
    ("song_id", StringType()),
    ("title", StringType()),
    ("duration", DoubleType()),
    ("year", LongType()),
)

# The eighteen fields of one activity event, in the order the log files use.
LOG_FIELDS = _schema(
    ("artist", StringType()),
    ("auth", StringType()),
    ("firstName", StringType()),
    ("gender", StringType()),
    ("itemInSession", LongType()),
    ("lastName", StringType()),
    ("length", DoubleType()),
    ("level", StringType()),
    ("location", StringType()),
    ("method", StringType()),
    ("page", StringType()),
    ("registration", DoubleType()),
    ("sessionId", LongType()),
    ("song", StringType()),
    ("status", LongType()),
    ("ts", LongType()),
    ("userAgent", StringType()),
    ("userId", StringType()),
)

# Staged catalog and log tables carry the file each record came from.
SONG_DATA = StructType(SONG_FIELDS.fields + [StructField("src_file", StringType(), True)])
LOG_DATA = StructType(LOG_FIELDS.fields + [StructField("src_file", StringType(), True)])

# A landing zone of raw JSON Lines files, staged one line per row.
LANDING_FILES = _schema(
    ("path", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

# Output tables of the star schema.
SONGS = _schema(
    ("song_id", StringType()),
    ("title", StringType()),
    ("artist_id", StringType()),
    ("year", LongType()),
    ("duration", DoubleType()),
)

ARTISTS = _schema(
    ("artist_id", StringType()),
    ("artist_name", StringType()),
    ("artist_location", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()),
)

USERS = _schema(
    ("user_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("level", StringType()),
)

TIME = _schema(
    ("ts", LongType()),
    ("start_time", StringType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("week", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("day_of_week", IntegerType()),
)

SONG_LOOKUP = _schema(
    ("artist_id", StringType()),
    ("song_id", StringType()),
    ("artist_name", StringType()),
    ("title", StringType()),
    ("duration", DoubleType()),
)

SONGPLAYS = _schema(
    ("ts", LongType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("user_id", StringType()),
    ("level", StringType()),
    ("song_id", StringType()),
    ("artist_id", StringType()),
    ("session_id", LongType()),
    ("location", StringType()),
    ("user_agent", StringType()),
)

DIRECT_SONGPLAYS = _schema(
    ("start_time", TimestampNTZType()),
    ("user_id", StringType()),
    ("level", StringType()),
    ("song_id", StringType()),
    ("artist_id", StringType()),
    ("session_id", LongType()),
    ("location", StringType()),
    ("user_agent", StringType()),
)

LEVEL_HISTORY = _schema(
    ("user_id", StringType()),
    ("level", StringType()),
    ("valid_from", LongType()),
    ("valid_to", LongType()),
    ("is_current", BooleanType()),
)

# A song table kept one row per song_id, with the file its version came from.
SONG_VERSIONS = _schema(
    ("song_id", StringType()),
    ("title", StringType()),
    ("artist_id", StringType()),
    ("year", LongType()),
    ("duration", DoubleType()),
    ("src_file", StringType()),
)

# Manifest of the source files an incremental job has loaded, and the load
# that committed each.
LOADED_FILES = _schema(("path", StringType()), ("load_id", StringType()))

# Songplays kept by incremental loads: the fact columns and the load each row came with.
LOADED_SONGPLAYS = StructType(SONGPLAYS.fields + [StructField("load_id", StringType(), True)])

# Partition layout of each stored table.
PARTITIONS = {
    "songs": ("year", "artist_id"),
    "artists": (),
    "users": (),
    "time": ("year", "month"),
    "songplays": ("year", "month"),
}

# Declared schema of each stored table, used when reading it back.
STORED = {
    "songs": SONGS,
    "artists": ARTISTS,
    "users": USERS,
    "time": TIME,
    "songplays": SONGPLAYS,
}
