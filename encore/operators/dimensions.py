"""Dimension tables of the star schema, and the song lookup plays are matched to.

These keep the catalog's duplicates on purpose: a repeated catalog record is a
repeated song row, an artist with two locations is two artist rows, and a user
who changed level is two user rows.  Downstream joins multiply accordingly;
:mod:`encore.operators.curated` has one-row-per-key alternatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators.plays import filter_plays

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def dim_songs(catalog: DataFrame) -> DataFrame:
    """Song columns of every catalog record with a ``song_id``; no deduplication."""
    return catalog.where(F.col("song_id").isNotNull()).select(*SONG_COLUMNS)


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist tuples among catalog records with an ``artist_id``.

    The whole tuple is compared (nulls equal), so each variant of an artist is
    its own row.  Distinct is a partial + final hash aggregate.
    """
    return catalog.where(F.col("artist_id").isNotNull()).select(*ARTIST_COLUMNS).distinct()


def dim_artists_named(catalog: DataFrame) -> DataFrame:
    """:func:`dim_artists` with ``artist_name`` called ``name``."""
    return dim_artists(catalog).withColumnRenamed("artist_name", "name")


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct user tuples among song plays with a non-null ``userId`` ('' kept)."""
    plays = filter_plays(events).where(F.col("userId").isNotNull())
    return plays.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def dim_time(events: DataFrame) -> DataFrame:
    """One row per distinct non-null play ``ts``, with UTC text and calendar fields.

    The distinct runs on the bare ``ts`` first, so the calendar expressions are
    evaluated once per millisecond rather than once per play.
    """
    stamps = filter_plays(events).where(F.col("ts").isNotNull()).select("ts").distinct()
    return stamps.select(
        "ts",
        timeparts.utc_text("ts").alias("start_time"),
        *[c.alias(n) for n, c in timeparts.calendar_fields("ts").items()],
    )


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each song row joined to each stored variant of its artist.

    ``songs`` and ``artists`` are the songs and artists dimensions.  Songs
    with a null or empty ``artist_id`` never match.  The name comes from the
    artist row.  The join is left to the planner: the artists side is a
    distinct set and AQE turns the shuffle join into a broadcast at run time
    when it turns out small, without a size guess here.
    """
    s = songs.where(F.col("artist_id").isNotNull() & (F.col("artist_id") != F.lit(""))).alias("s")
    a = artists.alias("a")
    return s.join(a, F.col("s.artist_id") == F.col("a.artist_id"), "inner").select(
        F.col("a.artist_id").alias("artist_id"),
        F.col("s.song_id").alias("song_id"),
        F.col("a.artist_name").alias("artist_name"),
        F.col("s.title").alias("title"),
        F.col("s.duration").alias("duration"),
    )


def song_lookup_from_catalog(catalog: DataFrame) -> DataFrame:
    """:func:`song_lookup` over the songs and artists dimensions of ``catalog``."""
    return song_lookup(dim_songs(catalog), dim_artists(catalog))


# The same results stated in SQL (DuckDB dialect), for the tests, over tables named song_data and log_data,
# stating what each dimension returns; the tests compare the builders with it.
# epoch_ms(bigint) converts exactly, and DuckDB counts Sunday as 0, hence + 1.
DIM_SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_data WHERE song_id IS NOT NULL
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_data WHERE artist_id IS NOT NULL
"""

DIM_ARTISTS_NAMED_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude
FROM song_data WHERE artist_id IS NOT NULL
"""

DIM_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_data WHERE page = 'NextSong' AND userId IS NOT NULL
"""

DIM_TIME_SQL = """
SELECT ts,
       strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS start_time,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
       CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week,
       CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
       CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT ts FROM log_data WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

SONG_LOOKUP_SQL = f"""
SELECT a.artist_id, s.song_id, a.artist_name, s.title, s.duration
FROM ({DIM_SONGS_SQL}) s
JOIN ({DIM_ARTISTS_SQL}) a ON s.artist_id = a.artist_id
WHERE s.artist_id <> ''
"""
