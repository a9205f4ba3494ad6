"""Row filters over the activity log.

All are plain predicates, so Catalyst pushes them into the Parquet scan
(``PushedFilters``) and prunes the columns nobody reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The page value that marks a song play; compared exactly (case and spaces matter).
PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """True for song-play events; 'nextsong' or 'NextSong ' are not plays, null is not."""
    return F.col("page") == F.lit(PLAY_PAGE)


def is_known_user(col: str = "userId") -> Column:
    """True when the user id is present and not the empty string."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def filter_plays(events: DataFrame) -> DataFrame:
    """Song-play events, every column unchanged, repeats kept."""
    return events.where(is_play())


def plays_of_known_users(events: DataFrame) -> DataFrame:
    """Song plays whose ``userId`` is not null ('' counts as present)."""
    return events.where(is_play() & F.col("userId").isNotNull())


EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct event (all 18 fields, nulls equal).

    Keeps the smallest ``src_file`` holding it and counts the copies.  Few
    events repeat, so they are moved first and sorted once, not before the
    shuffle as well.  A session's events move together, as their texts are alike
    and compress well; those without a session are spread by their content.  The
    grouping starts with the numbers that tell most events apart, so few
    comparisons reach the texts.
    """
    telling = ["place", "ts", "itemInSession"]
    placed = events.withColumn("place", F.coalesce("sessionId", F.xxhash64(*EVENT_COLUMNS))).repartition("place")
    return placed.groupBy(*telling, *(c for c in EVENT_COLUMNS if c not in telling)).agg(
        F.min("src_file").alias("src_file"),
        F.count(F.lit(1)).alias("copies"),
    ).select(*EVENT_COLUMNS, "src_file", "copies")



# The same results stated in SQL (DuckDB dialect), for the tests, over a table named log_data.
FILTER_PLAYS_SQL = "SELECT * FROM log_data WHERE page = 'NextSong'"

PLAYS_OF_KNOWN_USERS_SQL = "SELECT * FROM log_data WHERE page = 'NextSong' AND userId IS NOT NULL"

DEDUP_EVENTS_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
       method, page, registration, sessionId, song, status, ts, userAgent, userId,
       min(src_file) AS src_file, count(*) AS copies
FROM log_data
GROUP BY ALL
"""
