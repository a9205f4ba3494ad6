"""One-row-per-key alternatives to the duplicate-prone dimensions.

The star-schema dimensions keep every variant of an artist or a user, which
multiplies rows in joins on the id.  These builders pick one row per key
instead, or keep the history explicitly as validity intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators.facts import FACT_SONGPLAYS_SQL
from encore.operators.plays import is_known_user


def artists_one_row(catalog: DataFrame) -> DataFrame:
    """One row per artist id: its most frequent (name, location, coordinates) variant.

    Ties go to a non-empty location, then a known latitude, then the smallest
    name and location.  Variants are counted with a hash aggregate first, so
    the per-artist window only ranks the handful of variants of each artist.
    """
    rows = catalog.where(F.col("artist_id").isNotNull() & (F.col("artist_id") != ""))
    variants = rows.groupBy(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).agg(F.count(F.lit(1)).alias("n"), F.count("song_id").alias("songs_in_variant"))
    w = Window.partitionBy("artist_id").orderBy(
        F.col("n").desc(),
        (F.col("artist_location").isNotNull() & (F.col("artist_location") != "")).desc(),
        F.col("artist_latitude").isNotNull().desc(),
        F.col("artist_name").asc_nulls_last(),
        F.col("artist_location").asc_nulls_last(),
        F.col("artist_latitude").asc_nulls_last(),
        F.col("artist_longitude").asc_nulls_last(),
    )
    ranked = variants.withColumns({
        "rn": F.row_number().over(w),
        "songs": F.sum("songs_in_variant").over(Window.partitionBy("artist_id")),
    })
    return ranked.where("rn = 1").select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude",
        F.col("songs").cast("bigint").alias("songs"),
    )


def users_latest_level(events: DataFrame) -> DataFrame:
    """One row per known user: attributes of the latest event (ts, then session, then item).

    ``max`` over a struct ordered (ts, sessionId, itemInSession, ...) is an
    ordinary aggregate, so a user with a tenth of all events is reduced
    map-side like any other.
    """
    known = events.where(is_known_user() & F.col("ts").isNotNull())
    latest = known.groupBy("userId").agg(
        F.max(F.struct("ts", "sessionId", "itemInSession", "firstName", "lastName", "gender", "level")).alias("e")
    )
    return latest.select(
        F.col("userId").alias("user_id"),
        F.col("e.firstName").alias("first_name"),
        F.col("e.lastName").alias("last_name"),
        F.col("e.gender").alias("gender"),
        F.col("e.level").alias("level"),
        F.col("e.ts").alias("last_ts"),
    )


def users_level_history(events: DataFrame, bucket_ms: int = timeparts.MS_PER_HOUR) -> DataFrame:
    """Each known user's level as validity intervals, one row per run of equal levels.

    A run is a maximal stretch of consecutive events (by ts, sessionId,
    itemInSession) with the same level.  To keep a user with a tenth of all
    events from landing in one task, run starts are first found inside
    (user, time bucket) windows, which keeps one row per bucket plus one per
    level change; a second window per user over those few rows merges runs
    that continue across bucket edges.
    """
    order = ["ts", "sessionId", "itemInSession"]
    known = events.where(is_known_user() & F.col("ts").isNotNull() & F.col("level").isNotNull())
    bucketed = known.select("userId", "level", *order, F.floor(F.col("ts") / bucket_ms).alias("bucket"))
    w_bucket = Window.partitionBy("userId", "bucket").orderBy(*order)
    local_starts = bucketed.withColumn("prev", F.lag("level").over(w_bucket)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("level"))
    )
    w_user = Window.partitionBy("userId").orderBy(*order)
    starts = local_starts.withColumn("prev", F.lag("level").over(w_user)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("level"))
    )
    return starts.withColumn("valid_to", F.lead("ts").over(w_user)).select(
        F.col("userId").alias("user_id"),
        "level",
        F.col("ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def level_at_play(fact: DataFrame, history: DataFrame, last_ts: int, bin_ms: int = 7 * timeparts.MS_PER_DAY) -> DataFrame:
    """Each songplays row once, with the level interval of :func:`users_level_history` that holds its time.

    Time is cut into bins, so plays meet intervals by equal user and bin
    instead of by a range, and a busy user's plays are spread over many keys.
    An interval stands in every bin it touches; open ones end at ``last_ts``,
    the time of the last event.  The three interval columns are null for plays
    of unknown users and for plays before a user's first interval.
    """
    first, last = F.floor(F.col("valid_from") / bin_ms), F.floor((F.coalesce("valid_to", F.lit(last_ts) + 1) - 1) / bin_ms)
    intervals = history.where("valid_to IS NULL OR valid_to > valid_from").select(
        F.col("user_id").alias("holder"), F.col("level").alias("interval_level"), F.col("valid_from").alias("level_since"),
        F.col("valid_to").alias("level_until"), F.explode(F.sequence(first, F.greatest(first, last))).alias("bin"))
    holds = ((F.col("user_id") == F.col("holder")) & (F.floor(F.col("ts") / bin_ms) == F.col("bin"))
             & (F.col("level_since") <= F.col("ts")) & (F.col("level_until").isNull() | (F.col("ts") < F.col("level_until"))))
    return fact.join(intervals, holds, "left").select(
        "ts", "user_id", "session_id", "song_id", "artist_id", "level", "interval_level", "level_since", "level_until")


# The same results stated in SQL (DuckDB dialect), for the tests, over tables named song_data and log_data.
ARTISTS_ONE_ROW_SQL = """
WITH v AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
                  count(*) AS n, count(song_id) AS s
           FROM song_data WHERE artist_id IS NOT NULL AND artist_id <> '' GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC,
                     (artist_location IS NOT NULL AND artist_location <> '') DESC,
                     (artist_latitude IS NOT NULL) DESC, artist_name NULLS LAST, artist_location NULLS LAST,
                     artist_latitude NULLS LAST, artist_longitude NULLS LAST) AS rn,
                  sum(s) OVER (PARTITION BY artist_id) AS songs
           FROM v)
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, CAST(songs AS BIGINT) AS songs
FROM r WHERE rn = 1
"""

USERS_LATEST_LEVEL_SQL = """
SELECT user_id, first_name, last_name, gender, level, last_ts FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts AS last_ts,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC NULLS LAST,
                            itemInSession DESC NULLS LAST, firstName DESC NULLS LAST,
                            lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM log_data WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL)
WHERE rn = 1
"""

USERS_LEVEL_HISTORY_SQL = """
WITH e AS (SELECT userId, level, ts, sessionId, itemInSession,
                  lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST) AS prev
           FROM log_data WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL AND level IS NOT NULL),
     s AS (SELECT * FROM e WHERE prev IS NULL OR prev <> level)
SELECT userId AS user_id, level, ts AS valid_from,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST) AS valid_to,
       valid_to IS NULL AS is_current
FROM s
"""

LEVEL_AT_PLAY_SQL = f"""
SELECT f.ts, f.user_id, f.session_id, f.song_id, f.artist_id, f.level,
       h.level AS interval_level, h.valid_from AS level_since, h.valid_to AS level_until
FROM ({FACT_SONGPLAYS_SQL}) f LEFT JOIN ({USERS_LEVEL_HISTORY_SQL}) h
  ON h.user_id = f.user_id AND h.valid_from <= f.ts AND (h.valid_to IS NULL OR f.ts < h.valid_to)
"""
