"""The songplays fact and the views built around the play-to-catalog match.

A play matches a lookup row when ``song = title``, ``artist = artist_name`` and
``length = duration``, all exact.  Unmatched plays are dropped from the fact;
repeated plays and lookup fan-out repeat rows.

The match is an inner equi-join on the three keys.  Where the fact keeps the
plays' texts, a hash table of the catalog side is asked for, so the many wide
plays are never sorted and spilled.  Popular songs make the play side skewed;
adaptive execution splits oversized join partitions
(``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.functions.text import normal_form
from encore.operators.dimensions import SONG_LOOKUP_SQL
from encore.operators.plays import filter_plays

FACT_COLUMNS = [
    "ts", "year", "month", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]

_PLAY_KEYS = ("song", "artist", "length")
_LOOKUP_KEYS = ("title", "artist_name", "duration")


def _match_condition(p: str, s: str):
    return (
        (F.col(f"{p}.song") == F.col(f"{s}.title"))
        & (F.col(f"{p}.artist") == F.col(f"{s}.artist_name"))
        & (F.col(f"{p}.length") == F.col(f"{s}.duration"))
    )


def timed_plays(events: DataFrame) -> DataFrame:
    """Song plays with a non-null ``ts``."""
    return filter_plays(events).where(F.col("ts").isNotNull())


def matched_plays(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each (timed play, matching lookup row) pair, play columns plus the lookup's ids."""
    p = timed_plays(events).alias("p")
    s = lookup.select("song_id", "artist_id", *_LOOKUP_KEYS).hint("shuffle_hash").alias("s")
    return p.join(s, _match_condition("p", "s"), "inner").select(
        "p.*", F.col("s.song_id").alias("song_id"), F.col("s.artist_id").alias("artist_id")
    )


def _fact_exprs():
    ym = timeparts.year_month("ts")
    return [
        F.col("ts"),
        ym["year"].alias("year"),
        ym["month"].alias("month"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def to_fact_columns(pairs: DataFrame) -> DataFrame:
    """Project matched (play, song) pairs onto the songplays fact columns."""
    return pairs.select(*_fact_exprs())


def fact_songplays(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Songplays fact: every timed play matched to the song lookup.

    Year and month are computed from ``ts`` rather than joined from the time
    dimension: that dimension is unique on ``ts`` and built from the same
    plays, so the rows are identical and one join is saved.
    """
    return to_fact_columns(matched_plays(events, lookup))


def counted_songplays(events: DataFrame, lookup: DataFrame, **columns: Column) -> DataFrame:
    """The fact reduced to song_id, artist_id and the given ``columns``, equal plays in one row counted by ``copies``.

    ``columns`` are expressions over the events.  Plays are counted before the
    match, so a popular song reaches the join as a few rows, not one per play.
    """
    counted = timed_plays(events).groupBy(*_PLAY_KEYS, *(c.alias(name) for name, c in columns.items())).agg(
        F.count(F.lit(1)).alias("copies"))
    p, s = counted.alias("p"), lookup.alias("s")
    return p.join(s, _match_condition("p", "s")).select(
        "s.song_id", "s.artist_id", *(f"p.{name}" for name in columns), "p.copies")


def fact_songplays_via_time(events: DataFrame, lookup: DataFrame, time: DataFrame) -> DataFrame:
    """The songplays fact with year and month looked up in the time dimension.

    The same rows as :func:`fact_songplays`: the time dimension holds each
    play ``ts`` exactly once, so the extra many-to-one join on ``ts`` neither
    drops nor repeats a row.  Use it when the time dimension is the source
    of truth for calendar fields.
    """
    pairs = matched_plays(events, lookup).alias("p")
    t = time.select("ts", "year", "month").alias("t")
    return pairs.join(t, F.col("p.ts") == F.col("t.ts"), "inner").select(
        F.col("p.ts").alias("ts"), F.col("t.year").alias("year"), F.col("t.month").alias("month"),
        F.col("p.userId").alias("user_id"), F.col("p.level").alias("level"),
        F.col("p.song_id").alias("song_id"), F.col("p.artist_id").alias("artist_id"),
        F.col("p.sessionId").alias("session_id"), F.col("p.location").alias("location"),
        F.col("p.userAgent").alias("user_agent"),
    )


def songplay_ids(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """The fact with a stable ``songplay_id`` in front.

    The id is the SHA-256 of a JSON rendering of (session, item in session,
    ts, song, artist): deterministic across runs, partitionings and clusters,
    and unambiguous because the field names are part of the hashed text.
    """
    pairs = matched_plays(events, lookup)
    key = F.to_json(F.struct(
        F.col("sessionId").alias("s"),
        F.col("itemInSession").alias("i"),
        F.col("ts").alias("t"),
        F.col("song_id").alias("song"),
        F.col("artist_id").alias("artist"),
    ))
    return pairs.select(F.sha2(key, 256).alias("songplay_id"), *_fact_exprs())


def unmatched_plays(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Timed plays that match no lookup row, as the fact silently drops them."""
    p = timed_plays(events).alias("p")
    keys = lookup.select(*_LOOKUP_KEYS).distinct().alias("s")
    return p.join(keys, _match_condition("p", "s"), "left_anti").select(
        "ts",
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "song",
        "artist",
        "length",
    )


def match_rate_by_day(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per UTC day: timed plays, plays matching at least one lookup row, and the share.

    The lookup is reduced to its distinct match keys first, so fan-out cannot
    count a play twice, and plays are counted per day and song before the match.
    """
    p = timed_plays(events).groupBy(timeparts.epoch_day("ts").alias("d"), *_PLAY_KEYS).agg(
        F.count(F.lit(1)).alias("copies")).alias("p")
    keys = lookup.select(*_LOOKUP_KEYS).distinct().withColumn("_hit", F.lit(1)).alias("s")
    flagged = p.join(keys, _match_condition("p", "s"), "left")
    per_day = flagged.groupBy("p.d").agg(
        F.sum("p.copies").alias("plays"),
        F.sum(F.when(F.col("s._hit") == 1, F.col("p.copies")).otherwise(0)).alias("matched"),
    )
    return per_day.select(
        timeparts.day_to_date("d").alias("day"),
        "plays",
        "matched",
        (F.col("matched") / F.col("plays")).alias("match_rate"),
    )


def fact_songplays_direct(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays matched straight to raw catalog records, with a timestamp start time.

    Any catalog record can match, even one without a song or artist id; there
    is no artist fan-out.  Plays with a null ``ts`` stay, with a null start time.
    """
    p = filter_plays(events).alias("p")
    s = catalog.select("song_id", "artist_id", *_LOOKUP_KEYS).hint("shuffle_hash").alias("s")
    pairs = p.join(s, _match_condition("p", "s"), "inner")
    return pairs.select(
        timeparts.utc_timestamp("p.ts").alias("start_time"),
        F.col("p.userId").alias("user_id"),
        F.col("p.level").alias("level"),
        F.col("s.song_id").alias("song_id"),
        F.col("s.artist_id").alias("artist_id"),
        F.col("p.sessionId").alias("session_id"),
        F.col("p.location").alias("location"),
        F.col("p.userAgent").alias("user_agent"),
    )


def time_of_matched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Calendar breakdown of every directly matched play, one row per match."""
    p = filter_plays(events).alias("p")
    s = catalog.select(*_LOOKUP_KEYS).alias("s")
    pairs = p.join(s, _match_condition("p", "s"), "inner").select(F.col("p.ts").alias("ts"))
    return pairs.select(
        timeparts.utc_timestamp("ts").alias("start_time"),
        *[c.alias(n) for n, c in timeparts.calendar_fields("ts").items()],
    )


def events_with_time(events: DataFrame) -> DataFrame:
    """Every event, unchanged, plus ``timestamp`` (epoch seconds) and ``datetime`` (UTC text)."""
    return events.withColumns({
        "timestamp": timeparts.epoch_seconds("ts"),
        "datetime": timeparts.utc_text("ts"),
    })


def normalized_song_match(events: DataFrame, lookup: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fact rows for plays matched loosely: normalized text and lengths within ``tolerance``.

    Text is compared in normal form (NFC, trimmed, case-folded).  The Python
    normalizer runs once per distinct (song, artist) text pair of the plays
    and once per distinct (title, name) pair of the lookup, never per event.
    Those distinct pairs are matched to lookup rows first; the plays are then
    joined once, on their raw texts, to the candidates and kept when the
    lengths agree within ``tolerance``.  Every exact match is kept, so the
    exact fact is a subset of this one.
    """
    plays = timed_plays(events)
    play_texts = plays.select("song", "artist").distinct().select(
        "song", "artist", normal_form("song").alias("n_song"), normal_form("artist").alias("n_artist")
    )
    lookup_texts = lookup.select("title", "artist_name").distinct().select(
        "title", "artist_name",
        normal_form("title").alias("n_title"), normal_form("artist_name").alias("n_name"),
    )
    normalized_lookup = lookup.join(lookup_texts, ["title", "artist_name"], "inner")
    candidates = play_texts.join(
        normalized_lookup,
        (F.col("n_song") == F.col("n_title")) & (F.col("n_artist") == F.col("n_name")),
        "inner",
    ).select("song", "artist", "duration", "song_id", "artist_id").alias("c")
    p = plays.alias("p")
    close = (F.col("p.length") == F.col("c.duration")) | (
        F.abs(F.col("p.length") - F.col("c.duration")) <= F.lit(tolerance)
    )
    cond = (F.col("p.song") == F.col("c.song")) & (F.col("p.artist") == F.col("c.artist")) & close
    pairs = p.join(candidates, cond, "inner").select(
        "p.ts", "p.userId", "p.level", "c.song_id", "c.artist_id", "p.sessionId", "p.location", "p.userAgent"
    )
    return to_fact_columns(pairs)


# The same results stated in SQL (DuckDB dialect), for the tests, over tables named song_data and log_data.
TIMED_PLAYS_SQL = "SELECT * FROM log_data WHERE page = 'NextSong' AND ts IS NOT NULL"

FACT_SONGPLAYS_SQL = f"""
SELECT p.ts,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month,
       p.userId AS user_id, p.level, l.song_id, l.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM ({TIMED_PLAYS_SQL}) p
JOIN ({SONG_LOOKUP_SQL}) l
  ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
"""

UNMATCHED_PLAYS_SQL = f"""
SELECT p.ts, p.userId AS user_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.song, p.artist, p.length
FROM ({TIMED_PLAYS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({SONG_LOOKUP_SQL}) l
                  WHERE p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration)
"""

MATCH_RATE_BY_DAY_SQL = f"""
SELECT CAST(epoch_ms(p.ts) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ({SONG_LOOKUP_SQL}) l
           WHERE p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration)) AS matched,
       matched / plays AS match_rate
FROM ({TIMED_PLAYS_SQL}) p
GROUP BY 1
"""

FACT_SONGPLAYS_DIRECT_SQL = """
SELECT CAST(epoch_ms(p.ts) AS TIMESTAMP) AS start_time, p.userId AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM (SELECT * FROM log_data WHERE page = 'NextSong') p
JOIN song_data s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""

TIME_OF_MATCHED_PLAYS_SQL = """
SELECT CAST(epoch_ms(p.ts) AS TIMESTAMP) AS start_time,
       CAST(hour(epoch_ms(p.ts)) AS INTEGER) AS hour,
       CAST(day(epoch_ms(p.ts)) AS INTEGER) AS day,
       CAST(weekofyear(epoch_ms(p.ts)) AS INTEGER) AS week,
       CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year,
       CAST(dayofweek(epoch_ms(p.ts)) + 1 AS INTEGER) AS day_of_week
FROM (SELECT * FROM log_data WHERE page = 'NextSong') p
JOIN song_data s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""

EVENTS_WITH_TIME_SQL = """
SELECT *, ts / 1000.0 AS timestamp, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS datetime
FROM log_data
"""
