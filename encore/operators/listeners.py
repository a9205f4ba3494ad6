"""Per-listener accounts: the monthly ledger of subscribers, the yearly review, and taste profiles for research."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators.plays import EVENT_COLUMNS, filter_plays, is_known_user
from encore.session import checkpoint_root


def distinct_by_user(events: DataFrame) -> DataFrame:
    """Events that differ in more than their file, with all of a user's in one partition.

    A user's events have most texts in common, so they compress well on the way,
    and counts per user need no further shuffle.
    """
    return events.select(*EVENT_COLUMNS).repartition("userId").distinct()


def subscriber_ledger(events: DataFrame) -> DataFrame:
    """Per UTC month: subscribers at its start and end, and those who joined, returned, downgraded or cancelled.

    What a user's last moment of events in a month shows is their state until
    the next month with events: cancelled, else subscriber if any of these
    events is paid, else free.  So one row per user and active month is enough,
    and the months between follow from a running sum of the changes.
    """
    cancels = F.coalesce(F.col("page") == "Cancellation Confirmation", F.lit(False))
    paid = F.coalesce(F.col("level") == "paid", F.lit(False))
    telling = events.where(is_known_user() & F.col("ts").isNotNull() & (F.col("level").isNotNull() | cancels))
    first_day = F.trunc(timeparts.utc_date("ts"), "month").alias("month")
    ends = telling.groupBy("userId", first_day).agg(
        F.max(F.struct("ts", cancels.alias("yes")))["yes"].alias("cancelled"), F.max(F.struct("ts", paid.alias("yes")))["yes"].alias("paid"))
    mine = Window.partitionBy("userId").orderBy("month")
    now = ends.withColumn("now", F.col("paid") & ~F.col("cancelled"))
    told = now.withColumns({
        "was": F.coalesce(F.lag("now").over(mine), F.lit(False)),
        "ever": F.coalesce(F.max("now").over(mine.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))})
    comes, goes = F.col("now") & ~F.col("was"), F.col("was") & ~F.col("now")
    kinds = {"joined": comes & ~F.col("ever"), "returned": comes & F.col("ever"),
             "downgraded": goes & ~F.col("cancelled"), "cancelled": goes & F.col("cancelled")}
    changes = told.groupBy("month").agg(*(F.count(F.when(kind, 1)).alias(name) for name, kind in kinds.items()))
    months = changes.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = months.join(changes, "month", "left").fillna(0, list(kinds))
    net = F.col("joined") + F.col("returned") - F.col("downgraded") - F.col("cancelled")
    closing = F.sum(net).over(Window.partitionBy(F.lit(1)).orderBy("month"))  # one row per month
    return full.withColumn("closing", closing).select(
        F.year("month").alias("year"), F.month("month").alias("month"), (F.col("closing") - net).alias("opening"), *kinds, "closing").select(
        "year", "month", "opening", "joined", "returned", "downgraded", "cancelled", "closing")


def listener_year_review(events: DataFrame, top: int = 5) -> DataFrame:
    """Per known listener and UTC year: plays, seconds, artists, new and favourite artists, and rank among the favourite's fans.

    Events equal in all but their file count once.  A rank among fans is 1
    plus the users with more plays of the artist.  It is read off the number of
    users per play count, which stays small for artists that everybody plays.
    The plays are moved once, by user, and their counts are checkpointed.
    """
    checkpoint_root(events.sparkSession)
    plays = distinct_by_user(filter_plays(events).where(is_known_user() & F.col("ts").isNotNull()))
    length = F.when((F.col("length") > 0) & (F.col("length") < float("inf")), F.col("length")).otherwise(0.0)
    year = timeparts.year_month("ts")["year"]
    tallies = plays.groupBy("userId", year.alias("year"), "artist").agg(F.count(F.lit(1)).alias("n"), F.sum(length).alias("seconds")).checkpoint()
    of_user = Window.partitionBy("userId", "year")
    ranked = tallies.withColumns({
        "place": F.row_number().over(of_user.orderBy(F.col("artist").isNull(), F.col("n").desc(), "artist")),
        "since": F.min("year").over(Window.partitionBy("userId", "artist"))})
    known = F.col("artist").isNotNull()
    favourites = F.sort_array(F.collect_list(F.when(known & (F.col("place") <= top), F.struct("place", "artist", "n"))))
    reviews = ranked.groupBy("userId", "year").agg(
        F.sum("n").alias("plays"), F.sum("seconds").alias("seconds"), F.count("artist").alias("artists"),
        F.count(F.when(known & (F.col("since") == F.col("year")), 1)).alias("new_artists"), favourites.alias("best"))
    crowds = tallies.where(known).groupBy("year", "artist", "n").agg(F.count(F.lit(1)).alias("users"))
    of_artist = Window.partitionBy("year", "artist")
    places = crowds.select(
        F.col("year").alias("fan_year"), "artist", F.col("n").alias("fan_plays"), F.sum("users").over(of_artist).alias("fans"),
        (F.sum("users").over(of_artist.orderBy(F.desc("n"))) - F.col("users") + 1).alias("fan_rank"))
    first = F.get("best", F.lit(0))
    return reviews.withColumns({"favourite": first["artist"], "favourite_plays": first["n"]}).join(
        places, (F.col("year") == F.col("fan_year")) & (F.col("favourite") == F.col("artist")) & (F.col("favourite_plays") == F.col("fan_plays")),
        "left").select(F.col("userId").alias("user_id"), "year", "plays", "seconds", "artists", "new_artists",
                       F.col("best.artist").alias("top_artists"), "fan_rank", "fans")


def taste_profiles(events: DataFrame, lookup: DataFrame, secret: str, least: int = 5) -> DataFrame:
    """Who played which song how often, for outside researchers: listener (a pseudonym), song_id and plays.

    Listeners with fewer than ``least`` songs and songs with fewer than
    ``least`` listeners are dropped until none is left, as few plays could give
    a person away.  Each round checkpoints the remaining pairs.  A pseudonym is the
    SHA-256 of the secret followed by the user id; without the secret it cannot
    be traced back.
    """
    checkpoint_root(events.sparkSession)
    plays = distinct_by_user(filter_plays(events).where(is_known_user()))
    counted = plays.groupBy("userId", "song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    songs = lookup.select("song_id", F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct()
    pairs = counted.join(songs, ["song", "artist", "length"]).groupBy("userId", "song_id").agg(F.sum("n").alias("plays")).checkpoint()
    left, before = pairs.count(), None
    while left != before:
        for key in ("userId", "song_id"):
            enough = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("partners")).where(F.col("partners") >= least)
            pairs = pairs.join(enough.select(key), key, "left_semi")
        pairs = pairs.checkpoint()
        left, before = pairs.count(), left
    return pairs.select(F.sha2(F.concat(F.lit(secret), F.col("userId")), 256).alias("listener"), "song_id", "plays")


# The same results stated in SQL (DuckDB dialect), for the tests, over a table named log_data.
SUBSCRIBER_LEDGER_SQL = """
WITH e AS (SELECT userId, ts, coalesce(page = 'Cancellation Confirmation', false) AS c, coalesce(level = 'paid', false) AS p
           FROM log_data WHERE userId <> '' AND ts IS NOT NULL AND (level IS NOT NULL OR page = 'Cancellation Confirmation')),
     months AS (SELECT unnest(generate_series(date_trunc('month', epoch_ms(min(ts))), date_trunc('month', epoch_ms(max(ts))), INTERVAL 1 MONTH)) AS m FROM e),
     last AS (SELECT m, userId, max(ts) AS ts FROM months JOIN e ON epoch_ms(ts) < m + INTERVAL 1 MONTH GROUP BY 1, 2),
     state AS (SELECT m, l.userId, bool_or(c) AS gone, bool_or(p) AND NOT bool_or(c) AS sub FROM last l JOIN e USING (userId, ts) GROUP BY 1, 2),
     s AS (SELECT *, coalesce(lag(sub) OVER w, false) AS was,
                  coalesce(bool_or(sub) OVER (PARTITION BY userId ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ever
           FROM state WINDOW w AS (PARTITION BY userId ORDER BY m))
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, count(*) FILTER (WHERE was) AS opening,
       count(*) FILTER (WHERE sub AND NOT was AND NOT ever) AS joined, count(*) FILTER (WHERE sub AND NOT was AND ever) AS returned,
       count(*) FILTER (WHERE was AND NOT sub AND NOT gone) AS downgraded, count(*) FILTER (WHERE was AND NOT sub AND gone) AS cancelled,
       count(*) FILTER (WHERE sub) AS closing
FROM s GROUP BY m
"""

LISTENER_YEAR_REVIEW_SQL = f"""
WITH p AS (SELECT DISTINCT {", ".join(EVENT_COLUMNS)} FROM log_data WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''),
     t AS (SELECT userId, CAST(year(epoch_ms(ts)) AS INTEGER) AS year, artist, count(*) AS n,
                  sum(CASE WHEN length > 0 AND isfinite(length) THEN length ELSE 0 END) AS seconds FROM p GROUP BY ALL),
     u AS (SELECT userId, year, CAST(sum(n) AS BIGINT) AS plays, sum(seconds) AS seconds, count(artist) AS artists,
                  count(*) FILTER (WHERE artist IS NOT NULL AND NOT EXISTS (
                    SELECT 1 FROM t o WHERE o.userId = t.userId AND o.artist = t.artist AND o.year < t.year)) AS new_artists,
                  coalesce(list(artist ORDER BY n DESC, artist) FILTER (WHERE artist IS NOT NULL), [])[1:5] AS top_artists
           FROM t GROUP BY 1, 2)
SELECT u.userId AS user_id, u.year, plays, u.seconds, artists, new_artists, top_artists,
       CASE WHEN len(top_artists) > 0 THEN 1 + (SELECT count(*) FROM t o WHERE o.year = u.year AND o.artist = top_artists[1] AND o.n > f.n) END AS fan_rank,
       CASE WHEN len(top_artists) > 0 THEN (SELECT count(*) FROM t o WHERE o.year = u.year AND o.artist = top_artists[1]) END AS fans
FROM u LEFT JOIN t f ON f.userId = u.userId AND f.year = u.year AND f.artist = top_artists[1]
"""
