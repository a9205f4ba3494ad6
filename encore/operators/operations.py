"""Reports for running the service: where listening starts, the load to plan for, and what artists are owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators.dimensions import SONG_LOOKUP_SQL
from encore.operators.facts import timed_plays
from encore.operators.plays import EVENT_COLUMNS, is_known_user

MS_PER_HOUR = 3_600_000


def session_funnel(events: DataFrame) -> DataFrame:
    """Per session: its first page, and the pages from the first Home to the first play after it.

    Repeats of an event count once; if they disagree on the page, the smallest
    does.  ``path`` is null without a Home page, and runs to the session's end
    if no play follows.
    """
    placed = events.where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
    items = placed.groupBy("sessionId", "itemInSession").agg(F.min("page").alias("page"))
    ordered = F.array_sort(F.collect_list(F.struct("itemInSession", "page")))
    sessions = items.groupBy("sessionId").agg(F.transform(ordered, lambda e: e["page"]).alias("pages"))
    home = F.array_position("pages", "Home").cast("int")
    rest = sessions.select("sessionId", "pages", home.alias("home"),
                           F.slice("pages", F.greatest(home, F.lit(1)), F.size("pages")).alias("rest"))
    play = F.array_position("rest", "NextSong").cast("int")
    path = F.slice("rest", F.lit(1), F.when(play > 0, play).otherwise(F.size("rest")))
    return rest.select(
        F.col("sessionId").alias("session_id"), F.get("pages", F.lit(0)).alias("first_page"),
        F.when(F.col("home") > 0, path).alias("path"), ((F.col("home") > 0) & (play > 0)).alias("reached_play"))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per UTC day: the most songs playing when one starts, and the first time that many did.

    Starts and ends are summed per millisecond.  Running totals are taken
    within each hour, on top of what was playing when the hour began, so no
    task holds more than an hour's milliseconds or one row for each hour.
    """
    length = F.col("length")
    plays = timed_plays(events).where((length > 0) & ~F.isnan(length) & (length < float("inf")))
    spans = plays.select(*EVENT_COLUMNS).distinct().select("ts", (F.col("ts") + 1000 * F.ceil("length")).alias("stop"))
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("ts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    moments = changes.groupBy("c.at").agg(F.sum("c.change").alias("change"), F.max("c.change").alias("latest")).withColumn(
        "hour", F.floor(F.col("at") / MS_PER_HOUR))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begun = moments.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("begun"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    running = moments.withColumn("so_far", so_far).where("latest = 1").join(begun, "hour")
    top = F.max(F.struct((F.col("begun") + F.col("so_far")).alias("peak"), (-F.col("at")).alias("back"))).alias("top")
    return running.groupBy(timeparts.epoch_day("at").alias("d")).agg(top).select(
        timeparts.day_to_date("d").alias("day"), "top.peak", (-F.col("top.back")).alias("peak_ts"))


def artist_payout_shares(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per month and artist: paying listeners, and the subscriptions' share that their plays earn.

    A listener's month is one unit, split evenly over their distinct plays.
    A play whose song several artists hold is shared equally; one that matches
    no catalog song goes to the null artist, so a month's units add up to its
    paying listeners.
    """
    month = timeparts.year_month("ts")
    paid = timed_plays(events).where((F.col("level") == "paid") & is_known_user()).select(*EVENT_COLUMNS).distinct()
    songs = paid.groupBy(month["year"].alias("year"), month["month"].alias("month"), "userId", "song", "artist", "length").agg(
        F.count(F.lit(1)).alias("plays"))
    listeners = songs.groupBy("year", "month", "userId").agg(F.sum("plays").alias("all_plays"))
    owners = lookup.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).agg(
        F.collect_set("artist_id").alias("owners"))
    shares = (songs.join(owners, ["song", "artist", "length"], "left").join(listeners, ["year", "month", "userId"])
              .withColumn("share", F.col("plays") / F.col("all_plays") / F.greatest(F.size("owners"), F.lit(1)))
              .select("year", "month", "userId", "share", F.explode_outer("owners").alias("artist_id")))
    return (shares.groupBy("year", "month", "artist_id", "userId").agg(F.sum("share").alias("share"))
            .groupBy("year", "month", "artist_id").agg(F.count(F.lit(1)).alias("listeners"), F.sum("share").alias("units")))


# The same results stated in SQL (DuckDB dialect), for the tests, over tables named song_data and log_data.
SESSION_FUNNEL_SQL = """
WITH items AS (SELECT sessionId, itemInSession, min(page) AS page FROM log_data
               WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL GROUP BY ALL),
homes AS (SELECT sessionId, min(itemInSession) AS home FROM items WHERE page = 'Home' GROUP BY ALL),
ends AS (SELECT sessionId, min(itemInSession) AS play FROM items JOIN homes USING (sessionId)
         WHERE page = 'NextSong' AND itemInSession > home GROUP BY ALL)
SELECT sessionId AS session_id, arg_min_null(page, itemInSession) AS first_page,
       list(page ORDER BY itemInSession) FILTER (WHERE itemInSession >= home AND (play IS NULL OR itemInSession <= play)) AS path,
       count(play) > 0 AS reached_play
FROM items LEFT JOIN homes USING (sessionId) LEFT JOIN ends USING (sessionId)
GROUP BY ALL
"""

_DISTINCT_PLAYS = "SELECT DISTINCT * EXCLUDE (src_file) FROM log_data WHERE page = 'NextSong' AND ts IS NOT NULL"

PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH plays AS (SELECT ts, ts + 1000 * CAST(ceil(length) AS BIGINT) AS stop
               FROM ({_DISTINCT_PLAYS}) WHERE length > 0 AND isfinite(length)),
counts AS (SELECT s.ts, count(*) AS running FROM (SELECT DISTINCT ts FROM plays) s
           JOIN plays p ON p.ts <= s.ts AND p.stop > s.ts GROUP BY ALL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, running AS peak, ts AS peak_ts
FROM counts QUALIFY row_number() OVER (PARTITION BY day ORDER BY running DESC, ts) = 1
"""

ARTIST_PAYOUT_SHARES_SQL = f"""
WITH plays AS (SELECT row_number() OVER () AS play, CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
                      CAST(month(epoch_ms(ts)) AS INTEGER) AS month, userId, song, artist, length
               FROM ({_DISTINCT_PLAYS}) WHERE level = 'paid' AND userId <> ''),
valued AS (SELECT *, 1 / count(*) OVER (PARTITION BY year, month, userId) AS unit FROM plays),
owned AS (SELECT v.*, o.artist_id, unit / count(*) OVER (PARTITION BY play) AS share
          FROM valued v LEFT JOIN (SELECT DISTINCT title, artist_name, duration, artist_id FROM ({SONG_LOOKUP_SQL})) o
            ON v.song = o.title AND v.artist = o.artist_name AND v.length = o.duration)
SELECT year, month, artist_id, count(DISTINCT userId) AS listeners, sum(share) AS units
FROM owned GROUP BY ALL
"""
