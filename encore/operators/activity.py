"""Listening and engagement reports over the activity log and the songplays fact.

Every report is a grouped aggregate written with built-in expressions, so each
runs as partial (map-side) + final hash aggregation: a hot user or a hot song
collapses to one partial row per task before the shuffle.  Per-day and
per-week keys are computed as integer day numbers and turned into dates only
after aggregation.  Distinct counts are expressed as a distinct over the pair
followed by a count, which Spark plans as two aggregation levels without
collecting any group into one task.

Reports over the fact take its rows as they are, or counted before the match
by :func:`encore.operators.facts.counted_songplays`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.functions.text import platform, state_codes
from encore.operators.facts import FACT_SONGPLAYS_SQL, TIMED_PLAYS_SQL, timed_plays
from encore.operators.plays import filter_plays, is_known_user, is_play
from encore.session import checkpoint_root


def _row_count(rows: DataFrame) -> Column:
    """Number of rows, counting a row as often as its ``copies`` says if there is such a column."""
    return F.sum("copies") if "copies" in rows.columns else F.count(F.lit(1))


def _ranked(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Top ``k`` rows by ``value`` desc then ``key`` asc, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one node,
    so only k rows per task move; the final numbering runs over those k rows.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


def top_songs(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` song ids with the most songplays rows, ranked."""
    counts = fact.groupBy("song_id").agg(_row_count(fact).alias("plays"))
    return _ranked(counts, "song_id", "plays", k)


def top_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artist ids with the most songplays rows, ranked."""
    counts = fact.groupBy("artist_id").agg(_row_count(fact).alias("plays"))
    return _ranked(counts, "artist_id", "plays", k)


def _dense_counts(counts: DataFrame, key: str, values: DataFrame) -> DataFrame:
    """Counts for every key in ``values``, zero where ``counts`` has none."""
    return values.join(counts, key, "left").select(key, F.coalesce("plays", F.lit(0)).alias("plays"))


def plays_by_hour(events: DataFrame) -> DataFrame:
    """Plays per UTC hour of day, all 24 hours present."""
    counts = timed_plays(events).groupBy(
        timeparts.calendar_fields("ts")["hour"].alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"))
    hours = events.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return _dense_counts(counts, "hour", hours)


def plays_by_weekday(events: DataFrame) -> DataFrame:
    """Plays per UTC day of week (1 = Sunday .. 7 = Saturday), all 7 present."""
    counts = timed_plays(events).groupBy(
        timeparts.calendar_fields("ts")["day_of_week"].alias("day_of_week")
    ).agg(F.count(F.lit(1)).alias("plays"))
    days = events.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("day_of_week"))
    return _dense_counts(counts, "day_of_week", days)


def _known_timed(events: DataFrame) -> DataFrame:
    return events.where(is_known_user() & F.col("ts").isNotNull())


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct known users with any event, per UTC day."""
    pairs = _known_timed(events).select(timeparts.epoch_day("ts").alias("d"), "userId").distinct()
    return pairs.groupBy("d").agg(F.count(F.lit(1)).alias("active_users")).select(
        timeparts.day_to_date("d").alias("day"), "active_users"
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct known users with any event, per UTC calendar month."""
    ym = timeparts.year_month("ts")
    pairs = _known_timed(events).select(ym["year"].alias("year"), ym["month"].alias("month"), "userId").distinct()
    return pairs.groupBy("year", "month").agg(F.count(F.lit(1)).alias("active_users"))


def plays_by_level_month(events: DataFrame) -> DataFrame:
    """Timed plays per UTC (year, month) and subscription level at play time."""
    ym = timeparts.year_month("ts")
    return timed_plays(events).groupBy(
        ym["year"].alias("year"), ym["month"].alias("month"), "level"
    ).agg(F.count(F.lit(1)).alias("plays"))


def page_counts_by_day(events: DataFrame) -> DataFrame:
    """Events per UTC day and exact page value (null is its own page)."""
    per = events.where(F.col("ts").isNotNull()).groupBy(timeparts.epoch_day("ts").alias("d"), "page").agg(
        F.count(F.lit(1)).alias("events")
    )
    return per.select(timeparts.day_to_date("d").alias("day"), "page", "events")


def error_rate_by_day(events: DataFrame) -> DataFrame:
    """Per UTC day: events, not-found (404) events and their share."""
    per = events.where(F.col("ts").isNotNull()).groupBy(timeparts.epoch_day("ts").alias("d")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("status") == 404, 1)).alias("errors"),
    )
    return per.select(
        timeparts.day_to_date("d").alias("day"), "events", "errors",
        (F.col("errors") / F.col("events")).alias("error_rate"),
    )


def plays_by_state(events: DataFrame) -> DataFrame:
    """Plays per US state code of the user's location; multi-state areas count once per state."""
    codes = filter_plays(events).select(F.explode(state_codes("location")).alias("state"))
    return codes.groupBy("state").agg(F.count(F.lit(1)).alias("plays"))


def _plays_and_listeners(df: DataFrame, keys: list, user: str) -> DataFrame:
    """Rows and distinct known users per key, in one pass.

    Rows are counted per (key, user) first, a map-side combined aggregate;
    the second level sums those counts and counts the known users among them.
    """
    per_user = df.groupBy(*keys, user).agg(_row_count(df).alias("n"))
    return per_user.groupBy(*keys).agg(
        F.sum("n").alias("plays"),
        F.count(F.when(is_known_user(user), 1)).alias("listeners"),
    )


def user_agent_platforms(events: DataFrame) -> DataFrame:
    """Plays and distinct known listeners per client platform read from the user agent."""
    plays = filter_plays(events).select(platform("userAgent").alias("platform"), "userId")
    return _plays_and_listeners(plays, ["platform"], "userId")


def session_summary(events: DataFrame) -> DataFrame:
    """Per (user, session): first and last ts, length, distinct events and distinct plays.

    Repeated deliveries of one event share ``itemInSession``, so counting
    distinct items counts each event once.  Sessions are bounded in size, so
    the (user, session, item) distinct is cheap and skew-free.
    """
    timed = events.where(F.col("ts").isNotNull())
    items = timed.groupBy("userId", "sessionId", "itemInSession").agg(
        F.min("ts").alias("t0"), F.max("ts").alias("t1"),
        F.max(is_play().cast("int")).alias("is_play"),
    )
    per = items.groupBy("userId", "sessionId").agg(
        F.min("t0").alias("start_ts"),
        F.max("t1").alias("end_ts"),
        F.count("itemInSession").alias("events"),
        F.count(F.when(F.col("is_play") == 1, F.col("itemInSession"))).alias("plays"),
    )
    return per.select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
        "events", "plays",
    )


def user_listening_time(events: DataFrame) -> DataFrame:
    """Per known user: distinct plays, seconds listened, first and last play time.

    An event is ``(sessionId, itemInSession)``; repeats count once, and when
    repeats disagree on ``length`` the largest counts.
    """
    plays = filter_plays(events).where(is_known_user())
    per_event = plays.groupBy("userId", "sessionId", "itemInSession").agg(
        F.coalesce(F.max("length"), F.lit(0.0)).alias("length"),
        F.min("ts").alias("t0"), F.max("ts").alias("t1"),
    )
    # Lengths are summed as decimals: exact, so the total does not depend on
    # the order rows reach the aggregate.
    return per_event.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("length").cast("decimal(38,10)")).cast("double").alias("seconds"),
        F.min("t0").alias("first_play_ts"),
        F.max("t1").alias("last_play_ts"),
    )


def artist_listeners(fact: DataFrame) -> DataFrame:
    """Per artist in the fact: rows and distinct known listeners."""
    return _plays_and_listeners(fact, ["artist_id"], "user_id")


def artist_daily_plays(fact: DataFrame) -> DataFrame:
    """Per artist and UTC day: songplays rows and distinct known listeners.

    A compact daily rollup of the fact for trend dashboards: later questions
    over days or weeks of one artist read this instead of the fact.
    """
    per_day = fact.withColumn("d", timeparts.epoch_day("ts"))
    counts = _plays_and_listeners(per_day, ["artist_id", "d"], "user_id")
    return counts.select("artist_id", timeparts.day_to_date("d").alias("day"), "plays", "listeners")


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    """Per UTC day: active known users seen for the first time, and returning ones."""
    user_days = _known_timed(events).select("userId", timeparts.epoch_day("ts").alias("d")).distinct()
    first = user_days.groupBy("userId").agg(F.min("d").alias("first_d"))
    per = user_days.join(first, "userId").groupBy("d").agg(
        F.count(F.when(F.col("d") == F.col("first_d"), 1)).alias("new_users"),
        F.count(F.when(F.col("d") != F.col("first_d"), 1)).alias("returning_users"),
    )
    return per.select(timeparts.day_to_date("d").alias("day"), "new_users", "returning_users")


def weekly_retention(events: DataFrame) -> DataFrame:
    """Weekly cohorts by first play: cohort size and users playing again each later week.

    Weeks are ISO weeks named by their Monday.  The cohort x offset grid is
    generated from the cohorts and the last week (a scalar subquery; the grid
    is bounded by the data span), and filled from distinct (user, week) pairs.
    """
    plays = timed_plays(events)
    week = timeparts.iso_week_monday(timeparts.utc_date("ts"))
    user_weeks = plays.where(is_known_user()).select("userId", week.alias("week")).distinct()
    cohorts = user_weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    last_week = plays.agg(F.max(week)).scalar()
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("users"))
    grid = sizes.select(
        "cohort_week", "users",
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, "cohort_week") / 7).cast("int"))).alias("week_offset"),
    )
    retained = (
        user_weeks.join(cohorts, "userId")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("retained"))
    )
    return grid.join(retained, ["cohort_week", "week_offset"], "left").select(
        "cohort_week", "week_offset", "users", F.coalesce("retained", F.lit(0)).alias("retained")
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Per UTC month: users who viewed the upgrade page, who submitted, and who did both in order."""
    ym = timeparts.year_month("ts")
    known = _known_timed(events).select(ym["year"].alias("year"), ym["month"].alias("month"), "userId", "page", "ts")
    per_user = known.groupBy("year", "month", "userId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("first_view"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("last_submit"),
    )
    return per_user.groupBy("year", "month").agg(
        F.count("first_view").alias("viewed"),
        F.count("last_submit").alias("submitted"),
        F.count(F.when(F.col("last_submit") >= F.col("first_view"), 1)).alias("converted"),
    )


def churned_users(events: DataFrame) -> DataFrame:
    """Known users who confirmed a cancellation: when, at which level, and plays before it."""
    known = events.where(is_known_user())
    cancels = known.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull())
    first = cancels.groupBy("userId").agg(
        F.min(F.struct("ts", "sessionId", "itemInSession", "level")).alias("c")
    ).select("userId", F.col("c.ts").alias("churn_ts"), F.col("c.level").alias("level"))
    plays = known.where(is_play() & F.col("ts").isNotNull()).select("userId", "sessionId", "itemInSession", "ts")
    before = (
        plays.join(first.select("userId", "churn_ts"), "userId")
        .where(F.col("ts") < F.col("churn_ts"))
        .select("userId", "sessionId", "itemInSession").distinct()
        .groupBy("userId").agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return first.join(before, "userId", "left").select(
        F.col("userId").alias("user_id"), "churn_ts", "level",
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Per known user: longest run of consecutive UTC days with a play, its start, and active days.

    Runs come from the gaps-and-islands trick (day number minus its rank is
    constant along a run) over distinct (user, day) pairs, which are bounded
    by the data span per user.
    """
    days = timed_plays(events).where(is_known_user()).select("userId", timeparts.epoch_day("ts").alias("d")).distinct()
    w = Window.partitionBy("userId").orderBy("d")
    islands = days.withColumn("grp", F.col("d") - F.row_number().over(w))
    runs = islands.groupBy("userId", "grp").agg(F.count(F.lit(1)).alias("len"), F.min("d").alias("start"))
    best = runs.groupBy("userId").agg(
        F.max(F.struct("len", (-F.col("start")).alias("neg_start"))).alias("b"),
        F.sum("len").alias("active_days"),
    )
    return best.select(
        F.col("userId").alias("user_id"),
        F.col("b.len").cast("int").alias("longest_streak"),
        timeparts.day_to_date(-F.col("b.neg_start")).alias("streak_start"),
        F.col("active_days").cast("int").alias("active_days"),
    )


def trending_songs(fact: DataFrame, k: int = 10) -> DataFrame:
    """Songs whose fact rows grew most in the last 7 days of data versus the 7 before.

    The fact is reduced once to rows per (song, day); the last day and both
    weekly counts are read from that small aggregate, which is checkpointed
    so the fact is not computed twice.
    """
    checkpoint_root(fact.sparkSession)
    daily = (
        fact.groupBy("song_id", timeparts.epoch_day("ts").alias("d"))
        .agg(_row_count(fact).alias("n"))
        .checkpoint(eager=True)
    )
    last_d = daily.agg(F.max("d")).scalar()
    counts = daily.where(F.col("d") >= last_d - 13).groupBy("song_id").agg(
        F.sum(F.when(F.col("d") >= last_d - 6, F.col("n")).otherwise(0)).alias("last_week"),
        F.sum(F.when(F.col("d") < last_d - 6, F.col("n")).otherwise(0)).alias("prev_week"),
    ).withColumn("growth", F.col("last_week") - F.col("prev_week"))
    top = counts.orderBy(F.col("growth").desc(), F.col("song_id").asc()).limit(k)
    w = Window.orderBy(F.col("growth").desc(), F.col("song_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "song_id",
        F.col("last_week").cast("bigint").alias("last_week"), F.col("prev_week").cast("bigint").alias("prev_week"),
        F.col("growth").cast("bigint").alias("growth"),
    )


def songs_never_played(songs: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct song ids of the songs dimension absent from the fact, with their smallest title.

    The fact is reduced to its distinct song ids first (map-side partial
    aggregation), so the anti-join shuffles one row per song and task
    rather than one per play.
    """
    played = fact.select("song_id").distinct()
    return (
        songs.join(played, "song_id", "left_anti")
        .groupBy("song_id").agg(F.min("title").alias("title"))
    )


# The same results stated in SQL (DuckDB dialect), for the tests, over tables named song_data and log_data.
_FACT = f"({FACT_SONGPLAYS_SQL})"
_TIMED_PLAYS = f"({TIMED_PLAYS_SQL})"
_KNOWN = "userId IS NOT NULL AND userId <> ''"
_DAY = "CAST(epoch_ms(ts) AS DATE)"

TOP_SONGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays
FROM (SELECT song_id, count(*) AS plays FROM {_FACT} GROUP BY song_id)
ORDER BY plays DESC, song_id LIMIT 10
"""

TOP_ARTISTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id, plays
FROM (SELECT artist_id, count(*) AS plays FROM {_FACT} GROUP BY artist_id)
ORDER BY plays DESC, artist_id LIMIT 10
"""

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(c.plays, 0) AS plays
FROM range(24) h(hour)
LEFT JOIN (SELECT hour(epoch_ms(ts)) AS hour, count(*) AS plays FROM {_TIMED_PLAYS} GROUP BY 1) c
  ON c.hour = h.hour
"""

PLAYS_BY_WEEKDAY_SQL = f"""
SELECT CAST(d.dow AS INTEGER) AS day_of_week, coalesce(c.plays, 0) AS plays
FROM range(1, 8) d(dow)
LEFT JOIN (SELECT dayofweek(epoch_ms(ts)) + 1 AS dow, count(*) AS plays FROM {_TIMED_PLAYS} GROUP BY 1) c
  ON c.dow = d.dow
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT userId) AS active_users
FROM log_data WHERE {_KNOWN} AND ts IS NOT NULL GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       count(DISTINCT userId) AS active_users
FROM log_data WHERE {_KNOWN} AND ts IS NOT NULL GROUP BY 1, 2
"""

PLAYS_BY_LEVEL_MONTH_SQL = f"""
SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       level, count(*) AS plays
FROM {_TIMED_PLAYS} GROUP BY 1, 2, 3
"""

PAGE_COUNTS_BY_DAY_SQL = f"""
SELECT {_DAY} AS day, page, count(*) AS events FROM log_data WHERE ts IS NOT NULL GROUP BY 1, 2
"""

ERROR_RATE_BY_DAY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS events, count(*) FILTER (WHERE status = 404) AS errors,
       errors / events AS error_rate
FROM log_data WHERE ts IS NOT NULL GROUP BY 1
"""

PLAYS_BY_STATE_SQL = """
SELECT state, count(*) AS plays
FROM (SELECT unnest(list_distinct(string_split(split_part(location, ', ', -1), '-'))) AS state
      FROM log_data WHERE page = 'NextSong' AND contains(location, ', '))
GROUP BY state
"""

USER_AGENT_PLATFORMS_SQL = f"""
SELECT platform, count(*) AS plays, count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS listeners
FROM (SELECT userId, CASE WHEN userAgent IS NULL THEN 'Unknown'
                          WHEN contains(userAgent, 'iPhone') THEN 'iOS'
                          WHEN contains(userAgent, 'Android') THEN 'Android'
                          WHEN contains(userAgent, 'Windows') THEN 'Windows'
                          WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
                          WHEN contains(userAgent, 'Linux') THEN 'Linux'
                          ELSE 'Other' END AS platform
      FROM log_data WHERE page = 'NextSong')
GROUP BY platform
"""

SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, min(ts) AS start_ts, max(ts) AS end_ts,
       max(ts) - min(ts) AS duration_ms, count(DISTINCT itemInSession) AS events,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN itemInSession END) AS plays
FROM log_data WHERE ts IS NOT NULL GROUP BY userId, sessionId
"""

USER_LISTENING_TIME_SQL = f"""
SELECT userId AS user_id, count(*) AS plays, CAST(sum(CAST(len AS DECIMAL(38, 10))) AS DOUBLE) AS seconds,
       min(t0) AS first_play_ts, max(t1) AS last_play_ts
FROM (SELECT userId, sessionId, itemInSession, coalesce(max(length), 0.0) AS len,
             min(ts) AS t0, max(ts) AS t1
      FROM log_data WHERE page = 'NextSong' AND {_KNOWN}
      GROUP BY userId, sessionId, itemInSession)
GROUP BY userId
"""

ARTIST_LISTENERS_SQL = f"""
SELECT artist_id, count(*) AS plays,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN user_id END) AS listeners
FROM {_FACT} GROUP BY artist_id
"""

ARTIST_DAILY_PLAYS_SQL = f"""
SELECT artist_id, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS plays,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN user_id END) AS listeners
FROM {_FACT} GROUP BY 1, 2
"""

NEW_VS_RETURNING_USERS_SQL = f"""
WITH ud AS (SELECT DISTINCT userId, {_DAY} AS day FROM log_data WHERE {_KNOWN} AND ts IS NOT NULL),
     f AS (SELECT userId, min(day) AS first_day FROM ud GROUP BY userId)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_users,
       count(*) FILTER (WHERE day <> first_day) AS returning_users
FROM ud JOIN f USING (userId) GROUP BY day
"""

WEEKLY_RETENTION_SQL = f"""
WITH plays AS (SELECT userId, CAST(date_trunc('week', {_DAY}) AS DATE) AS week FROM {_TIMED_PLAYS}),
     uw AS (SELECT DISTINCT userId, week FROM plays WHERE {_KNOWN}),
     cohorts AS (SELECT userId, min(week) AS cohort_week FROM uw GROUP BY userId),
     sizes AS (SELECT cohort_week, count(*) AS users FROM cohorts GROUP BY cohort_week),
     last AS (SELECT max(week) AS last_week FROM plays),
     grid AS (SELECT cohort_week, users, CAST(unnest(range(0, CAST((last_week - cohort_week) / 7 AS INTEGER) + 1)) AS INTEGER) AS week_offset
              FROM sizes, last),
     ret AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS retained
             FROM uw JOIN cohorts USING (userId) GROUP BY 1, 2)
SELECT g.cohort_week, g.week_offset, g.users, coalesce(r.retained, 0) AS retained
FROM grid g LEFT JOIN ret r USING (cohort_week, week_offset)
"""

UPGRADE_FUNNEL_SQL = f"""
SELECT year, month, count(first_view) AS viewed, count(last_submit) AS submitted,
       count(*) FILTER (WHERE last_submit >= first_view) AS converted
FROM (SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month, userId,
             min(ts) FILTER (WHERE page = 'Upgrade') AS first_view,
             max(ts) FILTER (WHERE page = 'Submit Upgrade') AS last_submit
      FROM log_data WHERE {_KNOWN} AND ts IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY year, month
"""

CHURNED_USERS_SQL = f"""
WITH c AS (SELECT userId, ts AS churn_ts, level,
                  row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST) AS rn
           FROM log_data WHERE {_KNOWN} AND page = 'Cancellation Confirmation' AND ts IS NOT NULL),
     first AS (SELECT userId, churn_ts, level FROM c WHERE rn = 1),
     before AS (SELECT p.userId, count(*) AS plays_before
                FROM (SELECT DISTINCT l.userId, l.sessionId, l.itemInSession
                      FROM log_data l JOIN first f ON l.userId = f.userId
                      WHERE l.page = 'NextSong' AND l.ts < f.churn_ts) p
                GROUP BY p.userId)
SELECT f.userId AS user_id, f.churn_ts, f.level, coalesce(b.plays_before, 0) AS plays_before
FROM first f LEFT JOIN before b USING (userId)
"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT userId, CAST(floor(ts / 86400000) AS BIGINT) AS d FROM {_TIMED_PLAYS} WHERE {_KNOWN}),
     g AS (SELECT userId, d, d - row_number() OVER (PARTITION BY userId ORDER BY d) AS grp FROM d),
     runs AS (SELECT userId, count(*) AS len, min(d) AS start FROM g GROUP BY userId, grp)
SELECT userId AS user_id, CAST(max(len) AS INTEGER) AS longest_streak,
       CAST(DATE '1970-01-01' + CAST(arg_min(start, (-len, start)) AS INTEGER) AS DATE) AS streak_start,
       CAST(sum(len) AS INTEGER) AS active_days
FROM runs GROUP BY userId
"""

TRENDING_SONGS_SQL = f"""
WITH f AS (SELECT song_id, CAST(floor(ts / 86400000) AS BIGINT) AS d FROM {_FACT}),
     m AS (SELECT max(d) AS last_d FROM f),
     c AS (SELECT song_id, count(*) FILTER (WHERE d >= last_d - 6) AS last_week,
                  count(*) FILTER (WHERE d < last_d - 6) AS prev_week
           FROM f, m WHERE d >= last_d - 13 GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY last_week - prev_week DESC, song_id) AS INTEGER) AS rank,
       song_id, last_week, prev_week, last_week - prev_week AS growth
FROM c ORDER BY growth DESC, song_id LIMIT 10
"""

SONGS_NEVER_PLAYED_SQL = f"""
SELECT song_id, min(title) AS title FROM song_data
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM {_FACT})
GROUP BY song_id
"""
