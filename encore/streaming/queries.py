"""Streaming queries over the staged activity log, each run until the table has passed.

Each function streams ``<root>/log_data.parquet`` through its job with an
``availableNow`` trigger (process everything present, then stop), keeping
the sink and checkpoint in a fresh folder under the shared checkpoint
location, and returns the job's answer read from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import work_dir
from encore.sources.tables import read_song_data
from encore.streaming import jobs
from encore.streaming.sources import read_log_stream, run_available, staged_log_path


def _run(spark: SparkSession, root: str, name: str, job, reader) -> DataFrame:
    base = work_dir(spark, name)
    events = read_log_stream(spark, staged_log_path(root))
    run_available(job(events, f"{base}/sink", f"{base}/checkpoint"))
    return reader(spark, f"{base}/sink")


def stream_plays_per_artist_hour(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_plays_per_artist_hour", jobs.plays_per_artist_hour, jobs.read_plays_per_artist_hour)


def stream_listeners_sliding_window(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_listeners_sliding_window", jobs.listeners_sliding_window,
                jobs.read_listeners_sliding_window)


def stream_sessions_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_sessions_by_gap", jobs.sessions_by_gap, jobs.read_sessions_by_gap)


def stream_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_dedup_events", jobs.dedup_events, jobs.read_dedup_events)


def stream_advert_response(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_advert_response", jobs.advert_response, jobs.read_advert_response)


def stream_level_changes(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_level_changes", jobs.level_changes, jobs.read_level_changes)


def stream_enrich_plays(spark: SparkSession, root: str) -> DataFrame:
    lookup = jobs.lookup_from_catalog(read_song_data(spark, root))

    def job(events, sink, checkpoint):
        return jobs.enrich_plays(events, lookup, sink, checkpoint)

    return _run(spark, root, "stream_enrich_plays", job, jobs.read_songplays)


# The same results stated in SQL (DuckDB dialect), for the tests, over a table named log_data.
_KNOWN = "userId IS NOT NULL AND userId <> ''"

STREAM_PLAYS_PER_ARTIST_HOUR_SQL = """
SELECT CAST(floor(ts / 3600000) * 3600000 AS BIGINT) AS window_start, artist, count(*) AS plays
FROM log_data WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_LISTENERS_SLIDING_WINDOW_SQL = f"""
SELECT window_start, count(DISTINCT userId) AS listeners, count(*) AS plays
FROM (SELECT userId, CAST((floor(ts / 900000) - k) * 900000 AS BIGINT) AS window_start
      FROM log_data, range(4) r(k)
      WHERE page = 'NextSong' AND {_KNOWN} AND ts IS NOT NULL)
GROUP BY window_start
"""

STREAM_SESSIONS_BY_GAP_SQL = f"""
WITH e AS (SELECT userId, ts, page,
                  CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) < 1800000 THEN 0 ELSE 1 END AS brk
           FROM log_data WHERE {_KNOWN} AND ts IS NOT NULL),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT userId AS user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY userId, sid
"""

STREAM_LEVEL_CHANGES_SQL = f"""
SELECT user_id, ts, old_level, new_level FROM (
  SELECT userId AS user_id, ts, level AS new_level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST) AS old_level
  FROM log_data WHERE {_KNOWN} AND ts IS NOT NULL AND level IS NOT NULL)
WHERE old_level IS NOT NULL AND old_level <> new_level
"""

STREAM_ADVERT_RESPONSE_SQL = f"""
SELECT a.userId AS user_id, a.ts AS advert_ts, min(u.ts) AS upgrade_ts
FROM (SELECT * FROM log_data WHERE page = 'Roll Advert' AND {_KNOWN} AND ts IS NOT NULL) a
LEFT JOIN (SELECT * FROM log_data WHERE page = 'Submit Upgrade') u
  ON u.userId = a.userId AND u.ts BETWEEN a.ts AND a.ts + 3600000
GROUP BY 1, 2
"""
