"""Star-schema queries over the staged inputs under a root directory.

Each function takes ``(spark, root)``, reads ``song_data`` and/or
``log_data`` from ``root`` with declared schemas, and returns a lazy
DataFrame.  Nothing is collected; the caller decides where rows go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from encore.operators import dimensions, explore, facts, plays
from encore.sources.tables import read_log_data, read_song_data


def lookup(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.song_lookup_from_catalog(read_song_data(spark, root))


def fact(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_songplays(read_log_data(spark, root), lookup(spark, root))


def counted_fact(spark: SparkSession, root: str, **columns: Column) -> DataFrame:
    return facts.counted_songplays(read_log_data(spark, root), lookup(spark, root), **columns)


def filter_plays(spark: SparkSession, root: str) -> DataFrame:
    return plays.filter_plays(read_log_data(spark, root))


def plays_of_known_users(spark: SparkSession, root: str) -> DataFrame:
    return plays.plays_of_known_users(read_log_data(spark, root))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    return plays.dedup_events(read_log_data(spark, root))


def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_songs(read_song_data(spark, root))


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_artists(read_song_data(spark, root))


def dim_artists_named(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_artists_named(read_song_data(spark, root))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_users(read_log_data(spark, root))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_time(read_log_data(spark, root))


def song_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup(spark, root)


def fact_songplays(spark: SparkSession, root: str) -> DataFrame:
    return fact(spark, root)


def join_star(spark: SparkSession, root: str) -> DataFrame:
    events = read_log_data(spark, root)
    return facts.fact_songplays_via_time(events, lookup(spark, root), dimensions.dim_time(events))


def fact_songplays_direct(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_songplays_direct(read_log_data(spark, root), read_song_data(spark, root))


def time_of_matched_plays(spark: SparkSession, root: str) -> DataFrame:
    return facts.time_of_matched_plays(read_log_data(spark, root), read_song_data(spark, root))


def events_with_time(spark: SparkSession, root: str) -> DataFrame:
    return facts.events_with_time(read_log_data(spark, root))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    return facts.unmatched_plays(read_log_data(spark, root), lookup(spark, root))


def match_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    return facts.match_rate_by_day(read_log_data(spark, root), lookup(spark, root))


def songplay_ids(spark: SparkSession, root: str) -> DataFrame:
    return facts.songplay_ids(read_log_data(spark, root), lookup(spark, root))


def normalized_song_match(spark: SparkSession, root: str) -> DataFrame:
    return facts.normalized_song_match(read_log_data(spark, root), lookup(spark, root))


def limit_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return explore.limit_rows(dim_songs(spark, root), n)


def preview_table(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return explore.preview_table(fact(spark, root), n)


# The same results stated in SQL (DuckDB dialect), for the tests, over tables named song_data and log_data.
PREVIEW_TABLE_SQL = f"""
SELECT * FROM ({facts.FACT_SONGPLAYS_SQL})
ORDER BY ts NULLS FIRST, year NULLS FIRST, month NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST
LIMIT 20
"""
