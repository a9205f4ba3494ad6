"""Report queries over the staged inputs under a root directory.

Each function takes ``(spark, root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators import activity, audit, curated, dimensions, listeners, operations, paths, quality, rollup, similarity
from encore.operators.facts import FACT_SONGPLAYS_SQL
from encore.operators.plays import is_known_user
from encore.plans.star import counted_fact, fact, lookup
from encore.session import work_dir
from encore.sources.tables import read_log_data, read_song_data


def top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return activity.top_songs(counted_fact(spark, root), k)


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return activity.top_artists(counted_fact(spark, root), k)


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_hour(read_log_data(spark, root))


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_weekday(read_log_data(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_users(read_log_data(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_active_users(read_log_data(spark, root))


def plays_by_level_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_level_month(read_log_data(spark, root))


def page_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.page_counts_by_day(read_log_data(spark, root))


def error_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.error_rate_by_day(read_log_data(spark, root))


def plays_by_state(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_state(read_log_data(spark, root))


def user_agent_platforms(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_agent_platforms(read_log_data(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.session_summary(read_log_data(spark, root))


def user_listening_time(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_listening_time(read_log_data(spark, root))


def artist_listeners(spark: SparkSession, root: str) -> DataFrame:
    return activity.artist_listeners(counted_fact(spark, root, user_id=F.col("userId")))


def artist_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    return activity.artist_daily_plays(counted_fact(spark, root, ts=timeparts.day_start("ts"), user_id=F.col("userId")))


def new_vs_returning_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_vs_returning_users(read_log_data(spark, root))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekly_retention(read_log_data(spark, root))


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    return activity.upgrade_funnel(read_log_data(spark, root))


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.churned_users(read_log_data(spark, root))


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    return activity.listening_streaks(read_log_data(spark, root))


def trending_songs(spark: SparkSession, root: str) -> DataFrame:
    return activity.trending_songs(counted_fact(spark, root, ts=timeparts.day_start("ts")))


def songs_never_played(spark: SparkSession, root: str) -> DataFrame:
    songs = dimensions.dim_songs(read_song_data(spark, root))
    return activity.songs_never_played(songs, counted_fact(spark, root))


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.catalog_quality_report(read_song_data(spark, root))


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.log_quality_report(read_log_data(spark, root))


def duplicate_song_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_song_ids(read_song_data(spark, root))


def artists_with_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.artists_with_variants(read_song_data(spark, root))


def users_with_level_change(spark: SparkSession, root: str) -> DataFrame:
    return quality.users_with_level_change(read_log_data(spark, root))


def late_events_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_events_report(read_log_data(spark, root))


def artists_one_row(spark: SparkSession, root: str) -> DataFrame:
    return curated.artists_one_row(read_song_data(spark, root))


def users_latest_level(spark: SparkSession, root: str) -> DataFrame:
    return curated.users_latest_level(read_log_data(spark, root))


def users_level_history(spark: SparkSession, root: str) -> DataFrame:
    return curated.users_level_history(read_log_data(spark, root))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return operations.session_funnel(read_log_data(spark, root))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    return operations.peak_concurrent_plays(read_log_data(spark, root))


def artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    return operations.artist_payout_shares(read_log_data(spark, root), lookup(spark, root))


def star_join_audit(spark: SparkSession, root: str) -> DataFrame:
    catalog, events = read_song_data(spark, root), read_log_data(spark, root)
    return audit.star_join_audit(fact(spark, root), {
        "songs": dimensions.dim_songs(catalog), "artists": dimensions.dim_artists(catalog),
        "users": dimensions.dim_users(events), "time": dimensions.dim_time(events)})


def similar_artists(spark: SparkSession, root: str) -> DataFrame:
    listens = counted_fact(spark, root, user_id=F.col("userId")).where(is_known_user("user_id"))
    return similarity.similar_artists(listens)


def level_at_play(spark: SparkSession, root: str) -> DataFrame:
    events = read_log_data(spark, root)
    last = events.agg(F.max("ts")).first()[0] or 0
    return curated.level_at_play(fact(spark, root), curated.users_level_history(events), last)


def play_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Totals at every grain, from the stored table of daily totals."""
    path = work_dir(spark, "daily_totals")
    totals = rollup.daily_totals(read_log_data(spark, root))
    totals.write.parquet(path)
    return rollup.play_rollup(spark.read.schema(totals.schema).parquet(path))


def frequent_page_paths(spark: SparkSession, root: str) -> DataFrame:
    return paths.frequent_page_paths(read_log_data(spark, root))


def subscriber_ledger(spark: SparkSession, root: str) -> DataFrame:
    return listeners.subscriber_ledger(read_log_data(spark, root))


def listener_year_review(spark: SparkSession, root: str) -> DataFrame:
    return listeners.listener_year_review(read_log_data(spark, root))


def taste_profile_release(spark: SparkSession, root: str, secret: str = "demo") -> DataFrame:
    """The released table as stored, with its three columns only."""
    path = work_dir(spark, "taste_profiles")
    released = listeners.taste_profiles(read_log_data(spark, root), lookup(spark, root), secret)
    released.write.parquet(path)
    return spark.read.schema(released.schema).parquet(path)


# Stated in SQL (DuckDB dialect), for the tests, over tables named song_data and log_data.
SIMILAR_ARTISTS_SQL = similarity.similar_artists_sql(FACT_SONGPLAYS_SQL)
