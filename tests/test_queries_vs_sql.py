"""Every query with a SQL statement of its result returns the same rows as DuckDB over the same tables.

Run over the small scale and over the odd tables (nulls, repeated rows and
repeated keys), in a session whose time zone is not UTC.
"""

from __future__ import annotations

import pytest

from encore.operators import activity, audit, curated, dimensions, facts, listeners, operations, plays, quality
from encore.plans import reports, star
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "filter_plays": (star.filter_plays, plays.FILTER_PLAYS_SQL),
    "plays_of_known_users": (star.plays_of_known_users, plays.PLAYS_OF_KNOWN_USERS_SQL),
    "dedup_events": (star.dedup_events, plays.DEDUP_EVENTS_SQL),
    "dim_songs": (star.dim_songs, dimensions.DIM_SONGS_SQL),
    "dim_artists": (star.dim_artists, dimensions.DIM_ARTISTS_SQL),
    "dim_artists_named": (star.dim_artists_named, dimensions.DIM_ARTISTS_NAMED_SQL),
    "dim_users": (star.dim_users, dimensions.DIM_USERS_SQL),
    "dim_time": (star.dim_time, dimensions.DIM_TIME_SQL),
    "song_lookup": (star.song_lookup, dimensions.SONG_LOOKUP_SQL),
    "fact_songplays": (star.fact_songplays, facts.FACT_SONGPLAYS_SQL),
    "fact_songplays_direct": (star.fact_songplays_direct, facts.FACT_SONGPLAYS_DIRECT_SQL),
    "join_star": (star.join_star, facts.FACT_SONGPLAYS_SQL),
    "time_of_matched_plays": (star.time_of_matched_plays, facts.TIME_OF_MATCHED_PLAYS_SQL),
    "events_with_time": (star.events_with_time, facts.EVENTS_WITH_TIME_SQL),
    "unmatched_plays": (star.unmatched_plays, facts.UNMATCHED_PLAYS_SQL),
    "match_rate_by_day": (star.match_rate_by_day, facts.MATCH_RATE_BY_DAY_SQL),
    "preview_table": (star.preview_table, star.PREVIEW_TABLE_SQL),
    "top_songs": (reports.top_songs, activity.TOP_SONGS_SQL),
    "top_artists": (reports.top_artists, activity.TOP_ARTISTS_SQL),
    "plays_by_hour": (reports.plays_by_hour, activity.PLAYS_BY_HOUR_SQL),
    "plays_by_weekday": (reports.plays_by_weekday, activity.PLAYS_BY_WEEKDAY_SQL),
    "daily_active_users": (reports.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    "monthly_active_users": (reports.monthly_active_users, activity.MONTHLY_ACTIVE_USERS_SQL),
    "plays_by_level_month": (reports.plays_by_level_month, activity.PLAYS_BY_LEVEL_MONTH_SQL),
    "page_counts_by_day": (reports.page_counts_by_day, activity.PAGE_COUNTS_BY_DAY_SQL),
    "error_rate_by_day": (reports.error_rate_by_day, activity.ERROR_RATE_BY_DAY_SQL),
    "plays_by_state": (reports.plays_by_state, activity.PLAYS_BY_STATE_SQL),
    "user_agent_platforms": (reports.user_agent_platforms, activity.USER_AGENT_PLATFORMS_SQL),
    "session_summary": (reports.session_summary, activity.SESSION_SUMMARY_SQL),
    "user_listening_time": (reports.user_listening_time, activity.USER_LISTENING_TIME_SQL),
    "artist_listeners": (reports.artist_listeners, activity.ARTIST_LISTENERS_SQL),
    "artist_daily_plays": (reports.artist_daily_plays, activity.ARTIST_DAILY_PLAYS_SQL),
    "new_vs_returning_users": (reports.new_vs_returning_users, activity.NEW_VS_RETURNING_USERS_SQL),
    "weekly_retention": (reports.weekly_retention, activity.WEEKLY_RETENTION_SQL),
    "upgrade_funnel": (reports.upgrade_funnel, activity.UPGRADE_FUNNEL_SQL),
    "churned_users": (reports.churned_users, activity.CHURNED_USERS_SQL),
    "listening_streaks": (reports.listening_streaks, activity.LISTENING_STREAKS_SQL),
    "trending_songs": (reports.trending_songs, activity.TRENDING_SONGS_SQL),
    "songs_never_played": (reports.songs_never_played, activity.SONGS_NEVER_PLAYED_SQL),
    "catalog_quality_report": (reports.catalog_quality_report, quality.CATALOG_QUALITY_REPORT_SQL),
    "log_quality_report": (reports.log_quality_report, quality.LOG_QUALITY_REPORT_SQL),
    "duplicate_song_ids": (reports.duplicate_song_ids, quality.DUPLICATE_SONG_IDS_SQL),
    "artists_with_variants": (reports.artists_with_variants, quality.ARTISTS_WITH_VARIANTS_SQL),
    "users_with_level_change": (reports.users_with_level_change, quality.USERS_WITH_LEVEL_CHANGE_SQL),
    "late_events_report": (reports.late_events_report, quality.LATE_EVENTS_REPORT_SQL),
    "artists_one_row": (reports.artists_one_row, curated.ARTISTS_ONE_ROW_SQL),
    "users_latest_level": (reports.users_latest_level, curated.USERS_LATEST_LEVEL_SQL),
    "session_funnel": (reports.session_funnel, operations.SESSION_FUNNEL_SQL),
    "peak_concurrent_plays": (reports.peak_concurrent_plays, operations.PEAK_CONCURRENT_PLAYS_SQL),
    "artist_payout_shares": (reports.artist_payout_shares, operations.ARTIST_PAYOUT_SHARES_SQL),
    "level_at_play": (reports.level_at_play, curated.LEVEL_AT_PLAY_SQL),
    "subscriber_ledger": (reports.subscriber_ledger, listeners.SUBSCRIBER_LEDGER_SQL),
    "listener_year_review": (reports.listener_year_review, listeners.LISTENER_YEAR_REVIEW_SQL),
    "star_join_audit": (reports.star_join_audit, audit.STAR_JOIN_AUDIT_SQL),
    "users_level_history": (reports.users_level_history, curated.USERS_LEVEL_HISTORY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    root = data_dir(scale)
    assert_same(fn(spark, root), sql, root)
