"""Hand-sized inputs with the awkward cases: duplicates, null and empty ids,
near-miss matches, shared timestamps, calendar edges and time zones.

All rows here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from encore import schemas
from encore.functions import timeparts
from encore.operators import dimensions, facts, plays
from encore.operators.dimensions import song_lookup_from_catalog


def _songs(spark):
    rows = [
        ("S1", "Alpha", "A1", "Ann", "Oslo", 2001, 100.5),
        ("S2", "Beta", "A2", "Bo", "Rome", 0, 200.25),
        ("S3", "Gamma", "A2", "Bo", "", 2003, 300.0),
        (None, "Delta", "A3", "Cy", "Lima", 2004, 400.0),
        ("S5", "Echo", None, "Di", "Kyiv", 2005, 500.0),
        ("S6", "Zeta", "A6", "Ed", "Bern", 2006, 600.0),
        ("S6", "Zeta", "A6", "Ed", "Bern", 2006, 600.0),
        ("S8", "Eta", "", "Flo", "Graz", 2008, 800.0),
    ]
    return spark.createDataFrame(
        [(1, aid, None, None, loc, name, sid, title, dur, year, "f")
         for sid, title, aid, name, loc, year, dur in rows],
        schemas.SONG_DATA,
    )


def _logs(spark):
    rows = [
        ("NextSong", "1", "free", "Alpha", "Ann", 100.5, 1541105830796),
        ("NextSong", "1", "paid", "Beta", "Bo", 200.25, 1541289600000),
        ("NextSong", "2", "free", "Alpha", "Ann", 100.50001, 1541105830796),
        ("NextSong", "2", "free", "alpha", "Ann", 100.5, 1541105830999),
        ("Home", "3", "free", None, None, None, 1541105831000),
        ("NextSong", None, "free", "Alpha", "Ann", 100.5, 1546214400000),
        ("NextSong", "", "free", "Zeta", "Ed", 600.0, 1609459200000),
        ("NextSong", "2", "free", "Delta", "Cy", 400.0, 1609459199999),
        ("NextSong", "2", "free", "Echo", "Di", 500.0, 1710037800000),
        ("NextSong", "2", "free", "Eta", "Flo", 800.0, 1735516800000),
        ("NextSong ", "2", "free", "Alpha", "Ann", 100.5, 1735516800001),
        ("nextsong", "2", "free", "Alpha", "Ann", 100.5, 1735516800002),
        ("NextSong", "4", "free", "Alpha", "Ann", 100.5, None),
    ]
    return spark.createDataFrame(
        [(artist, "Logged In", "F", "M", i, "L", length, level, "Town, ST", "PUT", page, 1.0, 7, song,
          200, ts, '"Agent"', uid, "log_data/2024/09/2024-09-01-events.json")
         for i, (page, uid, level, song, artist, length, ts) in enumerate(rows)],
        schemas.LOG_DATA,
    )


def test_dimension_row_counts(spark):
    songs, logs = _songs(spark), _logs(spark)
    assert dimensions.dim_songs(songs).count() == 7
    assert dimensions.dim_artists(songs).count() == 6
    assert dimensions.dim_users(logs).count() == 5
    assert dimensions.dim_time(logs).count() == 8
    assert song_lookup_from_catalog(songs).count() == 7


def test_fact_keeps_duplicates_and_drops_near_misses(spark):
    songs, logs = _songs(spark), _logs(spark)
    fact = facts.fact_songplays(logs, song_lookup_from_catalog(songs)).collect()
    assert len(fact) == 6
    assert sorted((r.ts, r.song_id) for r in fact) == sorted([
        (1541105830796, "S1"), (1541289600000, "S2"), (1541289600000, "S2"),
        (1546214400000, "S1"), (1609459200000, "S6"), (1609459200000, "S6"),
    ])
    assert {r.user_id for r in fact} == {"1", None, ""}


def test_direct_fact_matches_raw_records(spark):
    direct = facts.fact_songplays_direct(_logs(spark), _songs(spark))
    assert direct.count() == 9
    assert direct.where(F.col("start_time").isNull()).count() == 1


def test_play_filter_is_exact(spark):
    logs = _logs(spark)
    assert plays.filter_plays(logs).count() == 10
    assert plays.plays_of_known_users(logs).count() == 9


def test_calendar_vectors_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    vectors = [
        (1541105830796, "2018-11-01 20:57:10", 20, 1, 44, 11, 2018, 5),
        (1541289600000, "2018-11-04 00:00:00", 0, 4, 44, 11, 2018, 1),
        (1546214400000, "2018-12-31 00:00:00", 0, 31, 1, 12, 2018, 2),
        (1609459199999, "2020-12-31 23:59:59", 23, 31, 53, 12, 2020, 5),
        (1609459200000, "2021-01-01 00:00:00", 0, 1, 53, 1, 2021, 6),
        (1710037800000, "2024-03-10 02:30:00", 2, 10, 10, 3, 2024, 1),
        (-1, "1969-12-31 23:59:59", 23, 31, 1, 12, 1969, 4),
    ]
    df = spark.createDataFrame([(v[0],) for v in vectors], "ts bigint")
    cal = timeparts.calendar_fields("ts")
    got = df.select(
        "ts", timeparts.utc_text("ts").alias("t"),
        *[cal[k] for k in ("hour", "day", "week", "month", "year", "day_of_week")],
    ).collect()
    assert sorted(tuple(r) for r in got) == sorted(vectors)
    dates = df.select("ts", timeparts.utc_date("ts").alias("d")).collect()
    assert {r.ts: str(r.d) for r in dates}[-1] == "1969-12-31"


def test_events_with_time_keeps_null_ts(spark):
    out = facts.events_with_time(_logs(spark)).where(F.col("ts").isNull()).collect()
    assert len(out) == 1 and out[0].timestamp is None and out[0].datetime is None
    first = facts.events_with_time(_logs(spark)).where(F.col("ts") == 1541105830796).first()
    assert first.timestamp == 1541105830.796 and first.datetime == "2018-11-01 20:57:10"


def test_normalized_match_recovers_case_and_rounding(spark):
    songs, logs = _songs(spark), _logs(spark)
    lookup = song_lookup_from_catalog(songs)
    loose = facts.normalized_song_match(logs, lookup)
    exact = facts.fact_songplays(logs, lookup)
    assert exact.exceptAll(loose).count() == 0
    # The near miss (100.50001) and the lower-case title now match S1 as well.
    assert loose.count() == exact.count() + 2


def test_songplay_ids_are_stable(spark):
    songs, logs = _songs(spark), _logs(spark)
    lookup = song_lookup_from_catalog(songs)
    a = facts.songplay_ids(logs, lookup).select("songplay_id").collect()
    b = facts.songplay_ids(logs.repartition(3), lookup).select("songplay_id").collect()
    assert sorted(r[0] for r in a) == sorted(r[0] for r in b)
    assert all(r[0] for r in a)


def test_late_events_report_handles_undated_files(spark):
    from encore.operators.quality import late_events_report

    logs = _logs(spark).withColumn(
        "src_file", F.when(F.col("itemInSession") < 3, F.lit("log_data/misc/events.json")).otherwise(F.col("src_file"))
    )
    got = {r.src_file: r for r in late_events_report(logs).collect()}
    undated = got["log_data/misc/events.json"]
    assert undated.rows == 3 and undated.late_rows == 0 and undated.max_late_days == 0
    dated = got["log_data/2024/09/2024-09-01-events.json"]
    assert dated.rows == 10 and dated.null_ts_rows == 1 and dated.late_rows == 6
