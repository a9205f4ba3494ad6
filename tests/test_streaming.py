"""Streaming jobs give the batch answer when the log arrives over many micro-batches.

The log is landed as chunks in the order of the files' own dates (each chunk
a separate write, so the file source sees them arrive in that order), and
each micro-batch takes one chunk; late events therefore arrive after newer
ones, as they do in production.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.facts import FACT_SONGPLAYS_SQL
from encore.sources.tables import read_log_data, read_song_data
from encore.streaming import jobs, queries
from encore.streaming.sources import read_log_stream, run_available
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CHUNKS = 6


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = data_dir("odd")
    folder = str(tmp_path_factory.mktemp("landing"))
    log = read_log_data(spark, root).withColumn("chunk", F.ntile(CHUNKS).over(Window.orderBy("src_file")))
    for i in range(1, CHUNKS + 1):
        log.where(F.col("chunk") == i).drop("chunk").coalesce(1).write.mode("append").parquet(folder)
    return root, folder


CASES = {
    "plays_per_artist_hour": (jobs.plays_per_artist_hour, jobs.read_plays_per_artist_hour,
                              queries.STREAM_PLAYS_PER_ARTIST_HOUR_SQL),
    "listeners_sliding_window": (jobs.listeners_sliding_window, jobs.read_listeners_sliding_window,
                                 queries.STREAM_LISTENERS_SLIDING_WINDOW_SQL),
    "sessions_by_gap": (jobs.sessions_by_gap, jobs.read_sessions_by_gap, queries.STREAM_SESSIONS_BY_GAP_SQL),
    "advert_response": (jobs.advert_response, jobs.read_advert_response, queries.STREAM_ADVERT_RESPONSE_SQL),
    "level_changes": (jobs.level_changes, jobs.read_level_changes, queries.STREAM_LEVEL_CHANGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_over_many_batches_matches_sql(spark, landed, scratch_dir, name):
    root, folder = landed
    job, reader, sql = CASES[name]
    query = job(read_log_stream(spark, folder, max_files_per_trigger=1),
                scratch_dir + "/sink", scratch_dir + "/checkpoint")
    run_available(query)
    assert len(query.recentProgress) >= CHUNKS
    assert_same(reader(spark, scratch_dir + "/sink"), sql, root)


def test_enrich_plays_over_many_batches(spark, landed, scratch_dir):
    root, folder = landed
    lookup = jobs.lookup_from_catalog(read_song_data(spark, root))
    run_available(jobs.enrich_plays(read_log_stream(spark, folder, max_files_per_trigger=1), lookup,
                                    scratch_dir + "/sink", scratch_dir + "/checkpoint"))
    assert_same(jobs.read_songplays(spark, scratch_dir + "/sink"), FACT_SONGPLAYS_SQL, root)


def test_dedup_keeps_one_row_per_key(spark, landed, scratch_dir):
    root, folder = landed
    run_available(jobs.dedup_events(read_log_stream(spark, folder, max_files_per_trigger=1),
                                    scratch_dir + "/sink", scratch_dir + "/checkpoint"))
    got = jobs.read_dedup_events(spark, scratch_dir + "/sink").toPandas()
    keys = duck("""SELECT DISTINCT sessionId, itemInSession FROM log_data
                   WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL""", root)
    assert not got[["sessionId", "itemInSession"]].duplicated().any()
    assert len(got) == len(keys)


def _land_in_turn(spark, folder, events):
    """Made-up events, each list landed after the one before: (userId, page, ts, sessionId, itemInSession)."""
    for batch in events:
        rows = spark.createDataFrame(batch, "userId string, page string, ts long, sessionId long, itemInSession long")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LOG_DATA.fields if f.name not in rows.columns]
        rows.select("*", *missing).coalesce(1).write.mode("append").parquet(folder)
    return read_log_stream(spark, folder, max_files_per_trigger=1)


DAY = 86_400_000
START = 20_000 * DAY


def test_dedup_catches_copies_without_a_timestamp_months_apart(spark, scratch_dir):
    batches = [[("u", "Home", None, 1, 1), ("u", "Home", START, 1, 2), ("u", "Home", None, None, 1)],
               [("u", "Home", START + 40 * DAY, 2, 1)], [("u", "Home", START + 80 * DAY, 2, 2), ("u", "Home", None, 2, 1)],
               [("u", "Home", None, 1, 1), ("u", "Home", None, 3, 1)], [("u", "Home", START + 120 * DAY, 3, 1), ("u", "Home", None, 3, 1)]]
    stream = _land_in_turn(spark, scratch_dir + "/landing", batches)
    run_available(jobs.dedup_events(stream, scratch_dir + "/sink", scratch_dir + "/checkpoint"))
    got = [(r.sessionId, r.itemInSession) for r in jobs.read_dedup_events(spark, scratch_dir + "/sink").collect()]
    assert sorted(got) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]


def test_adverts_and_upgrades_meet_in_either_order_of_arrival(spark, scratch_dir):
    hour = 3_600_000
    batches = [
        [("a", "Roll Advert", START + 5, 1, 1), ("b", "Submit Upgrade", START + 70, 1, 1), ("", "Roll Advert", START, 1, 1)],
        [("a", "Submit Upgrade", START + 5 + hour, 1, 2), ("c", "Roll Advert", START + 6 * DAY, 1, 1)],
        [("a", "Submit Upgrade", START + 9, 1, 3), ("b", "Roll Advert", START + 70, 1, 2), ("a", "Roll Advert", START + 5, 1, 1)],
        [("a", "Submit Upgrade", START + 30 * DAY, 1, 4), ("a", "Roll Advert", START + 30 * DAY - hour - 1, 1, 5)],
        [("a", "Roll Advert", START + 60 * DAY, 1, 6)]]
    stream = _land_in_turn(spark, scratch_dir + "/landing", batches)
    run_available(jobs.advert_response(stream, scratch_dir + "/sink", scratch_dir + "/checkpoint"))
    got = {(r.user_id, r.advert_ts - START): r.upgrade_ts and r.upgrade_ts - START
           for r in jobs.read_advert_response(spark, scratch_dir + "/sink").collect()}
    assert got == {("a", 5): 9, ("b", 70): 70, ("c", 6 * DAY): None, ("a", 30 * DAY - hour - 1): None, ("a", 60 * DAY): None}


def test_rerun_after_completion_adds_nothing(spark, landed, scratch_dir):
    root, folder = landed
    lookup = jobs.lookup_from_catalog(read_song_data(spark, root))
    for _ in range(2):
        run_available(jobs.enrich_plays(read_log_stream(spark, folder, max_files_per_trigger=2), lookup,
                                        scratch_dir + "/sink", scratch_dir + "/checkpoint"))
    assert_same(jobs.read_songplays(spark, scratch_dir + "/sink"), FACT_SONGPLAYS_SQL, root)


def test_streams_over_no_files_return_no_rows(spark, scratch_dir):
    import os

    empty = scratch_dir + "/empty_landing"
    os.makedirs(empty)
    for name, (job, reader, _) in sorted(CASES.items()):
        run_available(job(read_log_stream(spark, empty), f"{scratch_dir}/{name}/sink", f"{scratch_dir}/{name}/ck"))
        assert reader(spark, f"{scratch_dir}/{name}/sink").count() == 0
    run_available(jobs.dedup_events(read_log_stream(spark, empty), scratch_dir + "/d/sink", scratch_dir + "/d/ck"))
    assert jobs.read_dedup_events(spark, scratch_dir + "/d/sink").count() == 0
    lookup = spark.createDataFrame([], schemas.SONG_LOOKUP)
    run_available(jobs.enrich_plays(read_log_stream(spark, empty), lookup, scratch_dir + "/e/sink", scratch_dir + "/e/ck"))
    assert jobs.read_songplays(spark, scratch_dir + "/e/sink").count() == 0


def test_level_changes_stay_out_of_python_workers(spark, landed, scratch_dir):
    """State has a row for every hour of every user, so handing each to Python would take most of the time."""
    query = jobs.level_changes(read_log_stream(spark, landed[1]), scratch_dir + "/sink", scratch_dir + "/checkpoint")
    run_available(query)
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan
