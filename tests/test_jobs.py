"""Load, merge and ingest jobs: stored results equal DuckDB over the same inputs,
and reruns, empty inputs and partition round trips behave."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import ingest, loads, merge
from encore.sources.json_lines import parse_log_lines
from encore.sources.tables import read_landing_files, read_log_data, read_song_data
from tests.compare import assert_same, duck, rows
from tests.conftest import data_dir

CASES = {
    "catalog_load": (loads.catalog_load_query, loads.CATALOG_LOAD_SQL),
    "activity_load": (loads.activity_load_query, loads.ACTIVITY_LOAD_SQL),
    "full_refresh": (loads.full_refresh_query, loads.FULL_REFRESH_SQL),
    "partitioned_songs_round_trip": (loads.partitioned_songs_round_trip_query, loads.PARTITIONED_SONGS_ROUND_TRIP_SQL),
    "incremental_log_load": (loads.incremental_log_load_query, loads.INCREMENTAL_LOG_LOAD_SQL),
    "songplays_compaction": (loads.songplays_compaction_query, loads.INCREMENTAL_LOG_LOAD_SQL),
    "songplays_month_overwrite": (loads.songplays_month_overwrite_query, loads.SONGPLAYS_MONTH_OVERWRITE_SQL),
    "songplays_merge": (merge.songplays_merge_query, merge.SONGPLAYS_MERGE_SQL),
    "catalog_upsert": (merge.catalog_upsert_query, merge.CATALOG_UPSERT_SQL),
    "ingest_song_files": (ingest.ingest_song_files, ingest.INGEST_SONG_FILES_SQL),
    "ingest_log_files": (ingest.ingest_log_files, ingest.INGEST_LOG_FILES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    root = data_dir(scale)
    assert_same(fn(spark, root), sql, root)


def test_round_trip_keeps_text_ids_and_reads_empty_table(spark, scratch_dir):
    # Made-up catalog records for the test.
    catalog = spark.createDataFrame(
        [(1, "007", None, None, "", "Bond", "S1", "Theme", 100.5, 0, "f1"),
         (1, "", None, None, "", "Nobody", "S2", "Blank", 50.0, 2001, "f1"),
         (1, "A1", None, None, "", "Ann", None, "Lost", 10.0, 2002, "f1")],
        schemas.SONG_DATA,
    )
    back = loads.songs_round_trip(spark, catalog, scratch_dir + "/songs")
    assert back.schema == schemas.SONGS
    got = sorted(rows(back.toPandas()), key=str)
    assert got == sorted([("S1", "Theme", "007", 0, 100.5), ("S2", "Blank", None, 2001, 50.0)], key=str)
    empty = loads.songs_round_trip(spark, catalog.where("song_id = 'none'"), scratch_dir + "/empty")
    assert empty.count() == 0 and empty.schema == schemas.SONGS


def test_incremental_load_twice_changes_nothing(spark, scratch_dir):
    root = data_dir("sf0.001")
    catalog, events = read_song_data(spark, root), read_log_data(spark, root)
    sp, mf = scratch_dir + "/songplays", scratch_dir + "/manifest"
    loads.start_loads(spark, events, catalog, sp, mf)
    new = parse_log_lines(read_landing_files(spark, root)).records
    once = rows(loads.incremental_log_load(spark, new, catalog, sp, mf).toPandas())
    twice = rows(loads.incremental_log_load(spark, new, catalog, sp, mf).toPandas())
    assert once == twice


def test_incremental_load_stopped_before_commit_loads_once(spark, scratch_dir):
    root = data_dir("sf0.001")
    catalog, events = read_song_data(spark, root), read_log_data(spark, root)
    sp, mf = scratch_dir + "/songplays", scratch_dir + "/manifest"
    loads.start_loads(spark, events, catalog, sp, mf)
    new = parse_log_lines(read_landing_files(spark, root)).records
    # A run that wrote its rows but stopped before recording its files.
    loads.append_load(new, catalog, sp, "stopped-run")
    assert rows(loads.read_loaded_songplays(spark, sp, mf).toPandas()) == rows(
        duck(loads.FACT_SONGPLAYS_SQL, root))
    final = loads.incremental_log_load(spark, new, catalog, sp, mf)
    assert_same(final, loads.INCREMENTAL_LOG_LOAD_SQL, root)


def test_merge_rerun_changes_nothing(spark, scratch_dir):
    root = data_dir("odd")
    events = read_log_data(spark, root).where("sessionId IS NOT NULL AND itemInSession IS NOT NULL")
    path = scratch_dir + "/events"
    merge.initialise(events, path, ("sessionId", "itemInSession"), schemas.LOG_DATA.fieldNames())
    new = parse_log_lines(read_landing_files(spark, root)).records
    once = rows(merge.merge_into(spark, path, new, ("sessionId", "itemInSession"), schemas.LOG_DATA).toPandas())
    twice = rows(merge.merge_into(spark, path, new, ("sessionId", "itemInSession"), schemas.LOG_DATA).toPandas())
    assert once == twice


def test_a_merge_is_seen_whole_and_writes_only_its_buckets(spark, scratch_dir):
    schema, keys = schemas.SONG_VERSIONS, ("song_id",)
    songs = read_song_data(spark, data_dir("odd")).where("song_id IS NOT NULL")
    merge.initialise(songs, scratch_dir, keys, schema.fieldNames(), buckets=8)
    before = rows(merge.read_merged(spark, scratch_dir, schema).toPandas())
    # A made-up correction of one song.
    update = songs.orderBy("song_id").limit(1).withColumns({"title": F.lit("Corrected"), "line_no": F.lit(1)})
    # What a merge leaves that stops before its rows are made current.
    for bucket in (2, 3):
        spark.read.parquet(f"{scratch_dir}/versions/version=0/bucket={bucket}").write.parquet(f"{scratch_dir}/versions/version=1/bucket={bucket}")
    assert rows(merge.read_merged(spark, scratch_dir, schema).toPandas()) == before
    for _ in range(2):
        after = rows(merge.merge_into(spark, scratch_dir, update, keys, schema, buckets=8).toPandas())
        assert len(after) == len(before) and sum(r[1] == "Corrected" for r in after) == 1
    assert sorted(os.listdir(scratch_dir)) == ["current", "versions"]
    written = {v: [b for b in os.listdir(f"{scratch_dir}/versions/version={v}") if b.startswith("bucket=")] for v in range(3)}
    assert [len(b) for b in written.values()] == [8, 1, 1]


def test_quarantine_keeps_unreadable_lines(spark, scratch_dir):
    # Made-up landing lines for the test: one good, one truncated, one not JSON, one empty,
    # and one with a string where a number belongs.
    lines = spark.createDataFrame(
        [("log_data/2024/09/a.json", 1, '{"ts": 5, "userId": "1", "page": "NextSong"}'),
         ("log_data/2024/09/a.json", 2, '{"ts": 6, "userId"'),
         ("log_data/2024/09/a.json", 3, "not json"),
         ("log_data/2024/09/a.json", 4, ""),
         ("log_data/2024/09/a.json", 5, '{"ts": "17", "sessionId": "s-9", "length": "NaN", "userId": 7}'),
         ("log_data/2024/09/deeper/b.json", 1, '{"ts": 7}')],
        schemas.LANDING_FILES,
    )
    parsed = parse_log_lines(lines)
    good = parsed.records.orderBy("line_no").collect()
    assert [(r.line_no, r.ts, r.sessionId, r.length, r.userId) for r in good] == [
        (1, 5, None, None, "1"), (5, None, None, None, "7")]
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [2, 3, 4]


def _files(path):
    import os
    out = {}
    for d, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.path.getmtime(p)
    return out


def test_month_overwrite_leaves_other_months_untouched(spark, scratch_dir):
    root = data_dir("sf0.01")
    catalog, events = read_song_data(spark, root), read_log_data(spark, root)
    path = scratch_dir + "/songplays"
    loads.start_songplays(spark, events, catalog, path)
    new = parse_log_lines(read_landing_files(spark, root)).records.where("ts < 1727740800000")  # September only
    before = _files(path)
    loads.songplays_month_overwrite(spark, events, new, catalog, path).count()
    after = _files(path)
    untouched = {p: t for p, t in before.items() if "month=9" not in p}
    assert untouched and all(after.get(p) == t for p, t in untouched.items())
    assert any("month=9" in p and p not in before for p in after)


def test_refresh_entry_point_exit_status(scratch_dir):
    import os
    import subprocess
    import sys

    env = dict(os.environ, PYTHONPATH=os.pathsep.join(
        p for p in (os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH")) if p))
    bad = subprocess.run(
        [sys.executable, "-m", "encore.plans.refresh", "--input", scratch_dir + "/missing",
         "--output", scratch_dir + "/out", "--layout", "staged"],
        env=env, capture_output=True, timeout=600,
    )
    assert bad.returncode == 1
    assert not os.path.exists(scratch_dir + "/out/users_table")


def test_compaction_keeps_rows_and_reduces_files(spark, scratch_dir):
    root = data_dir("sf0.001")
    catalog, events = read_song_data(spark, root), read_log_data(spark, root)
    sp, mf = scratch_dir + "/songplays", scratch_dir + "/manifest"
    loads.start_loads(spark, events, catalog, sp, mf)
    new = parse_log_lines(read_landing_files(spark, root)).records
    before_rows = rows(loads.incremental_log_load(spark, new, catalog, sp, mf).toPandas())
    before_files = len(_files(sp))
    after = loads.compact_songplays(spark, sp, mf)
    assert rows(after.toPandas()) == before_rows
    assert len(_files(sp)) < before_files


def test_refresh_entry_point_succeeds_on_staged_input(scratch_dir):
    import os
    import subprocess
    import sys

    env = dict(os.environ, PYTHONPATH=os.pathsep.join(
        p for p in (os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH")) if p))
    out = scratch_dir + "/warehouse"
    ok = subprocess.run(
        [sys.executable, "-m", "encore.plans.refresh", "--input", data_dir("sf0.001"), "--output", out,
         "--layout", "staged"],
        env=env, capture_output=True, timeout=600,
    )
    assert ok.returncode == 0, ok.stderr.decode()[-2000:]
    for table in schemas.STORED:
        assert os.path.isdir(f"{out}/{table}_table")
