"""The full refresh over raw JSON Lines files laid out as the app writes them.

The files are made for the test from the sf0.001 records: each record is
written, as one JSON line, to the file named in its src_file.
"""

from __future__ import annotations

import json
import math
import os

import duckdb

from encore.plans import loads
from tests.compare import duck
from tests.conftest import data_dir


# Fields that are doubles in the files; every other number is an integer.
DOUBLE_FIELDS = {"length", "duration", "registration", "artist_latitude", "artist_longitude"}


def _json_value(field, value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, float) and field not in DOUBLE_FIELDS:
        return int(value)
    return value


def _land(table: str, root: str, target: str) -> None:
    df = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(root, table + '.parquet')}')").df()
    for path, group in df.groupby("src_file"):
        full = os.path.join(target, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as f:
            for rec in group.drop(columns=["src_file"]).to_dict("records"):
                f.write(json.dumps({k: _json_value(k, v) for k, v in rec.items()}, ensure_ascii=False) + "\n")


def test_full_refresh_from_json_files(spark, scratch_dir):
    root = data_dir("sf0.001")
    raw = os.path.join(scratch_dir, "raw")
    _land("song_data", root, raw)
    _land("log_data", root, raw)
    got = dict(loads.full_refresh(spark, raw, os.path.join(scratch_dir, "out"), layout="json").collect())
    catalog_files = "regexp_full_match(src_file, 'song-data/[^/]+/[^/]+/[^/]+/[^/]+')"
    want = duck(f"""
        SELECT
          (SELECT count(*) FROM song_data WHERE {catalog_files} AND song_id IS NOT NULL) AS songs,
          (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
                                 artist_longitude FROM song_data WHERE {catalog_files} AND artist_id IS NOT NULL)) AS artists,
          (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM log_data
                                 WHERE page = 'NextSong' AND userId IS NOT NULL)) AS users,
          (SELECT count(DISTINCT ts) FROM log_data WHERE page = 'NextSong') AS time
    """, root).iloc[0].to_dict()
    for table in ("songs", "artists", "users", "time"):
        assert got[table] == want[table], table
    assert got["songplays"] > 0
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "out", "quarantine", "log_data")).count()
    assert quarantined == 0


def test_stream_entry_point_loads_landed_files(scratch_dir):
    import subprocess
    import sys

    root = data_dir("sf0.001")
    raw = os.path.join(scratch_dir, "raw")
    _land("song_data", root, raw)
    _land("log_data", root, raw)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(p for p in (repo, os.environ.get("PYTHONPATH")) if p))
    args = [sys.executable, "-m", "encore.streaming.run", "--logs", os.path.join(raw, "log_data/*/*/"),
            "--catalog", raw, "--sink", os.path.join(scratch_dir, "songplays"),
            "--checkpoint", os.path.join(scratch_dir, "ck"), "--once"]
    for _ in range(2):
        done = subprocess.run(args, env=env, capture_output=True, timeout=900)
        assert done.returncode == 0, done.stderr.decode()[-2000:]
    got = duckdb.sql(
        f"SELECT count(*) FROM read_parquet('{scratch_dir}/songplays/*/*/*.parquet', hive_partitioning=false)"
    ).fetchall()[0][0]
    catalog_files = "regexp_full_match(src_file, 'song-data/[^/]+/[^/]+/[^/]+/[^/]+')"
    want = duck(f"""
        WITH s AS (SELECT * FROM song_data WHERE {catalog_files}),
             songs AS (SELECT song_id, title, artist_id, duration FROM s WHERE song_id IS NOT NULL),
             artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
                         FROM s WHERE artist_id IS NOT NULL),
             lookup AS (SELECT a.artist_name, s.title, s.duration FROM songs s JOIN artists a USING (artist_id)
                        WHERE s.artist_id <> '')
        SELECT count(*) AS n FROM log_data p JOIN lookup l
          ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
        WHERE p.page = 'NextSong' AND p.ts IS NOT NULL""", root)["n"][0]
    assert got == want
