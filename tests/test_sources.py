"""Readers of raw JSON Lines files, SQL over views and typed pandas UDFs.

The files written here are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators import explore
from encore.sources.inference import infer_json_schema
from encore.sources.tables import parse_song_json, read_log_json, read_song_json


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_song_files_of_every_folder_and_bad_lines(spark, scratch_dir):
    def song(song_id, **changes):
        return json.dumps({"song_id": song_id, "title": f"Tune {song_id}", "artist_id": "0042", "artist_name": "The Testers",
                           "artist_location": "Nowhere", "artist_latitude": 10.5, "artist_longitude": -3.25,
                           "duration": 61.5, "year": 1999, "num_songs": 1} | changes)

    bad = ['{"song_id": "cut off', song("x") + " and more", song("y") + song("z"), "[1, 2]"]
    _write(f"{scratch_dir}/song-data/A/A/B/one.json", [song("a"), song("b", duration="a minute"), *bad])
    _write(f"{scratch_dir}/song-data/C/B/A/two.json", [song("c")])
    _write(f"{scratch_dir}/song-data/C/B/A/deeper/three.json", [song("d")])
    got = {r.song_id: r for r in read_song_json(spark, scratch_dir).collect()}
    assert sorted(got) == ["a", "b", "c"]
    assert got["b"].duration is None and got["b"].artist_id == "0042" and got["b"].year == 1999
    assert got["c"].src_file.endswith("C/B/A/two.json")
    assert sorted(r.line for r in parse_song_json(spark, scratch_dir).quarantine.collect()) == sorted(bad)
    assert [r.song_id for r in read_song_json(spark, scratch_dir, "song-data/C/*/*").collect()] == ["c"]


def test_log_files_and_inferred_names(spark, scratch_dir):
    events = [{"ts": 1_700_000_000_000, "page": "Help", "sessionId": 5, "itemInSession": 0, "userId": "u1", "length": None},
              {"ts": "soon", "page": "Help", "sessionId": 5, "itemInSession": 1, "userId": "u1", "userid": 9}]
    _write(f"{scratch_dir}/log_data/2023/11/2023-11-14-events.json", [json.dumps(e) for e in events])
    first, second = read_log_json(spark, scratch_dir).orderBy("itemInSession").collect()
    assert first.ts == 1_700_000_000_000 and second.ts is None and second.userId == "u1"
    report = infer_json_schema(spark, f"{scratch_dir}/log_data/*/*/").collect()
    types = {r.field: r.spark_type for r in report}
    assert types["ts"] == "string" and types["sessionId"] == "bigint" and types["length"] == "string"
    assert types["userId"] == "string" and types["userid"] == "bigint"


def test_limit_rows(spark):
    assert explore.limit_rows(spark.range(10), 3).count() == 3
    assert explore.limit_rows(spark.range(2), 3).count() == 2


def test_sql_over_views_and_typed_udfs(spark):
    events = spark.createDataFrame([(1_700_000_000_123,), (-1,), (None,)], "ts bigint")
    explore.register_views(spark, events=events)
    by_sql = explore.sql(spark, "SELECT count(*) AS n FROM events WHERE ts IS NOT NULL").first().n
    assert by_sql == 2

    def seconds(ts: pd.Series) -> pd.Series:
        return ts / 1000.0

    def text(sec: pd.Series) -> pd.Series:
        stamps = pd.to_datetime((sec * 1000).round().astype("Int64"), unit="ms", utc=True)
        return stamps.dt.strftime("%Y-%m-%d %H:%M:%S")

    to_seconds = explore.typed_udf(seconds, "double")
    to_text = explore.typed_udf(text, "string")
    got = events.where(F.col("ts").isNotNull()).select(
        to_seconds("ts").alias("a"), timeparts.epoch_seconds("ts").alias("b"),
        to_text(to_seconds("ts")).alias("c"), timeparts.utc_text("ts").alias("d"),
    ).collect()
    assert all(r.a == r.b and r.c == r.d for r in got)
