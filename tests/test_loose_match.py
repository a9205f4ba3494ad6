"""Loose song matching compared with SQL over the same tables, using the same
normal form (NFC, outer white space removed, full case folding) as a DuckDB function."""

from __future__ import annotations

import os
import unicodedata

import duckdb
import pytest

from encore.operators.dimensions import SONG_LOOKUP_SQL
from encore.plans import star
from tests.compare import rows
from tests.conftest import data_dir


def _norm(value: str) -> str:
    return unicodedata.normalize("NFC", value).strip().casefold()


LOOSE_SQL = f"""
SELECT p.ts, CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month,
       p.userId AS user_id, p.level, l.song_id, l.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM (SELECT * FROM log_data WHERE page = 'NextSong' AND ts IS NOT NULL) p
JOIN ({SONG_LOOKUP_SQL}) l
  ON norm(p.song) = norm(l.title) AND norm(p.artist) = norm(l.artist_name)
 AND (p.length = l.duration OR abs(p.length - l.duration) <= 0.01)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loose_match_matches_sql(spark, scale):
    root = data_dir(scale)
    con = duckdb.connect()
    con.create_function("norm", _norm, ["VARCHAR"], "VARCHAR")
    for t in ("song_data", "log_data"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    want = con.execute(LOOSE_SQL).df()
    got = star.normalized_song_match(spark, root).toPandas()
    assert list(got.columns) == list(want.columns)
    assert rows(got) == rows(want)
    exact = star.fact_songplays(spark, root)
    assert exact.exceptAll(star.normalized_song_match(spark, root)).count() == 0
