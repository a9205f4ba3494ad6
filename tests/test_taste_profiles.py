"""Taste profiles against dropping rare listeners and songs one at a time."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from encore.operators.dimensions import SONG_LOOKUP_SQL
from encore.operators.plays import EVENT_COLUMNS
from encore.plans import reports
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rare_listeners_and_songs_are_dropped_to_the_end(spark, scale):
    played = duck(f"""
        SELECT userId, song_id, count(*) AS plays
        FROM (SELECT DISTINCT {", ".join(EVENT_COLUMNS)} FROM log_data WHERE page = 'NextSong' AND userId <> '') p
        JOIN (SELECT DISTINCT song_id, title, artist_name, duration FROM ({SONG_LOOKUP_SQL})) l
          ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration GROUP BY 1, 2""", data_dir(scale))
    left = {(r.userId, r.song_id): r.plays for r in played.itertuples()}
    while True:
        songs, users = Counter(u for u, _ in left), Counter(s for _, s in left)
        rare = next((p for p in left if songs[p[0]] < 5 or users[p[1]] < 5), None)
        if rare is None:
            break
        left = {p: n for p, n in left.items() if p[0 if songs[rare[0]] < 5 else 1] != rare[0 if songs[rare[0]] < 5 else 1]}
    expected = {(hashlib.sha256(f"pepper{u}".encode()).hexdigest(), s): n for (u, s), n in left.items()}
    got = reports.taste_profile_release(spark, data_dir(scale), secret="pepper")
    assert got.columns == ["listener", "song_id", "plays"]
    assert {(r.listener, r.song_id): r.plays for r in got.collect()} == expected
