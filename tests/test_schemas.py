"""Builders return exactly the declared columns and types of their tables."""

from __future__ import annotations

import pytest

from encore import schemas
from encore.plans import reports, star
from tests.conftest import data_dir

EXPECTED = {
    "dim_songs": (star.dim_songs, schemas.SONGS),
    "dim_artists": (star.dim_artists, schemas.ARTISTS),
    "dim_users": (star.dim_users, schemas.USERS),
    "dim_time": (star.dim_time, schemas.TIME),
    "song_lookup": (star.song_lookup, schemas.SONG_LOOKUP),
    "fact_songplays": (star.fact_songplays, schemas.SONGPLAYS),
    "join_star": (star.join_star, schemas.SONGPLAYS),
    "fact_songplays_direct": (star.fact_songplays_direct, schemas.DIRECT_SONGPLAYS),
    "users_level_history": (reports.users_level_history, schemas.LEVEL_HISTORY),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, name):
    fn, schema = EXPECTED[name]
    got = fn(spark, data_dir("sf0.001")).schema
    assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in schema.fields]
