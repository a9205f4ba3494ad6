"""Physical plans: filters reach the Parquet scan, scans read only needed
columns, and the star-schema builders stay free of Python nodes."""

from __future__ import annotations

import contextlib
import io

import pytest

from encore.plans import reports, star
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["dim_songs", "dim_artists", "dim_users", "dim_time", "song_lookup",
                                  "fact_songplays"])
def test_star_builders_have_no_python(spark, name):
    plan = _formatted(getattr(star, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_play_filter_is_pushed_and_columns_pruned(spark):
    plan = _formatted(star.fact_songplays(spark, data_dir("sf0.001")))
    assert "EqualTo(page,NextSong)" in plan
    log_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "page" in line][0]
    assert "auth" not in log_scan and "registration" not in log_scan


def test_report_reads_few_columns(spark):
    plan = _formatted(reports.daily_active_users(spark, data_dir("sf0.001")))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert schema == "ReadSchema: struct<ts:bigint,userId:string>"
