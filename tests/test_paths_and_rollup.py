"""Frequent page paths against listing every path of every session, and the roll-up of plays against exact counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from encore.operators import curated, paths
from encore.plans import reports
from encore.plans.star import fact
from encore.sources.tables import read_log_data
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("share", [0.01, 0.2])
def test_paths_match_listing_all(spark, share):
    random.seed(2)
    pages = ["Home", "Help", "NextSong", "nextsong", "Logout", None]
    sessions = {s: [random.choice(pages) for _ in range(random.choice([0, 1, 5, 9]))] for s in range(60)}
    events = [(s, k, page) for s, visited in sessions.items() for k, page in enumerate(visited)]
    repeats = [(s, k, "Zzz") for s, k, page in events if page][:9] + events[:40] + [(None, 1, "Home"), (1, None, "Home")]
    rows = events + repeats
    random.shuffle(rows)
    followed, active = Counter(), 0
    for s, visited in sessions.items():
        seen = [min(page, "Zzz") if (s, k, "Zzz") in repeats else page for k, page in enumerate(visited) if page]
        seen = [page for page in seen if page != "NextSong"]
        followed.update({p for size in range(2, len(seen) + 1) for p in combinations(seen, size)})
        active += bool(visited)
    expected = {p: n for p, n in followed.items() if n >= 2 and n / active >= share}
    got = paths.frequent_page_paths(spark.createDataFrame(rows, "sessionId long, itemInSession long, page string"), share).collect()
    assert {tuple(r.path): r.sessions for r in got} == expected and len(got) == len(expected)


def test_no_sessions_no_paths(spark):
    assert paths.frequent_page_paths(read_log_data(spark, data_dir("odd")).limit(0)).count() == 0


def test_sessions_are_not_stored_once_per_path(spark, monkeypatch):
    frame, stored = type(spark.range(0)), []

    def checkpoint(self, *args, real=frame.checkpoint):
        kept = real(self, *args)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    events = spark.range(300).selectExpr("id AS sessionId", "explode(sequence(1, 6)) AS itemInSession").selectExpr(
        "*", "concat('Page ', itemInSession) AS page")
    assert paths.frequent_page_paths(events).count() == 2**6 - 1 - 6  # every choice of two or more of six pages
    assert max(stored) <= 300


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rollup_is_exact_for_plays_and_close_for_listeners(spark, scale):
    platform = """CASE WHEN userAgent IS NULL THEN 'Unknown' WHEN contains(userAgent, 'iPhone') THEN 'iOS'
                  WHEN contains(userAgent, 'Android') THEN 'Android' WHEN contains(userAgent, 'Windows') THEN 'Windows'
                  WHEN contains(userAgent, 'Macintosh') THEN 'Mac' WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END"""
    exact = duck(f"""
        WITH p AS (SELECT userId, level, {platform} AS platform, CAST(epoch_ms(ts) AS DATE) AS day FROM log_data
                   WHERE page = 'NextSong' AND ts IS NOT NULL),
             g AS (SELECT *, grain, CASE grain WHEN 'day' THEN day WHEN 'month' THEN date_trunc('month', day) END AS period
                   FROM p, (VALUES ('all'), ('month'), ('day')) v(grain))
        SELECT grain, CAST(CAST(period AS DATE) AS VARCHAR) AS period, grouping(level) = 0 AS by_level, level,
               grouping(platform) = 0 AS by_platform, platform, count(*) AS plays,
               count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
        FROM g GROUP BY GROUPING SETS ((grain, period), (grain, period, level), (grain, period, platform), (grain, period, level, platform))
        """, data_dir(scale))
    clean = exact.astype(object).where(exact.notna(), None).values.tolist()
    expected = {tuple(r[:6]): r[6:] for r in clean}
    got = {(r.grain, r.period and str(r.period), r.by_level, r.level, r.by_platform, r.platform): (r.plays, r.listeners_estimate)
           for r in reports.play_rollup(spark, data_dir(scale)).collect()}
    assert got.keys() == expected.keys() and len(clean) == len(expected)
    off = []
    for key, (plays, listeners) in expected.items():
        assert got[key][0] == plays
        off.append(0 if abs(got[key][1] - listeners) <= 1 else abs(got[key][1] - listeners) / listeners)
    assert max(off) <= 0.1 and sorted(off)[int(0.95 * len(off))] <= 0.05


def test_levels_are_joined_by_equal_keys(spark):
    events = read_log_data(spark, data_dir("sf0.001"))
    joined = curated.level_at_play(fact(spark, data_dir("sf0.001")), curated.users_level_history(events), 1_750_000_000_000)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    narrow = curated.level_at_play(fact(spark, data_dir("sf0.001")), curated.users_level_history(events), 1_750_000_000_000, 3_600_000)
    columns = [F.sum(F.xxhash64(*joined.columns) % 1_000_003), F.count(F.lit(1))]
    assert narrow.agg(*columns).first() == joined.agg(*columns).first()
