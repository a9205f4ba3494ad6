"""Wide events are moved once: neither sorted nor grouped before a shuffle, and not sorted to be matched."""

from __future__ import annotations

from encore import schemas
from encore.operators import facts, graph, listeners, plays
from encore.plans import merge


def before_shuffle(df) -> str:
    """The part of the plan that runs before its only shuffle."""
    parts = df._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert len(parts) == 2
    return parts[1]


def test_repeated_events_are_grouped_after_the_shuffle(spark):
    assert "Aggregate" not in before_shuffle(plays.dedup_events(spark.createDataFrame([], schemas.LOG_DATA)))


def test_plays_of_a_user_are_grouped_after_the_shuffle(spark):
    events = listeners.distinct_by_user(spark.createDataFrame([], schemas.LOG_DATA))
    assert "Aggregate" not in before_shuffle(events.groupBy("userId", "artist").count())


def test_plays_are_matched_without_sorting_them(spark):
    events, catalog = spark.createDataFrame([], schemas.LOG_DATA), spark.createDataFrame([], schemas.SONG_DATA)
    found = facts.fact_songplays_direct(events, catalog)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in found and "SortMergeJoin" not in found


def test_versions_are_picked_after_the_shuffle(spark):
    keys, columns = ("sessionId", "itemInSession"), schemas.LOG_DATA.fieldNames()
    versions = merge._versions(spark.createDataFrame([], schemas.LOG_DATA), keys, columns, 0, 8)
    assert "Aggregate" not in before_shuffle(merge._pick(versions, keys, columns))


def test_steps_between_numbered_songs_are_counted_without_their_texts(spark):
    rows = [(1, 1, "NextSong", "a", "x"), (1, 2, "NextSong", None, "x"), (1, 3, "NextSong", "a", "x"), (2, 1, "NextSong", "a", "x"),
            (2, 5, "NextSong", None, "x"), (2, 5, "NextSong", "b", "x")]
    events = spark.createDataFrame(rows, "sessionId long, itemInSession long, page string, song string, artist string")
    numbers = spark.createDataFrame([(("a", "x"), 7), ((None, "x"), 8), (("b", "x"), 9)], "pair struct<song string, artist string>, id long")
    steps = graph.song_transitions(events, numbers)
    assert {tuple(step) for step in steps.collect()} == {(7, 8, 2), (8, 7, 1)}
    last = steps._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "song" not in last and "artist" not in last
