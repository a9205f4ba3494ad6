"""Plays and listeners with every subtotal over time, level and platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.functions.text import platform
from encore.operators.facts import timed_plays
from encore.operators.plays import is_known_user

#: Size of the listener sketches as a power of two: the typical error is 1.04 / sqrt(2 ** 14), under 1%.
SKETCH_BITS = 14
GRAINS = ("all", "month", "day")


def daily_totals(events: DataFrame) -> DataFrame:
    """Plays per UTC day, level and platform, with a mergeable sketch of who listened.

    These are the finest totals.  All others are sums of them, so this table is
    what to store: later reports over any period need neither the log nor the
    listeners' ids.
    """
    listener = F.when(is_known_user(), F.col("userId"))
    return timed_plays(events).groupBy(
        timeparts.utc_date("ts").alias("day"), "level", platform("userAgent").alias("platform")
    ).agg(F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg(listener, F.lit(SKETCH_BITS)).alias("listeners"))


def play_rollup(totals: DataFrame) -> DataFrame:
    """:func:`daily_totals` summed at three grains, each with and without a split by level and by platform.

    ``period`` is the day, the month's first day, or null at grain 'all';
    ``by_level`` and ``by_platform`` tell a null that is a value from one that
    stands for all.  ``plays`` is exact; ``listeners_estimate`` comes from
    merged sketches, since adding up daily listeners would count people again.
    """
    spread = totals.select(
        "plays", "listeners", "level", "platform",
        F.explode(F.array(*map(F.lit, GRAINS))).alias("grain"), "day").withColumn(
        "period", F.when(F.col("grain") == "day", F.col("day")).when(F.col("grain") == "month", F.trunc("day", "month")))
    splits = [["grain", "period", *extra] for extra in ([], ["level"], ["platform"], ["level", "platform"])]
    summed = spread.groupingSets([[F.col(c) for c in split] for split in splits], "grain", "period", "level", "platform").agg(
        (F.grouping("level") == 0).alias("by_level"), (F.grouping("platform") == 0).alias("by_platform"),
        F.sum("plays").alias("plays"), F.hll_union_agg("listeners").alias("listeners"))
    return summed.select("grain", "period", "by_level", "level", "by_platform", "platform", "plays",
                         F.hll_sketch_estimate("listeners").alias("listeners_estimate"))
