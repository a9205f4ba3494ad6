"""Approximate answers for dashboards: distinct counts, quantiles and heavy hitters.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each
  task builds a fixed-size sketch per group and only sketches are shuffled.
  With ``lg_k = 12`` the relative standard error is about 1.6%, and small
  groups are counted exactly because the sketch starts in list/set mode.
* Quantiles use ``percentile_approx`` with a rank-error bound of 1/accuracy.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), whose
  memory is bounded by the number of tracked items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators.activity import session_summary
from encore.operators.plays import is_known_user

HLL_LG_K = 12


def approx_distinct(df: DataFrame, group: list, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate count of distinct ``value`` per group, as ``estimate``."""
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias("estimate")
    )


def approx_artist_listeners(fact: DataFrame) -> DataFrame:
    """Approximate distinct known listeners per artist in the songplays fact."""
    known = fact.where(is_known_user("user_id"))
    return approx_distinct(known, ["artist_id"], "user_id").withColumnRenamed("estimate", "listeners_estimate")


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Approximate distinct known users with any event, per UTC day."""
    known = events.where(is_known_user() & F.col("ts").isNotNull()).select(
        timeparts.epoch_day("ts").alias("d"), "userId"
    )
    per = approx_distinct(known, ["d"], "userId")
    return per.select(timeparts.day_to_date("d").alias("day"), F.col("estimate").alias("active_users_estimate"))


def approx_session_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration in ms."""
    probs = [0.5, 0.9, 0.99]
    q = session_summary(events).agg(
        F.percentile_approx("duration_ms", probs, accuracy).alias("q")
    )
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("duration_ms"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.duration_ms").cast("bigint").alias("duration_ms"))


#: The most items that Spark's frequent-items sketch can track.
MAX_TRACKED = 1_000_000


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Keys of ``column`` on at least ``share`` of the rows, with estimated counts.

    The sketch tracks 100 / ``share`` items, so estimates are off by well under
    a twentieth of ``share``; keys whose estimate is that close below it are
    returned too, and none at or above it is missed.  A share too small for the
    sketch is an error.
    """
    tracked = math.ceil(100 / share)
    if tracked > MAX_TRACKED:
        raise ValueError(f"share must be at least {100 / MAX_TRACKED}")
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {math.ceil(2 / share)}, {tracked})").alias("top"),
                 F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= 0.95 * share * F.col("n"))
            .select(F.col("t.item").alias(column), F.col("t.count").alias("estimate")))


def approx_top_songs(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs taking at least ``share`` of the songplays fact rows, with estimated plays."""
    return heavy_hitters(fact, "song_id", share).withColumnRenamed("estimate", "plays_estimate")
