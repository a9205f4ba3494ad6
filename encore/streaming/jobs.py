"""Structured Streaming jobs over the activity log.

Every job takes a streaming DataFrame of log events plus a sink folder and a
checkpoint folder (both on shared storage), starts the query with the given
trigger and returns the running :class:`StreamingQuery`.  A matching
``read_*`` function turns what the sink holds into the job's answer.

Lateness: events up to ``LATENESS`` older than the newest event time seen are
still counted; state older than that is dropped.  Log files can arrive days
after the events they hold, so the bound is a week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.functions import timeparts
from encore.operators import dimensions, facts
from encore.operators.plays import filter_plays, is_known_user, is_play
from encore.session import checkpoint_root
from encore.streaming.sources import (
    event_time,
    latest_versions,
    prepare_sink,
    versioned_sink,
)

LATENESS = "7 days"
SESSION_GAP = "30 minutes"
HOUR_MS = timeparts.MS_PER_HOUR


def _start(stream_writer, checkpoint: str, trigger: dict, sink: str | None = None) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    return w.start(sink) if sink else w.start()


# --- songplays: stateless enrichment, exactly-once file sink -----------------

def enrich_plays(events: DataFrame, lookup: DataFrame, sink: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append each arriving play, matched to the static song lookup, to songplays.

    A stream-static inner join.  The lookup is materialized once when the
    query starts (checkpointed to the shared folder), so micro-batches read
    the stored lookup instead of re-joining the catalog each time; restart
    the query to pick up a new catalog.  The file sink commits each batch in
    its metadata log, so output is exactly-once across restarts.
    """
    checkpoint_root(lookup.sparkSession)
    prepare_sink(events.sparkSession, sink, schemas.SONGPLAYS, versioned=False)
    fact = facts.fact_songplays(events, lookup.checkpoint(eager=True))
    writer = fact.writeStream.format("parquet").outputMode("append").partitionBy("year", "month")
    return _start(writer, checkpoint, trigger or {"availableNow": True}, sink)


def read_songplays(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed by :func:`enrich_plays` (the sink's metadata log skips partial writes)."""
    return spark.read.schema(schemas.SONGPLAYS).parquet(sink).select(*schemas.SONGPLAYS.fieldNames())


def lookup_from_catalog(catalog: DataFrame) -> DataFrame:
    return dimensions.song_lookup_from_catalog(catalog)


# --- windowed counts: update mode into a versioned sink ----------------------

def plays_per_artist_hour(events: DataFrame, sink: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Plays per artist in tumbling UTC hours of event time, tolerating a week of lateness."""
    plays = filter_plays(events).where(F.col("ts").isNotNull()).withColumn("event_time", event_time())
    counts = (
        plays.withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 hour"), "artist").agg(F.count(F.lit(1)).alias("plays"))
        .select(F.unix_millis(F.col("window.start")).alias("window_start"), "artist", "plays")
    )
    prepare_sink(events.sparkSession, sink, "window_start bigint, artist string, plays bigint", versioned=True)
    writer = counts.writeStream.outputMode("update").foreachBatch(versioned_sink(sink))
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def read_plays_per_artist_hour(spark: SparkSession, sink: str) -> DataFrame:
    versions = spark.read.schema("window_start bigint, artist string, plays bigint, batch_id int").parquet(sink)
    return latest_versions(versions, ["window_start", "artist"])


def listeners_sliding_window(events: DataFrame, sink: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Per (one-hour window sliding by 15 minutes, known listener): their plays.

    Exact distinct counts are not a streaming aggregate, so the stream keeps
    one counter per (window, listener) and :func:`read_listeners_sliding_window`
    counts listeners per window over the sink.  No window gathers its
    listeners into one state row.
    """
    plays = (
        filter_plays(events).where(is_known_user() & F.col("ts").isNotNull())
        .withColumn("event_time", event_time())
    )
    counts = (
        plays.withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 hour", "15 minutes"), "userId").agg(F.count(F.lit(1)).alias("plays"))
        .select(F.unix_millis(F.col("window.start")).alias("window_start"), "userId", "plays")
    )
    prepare_sink(events.sparkSession, sink, "window_start bigint, userId string, plays bigint", versioned=True)
    writer = counts.writeStream.outputMode("update").foreachBatch(versioned_sink(sink))
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def read_listeners_sliding_window(spark: SparkSession, sink: str) -> DataFrame:
    versions = spark.read.schema("window_start bigint, userId string, plays bigint, batch_id int").parquet(sink)
    per_user = latest_versions(versions, ["window_start", "userId"])
    return per_user.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays")
    )


# --- sessionization by inactivity gap -------------------------------------

GAP_MS = 30 * 60 * 1000
_STRETCH_SCHEMA = "user_id string, stretch bigint, first_ts bigint, last_ts bigint, events bigint, plays bigint"


def sessions_by_gap(events: DataFrame, sink: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Per known user and half hour of event time: first and last event, events and plays.

    Events within one half hour are always less than the gap apart, so they
    belong to one session and the stream need not keep them.  State holds one
    row per user and half hour until the watermark has passed it.
    :func:`read_sessions_by_gap` joins neighbouring half hours to sessions.
    """
    stretches = (
        events.where(is_known_user() & F.col("ts").isNotNull())
        .withColumn("event_time", event_time())
        .withWatermark("event_time", LATENESS)
        .groupBy("userId", F.window("event_time", SESSION_GAP)).agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("events"), F.count(F.when(is_play(), 1)).alias("plays"))
        .select(F.col("userId").alias("user_id"), F.unix_millis(F.col("window.start")).alias("stretch"),
                "first_ts", "last_ts", "events", "plays")
    )
    prepare_sink(events.sparkSession, sink, _STRETCH_SCHEMA, versioned=True)
    writer = stretches.writeStream.outputMode("update").foreachBatch(versioned_sink(sink))
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def read_sessions_by_gap(spark: SparkSession, sink: str) -> DataFrame:
    """Sessions so far: a user's half hours, split where the gap or more lies between their events.

    A user has at most 48 of them a day, however many events they send.
    """
    versions = spark.read.schema(_STRETCH_SCHEMA + ", batch_id int").parquet(sink)
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    opens = F.coalesce(F.col("first_ts") - F.lag("last_ts").over(in_order) >= GAP_MS, F.lit(True))
    numbered = (latest_versions(versions, ["user_id", "stretch"]).withColumn("opens", opens.cast("int"))
                .withColumn("session", F.sum("opens").over(in_order)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.sum("events").alias("events"), F.sum("plays").alias("plays")).drop("session")


# --- deduplication within the lateness bound -------------------------------

def dedup_events(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Drop repeated events keyed by (sessionId, itemInSession), the first arrival kept.

    ``dropDuplicatesWithinWatermark`` emits a key's first copy at once and
    forgets the key a week of event time later, so state stays bounded.  The
    few events without a timestamp have no age at which to forget them: their
    keys are remembered for good, as copies can arrive months apart.
    """
    keys = ["sessionId", "itemInSession"]
    keyed = events.where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
    timed = (
        keyed.where(F.col("ts").isNotNull()).withColumn("event_time", event_time())
        .withWatermark("event_time", LATENESS)
        .dropDuplicatesWithinWatermark(keys)
        .drop("event_time")
    )
    unique = timed.unionByName(keyed.where(F.col("ts").isNull()).dropDuplicates(keys))
    prepare_sink(events.sparkSession, sink, schemas.LOG_DATA, versioned=False)
    writer = unique.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, trigger or {"availableNow": True}, sink)


def read_dedup_events(spark: SparkSession, sink: str) -> DataFrame:
    """Unique events so far; of a key that came with and without a timestamp, the row that has one."""
    rows = spark.read.schema(schemas.LOG_DATA).parquet(sink).select(*schemas.LOG_DATA.fieldNames())
    timed = rows.where(F.col("ts").isNotNull())
    untimed = rows.where(F.col("ts").isNull())
    keys = ["sessionId", "itemInSession"]
    # Only keys that also came without a timestamp are looked for among the timed rows.
    doubled = timed.join(untimed.select(*keys), keys, "left_semi").select(*keys)
    return timed.unionByName(untimed.join(doubled, keys, "left_anti").select(*timed.columns))


# --- adverts and the upgrades that follow them -------------------------------

RESPONSE_TIME = "1 hour"
_RESPONSE_SCHEMA = "user_id string, advert_ts bigint, upgrade_ts bigint"


def advert_response(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Adverts shown to known users, joined with the upgrades they submit within the hour after.

    Both are streams.  Each advert is written when it arrives, and again with
    every upgrade that answers it, whichever of the two arrives first;
    :func:`read_advert_response` makes that one row.  Repeated events repeat
    rows and change nothing.  The join's state is dropped once the watermark,
    a week behind, has passed the hour.  Besides the user it is keyed by the hour
    of the day, so that a busy user's events are spread.
    """
    known = events.where(is_known_user() & F.col("ts").isNotNull())
    hour = F.floor(F.col("ts") / F.lit(HOUR_MS))
    adverts = (
        known.where(F.col("page") == "Roll Advert")
        .select(F.col("userId").alias("user_id"), F.col("ts").alias("advert_ts"), event_time().alias("advert_time"),
                F.explode(F.array(hour, hour + 1)).alias("advert_hour"))
        .withWatermark("advert_time", LATENESS)
    )
    upgrades = (
        known.where(F.col("page") == "Submit Upgrade")
        .select("userId", F.col("ts").alias("upgrade_ts"), event_time().alias("upgrade_time"), hour.alias("upgrade_hour"))
        .withWatermark("upgrade_time", LATENESS)
    )
    answered = adverts.join(
        upgrades,
        (F.col("user_id") == F.col("userId")) & (F.col("advert_hour") == F.col("upgrade_hour"))
        & (F.col("upgrade_time") >= F.col("advert_time"))
        & (F.col("upgrade_time") <= F.col("advert_time") + F.expr(f"INTERVAL {RESPONSE_TIME}")),
    ).select("user_id", "advert_ts", "upgrade_ts")
    shown = known.where(F.col("page") == "Roll Advert").select(
        F.col("userId").alias("user_id"), F.col("ts").alias("advert_ts"), F.lit(None).cast("bigint").alias("upgrade_ts"))
    prepare_sink(events.sparkSession, sink, _RESPONSE_SCHEMA, versioned=False)
    writer = shown.unionByName(answered).writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, trigger or {"availableNow": True}, sink)


def read_advert_response(spark: SparkSession, sink: str) -> DataFrame:
    """One row per advert with the first upgrade that answers it, or null while there is none."""
    return spark.read.schema(_RESPONSE_SCHEMA).parquet(sink).groupBy("user_id", "advert_ts").agg(
        F.min("upgrade_ts").alias("upgrade_ts"))


# --- subscription level changes, ordered per user --------------------------

_RUN_START_SCHEMA = "user_id string, bucket long, ts long, sid long, item long, level string"


def level_changes(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One row per known user's level change, in the order of ts, sessionId, itemInSession.

    State holds one row per user and hour, with that hour's events, until the
    watermark has passed it, so the busiest user is spread over many rows.  Each
    batch re-states the run starts of the hours it adds to: an hour's first event
    and every event whose predecessor within the hour has another level.
    :func:`read_level_changes` joins the hours of each user in order.
    """
    event = F.struct("ts", F.col("sessionId").alias("sid"), F.col("itemInSession").alias("item"), "level")
    hours = (
        events.where(is_known_user() & F.col("ts").isNotNull() & F.col("level").isNotNull())
        .withColumn("event_time", event_time())
        .withWatermark("event_time", LATENESS)
        .groupBy("userId", F.window("event_time", "1 hour")).agg(F.sort_array(F.collect_list(event)).alias("seen"))
    )

    def starts_run(e: Column, place: Column) -> Column:
        return F.coalesce(e["level"] != F.get("seen", place - 1)["level"], F.lit(True))

    starts = hours.select(
        F.col("userId").alias("user_id"), F.floor(F.unix_millis(F.col("window.start")) / F.lit(HOUR_MS)).alias("bucket"),
        F.inline(F.filter("seen", starts_run)))
    prepare_sink(events.sparkSession, sink, _RUN_START_SCHEMA, versioned=True)
    writer = starts.writeStream.outputMode("update").foreachBatch(versioned_sink(sink))
    return _start(writer, checkpoint, trigger or {"availableNow": True})


def read_level_changes(spark: SparkSession, sink: str) -> DataFrame:
    """Level changes from the newest run starts of every (user, hour).

    A bucket's first run start changes the level only if the previous
    bucket ended on another level, so the run starts of a user (one per
    hour plus one per change) are ordered and compared with their predecessor.
    """
    v = spark.read.schema(_RUN_START_SCHEMA + ", batch_id int").parquet(sink)
    newest = v.withColumn("newest", F.max("batch_id").over(Window.partitionBy("user_id", "bucket")))
    starts = newest.where(F.col("batch_id") == F.col("newest"))
    w = Window.partitionBy("user_id").orderBy(
        "ts", F.col("sid").asc_nulls_first(), F.col("item").asc_nulls_first()
    )
    changes = starts.withColumn("old_level", F.lag("level").over(w))
    return changes.where(F.col("old_level").isNotNull() & (F.col("old_level") != F.col("level"))).select(
        "user_id", "ts", "old_level", F.col("level").alias("new_level")
    )
