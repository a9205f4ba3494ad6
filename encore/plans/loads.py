"""Batch jobs that build and store the star schema, and keep it up to date.

* :func:`catalog_load` — catalog records to the stored songs and artists tables.
* :func:`activity_load` — activity log plus the *stored* songs and artists to
  users, time and songplays.
* :func:`full_refresh` — both halves in order, each table fully replaced.
* :func:`songplays_month_overwrite` — rebuild only the months new events touch.
* :func:`incremental_log_load` — append new log files to songplays, each file once.
* :func:`compact_songplays` — rewrite the small files loads leave into fewer files.

Each job returns one small DataFrame describing what it stored.  Row counts
are observed on the write jobs themselves, so reporting them costs no extra
scan of the stored tables.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import timeparts
from encore.operators import dimensions, facts
from encore.operators.dimensions import DIM_ARTISTS_SQL, DIM_SONGS_SQL, DIM_TIME_SQL, DIM_USERS_SQL
from encore.operators.facts import FACT_SONGPLAYS_SQL
from encore.plans.ingest import INGEST_LOG_FILES_SQL, SONG_FILE_RECORDS_SQL
from encore.operators.plays import filter_plays
from encore.sources import storage
from encore.session import scratch_dir, work_dir
from encore.sources.globs import matching_files
from encore.sources.json_lines import LOG_FILES, parse_log_lines, parse_once
from encore.sources.tables import (
    DEFAULT_LOG_GLOB,
    DEFAULT_SONG_GLOB,
    json_file_lines,
    read_inputs,
    read_landing_files,
    read_log_data,
    read_song_data,
)

log = logging.getLogger(__name__)


def table_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """``(table_name, row_count)`` rows, one per stored table."""
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def store_catalog(catalog: DataFrame, output_root: str) -> dict[str, int]:
    """Write the songs (partitioned by year and artist) and artists tables; return row counts."""
    return {
        "songs": storage.store(dimensions.dim_songs(catalog), output_root, "songs"),
        "artists": storage.store(dimensions.dim_artists(catalog), output_root, "artists"),
    }


def store_activity(spark: SparkSession, events: DataFrame, output_root: str) -> dict[str, int]:
    """Write users, time and songplays from ``events`` and the stored catalog tables.

    The song lookup is built from the songs and artists *read back* from
    storage, as a later run over stored tables would see them: an
    ``artist_id`` of '' comes back null from its partition directory and
    never matches.  Each table scans the log on its own, pruned to the
    columns it needs (users 6, time 2, songplays 10 of 19) with the play
    filter pushed into the scan; that reads less than persisting every play
    row once and reading the copy back twice.
    """
    lookup = dimensions.song_lookup(storage.load(spark, output_root, "songs"),
                                    storage.load(spark, output_root, "artists"))
    return {
        "users": storage.store(dimensions.dim_users(events), output_root, "users"),
        "time": storage.store(dimensions.dim_time(events), output_root, "time"),
        "songplays": storage.store(facts.fact_songplays(events, lookup), output_root, "songplays"),
    }


def catalog_load(spark: SparkSession, catalog: DataFrame, output_root: str) -> DataFrame:
    """Store songs and artists built from ``catalog``; return their row counts."""
    return table_counts(spark, store_catalog(catalog, output_root))


def activity_load(spark: SparkSession, events: DataFrame, output_root: str) -> DataFrame:
    """Store users, time and songplays from ``events`` and the stored catalog; return row counts."""
    return table_counts(spark, store_activity(spark, events, output_root))


def full_refresh(spark: SparkSession, input_root: str, output_root: str, layout: str = "staged",
                 song_glob: str = DEFAULT_SONG_GLOB, log_glob: str = DEFAULT_LOG_GLOB) -> DataFrame:
    """Run the whole job: catalog half, then activity half on its stored output.

    ``layout`` is ``staged`` (Parquet tables under ``input_root``) or ``json``
    (raw JSON Lines files chosen by the globs, by default all; unreadable lines
    are stored under ``<output_root>/quarantine/`` and counted in the log).  If
    the catalog half raises, the activity half never starts and leaves its
    tables and quarantine as they were.  Every table is replaced in full.
    """
    if layout == "json":
        counts = refresh_from_lines(spark, json_file_lines(spark, input_root, song_glob),
                                    json_file_lines(spark, input_root, log_glob), output_root)
        del counts["quarantine"]
    else:
        catalog, events = read_inputs(spark, input_root, layout)
        counts = store_catalog(catalog, output_root)
        counts.update(store_activity(spark, events, output_root))
    return table_counts(spark, counts)


def refresh_from_lines(spark: SparkSession, catalog_lines: DataFrame, log_lines: DataFrame,
                       output_root: str) -> dict[str, int]:
    """The full refresh from ``(path, line_no, line)`` rows of JSON; return row counts.

    Each line is parsed once, into typed tables that all five results are
    built from and that are removed at the end.  Unreadable lines are stored
    under ``<output_root>/quarantine/`` and counted as ``quarantine``.
    """
    kept = output_root.rstrip("/") + "/quarantine"
    with scratch_dir(spark, "parsed_lines") as scratch:
        catalog = parse_once(catalog_lines, schemas.SONG_FIELDS, f"{scratch}/catalog")
        counts = store_catalog(catalog.records, output_root)
        unreadable = catalog.store_quarantine(f"{kept}/song-data")
        events = parse_once(log_lines, schemas.LOG_FIELDS, f"{scratch}/events")
        counts.update(store_activity(spark, events.records, output_root))
        return counts | {"quarantine": unreadable + events.store_quarantine(f"{kept}/log_data")}


def songs_round_trip(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Store the songs dimension partitioned by year and artist, and read it back typed.

    Reading with the declared schema keeps ids as text ('007' stays '007'),
    keeps ``year`` a bigint, restores the column order and reads an empty
    table as zero rows.  An ``artist_id`` of '' comes back null: a partition
    directory cannot hold an empty value.
    """
    storage.write_table(dimensions.dim_songs(catalog), path, schemas.PARTITIONS["songs"], clustering="hash")
    return storage.read_table(spark, path, schemas.SONGS, schemas.PARTITIONS["songs"])


def songplays_month_overwrite(
    spark: SparkSession,
    events: DataFrame,
    new_events: DataFrame,
    catalog: DataFrame,
    songplays_path: str,
) -> DataFrame:
    """Rebuild only the (year, month) partitions of songplays that ``new_events`` touch.

    Touched months are those of the new plays with a timestamp.  There are at
    most as many as the data spans, so they are turned into ranges of ``ts``,
    which the scan of the log can skip other months by.  The plays are then
    matched to the catalog and written with dynamic partition overwrite; files
    of other months are not touched.
    """
    day = F.trunc(timeparts.utc_date("ts"), "month")
    starts = filter_plays(new_events).where(F.col("ts").isNotNull()).select(day.alias("start")).distinct()
    spans = starts.select(*(F.datediff(month, F.lit("1970-01-01").cast("date")).cast("long") * timeparts.MS_PER_DAY
                            for month in (F.col("start"), F.add_months("start", 1)))).collect()
    cols = [f.name for f in schemas.LOG_FIELDS.fields]
    combined = events.select(*cols).unionByName(new_events.select(*cols))
    in_touched = combined.where(reduce(Column.__or__, ((F.col("ts") >= a) & (F.col("ts") < b) for a, b in spans), F.lit(False)))
    lookup = dimensions.song_lookup_from_catalog(catalog)
    rebuilt = facts.fact_songplays(in_touched, lookup)
    storage.write_table(rebuilt, songplays_path, schemas.PARTITIONS["songplays"], overwrite="dynamic")
    return storage.read_table(spark, songplays_path, schemas.SONGPLAYS)


def incremental_log_load(
    spark: SparkSession,
    new_events: DataFrame,
    catalog: DataFrame,
    songplays_path: str,
    manifest_path: str,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Append songplays of log files not loaded before; record the files loaded.

    ``new_events`` carry ``src_file``.  ``landed`` (column ``path``) lists all
    files that were read; without it, files that gave no event are not recorded
    and will be read again.  Files listed in the manifest are
    skipped, so a rerun with no new files changes nothing and no file is
    loaded twice.  Each run is one load with a fresh id: its fact rows are
    appended to the year/month partitions carrying that id, and then the load
    is committed by appending (file, load id) rows to the manifest in a
    single file.  Readers (:func:`read_loaded_songplays`) keep only rows of
    committed loads, so a run that stops between the two writes leaves rows
    nobody sees, and the next run loads those files again under a new id.
    """
    loaded = storage.read_table(spark, manifest_path, schemas.LOADED_FILES)
    fresh = new_events.join(loaded, new_events["src_file"] == loaded["path"], "left_anti")
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        load_id = uuid.uuid4().hex
        append_load(fresh, catalog, songplays_path, load_id)
        files = fresh.select(F.col("src_file").alias("path"))
        if landed is not None:
            files = files.unionByName(landed.select("path").join(loaded, "path", "left_anti"))
        commit_load(files, manifest_path, load_id)
    finally:
        fresh.unpersist()
    return read_loaded_songplays(spark, songplays_path, manifest_path)


def append_load(events: DataFrame, catalog: DataFrame, songplays_path: str, load_id: str) -> None:
    """Append the songplays of ``events`` tagged with ``load_id`` (not yet visible)."""
    lookup = dimensions.song_lookup_from_catalog(catalog)
    rows = facts.fact_songplays(events, lookup).withColumn("load_id", F.lit(load_id))
    storage.append_table(rows, songplays_path, schemas.PARTITIONS["songplays"])


def commit_load(files: DataFrame, manifest_path: str, load_id: str) -> None:
    """Make a load visible: record its files (column ``path``) with its id, written as one file."""
    named = files.distinct().withColumn("load_id", F.lit(load_id))
    named.repartition(1).write.mode("append").parquet(manifest_path)


def read_loaded_songplays(spark: SparkSession, songplays_path: str, manifest_path: str) -> DataFrame:
    """Songplays rows of committed loads only, with the fact columns.

    The committed load ids are one per load run, so the semi-join against
    them is broadcast-sized.
    """
    rows = storage.read_table(spark, songplays_path, schemas.LOADED_SONGPLAYS)
    committed = storage.read_table(spark, manifest_path, schemas.LOADED_FILES).select("load_id").distinct()
    return rows.join(committed, "load_id", "left_semi").select(*schemas.SONGPLAYS.fieldNames())


def compact_songplays(spark: SparkSession, songplays_path: str, manifest_path: str) -> DataFrame:
    """Rewrite the partitions of songplays that hold several files into fewer, larger files.

    Incremental loads leave one more small file per partition and load.  The
    committed rows (load ids kept) of such partitions are clustered on the
    partition columns, where adaptive execution sizes the output files, and
    written once: Spark moves a partition's new files into place only when all
    are complete.  Rows of loads that never committed are dropped on the way.
    """
    rows = storage.read_table(spark, songplays_path, schemas.LOADED_SONGPLAYS)
    files = spark.read.schema(schemas.LOADED_SONGPLAYS).parquet(songplays_path).groupBy("year", "month").agg(
        F.countDistinct("_metadata.file_name").alias("files"))
    split = files.where(F.col("files") > 1).collect()  # at most one row per month
    if split:
        chosen = reduce(Column.__or__, ((F.col("year") == m.year) & (F.col("month") == m.month) for m in split))
        committed = storage.read_table(spark, manifest_path, schemas.LOADED_FILES).select("load_id").distinct()
        kept = rows.where(chosen).join(committed, "load_id", "left_semi").select(*schemas.LOADED_SONGPLAYS.fieldNames())
        storage.write_table(kept, songplays_path, schemas.PARTITIONS["songplays"], overwrite="dynamic")
    return read_loaded_songplays(spark, songplays_path, manifest_path)


def start_songplays(spark: SparkSession, events: DataFrame, catalog: DataFrame, songplays_path: str) -> None:
    """Store the songplays fact of ``events`` as the starting state of an update job."""
    lookup = dimensions.song_lookup_from_catalog(catalog)
    storage.write_table(facts.fact_songplays(events, lookup), songplays_path, schemas.PARTITIONS["songplays"])


def start_loads(spark: SparkSession, events: DataFrame, catalog: DataFrame,
                songplays_path: str, manifest_path: str) -> None:
    """Start an incrementally loaded songplays table with ``events`` as its first, committed load."""
    storage.write_table(events.select(F.col("src_file").alias("path")).limit(0).withColumn("load_id", F.lit("")),
                        manifest_path)
    append_load(events, catalog, songplays_path, "initial")
    commit_load(events.select(F.col("src_file").alias("path")), manifest_path, "initial")


# Queries over staged inputs: each stores under a fresh folder of the shared
# checkpoint location and returns what the job reports.

def catalog_load_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog_load(spark, read_song_data(spark, root), work_dir(spark, "catalog_load"))


def activity_load_query(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "activity_load")
    store_catalog(read_song_data(spark, root), out)
    return activity_load(spark, read_log_data(spark, root), out)


def full_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    return full_refresh(spark, root, work_dir(spark, "full_refresh"))


def refresh_from_files(spark: SparkSession, root: str, song_glob: str = DEFAULT_SONG_GLOB,
                       log_glob: str = DEFAULT_LOG_GLOB) -> DataFrame:
    """The full refresh from the staged files that two path patterns choose, with the number of unreadable lines."""
    lines = read_landing_files(spark, root)
    catalog, events = matching_files(lines, song_glob), matching_files(lines, log_glob)
    return table_counts(spark, refresh_from_lines(spark, catalog, events, work_dir(spark, "refresh_from_files")))


def partitioned_songs_round_trip_query(spark: SparkSession, root: str) -> DataFrame:
    return songs_round_trip(spark, read_song_data(spark, root), work_dir(spark, "songs_round_trip"))


def songplays_month_overwrite_query(spark: SparkSession, root: str) -> DataFrame:
    path = work_dir(spark, "songplays_month_overwrite")
    catalog, events = read_song_data(spark, root), read_log_data(spark, root)
    start_songplays(spark, events, catalog, path)
    new_events = parse_log_lines(read_landing_files(spark, root)).keep_quarantine(f"{path}_quarantine")
    return songplays_month_overwrite(spark, events, new_events, catalog, path)


def songplays_compaction_query(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "songplays_compaction")
    songplays_path, manifest_path = f"{base}/songplays", f"{base}/loaded_files"
    catalog, events = read_song_data(spark, root), read_log_data(spark, root)
    start_loads(spark, events, catalog, songplays_path, manifest_path)
    new_events = parse_log_lines(read_landing_files(spark, root)).keep_quarantine(f"{base}/quarantine")
    incremental_log_load(spark, new_events, catalog, songplays_path, manifest_path)
    return compact_songplays(spark, songplays_path, manifest_path)


def incremental_log_load_query(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "incremental_log_load")
    songplays_path, manifest_path = f"{base}/songplays", f"{base}/loaded_files"
    catalog, events = read_song_data(spark, root), read_log_data(spark, root)
    start_loads(spark, events, catalog, songplays_path, manifest_path)
    landing = read_landing_files(spark, root)
    new_events = parse_log_lines(landing).keep_quarantine(f"{base}/quarantine")
    landed = landing.where(F.col("path").rlike(LOG_FILES)).select("path")
    return incremental_log_load(spark, new_events, catalog, songplays_path, manifest_path, landed)


# The same results stated in SQL (DuckDB dialect), for the tests, over tables named song_data, log_data and landing_files.
def _fact_over(events: str) -> str:
    return FACT_SONGPLAYS_SQL.replace("FROM log_data", f"FROM ({events})")


_ALL_EVENTS = f"""
SELECT {", ".join(f.name for f in schemas.LOG_FIELDS.fields)} FROM log_data
UNION ALL
SELECT {", ".join(f.name for f in schemas.LOG_FIELDS.fields)} FROM ({INGEST_LOG_FILES_SQL})
"""

CATALOG_LOAD_SQL = f"""
SELECT 'songs' AS table_name, count(*) AS row_count FROM ({DIM_SONGS_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({DIM_ARTISTS_SQL})
"""

ACTIVITY_LOAD_SQL = f"""
SELECT 'users' AS table_name, count(*) AS row_count FROM ({DIM_USERS_SQL})
UNION ALL SELECT 'time', count(*) FROM ({DIM_TIME_SQL})
UNION ALL SELECT 'songplays', count(*) FROM ({FACT_SONGPLAYS_SQL})
"""

FULL_REFRESH_SQL = f"""
{CATALOG_LOAD_SQL}
UNION ALL
{ACTIVITY_LOAD_SQL}
"""

REFRESH_FROM_FILES_SQL = f"""
WITH song_data AS MATERIALIZED ({SONG_FILE_RECORDS_SQL}), log_data AS MATERIALIZED ({INGEST_LOG_FILES_SQL})
{FULL_REFRESH_SQL}
UNION ALL
SELECT 'quarantine', count(*) FROM landing_files
WHERE regexp_full_match(path, 'song-data(/[^/]+){{4}}|log_data(/[^/]+){{3}}')
  AND CASE WHEN json_valid(line) THEN json_type(line) <> 'OBJECT' ELSE true END
"""

PARTITIONED_SONGS_ROUND_TRIP_SQL = """
SELECT song_id, title, CASE WHEN artist_id = '' THEN NULL ELSE artist_id END AS artist_id, year, duration
FROM song_data WHERE song_id IS NOT NULL
"""

INCREMENTAL_LOG_LOAD_SQL = _fact_over(_ALL_EVENTS)

SONGPLAYS_MONTH_OVERWRITE_SQL = f"""
WITH touched AS (SELECT DISTINCT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month
                 FROM ({INGEST_LOG_FILES_SQL}) WHERE page = 'NextSong' AND ts IS NOT NULL),
     rebuilt AS ({_fact_over(_ALL_EVENTS)}),
     old AS ({FACT_SONGPLAYS_SQL})
SELECT * FROM rebuilt WHERE (year, month) IN (SELECT (year, month) FROM touched)
UNION ALL
SELECT * FROM old WHERE (year, month) NOT IN (SELECT (year, month) FROM touched)
"""
