"""Upkeep of stored songplays after a catalog change, without matching all plays again.

A load is one run of the matching.  Load 0 matches every play; each later load
matches the plays of *affected* songs only, those whose lookup rows changed, and
appends the result.  Its list of affected songs voids what earlier loads stored
for them.  Readers take a song's rows from the last load that matched it, so the
stored rows of other songs are never rewritten.  A load counts once it is
published; an interrupted one is invisible and is overwritten by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from encore import schemas
from encore.operators import dimensions, facts
from encore.operators.compare import row_copies
from encore.operators.dimensions import SONG_LOOKUP_SQL
from encore.operators.facts import FACT_SONGPLAYS_SQL
from encore.plans.ingest import SONG_FILE_RECORDS_SQL
from encore.session import work_dir
from encore.sources import releases, storage
from encore.sources.json_lines import SONG_FILES, parse_song_lines
from encore.sources.tables import read_landing_files, read_log_data, read_song_data

_LOAD = StructField("load", LongType())
AFFECTED = StructType([StructField("song_id", StringType()), _LOAD])


def catalog_records(old: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """Catalog records with the ``source`` (0 old, 1 new) and ``line_no`` that order versions of a song."""
    columns = [*schemas.SONG_FIELDS.fieldNames(), "src_file"]
    stored = old.select(*columns, F.lit(0).alias("line_no"), F.lit(0).alias("source"))
    return stored if new is None else stored.unionByName(new.select(*columns, "line_no", F.lit(1).alias("source")))


def latest_songs(records: DataFrame) -> DataFrame:
    """One record per song_id: the newest source's, then the last file's and line's, then the greatest values."""
    rest = [c for c in dimensions.SONG_COLUMNS if c not in ("song_id", "duration", "title", "artist_id")]
    version = F.struct("source", "src_file", "line_no", "duration", "title", "artist_id", *rest)
    best = records.where("song_id IS NOT NULL").groupBy("song_id").agg(F.max(version).alias("v"))
    return best.select(*("song_id" if c == "song_id" else f"v.{c}" for c in dimensions.SONG_COLUMNS))


def current_lookup(records: DataFrame) -> DataFrame:
    """The song lookup over the latest record of each song and every variant of its artist."""
    return dimensions.song_lookup(latest_songs(records), dimensions.dim_artists(records))


def _load_folder(root: str, table: str, load: int) -> str:
    return f"{root.rstrip('/')}/{table}/load={load}"


def _match(events: DataFrame, lookup: DataFrame, affected: DataFrame, root: str, load: int) -> None:
    storage.write_table(facts.fact_songplays(events, lookup), _load_folder(root, "songplays", load), schemas.PARTITIONS["songplays"])
    storage.write_table(affected.select("song_id"), _load_folder(root, "affected", load))
    releases.publish(affected.sparkSession, root, str(load))


def start_songplays(spark: SparkSession, records: DataFrame, events: DataFrame, root: str) -> None:
    """Store the lookup of ``records`` and match all plays to it: load 0."""
    releases.start_publishing(spark, root)
    storage.write_table(current_lookup(records), _load_folder(root, "lookup", 0))
    lookup = storage.read_table(spark, _load_folder(root, "lookup", 0), schemas.SONG_LOOKUP)
    _match(events, lookup, lookup.limit(0), root, 0)


def refresh_lookup(spark: SparkSession, records: DataFrame, events: DataFrame, root: str) -> int:
    """Store the lookup of the changed ``records`` and match the plays of affected songs; return how many those are.

    Without affected songs nothing is published.
    """
    last = int(releases.current_release(spark, root))
    before = storage.read_table(spark, _load_folder(root, "lookup", last), schemas.SONG_LOOKUP)
    storage.write_table(current_lookup(records), _load_folder(root, "lookup", last + 1))
    after = storage.read_table(spark, _load_folder(root, "lookup", last + 1), schemas.SONG_LOOKUP)
    affected = row_copies(before, after).where("copies_before <> copies_after").select("song_id").distinct()
    changed = affected.count()
    if changed:
        _match(events, after.join(affected, "song_id", "left_semi"), affected, root, last + 1)
    return changed


def read_songplays(spark: SparkSession, root: str) -> DataFrame:
    """The songplays of all published loads, each song's from the last load that matched it."""
    last = int(releases.current_release(spark, root))
    stored = StructType([*schemas.SONGPLAYS.fields, _LOAD])
    plays = storage.read_table(spark, f"{root.rstrip('/')}/songplays", stored).where(F.col("load") <= last)
    voided = (storage.read_table(spark, f"{root.rstrip('/')}/affected", AFFECTED).where(F.col("load") <= last)
              .groupBy("song_id").agg(F.max("load").alias("matched")))
    return plays.join(voided, "song_id", "left").where("matched IS NULL OR load = matched").select(*schemas.SONGPLAYS.fieldNames())


def catalog_lookup_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Songplays over the staged catalog, kept up after the landing files' catalog records come in."""
    base = work_dir(spark, "catalog_lookup_refresh")
    catalog, events = read_song_data(spark, root), read_log_data(spark, root)
    start_songplays(spark, catalog_records(catalog), events, base)
    new = parse_song_lines(read_landing_files(spark, root), SONG_FILES).keep_quarantine(f"{base}/quarantine")
    refresh_lookup(spark, catalog_records(catalog, new), events, base)
    return read_songplays(spark, base)


# The same result stated in SQL (DuckDB dialect), for the tests, over tables named song_data, log_data and landing_files.
_FIELDS = ", ".join([*schemas.SONG_FIELDS.fieldNames(), "src_file"])
_LOOKUP_SQL = SONG_LOOKUP_SQL.replace("song_id, title, artist_id, year, duration FROM song_data", "* FROM latest").replace(
    "song_data", "records")

CATALOG_LOOKUP_REFRESH_SQL = f"""
WITH records AS MATERIALIZED (
       SELECT {_FIELDS}, 0 AS line_no, 0 AS source FROM song_data
       UNION ALL SELECT {_FIELDS}, line_no, 1 FROM ({SONG_FILE_RECORDS_SQL})),
     latest AS MATERIALIZED (
       SELECT song_id, title, artist_id, year, duration FROM (
         SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source DESC, src_file DESC, line_no DESC,
                     duration DESC NULLS LAST, title DESC NULLS LAST, artist_id DESC NULLS LAST) AS place
         FROM records WHERE song_id IS NOT NULL) WHERE place = 1)
{FACT_SONGPLAYS_SQL.replace(SONG_LOOKUP_SQL, _LOOKUP_SQL)}
"""
