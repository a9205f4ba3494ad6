"""Keyed merges into stored tables: newer versions of a row replace older ones.

A stored table is kept hash-partitioned on the first column of its key (``bucket``
= ``pmod(xxhash64(column), buckets)``), and each bucket in versions.  Rows that
share this column, such as a session's events, are alike and compress well
together.  A merge

1. picks, per key, the winner among the stored rows and the update rows of the
   buckets the updates touch - one ``max`` over a struct that orders (source
   priority, src_file, line_no, payload); rows are moved and sorted once, by
   slices of buckets;
2. writes these buckets from the same tasks, as the table's next version, beside
   the current ones;
3. makes them current by adding one small file to the list of current versions.

Readers see all of a merge or nothing of it, and untouched buckets keep their
files.  A merge that fails is invisible, and the next one overwrites what it
left.  Replaced bucket versions stay for readers that have them open; remove
their folders when no reader does.

Rerunning a merge with the same updates picks the same winners, so the table
does not change.  Pick ``buckets`` so that one bucket holds a few gigabytes
of the store: a merge rewrites whole buckets, each by up to ``SLICES`` writers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from encore import schemas
from encore.plans.ingest import INGEST_LOG_FILES_SQL, SONG_FILE_RECORDS_SQL
from encore.session import scratch_dir, work_dir
from encore.sources.json_lines import LOG_FILES, SONG_FILES, parse_once
from encore.sources.tables import read_landing_files, read_log_data, read_song_data

DEFAULT_BUCKETS = 64
#: Parts of a bucket that may be sorted and written by different tasks.
SLICES = 8
_CURRENT = "version int, bucket int"


def _bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(keys[0]), F.lit(buckets)).cast("int")


def _versions(df: DataFrame, keys: Sequence[str], payload: Sequence[str], priority: int, buckets: int) -> DataFrame:
    line_no = F.col("line_no") if "line_no" in df.columns else F.lit(0)
    return df.select(
        *keys,
        _bucket(keys, buckets).alias("bucket"),
        F.struct(
            F.lit(priority).alias("priority"),
            F.col("src_file").alias("src_file"),
            line_no.cast("int").alias("line_no"),
            *[F.col(c) for c in payload if c not in keys and c != "src_file"],
        ).alias("v"),
    )


def _pick(versions: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    sliced = versions.withColumn("slice", F.pmod(F.xxhash64(F.lit("slice"), keys[0]), F.lit(SLICES)))
    best = sliced.repartition("bucket", "slice").groupBy("bucket", "slice", *keys).agg(F.max("v").alias("v"))
    return best.select(
        *[F.col(c) if c in keys else F.col(f"v.{c}") for c in columns],
        F.col("v.line_no").alias("line_no"),
        F.col("v.priority").alias("_prio"),
        "bucket",
    )


def _write_version(picked: DataFrame, path: str, version: int, buckets: Iterable[int]) -> None:
    """Store the rows of ``buckets`` as ``version``, then make them current."""
    rows = picked.drop("_prio")
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{path.rstrip('/')}/versions/version={version}")
    current = rows.sparkSession.createDataFrame([(version, b) for b in buckets], _CURRENT)
    current.coalesce(1).write.mode("append" if version else "overwrite").parquet(f"{path.rstrip('/')}/current")


def _current_versions(spark: SparkSession, path: str) -> dict[int, int]:
    """The current version of each bucket."""
    rows = spark.read.schema(_CURRENT).parquet(f"{path.rstrip('/')}/current")
    return {r.bucket: r.version for r in rows.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def _read_buckets(spark: SparkSession, path: str, schema: StructType, versions: dict[int, int]) -> DataFrame:
    """Rows of the given bucket versions, with ``line_no``; other folders are not read."""
    stored = StructType([*schema.fields, StructField("line_no", IntegerType()), StructField("version", IntegerType()),
                         StructField("bucket", IntegerType())])
    chosen = [(F.col("version") == v) & F.col("bucket").isin([b for b, at in versions.items() if at == v])
              for v in set(versions.values())]
    rows = spark.read.schema(stored).parquet(f"{path.rstrip('/')}/versions")
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False))).select(*schema.fieldNames(), "line_no")


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table as of its last merge."""
    return _read_buckets(spark, path, schema, _current_versions(spark, path)).drop("line_no")


def initialise(df: DataFrame, path: str, keys: Sequence[str], columns: Sequence[str],
               buckets: int = DEFAULT_BUCKETS) -> None:
    """Create the stored table at ``path`` from ``df``: one winning version per key."""
    _write_version(_pick(_versions(df, keys, columns, 0, buckets), keys, columns), path, 0, range(buckets))


def merge_into(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
               schema: StructType, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``updates`` into the stored table at ``path``; return the table's rows.

    ``updates`` win over stored rows for the same key; among several updates
    of one key the greatest (src_file, line_no) wins.
    """
    columns = schema.fieldNames()
    fresh = updates.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    new_versions = _versions(fresh, keys, columns, 1, buckets)
    touched = [r.bucket for r in new_versions.select("bucket").distinct().collect()]
    if touched:
        current = _current_versions(spark, path)
        stored = _read_buckets(spark, path, schema, {b: current[b] for b in touched})
        merged = _pick(_versions(stored, keys, columns, 0, buckets).unionByName(new_versions), keys, columns)
        _write_version(merged, path, max(current.values()) + 1, touched)
    return read_merged(spark, path, schema)


_EVENT_KEYS = ("sessionId", "itemInSession")
_SONG_KEYS = ("song_id",)


def songplays_merge_query(spark: SparkSession, root: str) -> DataFrame:
    """Event store keyed by (sessionId, itemInSession): log_data, then the new drop merged in."""
    base = work_dir(spark, "songplays_merge")
    events = read_log_data(spark, root).where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
    initialise(events, f"{base}/events", _EVENT_KEYS, schemas.LOG_DATA.fieldNames())
    lines = read_landing_files(spark, root).where(F.col("path").rlike(LOG_FILES))
    with scratch_dir(spark, "parsed_lines") as scratch:
        new = parse_once(lines, schemas.LOG_FIELDS, scratch).keep_quarantine(f"{base}/quarantine")
        return merge_into(spark, f"{base}/events", new, _EVENT_KEYS, schemas.LOG_DATA)


def catalog_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    """Song table keyed by song_id: song_data, then new catalog files upserted."""
    base = work_dir(spark, "catalog_upsert")
    songs = read_song_data(spark, root).where(F.col("song_id").isNotNull())
    initialise(songs, f"{base}/songs", _SONG_KEYS, schemas.SONG_VERSIONS.fieldNames())
    lines = read_landing_files(spark, root).where(F.col("path").rlike(SONG_FILES))
    with scratch_dir(spark, "parsed_lines") as scratch:
        new = parse_once(lines, schemas.SONG_FIELDS, scratch).keep_quarantine(f"{base}/quarantine")
        return merge_into(spark, f"{base}/songs", new, _SONG_KEYS, schemas.SONG_VERSIONS)


# The same results stated in SQL (DuckDB dialect), for the tests, over tables named song_data, log_data and landing_files.
_LOG_COLUMNS = ", ".join(schemas.LOG_DATA.fieldNames())
# Remaining ties are broken the way max() over the version struct breaks them.
_LOG_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in schemas.LOG_DATA.fieldNames()
                      if c not in ("sessionId", "itemInSession", "src_file"))

SONGPLAYS_MERGE_SQL = f"""
WITH v AS (SELECT {_LOG_COLUMNS}, 0 AS prio, 0 AS line_no FROM log_data
           UNION ALL
           SELECT {_LOG_COLUMNS}, 1 AS prio, line_no FROM ({INGEST_LOG_FILES_SQL})),
     r AS (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession
                                        ORDER BY prio DESC, src_file DESC, line_no DESC, {_LOG_TIES}) AS rn
           FROM v WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL)
SELECT {_LOG_COLUMNS} FROM r WHERE rn = 1
"""

CATALOG_UPSERT_SQL = f"""
WITH v AS (SELECT song_id, title, artist_id, year, duration, src_file, 0 AS prio, 0 AS line_no FROM song_data
           UNION ALL
           SELECT song_id, title, artist_id, year, duration, src_file, 1 AS prio, line_no
           FROM ({SONG_FILE_RECORDS_SQL})),
     r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY prio DESC, src_file DESC, line_no DESC,
                                        title DESC NULLS LAST, artist_id DESC NULLS LAST,
                                        year DESC NULLS LAST, duration DESC NULLS LAST) AS rn
           FROM v WHERE song_id IS NOT NULL)
SELECT song_id, title, artist_id, year, duration, src_file FROM r WHERE rn = 1
"""
