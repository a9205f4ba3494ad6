"""Data-quality reports over the raw catalog and activity log.

The per-column reports compute every counter in one aggregate over one scan
(partial aggregation per task, one tiny row to combine) and only then turn
the single wide row into one row per column with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from encore.functions import timeparts
from encore.operators.dimensions import DIM_ARTISTS_SQL, dim_artists
from encore.operators.plays import filter_plays


def _column_report(df: DataFrame, third: str) -> DataFrame:
    """nulls, empties and a third counter per column, as one row per column.

    ``third`` is ``zeros`` (numeric columns equal to 0) or ``whitespace``
    (non-empty strings with leading or trailing spaces).
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_str = isinstance(f.dataType, StringType)
        is_num = isinstance(f.dataType, NumericType)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__nulls"))
        aggs.append((F.count(F.when(c == "", 1)) if is_str else F.lit(0).cast("bigint")).alias(f"{f.name}__empties"))
        if third == "zeros":
            extra = F.count(F.when(c == 0, 1)) if is_num else F.lit(0).cast("bigint")
        else:
            extra = F.count(F.when((c != "") & (F.trim(c, F.lit(" ")) != c), 1)) if is_str else F.lit(0).cast("bigint")
        aggs.append(extra.alias(f"{f.name}__{third}"))
    wide = df.agg(*aggs)
    pieces = ", ".join(
        f"'{f.name}', `{f.name}__nulls`, `{f.name}__empties`, `{f.name}__{third}`" for f in df.schema.fields
    )
    return wide.selectExpr(f"stack({len(df.schema.fields)}, {pieces}) AS (column_name, nulls, empties, {third})")


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """Per catalog column: nulls, empty strings and numeric zeros."""
    return _column_report(catalog, "zeros")


def log_quality_report(events: DataFrame) -> DataFrame:
    """Per log column: nulls, empty strings and strings with outer spaces."""
    return _column_report(events, "whitespace")


def duplicate_song_ids(catalog: DataFrame) -> DataFrame:
    """Song ids on two or more catalog records: records, distinct versions, distinct files.

    One scan: rows are counted per (song, version, file), then per song the
    counts are summed and the distinct versions (a struct, so null fields
    compare equal) and files are counted.
    """
    version = ["title", "artist_id", "artist_name", "year", "duration"]
    rows = catalog.where(F.col("song_id").isNotNull())
    per_file = rows.groupBy("song_id", *version, "src_file").agg(F.count(F.lit(1)).alias("n"))
    per_song = per_file.groupBy("song_id").agg(
        F.sum("n").alias("records"),
        F.countDistinct(F.struct(*version)).alias("versions"),
        F.countDistinct("src_file").alias("files"),
    )
    return per_song.where(F.col("records") >= 2).select("song_id", "records", "versions", "files")


def artists_with_variants(catalog: DataFrame) -> DataFrame:
    """Artist ids with several rows in the artists dimension, which multiply their plays."""
    artists = dim_artists(catalog)
    per = artists.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.countDistinct("artist_name").alias("names"),
        F.countDistinct("artist_location").alias("non_null_locations"),
        F.max(F.col("artist_location").isNull().cast("int")).alias("null_location"),
    )
    # countDistinct skips nulls; a null location is one more value of its own.
    return per.where(F.col("variants") >= 2).select(
        "artist_id", "variants", "names",
        (F.col("non_null_locations") + F.col("null_location")).cast("bigint").alias("locations"),
    )


def users_with_level_change(events: DataFrame) -> DataFrame:
    """Users whose plays show both 'free' and 'paid', with play counts and first paid play."""
    plays = filter_plays(events).where(F.col("userId").isNotNull())
    per = plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.when(F.col("level") == "free", 1)).alias("free_plays"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"),
        F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("first_paid_ts"),
    )
    return per.where((F.col("free_plays") > 0) & (F.col("paid_plays") > 0))


def late_events_report(events: DataFrame) -> DataFrame:
    """Per log file: rows, rows dated before the file's own date, the worst lateness, null times."""
    file_date = F.try_to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
    lag_days = F.datediff(file_date, timeparts.utc_date("ts"))
    per = events.select("src_file", "ts", lag_days.alias("lag")).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > 0, 1)).alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("lag") > 0, F.col("lag"))), F.lit(0)).cast("int").alias("max_late_days"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts_rows"),
    )
    return per


# The same results stated in SQL (DuckDB dialect), for the tests, over tables named song_data and log_data.
DUPLICATE_SONG_IDS_SQL = """
SELECT song_id, count(*) AS records,
       (SELECT count(*) FROM (SELECT DISTINCT title, artist_id, artist_name, year, duration
                              FROM song_data s2 WHERE s2.song_id = s.song_id)) AS versions,
       count(DISTINCT src_file) AS files
FROM song_data s WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) >= 2
"""

ARTISTS_WITH_VARIANTS_SQL = f"""
SELECT artist_id, count(*) AS variants, count(DISTINCT artist_name) AS names,
       count(DISTINCT artist_location) + max(CASE WHEN artist_location IS NULL THEN 1 ELSE 0 END) AS locations
FROM ({DIM_ARTISTS_SQL}) GROUP BY artist_id HAVING count(*) >= 2
"""

USERS_WITH_LEVEL_CHANGE_SQL = """
SELECT userId AS user_id, count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       min(ts) FILTER (WHERE level = 'paid') AS first_paid_ts
FROM log_data WHERE page = 'NextSong' AND userId IS NOT NULL
GROUP BY userId HAVING free_plays > 0 AND paid_plays > 0
"""

LATE_EVENTS_REPORT_SQL = """
SELECT src_file, count(*) AS rows, count(*) FILTER (WHERE lag > 0) AS late_rows,
       CAST(coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_late_days,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts_rows
FROM (SELECT src_file, ts,
             TRY_CAST(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2})[^/]*$', 1) AS DATE)
               - CAST(epoch_ms(ts) AS DATE) AS lag
      FROM log_data)
GROUP BY src_file
"""


def _quality_sql(table: str, columns: list[tuple[str, str]], third: str) -> str:
    parts = []
    for name, kind in columns:
        empties = f"count(*) FILTER (WHERE {name} = '')" if kind == "s" else "0"
        if third == "zeros":
            extra = f"count(*) FILTER (WHERE {name} = 0)" if kind == "n" else "0"
        else:
            extra = f"count(*) FILTER (WHERE {name} <> '' AND trim({name}, ' ') <> {name})" if kind == "s" else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"CAST({empties} AS BIGINT) AS empties, CAST({extra} AS BIGINT) AS {third} FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


CATALOG_QUALITY_REPORT_SQL = _quality_sql("song_data", [
    ("num_songs", "n"), ("artist_id", "s"), ("artist_latitude", "n"), ("artist_longitude", "n"),
    ("artist_location", "s"), ("artist_name", "s"), ("song_id", "s"), ("title", "s"),
    ("duration", "n"), ("year", "n"), ("src_file", "s"),
], "zeros")

LOG_QUALITY_REPORT_SQL = _quality_sql("log_data", [
    ("artist", "s"), ("auth", "s"), ("firstName", "s"), ("gender", "s"), ("itemInSession", "n"),
    ("lastName", "s"), ("length", "n"), ("level", "s"), ("location", "s"), ("method", "s"),
    ("page", "s"), ("registration", "n"), ("sessionId", "n"), ("song", "s"), ("status", "n"),
    ("ts", "n"), ("userAgent", "s"), ("userId", "s"), ("src_file", "s"),
], "whitespace")
