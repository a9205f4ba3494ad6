"""Ingest of raw JSON Lines from a landing zone staged as (path, line_no, line) rows.

Each query keeps the lines of the files its path pattern selects, parses
them with the declared schema, stores unreadable lines in a quarantine
folder (logging how many) and returns the typed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import work_dir
from encore.sources.json_lines import parse_log_lines, parse_song_lines
from encore.sources.tables import read_landing_files


def ingest_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog records of the default catalog slice; bad lines quarantined."""
    parsed = parse_song_lines(read_landing_files(spark, root))
    return parsed.keep_quarantine(work_dir(spark, "ingest_song_files"))


def ingest_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of the daily log files; bad lines quarantined."""
    parsed = parse_log_lines(read_landing_files(spark, root))
    return parsed.keep_quarantine(work_dir(spark, "ingest_log_files"))


def _typed(field: str, kind: str) -> str:
    """DuckDB expression for one field parsed the way the declared schema reads it."""
    t = f"json_type(line, '$.{field}')"
    if kind == "bigint":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.{field}') AS BIGINT) END AS {field}"
    if kind == "double":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
                f"THEN TRY_CAST(json_extract_string(line, '$.{field}') AS DOUBLE) END AS {field}")
    return (f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(line, '$.{field}') "
            f"WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL "
            f"ELSE CAST(json_extract(line, '$.{field}') AS VARCHAR) END AS {field}")


def _ingest_sql(fields: list[tuple[str, str]], path_regex: str) -> str:
    cols = ",\n       ".join(_typed(f, k) for f, k in fields)
    return (f"SELECT {cols},\n       path AS src_file, line_no\nFROM landing_files\n"
            f"WHERE regexp_full_match(path, '{path_regex}') AND json_valid(line) AND json_type(line) = 'OBJECT'")


# The same results stated in SQL (DuckDB dialect), for the tests, over a table named landing_files.
_SONG_TYPES = [
    ("num_songs", "bigint"), ("artist_id", "string"), ("artist_latitude", "double"),
    ("artist_longitude", "double"), ("artist_location", "string"), ("artist_name", "string"),
    ("song_id", "string"), ("title", "string"), ("duration", "double"), ("year", "bigint"),
]

INGEST_SONG_FILES_SQL = _ingest_sql(_SONG_TYPES, "song-data/A/A/[^/]+/[^/]+")

# Catalog records of every catalog file at the regular depth (song-data/X/Y/Z/<file>).
SONG_FILE_RECORDS_SQL = _ingest_sql(_SONG_TYPES, "song-data/[^/]+/[^/]+/[^/]+/[^/]+")

INGEST_LOG_FILES_SQL = _ingest_sql([
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
    ("itemInSession", "bigint"), ("lastName", "string"), ("length", "double"), ("level", "string"),
    ("location", "string"), ("method", "string"), ("page", "string"), ("registration", "double"),
    ("sessionId", "bigint"), ("song", "string"), ("status", "bigint"), ("ts", "bigint"),
    ("userAgent", "string"), ("userId", "string"),
], "log_data/[^/]+/[^/]+/[^/]+")
