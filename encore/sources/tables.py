"""Readers for the raw inputs.

Two layouts of the same data are supported:

* **staged** tables: one Parquet table per input under a root directory
  (``song_data.parquet``, ``log_data.parquet``, ``landing_files.parquet``),
  each record carrying the file it came from in ``src_file`` (or ``path``);
* **raw JSON Lines** files under ``<root>/song-data/...`` and
  ``<root>/log_data/YYYY/MM/``, read as lines and parsed with a declared
  schema, so an unreadable line is quarantined rather than becoming a row
  of nulls.

Both readers declare the schema, so there is no inference pass and a stray
string in a numeric field nulls only that field.  Parquet scans get column
pruning and filter pushdown from Catalyst for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.sources.json_lines import ParsedLines, parse_lines

# Globs of the raw JSON layout: every catalog file, and every daily log file
# under a year/month directory.
DEFAULT_SONG_GLOB = "song-data/*/*/*"
DEFAULT_LOG_GLOB = "log_data/*/*/"
# Every path: the glob has already chosen the files.
ANY_PATH = r".*"


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def read_song_data(spark: SparkSession, root: str) -> DataFrame:
    """The staged catalog table ``<root>/song_data.parquet``."""
    return spark.read.schema(schemas.SONG_DATA).parquet(_join(root, "song_data.parquet"))


def read_log_data(spark: SparkSession, root: str) -> DataFrame:
    """The staged activity-log table ``<root>/log_data.parquet``."""
    return spark.read.schema(schemas.LOG_DATA).parquet(_join(root, "log_data.parquet"))


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The staged landing zone ``<root>/landing_files.parquet``: one row per raw line."""
    return spark.read.schema(schemas.LANDING_FILES).parquet(_join(root, "landing_files.parquet"))


def json_file_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Lines of the JSON Lines files under ``root`` + ``glob`` as (path, line_no, line) rows.

    A glob reads the files it matches and the files directly inside the
    directories it matches, never deeper.  Line numbers are not tracked for
    raw files (``line_no`` is null); the path names the file.
    """
    return spark.read.text(_join(root, glob)).select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def parse_song_json(spark: SparkSession, root: str, glob: str = DEFAULT_SONG_GLOB) -> ParsedLines:
    """Catalog records and quarantined lines of the raw catalog files."""
    return parse_lines(json_file_lines(spark, root, glob), schemas.SONG_FIELDS, ANY_PATH)


def parse_log_json(spark: SparkSession, root: str, glob: str = DEFAULT_LOG_GLOB) -> ParsedLines:
    """Activity events and quarantined lines of the raw log files."""
    return parse_lines(json_file_lines(spark, root, glob), schemas.LOG_FIELDS, ANY_PATH)


def read_song_json(spark: SparkSession, root: str, glob: str = DEFAULT_SONG_GLOB) -> DataFrame:
    """Raw catalog records with ``src_file``; unreadable lines are left out, not turned into null rows."""
    return parse_song_json(spark, root, glob).records.drop("line_no")


def read_log_json(spark: SparkSession, root: str, glob: str = DEFAULT_LOG_GLOB) -> DataFrame:
    """Raw activity events with ``src_file``; unreadable lines are left out, not turned into null rows."""
    return parse_log_json(spark, root, glob).records.drop("line_no")


def read_inputs(spark: SparkSession, root: str, layout: str = "staged", song_glob: str = DEFAULT_SONG_GLOB,
                log_glob: str = DEFAULT_LOG_GLOB) -> tuple[DataFrame, DataFrame]:
    """Catalog and activity log from ``root`` in either layout: ``staged``, or ``json`` files chosen by the globs."""
    if layout == "staged":
        return read_song_data(spark, root), read_log_data(spark, root)
    if layout == "json":
        return read_song_json(spark, root, song_glob), read_log_json(spark, root, log_glob)
    raise ValueError(f"unknown input layout {layout!r}; use 'staged' or 'json'")
