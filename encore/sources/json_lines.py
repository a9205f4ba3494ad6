"""Parsing raw JSON Lines held one line per row, with a quarantine.

A landing zone is staged as rows of ``(path, line_no, line)``.  The parser
keeps the lines of the files a glob-like path pattern selects, parses each
line with a *declared* schema (``from_json``, JVM-side, no inference pass),
and splits the result in two:

* ``records`` — one typed row per line that is a JSON object.  A value that
  does not fit its field's type nulls only that field; fields outside the
  schema are ignored; missing fields are null.
* ``quarantine`` — ``(path, line_no, line)`` of every line that is empty,
  truncated or not a JSON object.

A line is an object if ``json_object_keys`` finds keys in it and it is exactly
one value: put between brackets it must be an array of length one, which text
after the object or a second object on the line is not.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from encore import schemas

log = logging.getLogger(__name__)

# Path patterns (anchored regular expressions) of the files each reader takes.
# Catalog files of the default slice: song-data/A/A/<dir>/<file>.
SONG_SLICE_FILES = r"^song-data/A/A/[^/]+/[^/]+$"
# Every catalog file at the regular depth: song-data/X/Y/Z/<file>.
SONG_FILES = r"^song-data/[^/]+/[^/]+/[^/]+/[^/]+$"
# Daily log files: log_data/YYYY/MM/<file>.
LOG_FILES = r"^log_data/[^/]+/[^/]+/[^/]+$"
# Any log file at any depth.
ANY_LOG_FILE = r"^log_data/.+"


def _field(f: StructField) -> Column:
    """One parsed field.  Spark accepts the strings "NaN" and "Infinity" for a
    double; a JSON number never yields those values, so they are nulled as a
    string in a numeric field."""
    value = F.col("r")[f.name]
    if isinstance(f.dataType, DoubleType):
        value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return value.alias(f.name)


@dataclass(frozen=True)
class ParsedLines:
    """Typed records and the quarantined lines of one parse."""

    records: DataFrame
    quarantine: DataFrame

    def store_quarantine(self, path: str) -> int:
        """Store the quarantined lines at ``path``; log and return how many there are."""
        self.quarantine.write.mode("overwrite").parquet(path)
        n = self.quarantine.sparkSession.read.parquet(path).count()
        log.warning("quarantined %d unreadable lines to %s", n, path)
        return n

    def keep_quarantine(self, path: str) -> DataFrame:
        """Store the quarantined lines at ``path`` and return the records."""
        self.store_quarantine(path)
        return self.records


def _checked(lines: DataFrame) -> DataFrame:
    """``lines`` with ``is_object``: whether the line is exactly one JSON object."""
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1, F.lit(False))
    return lines.withColumn("is_object", F.json_object_keys("line").isNotNull() & one_value)


def parse_lines(lines: DataFrame, schema: StructType, path_pattern: str) -> ParsedLines:
    """Parse ``(path, line_no, line)`` rows of the selected files with ``schema``.

    ``records`` has the schema's fields, then ``src_file`` (the path) and ``line_no``.
    """
    checked = _checked(lines.where(F.col("path").rlike(path_pattern)))
    parsed = checked.where("is_object").select(
        F.from_json("line", schema).alias("r"),
        F.col("path").alias("src_file"),
        F.col("line_no"),
    )
    records = parsed.select(*[_field(f) for f in schema.fields], "src_file", "line_no")
    quarantine = checked.where(~F.col("is_object")).select("path", "line_no", "line")
    return ParsedLines(records, quarantine)


def parse_once(lines: DataFrame, schema: StructType, path: str) -> ParsedLines:
    """Parse all ``lines`` and store the outcome at ``path``, from where records and quarantine are read.

    Whatever is built from the records scans typed columns instead of parsing the text again.
    """
    parsed = _checked(lines).withColumn("r", F.when(F.col("is_object"), F.from_json("line", schema))).select(
        *[_field(f) for f in schema.fields], F.col("path").alias("src_file"), "line_no",
        F.when(~F.col("is_object"), F.col("line")).alias("line"), "is_object")
    parsed.write.mode("overwrite").parquet(path)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    return ParsedLines(stored.where("is_object").drop("line", "is_object"),
                       stored.where("NOT is_object").select(F.col("src_file").alias("path"), "line_no", "line"))


def parse_song_lines(lines: DataFrame, path_pattern: str = SONG_SLICE_FILES) -> ParsedLines:
    """Catalog records from landing lines (default: the default catalog slice)."""
    return parse_lines(lines, schemas.SONG_FIELDS, path_pattern)


def parse_log_lines(lines: DataFrame, path_pattern: str = LOG_FILES) -> ParsedLines:
    """Activity events from landing lines of daily log files."""
    return parse_lines(lines, schemas.LOG_FIELDS, path_pattern)
