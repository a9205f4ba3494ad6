"""Streaming sources and sinks for the activity log.

The log arrives as files (JSON Lines from the app, or staged Parquet); the
file stream source picks up new files as they land, ``maxFilesPerTrigger``
bounds a micro-batch, and the checkpoint records which files were read, so a
restarted query resumes where it stopped.

Aggregations that must report counts before their windows close run in
``update`` mode and write through :func:`versioned_sink`: each micro-batch's
updated rows go to their own ``batch_id=N`` directory, overwritten if Spark
replays the batch after a failure, which makes the sink exactly-once.  The
current answer is the newest version of each key (:func:`latest_versions`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.sources.json_lines import parse_lines


def read_log_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The activity log as a stream of the files under ``path`` (a folder or a glob).

    Parquet files are read with the staged log schema.  JSON Lines files are
    read as lines and parsed with the event schema, the file name kept as
    ``src_file``; lines that are not JSON objects are left out rather than
    becoming rows of nulls.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        lines = reader.text(path).select(
            F.col("_metadata.file_path").alias("path"),
            F.lit(None).cast("int").alias("line_no"),
            F.col("value").alias("line"),
        )
        return parse_lines(lines, schemas.LOG_FIELDS, r".*").records.drop("line_no")
    return reader.schema(schemas.LOG_DATA).format(fmt).load(path)


def staged_log_path(root: str) -> str:
    """Stream path of the staged log table ``<root>/log_data.parquet``.

    The file stream source needs a folder or a glob; the one-character class
    makes a glob that matches exactly that table.
    """
    return root.rstrip("/") + "/log_data.parque[t]"


def event_time(ts: str = "ts"):
    """Event-time column for watermarks and windows: an instant from epoch milliseconds.

    Windows over an instant are aligned on epoch time, so hours are UTC hours
    whatever the session time zone.
    """
    return F.timestamp_millis(F.col(ts))


def prepare_sink(spark: SparkSession, path: str, schema: str, versioned: bool) -> None:
    """Create an empty sink folder so readers find it even before the first batch.

    A versioned sink gets an empty ``batch_id=-1`` folder; a file sink an
    empty table, which its metadata log makes invisible once batches commit.
    """
    target = f"{path.rstrip('/')}/batch_id=-1" if versioned else path
    spark.createDataFrame([], schema).write.mode("ignore").parquet(target)


def versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores each micro-batch under ``batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key across the batches of a versioned sink."""
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    best = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
