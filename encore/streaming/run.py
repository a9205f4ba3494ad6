"""Command-line entry point: stream raw log files into the songplays table.

    spark-submit --py-files encore.zip encore/streaming/run.py \\
        --catalog s3a://bucket/raw/ --log-glob 'log_data/*/*/' \\
        --sink s3a://bucket/warehouse/songplays_table/ --checkpoint s3a://bucket/checkpoints/songplays/

New JSON Lines files that ``--log-glob`` matches under the input root are
picked up as they land (the batch refresh takes the same patterns).  Each play
is matched to the song lookup built from the catalog under ``--catalog`` (raw
JSON layout, or ``--catalog-layout staged``) and appended to the sink,
partitioned by year and month.  The checkpoint makes restarts resume where
the last run stopped, with no play lost or written twice.  ``--once``
processes what has landed and exits (for scheduled runs); otherwise the
query runs until stopped.  Exits with status 1 on failure.
"""

from __future__ import annotations

import argparse
import logging
import sys

from encore.session import build_session
from encore.sources.tables import DEFAULT_LOG_GLOB, DEFAULT_SONG_GLOB, read_inputs
from encore.streaming import jobs
from encore.streaming.sources import read_log_stream

log = logging.getLogger("encore.stream")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Stream landing log files into songplays.")
    parser.add_argument("--catalog", required=True, help="input root holding the catalog")
    parser.add_argument("--log-glob", default=DEFAULT_LOG_GLOB, help="log files to stream, under --catalog")
    parser.add_argument("--logs", help="folder or glob of landing JSON Lines log files kept elsewhere")
    parser.add_argument("--catalog-layout", choices=["json", "staged"], default="json")
    parser.add_argument("--song-glob", default=DEFAULT_SONG_GLOB, help="catalog files of the 'json' layout, under --catalog")
    parser.add_argument("--sink", required=True, help="songplays table folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this query")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--once", action="store_true", help="process what has landed, then exit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session("encore-songplays-stream")
    try:
        catalog, _ = read_inputs(spark, args.catalog, args.catalog_layout, args.song_glob)
        logs = args.logs or args.catalog.rstrip("/") + "/" + args.log_glob
        events = read_log_stream(spark, logs, fmt="json", max_files_per_trigger=args.max_files)
        trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
        query = jobs.enrich_plays(events, jobs.lookup_from_catalog(catalog), args.sink, args.checkpoint, trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    except Exception:
        log.exception("songplays stream failed")
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
