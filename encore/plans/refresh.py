"""Command-line entry point: run the full refresh from an input root to an output root.

    spark-submit --py-files encore.zip encore/plans/refresh.py --input s3a://bucket/in/ --output s3a://bucket/out/

Exits with status 1 (after logging the error) if any step fails; the
activity half never runs when the catalog half failed.
"""

from __future__ import annotations

import argparse
import logging
import sys

from encore.plans.loads import full_refresh
from encore.session import build_session
from encore.sources.tables import DEFAULT_LOG_GLOB, DEFAULT_SONG_GLOB

log = logging.getLogger("encore.refresh")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Rebuild the songplays star schema from raw inputs.")
    parser.add_argument("--input", required=True, help="input root (staged tables or raw JSON files)")
    parser.add_argument("--output", required=True, help="output root for the five Parquet tables")
    parser.add_argument("--layout", choices=["staged", "json"], default="json",
                        help="'json' reads song-data/ and log_data/ JSON Lines; 'staged' reads Parquet tables")
    parser.add_argument("--song-glob", default=DEFAULT_SONG_GLOB, help="catalog files of the 'json' layout, under the input root")
    parser.add_argument("--log-glob", default=DEFAULT_LOG_GLOB, help="log files of the 'json' layout, under the input root")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session("encore-full-refresh")
    try:
        for row in full_refresh(spark, args.input, args.output, args.layout, args.song_glob, args.log_glob).collect():
            log.info("stored %s: %d rows", row.table_name, row.row_count)
    except Exception:
        log.exception("full refresh failed")
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
