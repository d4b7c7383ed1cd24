"""Command line: run the ingest or a one-off profile with spark-submit.

    spark-submit --py-files quire.zip quire/__main__.py ingest \\
        --table pdf_inventory --table-path s3a://b/tables/pdf_inventory \\
        --checkpoint s3a://b/checkpoints/pdf_inventory --source file:/mnt/landing \\
        --mode profile_and_trim --dest file:/mnt/trimmed --max-pages 10

    python -m quire profile --source /data/landing --output /data/profile

Arguments are checked before any job starts.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from quire.operators.profile import profile
from quire.sources.folder import list_files
from quire.streaming.ingest import Ingest


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quire", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="take new files from a landing folder into the result table")
    ing.add_argument("--table", required=True)
    ing.add_argument("--table-path", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--source", required=True)
    ing.add_argument("--mode", default="profile")
    ing.add_argument("--dest")
    ing.add_argument("--subfolder")
    ing.add_argument("--max-pages", type=int, default=10)
    ing.add_argument("--every", type=float, metavar="SECONDS",
                     help="look for new files again and again; without it the run takes what is there and stops")

    prof = sub.add_parser("profile", help="profile every file under a folder once")
    prof.add_argument("--source", required=True)
    prof.add_argument("--output", required=True, help="Parquet folder to append the rows to")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"quire-{args.command}").getOrCreate()
    if args.command == "ingest":
        job = Ingest(listing=f"{args.checkpoint}/listing", table=args.table, table_path=args.table_path,
                     checkpoint=args.checkpoint, mode=args.mode, source=args.source, dest=args.dest,
                     subfolder=args.subfolder, max_pages=args.max_pages, in_place=True)
        while True:
            job.find_new_files(spark)
            job.run(spark)
            if args.every is None:
                return 0
            time.sleep(args.every)
    profile(list_files(spark, args.source)).write.mode("append").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
