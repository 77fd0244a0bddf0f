"""Command-line entry for the batch run.

    python -m geotables.cli run --input <tables folder> --output <products folder>

Reads the input tables, builds the entity summary, the point and relation
layers and the aligned daily rows, and commits every product under the output
folder.  Rerunning after a stop commits complete new versions; with --resume
the products already committed from the same input files are kept.
"""

from __future__ import annotations

import argparse
import sys

from geotables.plans import batch
from geotables.session import build_session, configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geotables")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run the whole batch job")
    run.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", required=True, help="folder receiving the products")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    run.add_argument(
        "--resume", action="store_true", help="keep products already committed from the same input files"
    )
    args = parser.parse_args(argv)

    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession

        spark = configure(SparkSession.builder.getOrCreate())
    summary = batch.run(spark, args.input, args.output, resume=args.resume)
    print(f"summary rows: {summary.count()}; products committed under {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
