"""Command-line entry points, for ``spark-submit`` or ``python -m kvforge``.

    python -m kvforge word-count INPUT_DIR OUTPUT_DIR
    python -m kvforge matrix-multiply LEFT_DIR RIGHT_DIR STAGE_DIR OUTPUT_DIR

The exit status is 0 on success and 1 when the job fails (an existing output folder for
the word count, a malformed matrix line, a failed write).
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kvforge")
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("word-count", help="count words of all text files under a folder")
    wc.add_argument("input_dir")
    wc.add_argument("output_dir")
    mm = sub.add_parser("matrix-multiply", help="multiply two coordinate-list folders")
    mm.add_argument("left_dir")
    mm.add_argument("right_dir")
    mm.add_argument("stage_dir")
    mm.add_argument("output_dir")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from kvforge.plans.jobs import matrix_multiply_job, word_count_job
    from kvforge.session import RECOMMENDED_CONF

    spark = SparkSession.builder.appName(f"kvforge {args.command}").getOrCreate()
    for name, value in RECOMMENDED_CONF.items():
        spark.conf.set(name, value)
    try:
        if args.command == "word-count":
            word_count_job(spark, args.input_dir, args.output_dir)
        else:
            matrix_multiply_job(spark, args.left_dir, args.right_dir, args.stage_dir, args.output_dir)
    except Exception as exc:
        print(f"kvforge {args.command} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
