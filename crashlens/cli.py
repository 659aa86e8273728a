"""Command line for the report job, for use with ``spark-submit``.

    spark-submit --py-files crashlens.zip crashlens/cli.py settings.json
    python -m crashlens.cli settings.json        # local session

``settings.json`` holds the mapping :func:`crashlens.plans.report.run_report` takes:
``inputs`` (table name to path), ``output``, ``input_format``, ``output_format`` and
optionally ``variant`` (``coded`` or ``asked``). The Spark session comes from the
submitting environment (master, memory, shared checkpoint folder).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from crashlens.plans.report import run_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description="Answer the ten crash questions and write the report.")
    parser.add_argument("settings", help="JSON file with inputs, output, input_format, output_format and variant")
    args = parser.parse_args(argv)
    with open(args.settings, encoding="utf-8") as f:
        settings = json.load(f)
    spark = SparkSession.builder.appName("crashlens-report").getOrCreate()
    report = run_report(spark, settings)
    for row in report.collect():
        print(f"{row['analysis_no']}: {row['result']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
