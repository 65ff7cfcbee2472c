"""Run the order pipeline from a scheduler: ``spark-submit orderlake/__main__.py ...``.

    python -m orderlake --stage all --source /data/raw --lake /data/lake

Rebuilds the chosen layer (bronze, silver, gold or all) and prints one line per table
written. The session comes from the submitting environment (master, memory and
``spark.checkpoint.dir`` are set there); the exit status is non-zero when a step fails
or the finished run breaks an invariant.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from orderlake.plans.checks import InvariantViolated
from orderlake.plans.pipeline import STAGES, StageFailed, run_stages


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description="Rebuild layers of the order lake.")
    parser.add_argument("--stage", required=True, choices=STAGES)
    parser.add_argument("--source", required=True, help="folder of the raw tables (<name>.parquet or <name>.csv)")
    parser.add_argument("--lake", required=True, help="root folder of the bronze/silver/quarantine/gold layers")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="format of the raw tables")
    parser.add_argument("--no-gate", action="store_true", help="do not check the lake's invariants after gold")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlake-{args.stage}").getOrCreate()
    try:
        report = run_stages(spark, args.stage, args.source, args.lake, fmt=args.format, gate=not args.no_gate)
        for row in report.collect():
            print(f"{row.layer}\t{row.table_name}\t{row.rows}")
        return 0
    except (StageFailed, InvariantViolated) as exc:
        print(f"orderlake: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
