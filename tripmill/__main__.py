"""Command-line entry: run the full refresh or print one report.

    spark-submit --py-files tripmill.zip tripmill/__main__.py full-refresh \\
        --yellow s3://raw/yellow/ --green s3://raw/green/ --root s3://pipeline/ --format csv

    python -m tripmill report vendors --yellow ... --green ... --format csv

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever spark-submit or the
environment configures.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripmill.plans.flow import TripFlow
from tripmill.plans.layers import full_refresh

REPORTS = {
    "vendors": lambda flow: flow.vendor_report(),
    "locations": lambda flow: flow.location_report(),
    "stage-counts": lambda flow: flow.stage_counts(),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("full-refresh", help="write Bronze, Silver and Gold under a root")
    report = sub.add_parser("report", help="compute one report without writing and show it")
    report.add_argument("name", choices=sorted(REPORTS))
    for p in (refresh, report):
        p.add_argument("--yellow", required=True, help="yellow feed files (folder or glob)")
        p.add_argument("--green", required=True, help="green feed files (folder or glob)")
        p.add_argument("--format", default="csv", choices=("csv", "parquet"))
    refresh.add_argument("--root", required=True, help="output root for the eight datasets")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripmill {args.command}").getOrCreate()
    if args.command == "full-refresh":
        full_refresh(spark, args.yellow, args.green, args.root, fmt=args.format).show(truncate=False)
    else:
        flow = TripFlow.from_paths(spark, args.yellow, args.green, fmt=args.format)
        REPORTS[args.name](flow).show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
