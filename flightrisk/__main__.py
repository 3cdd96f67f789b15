"""Command-line entry point, for ``spark-submit`` or ``python -m flightrisk``.

    python -m flightrisk refresh --warehouse ROOT --operators F --airports F \\
        --aircraft F --incidents F
    python -m flightrisk run JOB --source DIR --out PATH [--format parquet]

``refresh`` lands the source files and rebuilds silver and the checked star
with run logging; ``run`` executes one job of ``flightrisk.jobs`` over a folder
of raw tables and writes its result.
"""

from __future__ import annotations

import argparse
import sys

from flightrisk import jobs
from flightrisk.plans.refresh import refresh_warehouse
from flightrisk.plans.warehouse import Warehouse
from flightrisk.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightrisk")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="full refresh from source files")
    refresh.add_argument("--warehouse", required=True)
    for name in ("operators", "airports", "aircraft", "incidents"):
        refresh.add_argument(f"--{name}", required=True)
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("job")
    run.add_argument("--source", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        paths = {"ref_operator": args.operators, "ref_airport": args.airports,
                 "ref_aircraft": args.aircraft, "incident_reports": args.incidents}
        refresh_warehouse(Warehouse(spark, args.warehouse), paths).show(truncate=False)
        return 0
    job = getattr(jobs, f"{args.job}_job", None) or getattr(jobs, args.job, None)
    if job is None or not callable(job):
        parser.error(f"unknown job {args.job}")
    job(spark, args.source).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
