"""Run one named job over a folder of tables, or one that fills such a folder.

    python -m salesmart JOB TABLES_DIR [--show N] [--out PATH] [--master URL]
    python -m salesmart JOB SOURCE --into WAREHOUSE [--option NAME=VALUE ...]

Without --out, the first N rows of the result are shown; with --out, the whole
result is written as Parquet by the executors.
"""

from __future__ import annotations

import argparse
import sys

from salesmart.plans import jobs, warehouse
from salesmart.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "")
                  == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names() + sorted(warehouse.JOBS))
    parser.add_argument("source", help="folder of tables, folder of files to load, or database URL")
    parser.add_argument("--into", help="folder to fill, for the jobs " + ", ".join(warehouse.JOBS))
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    fills = args.job in warehouse.JOBS
    if fills != bool(args.into):
        parser.error(f"{args.job} {'needs' if fills else 'takes no'} --into")
    if args.option and not fills:
        parser.error(f"{args.job} takes no --option")
    if any("=" not in o for o in args.option):
        parser.error("--option takes NAME=VALUE")
    spark = build_session(master=args.master)
    if fills:
        options = dict(o.split("=", 1) for o in args.option)
        result = warehouse.JOBS[args.job](spark, args.source, args.into, **options)
    else:
        result = getattr(jobs, args.job)(spark, args.source)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
