"""Run one job over a data folder: ``python -m barwatch JOB DATA_DIR [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written as
Parquet (replacing that path). ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from barwatch.plans.catalog import jobs
from barwatch.settings import DEFAULT


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barwatch", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="trading day, as YYYY-MM-DD; the latest if absent")
    parser.add_argument("--symbol", help="symbol of the jobs that show one")
    parser.add_argument("--min-score", type=float, help="least score of a screened row")
    parser.add_argument("--min-abs-ret-z", type=float, help="least |z-score| of a large move")
    parser.add_argument("--min-rvol", type=float, help="least relative volume of a heavy day")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.appName(f"barwatch {args.job}").getOrCreate()
    chosen = {k: getattr(args, k) for k in ("run_date", "min_score", "min_abs_ret_z", "min_rvol")}
    chosen = {k: v for k, v in chosen.items() if v is not None}
    given = {"settings": dataclasses.replace(DEFAULT, **chosen)} if chosen else {}
    given |= {k: getattr(args, k) for k in ("run_date", "symbol") if getattr(args, k)}
    accepted = inspect.signature(catalog[args.job]).parameters
    if ignored := {"settings", "symbol"} & given.keys() - accepted.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(ignored))}")
    result = catalog[args.job](spark, args.data_dir, **{k: v for k, v in given.items() if k in accepted})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
