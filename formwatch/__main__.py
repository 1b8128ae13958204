"""Run one job from the command line.

    python -m formwatch insider_sentiment /data/tables --as-of 2024-12-31 --show 20
    python -m formwatch company_summary /data/tables --lookback-days 90 --output /data/gold/summary
    python -m formwatch --list
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from formwatch.params import RunParams
from formwatch.plans import jobs
from formwatch.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"] and name not in {"trades", "holdings", "scoped", "sentiment"}:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m formwatch", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--as-of", type=date.fromisoformat, default=RunParams().as_of)
    parser.add_argument("--lookback-days", default=None)
    parser.add_argument("--min-score", default=None)
    parser.add_argument("--environment", default=None)
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {}
    if "params" in inspect.signature(fn).parameters:
        kwargs["params"] = RunParams.from_text(args.as_of, args.lookback_days, args.min_score, args.environment)
    result = fn(spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
