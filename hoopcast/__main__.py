"""Command line: run one named report or job over a folder of landed feeds.

    python -m hoopcast list
    python -m hoopcast <name> <feed_dir> [--set OPTION=VALUE ...] [--out PATH]
                       [--show N] [--master local[*]]

With ``--out`` the result is written as Parquet; otherwise ``--show`` rows
are printed. ``--set`` gives one of the job's own options, such as
``as_of_date=2026-01-20`` or ``store_dir=/data/store``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from hoopcast import queries
from hoopcast.session import build_session


def runnable() -> dict:
    """Public functions of ``queries`` taking (spark, feed_dir)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "feed_dir"]:
            out[name] = fn
    return out


def job_options(job, settings: list[str]) -> dict:
    """``OPTION=VALUE`` texts as arguments of ``job``; dates are yyyy-MM-dd."""
    known = inspect.signature(job).parameters
    options = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in list(known)[2:]:
            raise ValueError(f"{job.__name__} has no option {name!r}")
        is_date = "dt.date" in str(known[name].annotation)
        options[name] = dt.date.fromisoformat(value) if is_date else value
    return options


def main(argv: list[str] | None = None) -> int:
    jobs = runnable()
    parser = argparse.ArgumentParser(prog="hoopcast", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="report or job name, or 'list'")
    parser.add_argument("feed_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.name == "list":
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines() or [""]
            print(f"{name:32s} {summary[0]}")
        return 0
    if args.name not in jobs or not args.feed_dir:
        parser.error("give a name from 'list' and a feed folder")
    options = job_options(jobs[args.name], args.set)
    spark = build_session(args.master)
    df = jobs[args.name](spark, args.feed_dir, **options)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
