"""Run one job from the command line and write its result.

    python -m usagelens list
    python -m usagelens run dashboard_by_user /data/usage /data/reports/dashboard_by_user
    python -m usagelens run weekly_digest /data/usage /out --set as_of="2025-12-22 08:00:00"
    python -m usagelens run tool_effectiveness /data/usage /out --log csv /data/exports/log.csv
    spark-submit --py-files usagelens.zip usagelens/__main__.py run weekly_digest /data/usage /out

The output folder must not exist yet; the result is written as Parquet (or CSV with
``--format csv``). Without an output folder, the first rows are printed. ``--set`` gives a job's
own parameters other values, and ``--log`` reads the log from another place than the data folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from usagelens.plans import jobs


def _jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_")
            and fn.__module__ == jobs.__name__ and name != "entries"
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
            and inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="usagelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding usage_log.parquet and the other tables")
    run.add_argument("output", nargs="?", help="new folder for the result")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without an output")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="values",
                     help="a parameter of the job, such as as_of; may be repeated")
    run.add_argument("--log", nargs=2, metavar=("KIND", "LOCATION"),
                     help="source of the log: parquet, csv or stored and a path, or jdbc and a table")
    run.add_argument("--log-url", help="the database that holds the table of --log jdbc")
    args = parser.parse_args(argv)

    available = _jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0]}" if doc else name)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    own = list(inspect.signature(available[args.job]).parameters)[2:]
    values = dict(v.partition("=")[::2] for v in args.values)
    if unknown := sorted(set(values) - set(own)):
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}; it has: {', '.join(own) or 'none'}")

    from usagelens.session import build_session
    from usagelens.sources.tables import log_source

    spark = build_session()
    with log_source(spark, *(args.log or (None, None)), args.log_url):
        return _write(available[args.job](spark, args.data_dir, **values), args)


def _write(result, args) -> int:
    from usagelens.sources.files import write_csv, write_snapshot

    if args.output is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.output)
    else:
        write_snapshot(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
