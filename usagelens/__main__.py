"""Run one job from the command line: ``python -m usagelens JOB LOCATION [--store PATH] [--out PATH]``.

Jobs are the functions of ``usagelens.plans`` that take a session and the
location of the landed tables. Jobs that keep tables keep them under ``--store``;
reports read them there. Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from usagelens.plans import customers, history, models, reports, runs, streams
from usagelens.session import build_session


def jobs() -> dict:
    found = {}
    for module in (models, reports, customers, history, runs, streams):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__:
                params = list(inspect.signature(fn).parameters.values())
                if [p.name for p in params[:2]] == ["spark", "location"] and all(
                        p.default is not inspect.Parameter.empty for p in params[2:]):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="usagelens", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("location", help="folder holding <table>.parquet for the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--store", help="folder of the tables that the job keeps; for a report, the store to read")
    parser.add_argument("--as-of", dest="as_of", help="snapshot date, for jobs that take one")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"usagelens-{args.job}", master=args.master)
    job = available[args.job]
    accepted = inspect.signature(job).parameters
    kwargs = {name: value for name, value in (("as_of", args.as_of), ("store", args.store)) if value and name in accepted}
    if args.store and "store" not in accepted:
        spark.conf.set("usagelens.store", args.store)
    result = job(spark, args.location, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
