"""Command line: run the warehouse from a scheduler (``spark-submit``).

    python -m dimsmith run-day  --source DIR --root DIR --date 2022-10-01
    python -m dimsmith restate  --source DIR --root DIR --date 2022-09-29
    python -m dimsmith backfill --source DIR --root DIR [--from D] [--to D]
    python -m dimsmith land     --source DIR --curated DIR

``--source`` holds the raw tables, ``--root`` the warehouse (dimensions, fact,
job log), ``--curated`` the landed extracts. Running a date again resumes it:
finished jobs are skipped. Restating a date undoes it and every later one, then
loads them again.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from dimsmith.plans.warehouse import Warehouse
from dimsmith.session import build_session
from dimsmith.sources.landing import land_snapshots
from dimsmith.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dimsmith")
    sub = parser.add_subparsers(dest="command", required=True)
    day = sub.add_parser("run-day", help="load the dimensions, then the fact, of one business date")
    day.add_argument("--date", required=True, type=_dt.date.fromisoformat)
    again = sub.add_parser("restate", help="run one business date and every later one again")
    again.add_argument("--date", required=True, type=_dt.date.fromisoformat)
    fill = sub.add_parser("backfill", help="load every extract date in order")
    fill.add_argument("--from", dest="start", type=_dt.date.fromisoformat)
    fill.add_argument("--to", dest="stop", type=_dt.date.fromisoformat)
    for p in (day, again, fill):
        p.add_argument("--source", required=True)
        p.add_argument("--root", required=True)
        p.add_argument("--layout", default="columns", choices=["columns", "rows"])
    land = sub.add_parser("land", help="land the raw extracts into date-partitioned curated tables")
    land.add_argument("--source", required=True)
    land.add_argument("--curated", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app=f"dimsmith-{args.command}")
    tables = Tables(spark, args.source)
    if args.command == "land":
        land_snapshots(tables, args.curated).orderBy("tbl_nm", "snap_dt").show(200, truncate=False)
        return
    wh = Warehouse(spark, tables, args.root)
    if args.command == "run-day":
        wh.run_day(args.date, layouts=(args.layout,))
    elif args.command == "restate":
        wh.restate(args.date, layouts=(args.layout,))
    else:
        days = [d for d in tables.snap_dates() if (not args.start or d >= args.start) and (not args.stop or d <= args.stop)]
        wh.backfill(days, layouts=(args.layout,))


if __name__ == "__main__":
    main()
