"""Command line: run the warehouse jobs against a folder of exports.

    python -m emporium build <exports> [--csv] [--calendar 2016-01-01:2018-12-31]
    python -m emporium query <exports> <query name> [--limit 20]
    python -m emporium explain <exports> <query name>
    python -m emporium validate|rebuild|monitor <warehouse>

On a cluster, submit this file with ``spark-submit --py-files emporium.zip
emporium/__main__.py build <exports>``.

``build`` runs the full build into a new warehouse under the shared folder
(``spark.checkpoint.dir``) and prints the validation report and the samples;
it exits with status 1 when an assertion fails.  ``query`` runs one named query;
``explain`` prints its formatted physical plan (scans, pushed filters, exchanges).

The last three take the folder of a warehouse that an earlier run stored.
``validate`` prints the validation report and the assertions and writes nothing;
``rebuild`` replaces the star schema from stored staging; ``monitor`` prints the
tables' sizes and the state of each layer.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from emporium.session import build_session


def _calendar(text: str) -> tuple[dt.date, dt.date]:
    start, end = text.split(":")
    return dt.date.fromisoformat(start), dt.date.fromisoformat(end)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="emporium")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="full build: exports -> staging -> star schema -> views -> checks")
    build.add_argument("exports")
    build.add_argument("--csv", action="store_true", help="exports are CSV files with a header")
    build.add_argument("--calendar", type=_calendar, default=None, help="report calendar as START:END")
    query = sub.add_parser("query", help="run one named query")
    query.add_argument("exports")
    query.add_argument("name")
    query.add_argument("--limit", type=int, default=20)
    explain = sub.add_parser("explain", help="print the formatted physical plan of one named query")
    explain.add_argument("exports")
    explain.add_argument("name")
    for name, text in (("validate", "check a stored warehouse"), ("rebuild", "rebuild the star schema from stored staging"),
                       ("monitor", "sizes of a stored warehouse's tables and layers")):
        sub.add_parser(name, help=text).add_argument("warehouse")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "build":
        from emporium.plans import jobs, quality
        from emporium.plans.dimensions import DEFAULT_CALENDAR

        result = jobs.full_build(spark, args.exports, calendar=args.calendar or DEFAULT_CALENDAR,
                                 fmt="csv" if args.csv else "parquet")
        result.report.show(50, truncate=False)
        for name, sample in result.samples.items():
            print(name)
            sample.show(truncate=False)
        checks = quality.assertions(result.warehouse)
        checks.show(30, truncate=False)
        print(f"warehouse: {result.warehouse.root}")
        return 0 if quality.suite_passed(checks) else 1

    if args.command in ("validate", "rebuild", "monitor"):
        from emporium.plans import jobs, quality
        from emporium.plans.warehouse import Warehouse

        wh = Warehouse.open(spark, args.warehouse)
        if args.command == "rebuild":
            jobs.rebuild_from_staging(wh).show(50, truncate=False)
            return 0
        if args.command == "monitor":
            quality.table_sizes(wh).show(50, truncate=False)
            quality.layer_status(wh).show(50, truncate=False)
            return 0
        jobs.validate(wh).report.show(50, truncate=False)
        checks = quality.assertions(wh)
        checks.show(30, truncate=False)
        return 0 if quality.suite_passed(checks) else 1

    from emporium.plans import registry

    if args.name.startswith("_") or not hasattr(registry, args.name):
        parser.error(f"unknown query {args.name}")
    df = getattr(registry, args.name)(spark, args.exports)
    if args.command == "explain":
        df.explain("formatted")
    else:
        df.show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
