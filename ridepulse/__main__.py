"""Command line: ``python -m ridepulse <job> ...`` (or through ``spark-submit``).

Jobs::

    load-zones  GEOJSON ZONE_TABLE
    backfill    TRIPS ZONES HISTORY
    export      TRIPS OUT [--rows N]
    export-results TRIPS OUT
    scan-csv    CSV OUT
    ingest      SOURCE OUTPUT CHECKPOINT [--follow] [source options]
    live        SOURCE ZONES OUTPUT CHECKPOINT [--size 1h] [--slide 30m] [--delay 10s] [--available-now]
                [--feeds] [--alert-at DOLLARS] [source options]
    leaderboard LIVE_OUTPUT OUT [--n N]
    map-report  HISTORY OUT [--start T] [--end T]
    report      NAME TABLES OUT [--n N] [--start T] [--end T] [--period P] [--threshold X]
                (any table report of ridepulse.plans.catalog)

Source options: ``--format kafka``, ``--option name=value`` (repeatable) and
``--batch-limit N`` files or offsets in each micro-batch.
"""

from __future__ import annotations

import argparse

from ridepulse.plans import catalog, jobs
from ridepulse.schema import TOP_N
from ridepulse.session import build_session


# Jobs that take only paths, with the names of these.
REPAIRS = {
    "restamp": ("history", "zones"),
    "summarise": ("history", "summaries"),
    "replay-quarantine": ("quarantine", "rides", "rest"),
    "remove-resends": ("trips", "clean", "removed"),
    "correct-late": ("live_output", "out"),
}


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--batch-limit", type=int)


def _source_options(args: argparse.Namespace) -> dict:
    options = dict(option.split("=", 1) for option in args.option)
    return {"fmt": args.format, "options": options, "max_per_trigger": args.batch_limit}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridepulse")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("load-zones")
    p.add_argument("geojson")
    p.add_argument("zone_table")
    p = sub.add_parser("backfill")
    p.add_argument("trips")
    p.add_argument("zones")
    p.add_argument("history")
    p = sub.add_parser("export")
    p.add_argument("trips")
    p.add_argument("out")
    p.add_argument("--rows", type=int)
    p = sub.add_parser("export-results")
    p.add_argument("trips")
    p.add_argument("out")
    p = sub.add_parser("scan-csv")
    p.add_argument("csv")
    p.add_argument("out")
    p = sub.add_parser("ingest")
    p.add_argument("source")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("--follow", action="store_true", help="keep running instead of stopping at the end")
    _add_source_options(p)
    p = sub.add_parser("live")
    p.add_argument("source")
    p.add_argument("zones")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("--size", default="1 hour")
    p.add_argument("--slide", default="30 minutes")
    p.add_argument("--delay", default="10 seconds")
    p.add_argument("--available-now", action="store_true")
    p.add_argument("--feeds", action="store_true", help="also write closed windows, hourly best zones and keyed messages")
    p.add_argument("--keep-late", action="store_true", help="keep rides dropped as late, for correct-late")
    p.add_argument("--alert-at", type=float, help="also write an alert when a window total reaches this")
    _add_source_options(p)
    p = sub.add_parser("leaderboard")
    p.add_argument("live_output")
    p.add_argument("out")
    p.add_argument("--n", type=int, default=TOP_N)
    p = sub.add_parser("map-report")
    p.add_argument("history")
    p.add_argument("out")
    p.add_argument("--start")
    p.add_argument("--end")
    for name, paths in REPAIRS.items():
        p = sub.add_parser(name)
        for path in paths:
            p.add_argument(path)
    p = sub.add_parser("outlook")
    p.add_argument("trips")
    p.add_argument("out")
    p.add_argument("--k", type=int, default=8, help="rides to look ahead")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("tables")
    p.add_argument("out")
    p.add_argument("--master")
    p.add_argument("--n", type=int)
    p.add_argument("--start")
    p.add_argument("--end")
    p.add_argument("--period")
    p.add_argument("--threshold", type=float)
    args = parser.parse_args(argv)

    spark = build_session(master=getattr(args, "master", None))
    if args.job == "load-zones":
        jobs.load_zones(spark, args.geojson, args.zone_table)
    elif args.job == "backfill":
        jobs.backfill_history(spark, args.trips, args.zones, args.history)
    elif args.job == "export":
        jobs.export_rides(spark, args.trips, args.out, rows=args.rows)
    elif args.job == "export-results":
        jobs.export_results(spark, args.trips, args.out)
    elif args.job == "scan-csv":
        jobs.scan_ride_csv(spark, args.csv, args.out)
    elif args.job == "ingest":
        jobs.ingest_messages(
            spark, args.source, args.output, args.checkpoint, available_now=not args.follow, **_source_options(args)
        ).awaitTermination()
    elif args.job == "live":
        jobs.run_live(
            spark, args.source, args.zones, args.output, args.checkpoint,
            size=args.size, slide=args.slide, delay=args.delay, available_now=args.available_now,
            closed_windows=args.feeds, hourly_best=args.feeds, publish=args.feeds, spike_threshold=args.alert_at, keep_late=args.keep_late,
            **_source_options(args),
        ).awaitTermination()
    elif args.job == "leaderboard":
        jobs.leaderboard(spark, args.live_output, args.n).write.mode("overwrite").parquet(args.out)
    elif args.job == "map-report":
        jobs.map_report(spark, args.history, args.start, args.end).write.mode("overwrite").parquet(args.out)
    elif args.job in REPAIRS:
        repair = {
            "restamp": jobs.restamp_history,
            "summarise": jobs.summarise_history,
            "replay-quarantine": jobs.replay_quarantine,
            "remove-resends": jobs.remove_resends,
            "correct-late": jobs.correct_late_tips,
        }[args.job]
        repair(spark, *[getattr(args, path) for path in REPAIRS[args.job]])
    elif args.job == "outlook":
        jobs.tip_outlook(spark, args.trips, args.k).write.mode("overwrite").parquet(args.out)
    elif args.job == "report":
        names = ("n", "start", "end", "period", "threshold")
        given = {name: getattr(args, name) for name in names if getattr(args, name) is not None}
        getattr(catalog, args.name.replace("-", "_"))(spark, args.tables, **given).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
