"""Command line: run a batch query or start a job.

    python -m shopflow query NAME --root LANDING --out OUTPUT [--day yyyy-MM-dd]
    python -m shopflow backfill --topic PATH --table PATH [--rejects PATH]
    python -m shopflow merge-orders --snapshot PATH --entries PATH --out PATH
    python -m shopflow order-history --orders PATH_OR_JDBC_URL --entries PATH --table PATH
    python -m shopflow stream {dau,alerts,collector,cdc,sales,visits} --source SOURCE --out PATH [--drain]

A topic's SOURCE is its landed folder or kafka://host:port/topic. Queries write their result as Parquet to --out. Streaming jobs run until
stopped, or with --drain until everything that has landed is processed.
"""

from __future__ import annotations

import argparse
import inspect

from shopflow.plans import accounts, activity, alerts, collector, logs, orders, tokens
from shopflow.session import build_session
from shopflow.sources import read_jdbc_table

BATCH_MODULES = [logs, activity, alerts, orders, collector, tokens, accounts]


def batch_queries() -> dict:
    """Named batch queries: public functions of the plan modules taking (spark, root, ...)."""
    found = {}
    for module in BATCH_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named batch query and write it as Parquet")
    q.add_argument("name", choices=sorted(batch_queries()))
    q.add_argument("--root", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--day")
    b = sub.add_parser("backfill", help="rebuild the daily table for the days a launch topic covers")
    b.add_argument("--topic", required=True)
    b.add_argument("--table", required=True)
    b.add_argument("--rejects")
    c = sub.add_parser("compact", help="store each device and day of a daily table once; stop its writers first")
    c.add_argument("--table", required=True)
    c.add_argument("--since", help="first day to compact, yyyy-MM-dd")
    r = sub.add_parser("report", help="write the activity report of a stored daily table")
    r.add_argument("--table", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--day")
    m = sub.add_parser("merge-orders", help="apply the change log to the order snapshot")
    m.add_argument("--snapshot", required=True)
    m.add_argument("--entries", required=True)
    m.add_argument("--out", required=True)
    h = sub.add_parser("order-history", help="store every version of each order as a new load of a table")
    h.add_argument("--orders", required=True, help="landed orders table, or the database's JDBC URL")
    h.add_argument("--entries", required=True)
    h.add_argument("--table", required=True)
    s = sub.add_parser("stream", help="start a streaming job")
    s.add_argument("job", choices=["dau", "alerts", "collector", "cdc", "sales", "visits"])
    s.add_argument("--source", required=True)
    s.add_argument("--events", help="visits: the event topic; --source is the launch topic")
    s.add_argument("--out", required=True)
    s.add_argument("--after", nargs=2, metavar=("LOG_FILE", "LOG_POS"), help="cdc, sales: start after this log position")
    s.add_argument("--drain", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)
    if args.command == "stream" and args.job == "visits" and not args.events:
        parser.error("visits needs --events")

    spark = build_session()
    if args.command == "query":
        fn = batch_queries()[args.name]
        extra = {"day": args.day} if args.day and "day" in inspect.signature(fn).parameters else {}
        fn(spark, args.root, **extra).write.mode("overwrite").parquet(args.out)
    elif args.command == "backfill":
        from shopflow.sinks.dau_table import backfill_from_topic
        backfill_from_topic(spark, args.topic, args.table, args.rejects)
    elif args.command == "compact":
        from shopflow.sinks.dau_table import compact
        compact(spark, args.table, args.since)
    elif args.command == "report":
        activity.report_from_table(spark, args.table, args.day).write.mode("overwrite").parquet(args.out)
    elif args.command == "merge-orders":
        orders.write_merged_orders(spark, args.snapshot, args.entries, args.out)
    elif args.command == "order-history":
        from_database = args.orders.startswith("jdbc:")
        snapshot = read_jdbc_table(spark, args.orders, "order_info", "id") if from_database else spark.read.parquet(args.orders)
        orders.write_order_history(spark, snapshot, args.entries, args.table)
    else:
        from shopflow.streaming import alerts as alert_jobs
        from shopflow.streaming import cdc as cdc_jobs
        from shopflow.streaming import collector as collector_jobs
        from shopflow.streaming import dau as dau_jobs
        from shopflow.streaming import sales as sales_jobs
        from shopflow.streaming import visits as visit_jobs
        trigger = {"availableNow": True} if args.drain else None
        after = (args.after[0], int(args.after[1])) if args.after else None
        if args.job == "dau":
            queries = dau_jobs.daily_table_job(spark, args.source, args.out, trigger)
        elif args.job == "alerts":
            queries = alert_jobs.alert_job(spark, args.source, args.out, trigger)
        elif args.job == "collector":
            queries = collector_jobs.collector_job(spark, args.source, args.out, trigger)
        elif args.job == "sales":
            queries = [sales_jobs.sales_job(spark, args.source, args.out, f"{args.out}/_checkpoint", trigger=trigger, after=after)]
        elif args.job == "visits":
            queries = visit_jobs.visit_job(spark, args.source, args.events, args.out, trigger)
        else:
            queries = [cdc_jobs.capture_job(spark, args.source, args.out, f"{args.out}/_checkpoint", trigger=trigger, after=after)]
        for query in queries:
            query.awaitTermination()


if __name__ == "__main__":
    main()
