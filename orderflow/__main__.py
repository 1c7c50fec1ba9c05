"""Command line for the daily jobs.

    python -m orderflow load    --tables DIR --table NAME [--date YYYY-MM-DD] [--location PATH]
    python -m orderflow reload  --tables DIR --table NAME [--date YYYY-MM-DD] [--location PATH]
    python -m orderflow export  --tables DIR --out PATH [--date YYYY-MM-DD]
    python -m orderflow from-files --landing PATH --table NAME [--date ...] [--dialect plain|quoted]
    python -m orderflow daily --table NAME [--date ...] [--location PATH] --shop_orders PATH
                              --order_items PATH ... (one path for each of the seven inputs)
    python -m orderflow create-table --table NAME [--location PATH]
    python -m orderflow stream JOB --landing PATH --out PATH --checkpoint PATH
                               [--format text|parquet] [--once]

``stream`` runs one of the streaming jobs (ingest, order-status, daily-purchases,
seller-totals) over a landing folder; ``--once`` processes what has landed and
stops, otherwise it keeps running with a 30-second trigger.

``--tables`` is a folder with ``<table>.parquet`` per input table; ``--landing``
is a folder of landed CSV extract files. The session comes from
``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse

from orderflow.operators.quality import enforce_required
from orderflow.plans import ingest, loads
from orderflow.schemas import EXTRACT_TABLES, REQUIRED_FACT_COLUMNS
from orderflow.session import build_session
from orderflow.sinks.tables import append_table, create_partitioned_table
from orderflow.sources.lines import read_landed_files
from orderflow.streaming import extracts

STREAM_JOBS = {
    "ingest": extracts.start_extract_ingest,
    "order-status": extracts.start_order_status_latest,
    "daily-purchases": extracts.start_daily_purchases,
    "seller-totals": extracts.start_seller_item_totals,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderflow")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "reload"):
        p = sub.add_parser(name, help=f"{name} the order fact for one partition date")
        p.add_argument("--tables", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--date")
        p.add_argument("--location")
    p = sub.add_parser("export", help="stage the order fact as header-led CSV files")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--date")
    p = sub.add_parser("from-files", help="build and append the fact from landed CSV files")
    p.add_argument("--landing", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--date")
    p.add_argument("--location")
    p.add_argument("--dialect", default="plain", choices=["plain", "quoted"])
    p = sub.add_parser("daily", help="build, stage and load the fact from seven CSV paths")
    p.add_argument("--table", required=True)
    p.add_argument("--date")
    p.add_argument("--location")
    for name in EXTRACT_TABLES.values():
        p.add_argument(f"--{name}", required=True, help="CSV file or folder")
    p = sub.add_parser("create-table", help="create the empty partitioned fact table")
    p.add_argument("--table", required=True)
    p.add_argument("--location")
    p = sub.add_parser("stream", help="run a streaming job over a landing folder")
    p.add_argument("job", choices=sorted(STREAM_JOBS))
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--format", default="text", choices=["text", "parquet"])
    p.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "load":
        rows = loads.load_order_fact(spark, args.tables, args.date, args.table, args.location)
        print(f"partition {args.date or 'today'} of {args.table}: {rows.count()} rows")
    elif args.command == "reload":
        loads.reload_fact_partition(spark, args.tables, [args.date], args.table, args.location)
        print(f"partition {args.date or 'today'} of {args.table} replaced")
    elif args.command == "export":
        loads.export_fact_csv(spark, args.tables, args.out, args.date)
        print(f"fact written to {args.out}")
    elif args.command == "daily":
        paths = {name: getattr(args, name) for name in EXTRACT_TABLES.values()}
        rows = loads.run_daily_ingest(spark, paths, args.table, args.date, args.location)
        print(f"{args.table}: {rows.count()} rows")
    elif args.command == "create-table":
        create_partitioned_table(spark, args.table, args.location)
        print(f"{args.table} is there")
    elif args.command == "stream":
        query = STREAM_JOBS[args.job](spark, args.landing, args.out, args.checkpoint,
                                      available_now=args.once, source_format=args.format)
        query.awaitTermination()
        print(f"stream {args.job} stopped")
    else:
        lines = read_landed_files(spark, args.landing, root=args.landing)
        fact = ingest.order_fact_from_lines(spark, {"extract_lines": lines}, args.date,
                                            dialect=args.dialect)
        batch = enforce_required(fact, REQUIRED_FACT_COLUMNS)
        append_table(batch, args.table, args.location)
        print(f"fact from {args.landing} appended to {args.table}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
