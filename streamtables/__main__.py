"""Command line: run a named job over a folder of landed tables.

    python -m streamtables list
    python -m streamtables run bank_balance /data/landed --show 20 --out /data/results/balances

The result is printed (``--show``) and, with ``--out``, written as Parquet to a
new folder.

    python -m streamtables serve /data/landing /data/landed --work hdfs:///shared/feed
    python -m streamtables stop --work hdfs:///shared/feed

``serve`` runs the feed service (see ``streamtables.streaming.service``) until
``stop`` is called for the same work folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from streamtables.jobs import JOBS
from streamtables.plans.tweets import read_terms
from streamtables.streaming import service


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamtables")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the job names")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="new folder for the result as Parquet")
    serve = commands.add_parser("serve", help="run the feed service until it is stopped")
    serve.add_argument("landing", help="folder (or glob) where message files land")
    serve.add_argument("tables_dir", help="folder holding the table of tracked terms")
    stop = commands.add_parser("stop", help="stop the feed service")
    for command in (serve, stop):
        command.add_argument("--work", required=True, help="the service's folder on shared storage")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"streamtables-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "serve":
        service.feed_service(spark, args.landing, read_terms(spark, args.tables_dir), args.work).serve()
        return 0
    if args.command == "stop":
        service.request_stop(spark, service.stop_folder(args.work))
        return 0
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
