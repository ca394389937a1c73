"""The command line. Each command prints a summary; the exit status is 1 if it found a failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimloom.audit.history import claims_as_of
from claimloom.catalog import QUERIES
from claimloom.cleaning.cleaners import STANDARD_COLD_CHAIN_BRANDS
from claimloom.dashboard.selection import Selection
from claimloom.plans import changes, etl, feeds, publish
from claimloom.plans.changes import Stamp
from claimloom.plans.load import FAILED, LoadPolicy
from claimloom.schema import TABLES
from claimloom.session import build_session
from claimloom.sources.csv_files import read_raw_csv
from claimloom.sources.folders import read_raw_tables
from claimloom.sources.store import Change, TableStore
from claimloom.sources.warehouse import Warehouse, init_warehouse, read_table
from claimloom.streaming.jobs import JOBS, Pace, start_job
from claimloom.validation.delivery import check_delivery

Command = Callable[[SparkSession, Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    failed = args.command(SparkSession.getActiveSession() or build_session(), args)
    return 1 if failed else 0


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create an empty warehouse, or reset one."""
    init_warehouse(spark, args.warehouse)


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Write everything that is wrong with a delivery, without loading it."""
    stored = Warehouse(spark, args.warehouse).tables()
    findings = check_delivery(read_raw_tables(spark, args.files), stored)
    store = TableStore(spark, args.out)
    store.apply(*(Change(name, rows) for name, rows in findings.items()))
    counts = {name: store.count(name) for name in findings}
    for name, count in counts.items():
        print(f"{name}: {count}")
    return any(counts.values())


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Clean, validate and upsert a delivery."""
    job = etl.rebuild_warehouse if args.rebuild else etl.run_etl
    policy = LoadPolicy(args.quarantine, args.cold_chain_brands, dict(args.date_format))
    report = job(spark, args.files, args.warehouse, Stamp(args.at, args.by), policy)
    _print_rows(report.drop("loaded_at"))
    return not report.filter(report.status == FAILED).isEmpty()


def _delete(spark: SparkSession, args: Namespace) -> bool:
    """Delete the claims listed in the claim_id column of a CSV file."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = read_raw_csv(spark, args.requests)
    outcomes = changes.delete_claims(warehouse, requests, Stamp(args.at, args.by))
    _print_rows(outcomes.groupBy("outcome").count())
    return not outcomes.filter("outcome = 'refused'").isEmpty()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table into well-sized files, and list the folders that are no longer read."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact(TABLES[args.table])
    print(*warehouse.unused_folders(), sep="\n")


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write the eleven warehouse reports."""
    _print_rows(publish.publish_reports(spark, args.warehouse, args.out))


def _feeds(spark: SparkSession, args: Namespace) -> None:
    """Write each manufacturer's feed, with tokens made from the secret in a file."""
    secret = Path(args.secret_file).read_text().strip()
    written = feeds.export_manufacturer_feeds(spark, args.warehouse, secret, args.out)
    _print_rows(written.groupBy("manufacturer").count())


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's datasets from a delivery."""
    selection = Selection(
        args.years, args.therapy_areas, args.payer_types, args.statuses
    )
    _print_rows(publish.refresh_dashboard(spark, args.files, selection, args.out))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a warehouse, a delivery or a folder of Parquet tables."""
    query = QUERIES[args.name]
    writes_more = "out_dir" in inspect.signature(query).parameters
    rows = query(spark, args.data, **({"out_dir": args.out} if writes_more else {}))
    _print_rows(TableStore(spark, args.out).save(args.name, rows) if args.out else rows)


def _as_of(spark: SparkSession, args: Namespace) -> None:
    """Write the claims table as it stood at a past moment."""
    past = claims_as_of(Warehouse(spark, args.warehouse).tables(), args.moment)
    _print_rows(TableStore(spark, args.out).save("claims_as_of", past))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the Parquet files that appear in a feed folder."""
    pace = Pace(args.every, state_partitions=args.state_partitions)
    start_job(
        spark, args.job, args.feed, args.warehouse, args.out, pace
    ).awaitTermination()


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a table in a warehouse or an output folder."""
    _print_rows(read_table(spark, args.folder, args.table))


def _print_rows(rows: DataFrame) -> None:
    rows.show(50, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="claimloom", description="Pharmacy claims jobs on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str, **options) -> ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, **options
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    stamped = ArgumentParser(add_help=False)
    stamped.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="time of the change (default: now, in UTC)",
    )
    stamped.add_argument("--by", default=Stamp.by, help="user named in the audit log")

    add(_init, "warehouse")
    add(_check, "files", "warehouse", "out")

    load = add(_load, "files", "warehouse", parents=[stamped])
    load.add_argument(
        "--rebuild", action="store_true", help="create or reset the warehouse first"
    )
    load.add_argument(
        "--quarantine", action="store_true", help="set faulty rows aside and go on"
    )
    load.add_argument(
        "--cold-chain-brands", nargs="*", default=STANDARD_COLD_CHAIN_BRANDS
    )
    load.add_argument(
        "--date-format",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FORMAT"),
        help="such as: claims MM/DD/YYYY",
    )

    add(_delete, "requests", "warehouse", parents=[stamped])
    add(_compact, "warehouse").add_argument("table", choices=TABLES)
    add(_reports, "warehouse", "out")
    add(_feeds, "warehouse", "secret_file", "out")

    dashboard = add(_dashboard, "files", "out")
    dashboard.add_argument("--years", nargs="*", type=int)
    for facet in ("--therapy-areas", "--payer-types", "--statuses"):
        dashboard.add_argument(facet, nargs="*")

    listing = (
        f"  {name}: {inspect.getdoc(q).splitlines()[0]}" for name, q in QUERIES.items()
    )
    query = add(
        _query,
        epilog="\n".join(["queries:", *listing]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data")
    query.add_argument(
        "--out", help="folder for the whole result, and any model or summary"
    )

    add(_as_of, "warehouse", "out").add_argument("moment", type=datetime.fromisoformat)

    stream = add(_stream, "feed", "warehouse")
    stream.add_argument(
        "out", nargs="?", help="not for audited_claims, which fills the warehouse"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="for the trend and the ledger"
    )
    stream.add_argument("--job", choices=JOBS, required=True)
    stream.add_argument(
        "--every", help='such as "5 minutes" (default: stop when caught up)'
    )

    add(_show, "folder", "table")
    return parser
