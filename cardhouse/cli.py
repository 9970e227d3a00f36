"""Load a card-transaction warehouse and report fraud."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from cardhouse.fraud.rules import Thresholds
from cardhouse.plans.nightly import NightlyJob, create_warehouse
from cardhouse.plans.report import publish_report, rebuild_report
from cardhouse.session import build_session
from cardhouse.sources.database import JdbcSource, SnapshotSource
from cardhouse.sources.drop import DropFolder
from cardhouse.sources.tables import Tables
from cardhouse.warehouse.cleanup import clean_up, unused_folders
from cardhouse.warehouse.status import get_load_status, get_table_sizes
from cardhouse.warehouse.store import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardhouse").setLevel(logging.INFO)
    args.command(Warehouse(build_session(), args.warehouse, args.base), args)


def _create_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables that do not exist yet."""
    create_warehouse(warehouse)


def _run_nightly(warehouse: Warehouse, args: Namespace) -> None:
    """Load all pending files and the source's changes, and add to the report."""
    _build_job(warehouse, args).run(args.date)
    if not args.keep_staging:
        clean_up(warehouse)


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Make one nightly run for each date that is waiting in the drop."""
    _build_job(warehouse, args).catch_up()
    if not args.keep_staging:
        clean_up(warehouse)


def _clean_up(warehouse: Warehouse, args: Namespace) -> None:
    """Empty staging, and count and list the replaced data that earlier runs have left."""
    clean_up(warehouse).show(truncate=False)
    for folder in unused_folders(warehouse):
        print(f"unused: {folder}")


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Write the report of one date again."""
    publish_report(warehouse, args.date, _thresholds(args))


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Write the report of all dates again."""
    rebuild_report(warehouse, _thresholds(args))


def _show_status(warehouse: Warehouse, args: Namespace) -> None:
    """Show the load marks and the sizes of the tables."""
    get_load_status(warehouse).orderBy("table_name").show(truncate=False)
    get_table_sizes(warehouse).show(truncate=False)


def _build_job(warehouse: Warehouse, args: Namespace) -> NightlyJob:
    spark = warehouse.spark
    if args.source_dir:
        source = SnapshotSource(Tables.in_folder(spark, args.source_dir))
    else:
        source = JdbcSource(spark, **json.loads(args.source_jdbc.read_text()))
    drop_folder = DropFolder(spark, args.drop, args.archive)
    return NightlyJob(warehouse, drop_folder, source, _thresholds(args))


def _thresholds(args: Namespace) -> Thresholds:
    return Thresholds(
        **{field.name: getattr(args, field.name) for field in fields(Thresholds)}
    )


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    common.add_argument(
        "--base", help="a read-only folder of tables that the warehouse continues"
    )

    inputs = ArgumentParser(add_help=False)
    inputs.add_argument(
        "--drop", required=True, help="the folder into which branches deliver"
    )
    inputs.add_argument("--archive", help="the folder to which loaded files move")
    inputs.add_argument(
        "--keep-staging", action="store_true", help="do not clean up afterwards"
    )
    source = inputs.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source-dir", help="a folder with src_<table>.parquet exports"
    )
    source.add_argument(
        "--source-jdbc", type=Path, help="a JSON file with the database's url"
    )

    run_date = ArgumentParser(add_help=False)
    run_date.add_argument(
        "--date", required=True, type=date.fromisoformat, help="as YYYY-MM-DD"
    )

    thresholds = ArgumentParser(add_help=False)
    for field in fields(Thresholds):
        flag = f"--{field.name.replace('_', '-')}"
        thresholds.add_argument(
            flag, type=int, default=field.default, help="default: %(default)s"
        )

    parser = ArgumentParser(prog="cardhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: ArgumentParser) -> None:
        subparser = subparsers.add_parser(
            name, parents=[common, *parents], help=handler.__doc__
        )
        subparser.set_defaults(command=handler)

    add_command("create", _create_tables)
    add_command("nightly", _run_nightly, inputs, run_date, thresholds)
    add_command("catch-up", _catch_up, inputs, thresholds)
    add_command("report", _report, run_date, thresholds)
    add_command("backfill", _backfill, thresholds)
    add_command("clean-up", _clean_up)
    add_command("status", _show_status)
    return parser
