"""Load and maintain a warehouse, or run a built-in job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from nightmart.feeds import FEEDS
from nightmart.jobs.index import all_jobs
from nightmart.plans import maintenance, mart
from nightmart.plans.dashboard import publish_dashboard, read_dashboard
from nightmart.plans.imports import import_raw
from nightmart.plans.ingestion import rebuild_feed
from nightmart.plans.nightly import run_night
from nightmart.plans.repairs import replay_quarantine
from nightmart.plans.sales import build_sales_table
from nightmart.plans.star import IDEMPOTENT_MART, MART
from nightmart.session import build_session
from nightmart.sources.extract import ExtractReader
from nightmart.sources.locations import Location
from nightmart.sources.tables import PREVIEW_ROWS
from nightmart.warehouse import Warehouse

_FEEDS = {feed.name: feed for feed in FEEDS}
_MART = {table.name: table for table in MART}
_FEED_TABLE_NAMES = (
    "raw",
    "core",
    "bad_lines",
    "refused_rows",
    "unfit_rows",
    "repairs",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightmart").setLevel(logging.INFO)
    return options.command(options) or 0


def _night(options: Namespace) -> int:
    """Ingest the files for one load date, then build or refresh the mart. Exits with 1 if a feed failed."""
    result = run_night(
        _open_warehouse(options, may_be_new=True),
        options.landing,
        options.date,
        set_aside=options.set_aside,
        stop_after_raw=options.stop_after_raw,
        mart=IDEMPOTENT_MART if options.careful_merges else MART,
    )
    print(
        f"{result.load_date}: {result.status}",
        *result.failures,
        *result.tables,
        sep="\n",
    )
    return 1 if result.failures else 0


def _import_raw(options: Namespace) -> None:
    """Populate RAW and CORE from an extract's RAW tables to migrate from another system."""
    warehouse = _open_warehouse(options, may_be_new=True)
    for feed, result in import_raw(
        warehouse, ExtractReader(warehouse.spark, options.extract).raws(*FEEDS)
    ).items():
        print(f"{feed.name}: {result}")


def _status(options: Namespace) -> None:
    """Show row counts for each layer and the latest load status of each feed, without scanning any table."""
    warehouse = _open_warehouse(options)
    for tables in map(warehouse.feed, FEEDS):
        load = tables.loads.latest()
        load_status = f"{load['status']} on {load['load_date']}" if load else "none"
        print(
            f"{tables.feed.name}: {tables.raw.row_count():,} in RAW, {tables.core.row_count():,} in CORE,",
            f"{tables.unfit_rows.row_count():,} set aside, {tables.pending_rows():,} pending; last file {load_status}",
        )
    for size in mart.get_table_sizes(warehouse):
        print(f"{size.table_name}: {size.row_count:,} in the mart")


def _build_mart(options: Namespace) -> None:
    """Run a full rebuild of the mart from CORE."""
    warehouse = _open_warehouse(options)
    mart.build_mart(warehouse, warehouse.core())
    if warehouse.catalog:
        publish_dashboard(warehouse)


def _refresh_mart(options: Namespace) -> None:
    """Refresh the mart by merging in all of CORE."""
    warehouse = _open_warehouse(options)
    print(mart.refresh_mart(warehouse, warehouse.core()))


def _repair(options: Namespace) -> None:
    """Repair a drifted mart table to match a full rebuild, and show a sample of the changes."""
    warehouse = _open_warehouse(options)
    mart.repair_mart_table(warehouse, warehouse.core(), _MART[options.table]).show(
        PREVIEW_ROWS, truncate=False
    )


def _rebuild_feed(options: Namespace) -> None:
    """Truncate a feed's tables and re-ingest its files, quarantining invalid rows."""
    warehouse = _open_warehouse(options)
    landing_dirs = Location(warehouse.spark, options.landings).children()
    if not landing_dirs:
        raise FileNotFoundError(f"no landing folders in {options.landings}")
    rebuild_feed(
        warehouse,
        _FEEDS[options.feed],
        {date.fromisoformat(path.name): path for path in landing_dirs},
    )


def _replay_quarantine(options: Namespace) -> None:
    """Reprocess rows quarantined for number or date format errors into CORE."""
    for tables in map(_open_warehouse(options).feed, FEEDS):
        count_before = tables.core.row_count()
        replay_quarantine(tables)
        print(
            f"{tables.feed.name}: {tables.core.row_count() - count_before:,} rows recovered"
        )


def _retract(options: Namespace) -> None:
    """Roll back one load date in RAW, CORE and the mart."""
    mart_tables = IDEMPOTENT_MART if options.careful_merges else MART
    print(
        *maintenance.retract_night(_open_warehouse(options), options.date, mart_tables),
        sep="\n",
    )


def _compact(options: Namespace) -> None:
    """Compact the small files that nightly appends leave in CORE and the mart."""
    print(*maintenance.compact_warehouse(_open_warehouse(options)), sep="\n")


def _build_sales(options: Namespace) -> None:
    """Run a full rebuild of the denormalized sales table from CORE."""
    warehouse = _open_warehouse(options)
    print(f"sales: {build_sales_table(warehouse, warehouse.core()).row_count():,} rows")


def _preview(options: Namespace) -> None:
    """Show up to 100 arbitrary rows of a feed table or mart table."""
    warehouse = _open_warehouse(options)
    if options.name in _MART:
        table = mart.get_mart_table(warehouse, _MART[options.name])
    else:
        table = getattr(warehouse.feed(_FEEDS[options.name]), options.table)
    table.preview().show(PREVIEW_ROWS, truncate=False)


def _dashboard(options: Namespace) -> None:
    """Show the number of distinct purchasing customers per nation."""
    for row in read_dashboard(_open_warehouse(options)).toLocalIterator():
        print(row.customer_number, row.n_name, sep="\t")


def _superseded(options: Namespace) -> None:
    """List the directories of superseded tables for a retention job to delete."""
    for table_dir in _open_warehouse(options).superseded():
        print(table_dir)


def _jobs(_: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name}: {job.__doc__}")


def _job(options: Namespace) -> None:
    """Run a built-in job and preview its result or write it to Parquet."""
    result_df = all_jobs()[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(PREVIEW_ROWS, truncate=False)


def _open_warehouse(options: Namespace, may_be_new: bool = False) -> Warehouse:
    spark = build_session()
    if not (may_be_new or Warehouse(spark, options.warehouse).exists()):
        raise FileNotFoundError(f"no warehouse at {options.warehouse}")
    return Warehouse(spark, options.warehouse, options.catalog)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="nightmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], on_warehouse: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if on_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
            subparser.add_argument(
                "--catalog",
                help="register tables in CATALOG_raw, CATALOG_core and CATALOG_mart",
            )
        return subparser

    night = add_command("night", _night)
    night.add_argument(
        "--landing", required=True, help="the folder with the night's files"
    )
    today = datetime.now(timezone.utc).date()
    night.add_argument(
        "--date",
        type=date.fromisoformat,
        default=today,
        help="the load date; today in UTC by default",
    )
    night.add_argument(
        "--set-aside",
        action="store_true",
        help="quarantine unfit rows instead of being blocked",
    )
    night.add_argument(
        "--stop-after-raw",
        action="store_true",
        help="load the files and do nothing else",
    )
    night.add_argument(
        "--careful-merges",
        action="store_true",
        help="add unresolved fact rows once; let late lines in",
    )

    add_command("import-raw", _import_raw).add_argument(
        "extract", help="the folder with the extract's Parquet tables"
    )
    add_command("status", _status)
    add_command("build-mart", _build_mart)
    add_command("refresh-mart", _refresh_mart)
    add_command("repair", _repair).add_argument("table", choices=_MART)

    rebuild = add_command("rebuild-feed", _rebuild_feed)
    rebuild.add_argument("feed", choices=_FEEDS)
    rebuild.add_argument(
        "--landings", required=True, help="a folder of landing folders named YYYY-MM-DD"
    )

    add_command("replay-quarantine", _replay_quarantine)
    add_command("compact", _compact)
    add_command("build-sales", _build_sales)
    retract = add_command("retract", _retract)
    retract.add_argument(
        "date", type=date.fromisoformat, help="the load date to withdraw"
    )
    retract.add_argument(
        "--careful-merges",
        action="store_true",
        help="redo the later nights with careful merges",
    )

    preview = add_command("preview", _preview)
    preview.add_argument("name", choices=[*_FEEDS, *_MART])
    preview.add_argument(
        "--table",
        choices=_FEED_TABLE_NAMES,
        default="core",
        help="which of a feed's tables",
    )

    add_command("dashboard", _dashboard)
    add_command("superseded", _superseded)
    add_command("jobs", _jobs, on_warehouse=False)

    job = add_command("job", _job, on_warehouse=False)
    job.add_argument("name", choices=all_jobs(), metavar="NAME")
    job.add_argument(
        "data_dir",
        help="an extract's folder or, for reports, audits and models, a warehouse's root",
    )
    job.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser
