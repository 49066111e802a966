"""Command-line interface for running jobs and reports manually or from a scheduler."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from ledgerdock.jobs.compaction import compact
from ledgerdock.jobs.daily import (
    RETRIES,
    RETRY_DELAY,
    Source,
    run_backfill,
    run_daily_ingest,
    run_with_retries,
)
from ledgerdock.jobs.export import export_transactions
from ledgerdock.jobs.landed import load_folder
from ledgerdock.jobs.mending import DATE_ORDERS, reprocess_quarantine
from ledgerdock.jobs.repair import repair_history
from ledgerdock.jobs.rewind import rewind_and_reload
from ledgerdock.jobs.settlement import settle_pending
from ledgerdock.operators.screening import valid_records
from ledgerdock.plans.registry import discover_queries
from ledgerdock.reports.quality import quality_report
from ledgerdock.schemas import ACCOUNTS, INGEST_RUNS, TRANSACTIONS
from ledgerdock.session import session_builder
from ledgerdock.sources.csv_files import Layout, read_csv
from ledgerdock.sources.gate import measure_sources, require_sources
from ledgerdock.sources.table import Table
from ledgerdock.sources.warehouse import Warehouse
from ledgerdock.streaming.loads import DailyIngest

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerdock").setLevel(logging.INFO)
    options.command(options)


def _cmd_check(options: Namespace) -> None:
    """Show the size of both sources and a transaction data quality report, without loading anything."""
    spark = _spark()
    require_sources(spark, options.transactions, options.accounts)
    measure_sources(
        spark,
        {TRANSACTIONS.name: options.transactions, ACCOUNTS.name: options.accounts},
    ).show()
    records = read_csv(spark, options.transactions, TRANSACTIONS, options.layout)
    quality_report(records, options.run_time).show(truncate=False)


def _cmd_ingest(options: Namespace) -> None:
    """Run the daily job, retrying after a failure."""
    sources = (
        Source(location, options.layout)
        for location in (options.transactions, options.accounts)
    )
    run_job = partial(
        run_daily_ingest,
        *sources,
        _get_warehouse(options),
        cap_mark=options.cap_mark,
        strict_accounts=options.strict,
    )
    run_with_retries(
        run_job,
        options.run_time,
        options.retries,
        timedelta(seconds=options.retry_delay),
    )


def _cmd_stream(options: Namespace) -> None:
    """Run the daily job on each delivery added to the two input folders since the last run."""
    warehouse = _get_warehouse(options)
    input_dirs = {TRANSACTIONS: options.transactions, ACCOUNTS: options.accounts}
    DailyIngest(warehouse, input_dirs, options.numbered, options.cap_mark).run(
        f"{warehouse.location}/progress/deliveries"
    )


def _cmd_landed(options: Namespace) -> None:
    """Load a folder of transaction files with differing headers, and reconcile record counts per file."""
    load_folder(options.transactions, _get_warehouse(options), options.run_time)


def _cmd_backfill(options: Namespace) -> None:
    """Backfill late-arriving transactions excluded by the high-water mark."""
    run_backfill(
        Source(options.transactions, options.layout),
        _get_warehouse(options),
        options.run_time,
    )


def _cmd_mend(options: Namespace) -> None:
    """Reprocess quarantined transactions whose errors have an unambiguous fix."""
    reprocess_quarantine(_get_warehouse(options), options.run_time, options.date_order)


def _cmd_rewind(options: Namespace) -> None:
    """Remove transactions at or after a given time and reload them from a source."""
    source = Source(options.transactions, options.layout)
    rewind_and_reload(
        source, _get_warehouse(options), options.to, options.run_time
    ).groupBy("outcome").count().show()


def _cmd_settle(options: Namespace) -> None:
    """Update pending transactions with the final status reported by a source."""
    records = read_csv(_spark(), options.transactions, TRANSACTIONS, options.layout)
    settled = settle_pending(
        valid_records(records, TRANSACTIONS), _get_warehouse(options)
    )
    logger.info("Settled %d transactions", settled.count())


def _cmd_adopt(options: Namespace) -> None:
    """Add existing Parquet data to a table without copying it."""
    _get_table(options).adopt(options.path)


def _cmd_versions(options: Namespace) -> None:
    """List a table's recent versions and the folders that none of them references."""
    table = _get_table(options)
    for version in table.history(options.last):
        print(
            f"version {version.number}: {version.rows} rows in {len(version.parts)} parts"
        )
    for folder in table.unused_folders(options.last):
        print(f"unused: {folder}")


def _cmd_restore(options: Namespace) -> None:
    """Roll a table back to an earlier version."""
    _get_table(options).restore(options.version)


def _cmd_compact(options: Namespace) -> None:
    """Compact the transaction table's appends into monthly parts."""
    version, _ = compact(_get_warehouse(options).transactions)
    logger.info("The transaction table now has %d parts", len(version.parts))


def _cmd_repair(options: Namespace) -> None:
    """Restore lost leading zeros and nulls in the transaction table."""
    logger.info(
        "Repaired %d transactions",
        repair_history(_get_warehouse(options).transactions).count(),
    )


def _cmd_export(options: Namespace) -> None:
    """Write the transaction table as date-ordered CSV files."""
    row_count = export_transactions(
        _get_warehouse(options).transactions.read(), options.output
    )
    logger.info("Exported %d transactions", row_count)


def _cmd_register(options: Namespace) -> None:
    """Register catalog views for the current versions of the three tables."""
    _get_warehouse(options).register(options.schema)


def _queries(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def _cmd_query(options: Namespace) -> None:
    """Run a built-in query against a data folder or warehouse without modifying it."""
    result = discover_queries()[options.name](_spark(), options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_spark(), options.target)


def _get_table(options: Namespace) -> Table:
    return _get_warehouse(options).raw_tables[options.table]


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--target": {"required": True, "help": "location of the warehouse"},
        "--transactions": {
            "required": True,
            "help": "CSV file or folder of transaction records",
        },
        "--accounts": {
            "required": True,
            "help": "CSV file or folder of account records",
        },
        "--layout": {
            "type": Layout,
            "choices": list(Layout),
            "default": Layout.ANY,
            "help": "what the files promise",
        },
        "--numbered": {
            "action": "store_true",
            "help": "the files have a column record_no that orders their records",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "default: now",
        },
        "--cap-mark": {
            "action": "store_true",
            "help": "keep future dates from raising the mark",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail if an account is named twice",
        },
        "--date-order": {
            "choices": list(DATE_ORDERS),
            "help": "how to read 03/07/2024; default: not at all",
        },
        "--to": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "the earliest time to withdraw",
        },
        "--retries": {"type": int, "default": RETRIES},
        "--retry-delay": {
            "type": float,
            "default": RETRY_DELAY.total_seconds(),
            "metavar": "SECONDS",
        },
        "--table": {
            "required": True,
            "choices": [TRANSACTIONS.name, ACCOUNTS.name, INGEST_RUNS.name],
        },
        "--path": {
            "required": True,
            "help": "Parquet file or folder with the table's columns",
        },
        "--last": {"type": int, "default": 10, "help": "how many versions to consider"},
        "--version": {"required": True, "type": int},
        "--output": {"required": True, "help": "a new folder"},
        "--schema": {"default": "raw", "help": "the catalog's schema for the views"},
        "name": {
            "choices": list(discover_queries()),
            "metavar": "NAME",
            "help": "see the command 'queries'",
        },
        "--data": {
            "required": True,
            "help": "location of the data folder or warehouse",
        },
        "--save": {
            "metavar": "FOLDER",
            "help": "write the whole result as Parquet instead of showing its start",
        },
    }
    parser = argparse.ArgumentParser(
        prog="ledgerdock", description="Ingest bank accounts and transactions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])

    source_args = ("--transactions", "--accounts")
    retry_args = ("--retries", "--retry-delay")
    add_command("check", _cmd_check, *source_args, "--layout", "--run-time")
    add_command(
        "ingest",
        _cmd_ingest,
        "--target",
        *source_args,
        "--layout",
        "--run-time",
        "--cap-mark",
        "--strict",
        *retry_args,
    )
    add_command(
        "stream", _cmd_stream, "--target", *source_args, "--numbered", "--cap-mark"
    )
    add_command("landed", _cmd_landed, "--target", "--transactions", "--run-time")
    add_command(
        "backfill",
        _cmd_backfill,
        "--target",
        "--transactions",
        "--layout",
        "--run-time",
    )
    add_command("mend", _cmd_mend, "--target", "--run-time", "--date-order")
    add_command(
        "rewind",
        _cmd_rewind,
        "--target",
        "--transactions",
        "--layout",
        "--to",
        "--run-time",
    )
    add_command("settle", _cmd_settle, "--target", "--transactions", "--layout")
    add_command("adopt", _cmd_adopt, "--target", "--table", "--path")
    add_command("versions", _cmd_versions, "--target", "--table", "--last")
    add_command("restore", _cmd_restore, "--target", "--table", "--version")
    add_command("compact", _cmd_compact, "--target")
    add_command("repair", _cmd_repair, "--target")
    add_command("export", _cmd_export, "--target", "--output")
    add_command("register", _cmd_register, "--target", "--schema")
    add_command("queries", _queries)
    add_command("query", _cmd_query, "name", "--data", "--save")
    return parser
