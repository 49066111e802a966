"""Daily ingestion job: source validation, quality checks, account upsert, transaction load and audit logging."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from ledgerdock.functions.times import batch_run_time, scheduled_run_time, time_literal
from ledgerdock.jobs.accounts import AccountLoadResult, upsert_accounts
from ledgerdock.jobs.audit import AuditEntry, audited
from ledgerdock.jobs.report import RunReport, publish_report
from ledgerdock.jobs.staging import (
    Backlog,
    Batch,
    with_default_batch_date,
    quarantine,
    stage,
)
from ledgerdock.jobs.transactions import (
    TransactionLoadResult,
    append_transactions,
    backfill,
    ids_for_backlog,
)
from ledgerdock.operators.quality import format_issues, summarize_issues
from ledgerdock.schemas import ACCOUNTS, TRANSACTIONS, Entity
from ledgerdock.session import run_concurrently
from ledgerdock.sources.csv_files import Layout, read_csv
from ledgerdock.sources.gate import require_sources, get_source_size
from ledgerdock.sources.storage import temporary_folder
from ledgerdock.sources.warehouse import Warehouse

BACKFILL_JOB = "backfill"

RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """A CSV file with a header row, or a folder of such files."""

    location: str
    layout: Layout = Layout.ANY


@dataclass(frozen=True)
class DailyRun:
    """The audit entry, load results and report of a completed run."""

    entry: AuditEntry
    accounts: AccountLoadResult
    transactions: TransactionLoadResult
    report: RunReport


def run_daily_ingest(
    transactions: Source,
    accounts: Source,
    warehouse: Warehouse,
    run_time: datetime,
    cap_mark: bool = False,
    strict_accounts: bool = False,
) -> DailyRun:
    """Load both sources into the warehouse, and write the audit entry and run report.

    A missing source fails the run before anything is loaded; quality issues are only warnings. Each table is
    published atomically, accounts first, and it is safe to retry after any failure. Rerunning a
    completed run preserves its original audit entry and report.
    """
    spark = warehouse.spark
    run_ts = time_literal(run_time)
    with audited(warehouse, run_time) as entry, temporary_folder(
        spark, "staging"
    ) as staging_dir:
        require_sources(spark, transactions.location, accounts.location)
        source_sizes = [
            get_source_size(spark, source.location)
            for source in (accounts, transactions)
        ]
        transaction_batch, account_batch = run_concurrently(
            spark,
            lambda: ingest_source(
                transactions, TRANSACTIONS, warehouse, run_time.date(), staging_dir
            ),
            lambda: ingest_source(
                accounts, ACCOUNTS, warehouse, run_time.date(), staging_dir
            ),
        )
        entry.rows_rejected = (
            transaction_batch.rows_rejected + account_batch.rows_rejected
        )
        entry.quality_issues, account_result = run_concurrently(
            spark,
            lambda: format_issues(transaction_batch.records, run_ts),
            lambda: upsert_accounts(
                account_batch, warehouse.accounts, run_ts, strict_accounts
            ),
        )
        transaction_result = append_transactions(
            transaction_batch, warehouse.transactions, run_time, cap_mark, entry.name
        )
        report = RunReport.of(entry, account_result, transaction_result, *source_sizes)
        publish_report(report, entry.name, warehouse)
    return DailyRun(entry, account_result, transaction_result, report)


def ingest_source(
    source: Source,
    entity: Entity,
    warehouse: Warehouse,
    batch_date: date,
    staging_dir: str,
) -> Batch:
    """Read a source, stage it under ``staging_dir`` as the batch for ``batch_date``, and quarantine invalid records."""
    records = read_csv(
        warehouse.spark,
        source.location,
        entity,
        source.layout,
        f"{staging_dir}/{entity.name}-scan",
    )
    batch = stage(
        with_default_batch_date(batch_date, records),
        entity,
        f"{staging_dir}/{entity.name}",
    )
    quarantine(batch, warehouse, f"{batch_date} {source.location}")
    return batch


def run_with_retries(
    run_job: Callable[[datetime], DailyRun],
    run_time: datetime,
    max_retries: int = RETRIES,
    delay: timedelta = RETRY_DELAY,
    sleep: Callable[[float], None] = time.sleep,
) -> DailyRun:
    """Call ``run_job(run_time)``, retrying after ``delay`` on failure. Raise the last error if all attempts fail."""
    for _ in range(max_retries):
        try:
            return run_job(run_time)
        except Exception as error:
            logger.warning(
                "The run of %s failed and is tried again in %s: %s",
                run_time,
                delay,
                error,
            )
        sleep(delay.total_seconds())
        run_time += delay
    return run_job(run_time)


def run_backfill(source: Source, warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Backfill a source's late-arriving transactions in a separate audited run, and return them."""
    spark = warehouse.spark
    with audited(warehouse, run_time, BACKFILL_JOB) as entry, temporary_folder(
        spark, "staging"
    ) as staging_dir:
        require_sources(spark, source.location)
        batch = ingest_source(
            source, TRANSACTIONS, warehouse, run_time.date(), staging_dir
        )
        entry.rows_rejected = batch.rows_rejected
        return backfill(batch.valid, warehouse.transactions, run_time, entry.name)


def run_backlog(
    backlog: Backlog, warehouse: Warehouse, cap_mark: bool = False
) -> dict[date, TransactionLoadResult]:
    """Load several days of transaction records as one audited run per day, oldest first."""
    table = warehouse.transactions
    issues = summarize_issues_by_day(backlog)
    results = {}
    with ids_for_backlog(backlog.whole, table) as stored_ids:
        for day, batch in backlog.days.items():
            with audited(warehouse, scheduled_run_time(day)) as entry:
                entry.quality_issues, entry.rows_rejected = (
                    issues[day],
                    batch.rows_rejected,
                )
                results[day] = append_transactions(
                    batch, table, entry.started_at, cap_mark, entry.name, stored_ids
                )
    return results


def summarize_issues_by_day(backlog: Backlog) -> dict[date, str | None]:
    """Summarize transaction quality issues per batch date, evaluated as of that day's scheduled run time."""
    summary = summarize_issues(backlog.whole.records, batch_run_time(), ["batch_date"])
    return dict(summary.select("batch_date", "quality_issues").collect())
