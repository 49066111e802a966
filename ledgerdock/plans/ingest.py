"""The daily ingest job and its transaction loads, run on a data folder."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from ledgerdock.functions.banking import sum_amounts
from ledgerdock.functions.times import time_literal
from ledgerdock.jobs import rewind
from ledgerdock.jobs.audit import AuditEntry, log_run_once
from ledgerdock.jobs.daily import DailyRun, run_backlog, run_daily_ingest
from ledgerdock.jobs.mending import reprocess_quarantine
from ledgerdock.jobs.settlement import settle_pending
from ledgerdock.jobs.staging import quarantine, staged, staged_by_day
from ledgerdock.jobs.transactions import append_transactions, backfill
from ledgerdock.operators.quality import format_issues
from ledgerdock.operators.screening import cast_records, valid_records
from ledgerdock.plans.rehearsal import (
    RUN_TIME,
    csv_sources,
    create_scratch_warehouse,
    read_feed,
    received_feed,
    read_repartitioned_feed,
)
from ledgerdock.schemas import (
    ACCOUNTS,
    COUNT,
    DATE,
    INGEST_RUNS,
    TIME,
    TRANSACTIONS,
    build_schema,
)
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.warehouse import Warehouse

_LOAD_COUNTS = (
    "rows_read",
    "rows_rejected",
    "rows_below_mark",
    "rows_known_id",
    "rows_repeated",
    "rows_ingested",
    "future_ingested",
    "rows_after",
)


def daily_ingest_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full daily job on both feeds and return its audit entry with the row counts of both tables."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, TRANSACTIONS, ACCOUNTS, INGEST_RUNS
    )
    with csv_sources(spark, data_dir, TRANSACTIONS, ACCOUNTS) as (
        transaction_source,
        account_source,
    ):
        run = run_daily_ingest(transaction_source, account_source, warehouse, run_time)
    row_counts = _count_literals(
        accounts_after=run.accounts.version.rows,
        transactions_after=run.transactions.rows_after,
    )
    return (
        warehouse.ingest_runs.read()
        .filter(col("run_id") == run.entry.run_id)
        .select("*", *row_counts)
    )


def ingest_rerun(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily job on two consecutive days with unchanged sources to show that a rerun loads no duplicates."""
    location = create_scratch_warehouse(
        spark, data_dir, TRANSACTIONS, ACCOUNTS
    ).location
    with csv_sources(spark, data_dir, TRANSACTIONS, ACCOUNTS) as (
        transaction_source,
        account_source,
    ):
        first_run = run_daily_ingest(
            transaction_source, account_source, Warehouse(spark, location), run_time
        )
        second_run = run_daily_ingest(
            transaction_source,
            account_source,
            Warehouse(spark, location),
            run_time + timedelta(days=1),
        )
    warehouse = Warehouse(spark, location)
    return _build_run_metrics(1, first_run, warehouse).union(
        _build_run_metrics(2, second_run, warehouse)
    )


def load_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append the feed's new transactions to the stored ones and return the full published table."""
    return _load_feed(
        create_scratch_warehouse(spark, data_dir, TRANSACTIONS), data_dir, run_time
    )


def first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load of the feed into a new transaction table and return the published table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.transactions.create()
    return _load_feed(warehouse, data_dir, run_time)


def daily_runs_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed one daily batch at a time and return each day's watermark and load counts."""
    return _run_daily_loads(spark, data_dir, cap_mark=False).drop("future_ingested")


def daily_runs_capped_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily loads with a watermark that ignores future dates, so that they don't block later batches."""
    return _run_daily_loads(spark, data_dir, cap_mark=True)


def backfill_late_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill late-arriving transactions that the watermark excludes and return the appended rows."""
    table = create_scratch_warehouse(spark, data_dir, TRANSACTIONS).transactions
    return backfill(
        valid_records(read_feed(spark, data_dir, TRANSACTIONS), TRANSACTIONS),
        table,
        run_time,
    )


def rewind_and_reload(
    spark: SparkSession,
    data_dir: str,
    rewind_to: datetime = datetime(2024, 6, 20),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Roll back transactions from ``rewind_to`` onwards, reload the feed and return the outcome for each id."""
    with csv_sources(spark, data_dir, TRANSACTIONS) as [source]:
        return rewind.rewind_and_reload(
            source,
            create_scratch_warehouse(spark, data_dir, TRANSACTIONS),
            rewind_to,
            run_time,
        )


def mend_quarantined_transactions(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    date_order: str = "day-first",
) -> DataFrame:
    """Load the feed, then repair and reprocess its quarantined records and return the recovered rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    with staged(
        read_repartitioned_feed(spark, data_dir, TRANSACTIONS), TRANSACTIONS
    ) as batch:
        quarantine(batch, warehouse, "feed")
        append_transactions(batch, warehouse.transactions, run_time)
    return reprocess_quarantine(warehouse, run_time, date_order)


def settle_pending_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's settlement outcomes for stored pending transactions and return the changes."""
    valid_df = valid_records(read_feed(spark, data_dir, TRANSACTIONS), TRANSACTIONS)
    return settle_pending(
        valid_df, create_scratch_warehouse(spark, data_dir, TRANSACTIONS)
    )


def log_ingest_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    duration: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Log a validation-only run, log it again to simulate a retry, and return the full audit log."""
    audit_log = create_scratch_warehouse(spark, data_dir, INGEST_RUNS).ingest_runs
    issues = format_issues(
        cast_records(read_feed(spark, data_dir, TRANSACTIONS), TRANSACTIONS),
        time_literal(run_time),
    )
    entry = AuditEntry(
        run_time.date(), run_time, run_time + duration, quality_issues=issues
    )
    log_run_once(audit_log, entry)
    log_run_once(audit_log, entry)
    return audit_log.read()


def _load_feed(warehouse: Warehouse, data_dir: str, run_time: datetime) -> DataFrame:
    with received_feed(warehouse, data_dir, TRANSACTIONS, run_time) as batch:
        append_transactions(batch, warehouse.transactions, run_time)
    return warehouse.transactions.read()


def _run_daily_loads(spark: SparkSession, data_dir: str, cap_mark: bool) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, TRANSACTIONS)
    with staged_by_day(
        read_repartitioned_feed(spark, data_dir, TRANSACTIONS, by_day=True),
        TRANSACTIONS,
    ) as backlog:
        quarantine(backlog.whole, warehouse, "backlog")
        results = run_backlog(backlog, warehouse, cap_mark)
    daily_metrics = (
        {
            "batch_date": batch_date,
            "mark": result.mark,
            **{metric: getattr(result, metric) for metric in _LOAD_COUNTS},
        }
        for batch_date, result in results.items()
    )
    return create_small_dataframe(
        spark,
        daily_metrics,
        build_schema(batch_date=DATE, mark=TIME, **dict.fromkeys(_LOAD_COUNTS, COUNT)),
    )


def _build_run_metrics(run_no: int, run: DailyRun, warehouse: Warehouse) -> DataFrame:
    return warehouse.accounts.read(run.accounts.version).agg(
        lit(run_no).alias("run_no"),
        time_literal(run.transactions.mark).alias("mark"),
        *_count_literals(
            rows_ingested=run.transactions.rows_ingested,
            accounts_inserted=run.accounts.inserted,
            accounts_updated=run.accounts.updated,
            transactions_after=run.transactions.rows_after,
        ),
        F.count("*").alias("accounts_after"),
        sum_amounts("balance").alias("balance_total"),
        count_if(col("loaded_at") == time_literal(run.entry.started_at)).alias(
            "accounts_stamped"
        ),
    )


def _count_literals(**counts: int) -> list[Column]:
    return [lit(count).cast(COUNT).alias(name) for name, count in counts.items()]
