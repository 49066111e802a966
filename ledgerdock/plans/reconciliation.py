"""Reconciliation of the source feeds, target tables and audit log in a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.jobs.staging import stage
from ledgerdock.jobs.transactions import append_transactions
from ledgerdock.plans.rehearsal import (
    RUN_TIME,
    create_scratch_warehouse,
    read_repartitioned_feed,
)
from ledgerdock.reports import deliveries, loads, mix
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.data_folder import read_table, read_tables

_FEEDS_AND_MASTER = ("transaction_feed", "account_feed", "stored_accounts")


def load_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the incremental load inserts each feed record, with the reason if it is skipped."""
    return loads.load_disposition(
        *read_tables(spark, data_dir, "transaction_feed", "stored_transactions")
    )


def resent_transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that are lost because stored transactions are never updated."""
    return loads.resent_transaction_changes(
        *read_tables(spark, data_dir, "transaction_feed", "stored_transactions")
    )


def source_target_reconciliation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the feed, then reconcile it with the published table by transaction day."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRANSACTIONS)
    batch = stage(
        read_repartitioned_feed(spark, data_dir, TRANSACTIONS),
        TRANSACTIONS,
        f"{warehouse.location}/staging/feed",
    )
    append_transactions(batch, warehouse.transactions, run_time)
    return loads.source_target_reconciliation(
        batch.valid, batch.rows_valid, warehouse.transactions.read()
    )


def mark_blockers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report which records would advance the high-water mark into the future, and for how long."""
    return loads.mark_blockers(
        *read_tables(spark, data_dir, "transaction_feed", "stored_transactions"),
        run_time,
    )


def unresolved_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions the source needs to resend: rejected on every delivery and not already stored."""
    return loads.unresolved_rejections(
        *read_tables(spark, data_dir, "transaction_feed", "stored_transactions")
    )


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's IDs by first-seen batch, to distinguish resent files from corrections."""
    return deliveries.delivery_overlap(read_table(spark, data_dir, "transaction_feed"))


def late_arriving_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that arrived after their transactions or never arrived."""
    return deliveries.late_arriving_accounts(
        *read_tables(spark, data_dir, *_FEEDS_AND_MASTER)
    )


def stale_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with transactions since the source last sent their balance, and the net movement."""
    return deliveries.stale_account_balances(
        *read_tables(spark, data_dir, *_FEEDS_AND_MASTER)
    )


def batch_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each batch's distribution of codes drifts from the loaded history."""
    return mix.batch_mix_drift(
        *read_tables(spark, data_dir, "transaction_feed", "stored_transactions")
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit log with the rows loaded each day to find undercounts, retries and missed days."""
    return loads.audit_reconciliation(
        *read_tables(spark, data_dir, "ingest_runs", "stored_transactions")
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag and resulting high-water mark of each daily load."""
    return loads.load_freshness(read_table(spark, data_dir, "stored_transactions"))
