"""Data quality checks on the raw feeds in a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.jobs.staging import accept_or_quarantine
from ledgerdock.plans.rehearsal import (
    RUN_TIME,
    create_scratch_warehouse,
    read_feed,
    read_repartitioned_feed,
)
from ledgerdock.reports import quality
from ledgerdock.schemas import ACCOUNTS, SOURCE_ENTITIES, TRANSACTIONS, Entity
from ledgerdock.sources.data_folder import read_tables


def quality_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the transaction records that violate each quality rule."""
    return quality.quality_report(read_feed(spark, data_dir, TRANSACTIONS), run_time)


def quality_violations(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the quality rules that each transaction record violates."""
    return quality.quality_violations(
        read_feed(spark, data_dir, TRANSACTIONS), run_time
    )


def quality_issues_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's issue text and status in the audit log format."""
    return quality.quality_issues_by_batch(read_feed(spark, data_dir, TRANSACTIONS))


def quality_issue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's violation count per rule with a threshold based on recent runs in the audit log."""
    return quality.issue_spikes(
        *read_tables(spark, data_dir, "transaction_feed", "ingest_runs")
    )


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and flag those with conflicting records."""
    return quality.duplicate_id_conflicts(read_feed(spark, data_dir, TRANSACTIONS))


def typed_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each transaction record to its target types and count its missing and unparseable values."""
    return quality.typed_feed(read_feed(spark, data_dir, TRANSACTIONS), TRANSACTIONS)


def constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each target table constraint in both feeds."""
    return DataFrame.union(
        *(
            quality.constraint_summary(read_feed(spark, data_dir, e), e)
            for e in SOURCE_ENTITIES
        )
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, missing-value markers, distinct values, lengths and most frequent value."""
    return DataFrame.union(
        *(
            quality.column_profile(read_feed(spark, data_dir, e), e)
            for e in SOURCE_ENTITIES
        )
    )


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transaction feed into accepted and quarantined records and return the rejection reasons."""
    return _quarantine_feed(spark, data_dir, TRANSACTIONS)


def quarantine_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the account feed into accepted and quarantined records and return the rejection reasons."""
    return _quarantine_feed(spark, data_dir, ACCOUNTS)


def _quarantine_feed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    accept_or_quarantine(
        read_repartitioned_feed(spark, data_dir, entity), entity, warehouse
    )
    return (
        warehouse.quarantine(entity)
        .read()
        .select("record_no", "batch_date", entity.key, "reasons")
    )
