"""Account upserts and related reports, run on a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.functions.times import batch_run_time, time_literal
from ledgerdock.jobs.accounts import DuplicateAccountError, upsert_accounts
from ledgerdock.jobs.staging import Batch, staged_by_day
from ledgerdock.plans.rehearsal import (
    RUN_TIME,
    create_scratch_warehouse,
    publish_scratch_table,
    read_feed,
    received_feed,
)
from ledgerdock.reports import accounts, links
from ledgerdock.reports.catalog import account_totals
from ledgerdock.schemas import ACCOUNTS
from ledgerdock.sources.data_folder import read_tables
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.table import Table

_CHANGES_SCHEMA = "version int, batch_date date, inserted bigint, updated bigint"
_BATCH_RESULTS_SCHEMA = "batch_date date, valid_records bigint, repeated_ids bigint, example_id string, applied boolean, version int"


def load_accounts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the account feed into the stored master and return the full published table."""
    warehouse = create_scratch_warehouse(spark, data_dir, ACCOUNTS)
    with received_feed(warehouse, data_dir, ACCOUNTS, run_time) as batch:
        upsert_accounts(batch, warehouse.accounts, time_literal(run_time))
    return warehouse.accounts.read()


def account_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master after each daily batch and return change counts and totals for every version."""
    master = create_scratch_warehouse(spark, data_dir, ACCOUNTS).accounts
    changes = [{"version": 0, "inserted": 0, "updated": 0}]
    with staged_by_day(read_feed(spark, data_dir, ACCOUNTS), ACCOUNTS) as backlog:
        for batch_date, batch in backlog.days.items():
            result = upsert_accounts(batch, master, batch_run_time())
            counts = {"inserted": result.inserted, "updated": result.updated}
            changes.append(
                {"version": result.version.number, "batch_date": batch_date, **counts}
            )
    return create_small_dataframe(spark, changes, _CHANGES_SCHEMA).join(
        account_totals(master), "version"
    )


def strict_account_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches, rejecting any with duplicate ids, and return each result with the master's totals."""
    master = create_scratch_warehouse(spark, data_dir, ACCOUNTS).accounts
    with staged_by_day(read_feed(spark, data_dir, ACCOUNTS), ACCOUNTS) as backlog:
        results = [
            {"batch_date": batch_date, **_upsert_batch_if_unique(batch, master)}
            for batch_date, batch in backlog.days.items()
        ]
    totals_df = account_totals(master).withColumnRenamed("accounts", "accounts_after")
    return (
        create_small_dataframe(spark, results, _BATCH_RESULTS_SCHEMA)
        .join(totals_df, "version")
        .drop("version")
    )


def account_upsert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview whether the upsert inserts, updates or keeps each account."""
    return accounts.upsert_actions(
        *read_tables(spark, data_dir, "account_feed", "stored_accounts")
    )


def ignored_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account attributes that changed at the source but remain stale in the master."""
    return accounts.ignored_changes(
        *read_tables(spark, data_dir, "account_feed", "stored_accounts")
    )


def latest_account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest record with all its columns, for a full refresh of the master."""
    return accounts.latest_records(read_feed(spark, data_dir, ACCOUNTS))


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return an effective-dated history of the balances that the upsert overwrites."""
    return publish_scratch_table(
        accounts.balance_history(read_feed(spark, data_dir, ACCOUNTS)),
        "balance-history",
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared customer or a shared branch and account number."""
    return links.linked_account_groups(
        *read_tables(spark, data_dir, "stored_accounts", "account_feed")
    )


def _upsert_batch_if_unique(batch: Batch, master: Table) -> dict:
    try:
        upsert_accounts(batch, master, batch_run_time(), strict=True)
        result = {"applied": True, "repeated_ids": 0}
    except DuplicateAccountError as error:
        result = {
            "applied": False,
            "repeated_ids": error.repeated_ids,
            "example_id": error.example_id,
        }
    return {
        "valid_records": batch.rows_valid,
        "version": master.latest().number,
        **result,
    }
