"""Activity counts, distributions and amount statistics for the stored tables of a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.plans.rehearsal import RUN_TIME
from ledgerdock.reports import activity, mix, profiles
from ledgerdock.sources.data_folder import read_tables, read_transactions_for_period


def transactions_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts per account, including inactive and unknown accounts, with the overall mean."""
    return activity.transactions_per_account(
        *read_tables(spark, data_dir, "stored_transactions", "stored_accounts")
    )


def branch_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every branch code with its home state and usage, including unknown and unused codes."""
    tables = read_tables(
        spark, data_dir, "stored_accounts", "stored_transactions", "branch_codes"
    )
    return activity.branch_usage(*tables)


def history_window(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return transactions in the six-month lookback window, each with its day and offset in the window."""
    return activity.history_window(
        read_transactions_for_period(
            spark, data_dir, *activity.get_lookback_period(run_time)
        ),
        run_time,
    )


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant category's share of transactions with its expected frequency."""
    return mix.category_mix(
        *read_tables(spark, data_dir, "stored_transactions", "category_profiles")
    )


def status_and_account_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of transaction statuses and account types with their expected weights."""
    transactions_df, accounts_df = read_tables(
        spark, data_dir, "stored_transactions", "stored_accounts"
    )
    return mix.expected_mix(transactions_df, "status").union(
        mix.expected_mix(accounts_df, "account_type")
    )


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's amount statistics with its expected mean and standard deviation."""
    return profiles.amount_profile(
        *read_tables(spark, data_dir, "stored_transactions", "category_profiles")
    )
