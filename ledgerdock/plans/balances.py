"""Balance checks on the stored tables of a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.reports import balances, links
from ledgerdock.sources.data_folder import read_table, read_tables


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each account's balance after every transaction, starting from its opening balance."""
    return balances.running_balance(
        *read_tables(spark, data_dir, "stored_transactions", "stored_accounts")
    )


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored balances that don't reconcile with the previous balance."""
    return balances.balance_breaks(read_table(spark, data_dir, "stored_transactions"))


def closing_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's computed closing balance with its last reported balance."""
    return balances.closing_balance_check(
        *read_tables(spark, data_dir, "stored_accounts", "stored_transactions")
    )


def daily_account_balances(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Return every account's end-of-day balance for each day in the date range."""
    accounts_df, transactions_df = read_tables(
        spark, data_dir, "stored_accounts", "stored_transactions"
    )
    return balances.daily_balances(accounts_df, transactions_df, first_day, last_day)


def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate purchases that were loaded under different ids."""
    return balances.suspected_double_postings(
        read_table(spark, data_dir, "stored_transactions")
    )


def posting_order_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the actual posting order of transactions from their balances."""
    return links.posting_order_chains(
        read_table(spark, data_dir, "stored_transactions")
    )
