"""Stored transaction activity by account, by branch and within the lookback period."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, nullifzero

from ledgerdock.functions.banking import sum_amounts
from ledgerdock.functions.times import day_of, seconds_between, time_literal
from ledgerdock.functions.values import to_text_sql
from ledgerdock.schemas import TIME

DAYS_PER_MONTH = 30


def transactions_per_account(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize activity per account, including idle and unknown ones, with the mean count per master account."""
    activity = transactions.groupBy("account_id").agg(
        count("*").alias("transactions"),
        count_distinct(day_of("transaction_date")).alias("active_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    row_counts = {
        "all_transactions": transactions.agg(count("*")).scalar(),
        "all_accounts": accounts.agg(nullifzero(count("*"))).scalar(),
    }
    return (
        accounts.select("account_id", lit(True).alias("known"))
        .join(activity, "account_id", "full")
        .fillna({"known": False, "transactions": 0, "active_days": 0})
        .withColumns(row_counts)
        .withColumn("mean_per_account", expr("all_transactions DIV all_accounts"))
        .drop(*row_counts)
    )


def branch_usage(
    accounts: DataFrame, transactions: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return the state, account count and transaction totals for every listed or referenced branch code."""
    account_counts = accounts.groupBy("bsb").agg(count("*").alias("accounts"))
    transaction_totals = transactions.groupBy("bsb").agg(
        count("*").alias("transactions"), sum_amounts("amount").alias("amount_total")
    )
    return (
        branches.withColumn("known", lit(True))
        .join(account_counts, "bsb", "full")
        .join(transaction_totals, "bsb", "full")
        .fillna({"known": False, "accounts": 0, "transactions": 0, "amount_total": 0})
    )


def get_lookback_period(
    run_time: datetime, months: int = 6
) -> tuple[datetime, datetime]:
    """Return the bounds of a period of ``months`` 30-day months ending at 00:00 on the run date."""
    end = datetime.combine(run_time.date(), time.min)
    return end - timedelta(days=DAYS_PER_MONTH * months), end


def history_window(
    transactions: DataFrame, run_time: datetime, months: int = 6
) -> DataFrame:
    """Return the transactions within the ``get_lookback_period`` bounds, both inclusive."""
    start, end = map(time_literal, get_lookback_period(run_time, months))
    event_time = col("transaction_date")
    return transactions.filter(event_time.between(start, end)).select(
        "transaction_id",
        "account_id",
        "amount",
        day_of("transaction_date").alias("transaction_day"),
        expr(to_text_sql("transaction_date", TIME)).alias("date_text"),
        seconds_between(start, event_time).alias("seconds_since_start"),
    )
