"""Balances recomputed from transactions and reconciled with the stored balances.

An account's ``balance`` in the master is its opening balance. All transactions affect it, regardless of status.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    make_dt_interval,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from ledgerdock.functions.banking import amount_of_type, sum_amounts, signed_amount
from ledgerdock.functions.times import day_of, seconds_between
from ledgerdock.operators.ordered import with_previous_row, with_running_totals
from ledgerdock.schemas import MONEY_TOTAL

DATE_ORDER = ("transaction_date", "transaction_id")


def running_balance(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each account's net movement and balance after every transaction, in date order.

    The opening balance is unioned in as the account's first row, with a null date, to avoid a join on a skewed key.
    """
    movements = transactions.select(
        "transaction_id",
        "account_id",
        "transaction_date",
        signed_amount().alias("signed_amount"),
    )
    entries = movements.unionByName(
        accounts.select("account_id", "balance"), allowMissingColumns=True
    )
    totals = {"net": zeroifnull("signed_amount"), "opening": col("balance")}
    return (
        with_running_totals(entries, ["account_id"], DATE_ORDER, **totals)
        .filter("transaction_id IS NOT NULL")
        .select(
            *movements.columns,
            col("net").cast(MONEY_TOTAL).alias("net_movement"),
            (col("opening") + col("net")).cast(MONEY_TOTAL).alias("running_balance"),
        )
    )


def balance_breaks(transactions: DataFrame) -> DataFrame:
    """Find transactions whose stored balance differs from the previous balance (by date) plus their signed amount."""
    lagged = with_previous_row(
        transactions, ["account_id"], DATE_ORDER, ["transaction_id", "balance_after"]
    )
    expected = col("previous.balance_after") + signed_amount()
    return lagged.filter(col("balance_after") != expected).select(
        "transaction_id",
        "account_id",
        col("previous.transaction_id").alias("previous_id"),
        "balance_after",
        expected.cast(MONEY_TOTAL).alias("expected_balance"),
        (col("balance_after") - expected).cast(MONEY_TOTAL).alias("difference"),
    )


def closing_balance_check(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare each account's opening balance plus net movement with its last reported balance."""
    reported_sort_key = when(isnotnull("balance_after"), struct(*DATE_ORDER))
    movements = transactions.groupBy("account_id").agg(
        sum_amounts(amount_of_type("CREDIT")).alias("credit_total"),
        sum_amounts(amount_of_type("DEBIT")).alias("debit_total"),
        count_if(signed_amount().isNull()).alias("untyped_rows"),
        max_by("balance_after", reported_sort_key).alias("reported_closing"),
    )
    computed_closing = col("balance") + col("credit_total") - col("debit_total")
    return (
        accounts.join(movements, "account_id", "left")
        .fillna(0, ["credit_total", "debit_total", "untyped_rows"])
        .select(
            "account_id",
            col("balance").alias("opening_balance"),
            "credit_total",
            "debit_total",
            "untyped_rows",
            computed_closing.cast(MONEY_TOTAL).alias("computed_closing"),
            "reported_closing",
            (col("reported_closing") - computed_closing)
            .cast(MONEY_TOTAL)
            .alias("difference"),
        )
    )


def daily_balances(
    accounts: DataFrame, transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each account's end-of-day balance for every day in the period on which it is open.

    Only days with movements are shuffled and aggregated. Balances are forward-filled over
    inactive days as the final step.
    """
    day_before_start = lit(start_date - timedelta(days=1))
    movements = transactions.filter(day_of("transaction_date") <= end_date).select(
        "account_id",
        greatest(day_of("transaction_date"), day_before_start).alias("moved_on"),
        lit(1).alias("rows"),
        signed_amount().alias("moved"),
    )
    opening_balances = accounts.select(
        "account_id",
        day_before_start.alias("moved_on"),
        col("balance").alias("moved"),
        "open_date",
    )
    # Pre-aggregation limits each window partition to one row per day, even for high-volume accounts.
    account_window = Window.partitionBy("account_id").orderBy("moved_on")
    cumulative_window = account_window.rowsBetween(Window.unboundedPreceding, 0)
    balance_intervals = (
        movements.unionByName(opening_balances, allowMissingColumns=True)
        .groupBy("account_id", "moved_on")
        .agg(
            count("rows").alias("rows"),
            sum_amounts("moved").alias("moved"),
            F.max("open_date").alias("open_date"),
        )
        .withColumns(
            {
                "closing_balance": F.sum("moved")
                .over(cumulative_window)
                .cast(MONEY_TOTAL),
                "open_date": F.max("open_date").over(cumulative_window),
                "until": coalesce(
                    date_sub(lead("moved_on").over(account_window), 1), lit(end_date)
                ),
            }
        )
        .withColumn("since", greatest("moved_on", "open_date", lit(start_date)))
        .filter("open_date IS NOT NULL AND since <= until")
    )
    return balance_intervals.withColumn(
        "day", explode(sequence("since", "until"))
    ).selectExpr(
        "account_id",
        "day",
        "IF(day = moved_on, rows, 0) AS transactions",
        "IF(day = moved_on, moved, 0) AS net_movement",
        "closing_balance",
    )


def suspected_double_postings(
    transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find transactions at most ``within_seconds`` after another with the same account, merchant, amount and type."""
    match_keys = ["account_id", "merchant_name", "amount", "transaction_type"]
    lagged = with_previous_row(
        transactions.filter("merchant_name IS NOT NULL"),
        match_keys,
        DATE_ORDER,
        DATE_ORDER,
    )
    previous_time = col("previous.transaction_date")
    event_time = col("transaction_date")
    return lagged.filter(
        event_time - previous_time <= make_dt_interval(secs=lit(within_seconds))
    ).select(
        "transaction_id",
        col("previous.transaction_id").alias("previous_id"),
        "account_id",
        "merchant_name",
        "amount",
        "transaction_date",
        seconds_between(previous_time, event_time).alias("gap_seconds"),
    )
