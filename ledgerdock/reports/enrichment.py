"""Transactions joined with their account, branch and category profile.

The account master may be too large to broadcast, so it is joined last, when there are the fewest columns to shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull

from ledgerdock.functions.banking import (
    description_problem,
    expected_type,
    is_below_min_amount,
    signed_amount,
)
from ledgerdock.functions.lists import is_in_array
from ledgerdock.functions.times import month_of
from ledgerdock.operators.lookups import lookup_join


def enriched_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    branches: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Enrich each transaction with its account holder, branch state, signed amount and category checks."""
    enriched = _with_branch_and_profile(transactions, branches, profiles).withColumns(
        {
            "signed_amount": signed_amount(),
            "out_of_state": col("merchant_state") != col("branch_state"),
        }
    )
    return _with_account_holder(enriched, accounts).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "merchant_category",
        "customer_id",
        "account_type",
        "branch_state",
        "signed_amount",
        col("avg_amount").alias("expected_mean"),
        "channel_allowed",
        "merchant_listed",
        "out_of_state",
    )


def conformance_scorecard(
    transactions: DataFrame,
    accounts: DataFrame,
    branches: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Count violations of each rule, and transactions with no violations, per month and branch state."""
    violation_flags = {
        "wrong_type": col("transaction_type") != expected_type(),
        "wrong_channel": ~col("channel_allowed"),
        "wrong_merchant": ~col("merchant_listed"),
        "wrong_description": description_problem().isNotNull(),
        "below_floor": is_below_min_amount(),
    }
    rule_names = ["unknown_account", *violation_flags]
    flagged = _with_branch_and_profile(transactions, branches, profiles).withColumns(
        violation_flags
    )
    return (
        _with_account_holder(flagged, accounts)
        .withColumn("unknown_account", isnull("customer_id"))
        .groupBy(month_of("transaction_date").alias("month"), "branch_state")
        .agg(
            count("*").alias("transactions"),
            *(
                expr(f"count_if({rule_name}) AS {rule_name}")
                for rule_name in rule_names
            ),
            expr(f"count_if(({' OR '.join(rule_names)}) IS NOT TRUE) AS clean_rows"),
        )
        .withColumn("clean_share", col("clean_rows") / col("transactions"))
    )


def _with_account_holder(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    account_holders = accounts.select("account_id", "customer_id", "account_type")
    return lookup_join(
        transactions, account_holders, "account_id", spread_by="transaction_id"
    )


def _with_branch_and_profile(
    transactions: DataFrame, branches: DataFrame, profiles: DataFrame
) -> DataFrame:
    for lookup_table, join_key in ((branches, "bsb"), (profiles, "merchant_category")):
        transactions = lookup_join(
            transactions, lookup_table, join_key, spread_by="transaction_id"
        )
    return transactions.withColumns(
        {
            "channel_allowed": is_in_array("channel", "channels"),
            "merchant_listed": is_in_array("merchant_name", "merchants"),
        }
    )
