"""Reports on the account feed and how the upsert applies it to the account master."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, max_by

from ledgerdock.functions.changes import explode_changed_fields
from ledgerdock.operators.keyed import last_per_key
from ledgerdock.operators.screening import valid_records
from ledgerdock.operators.upsert import UPDATE_COLUMNS, match_accounts, upsert
from ledgerdock.schemas import ACCOUNTS, MONEY_TOTAL


def upsert_actions(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's upsert action (insert, update or keep) and the resulting balance change."""
    merged = upsert(
        accounts.select("account_id", "balance"),
        valid_records(feed, ACCOUNTS),
        ["balance"],
    )
    return merged.select(
        "account_id",
        "action",
        "records",
        col("stored.balance").alias("old_balance"),
        col("balance").alias("new_balance"),
        (col("balance") - col("stored.balance"))
        .cast(MONEY_TOTAL)
        .alias("balance_change"),
    )


def ignored_changes(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find insert-only fields where an account's latest record differs from the master after the upsert."""
    insert_only_fields = [
        field
        for field in ACCOUNTS.fields
        if field.name not in (ACCOUNTS.key, *UPDATE_COLUMNS)
    ]
    names = [field.name for field in insert_only_fields]
    master = accounts.select("account_id", *names)
    matched = match_accounts(
        master, valid_records(feed, ACCOUNTS), names, [*names, "record_no"]
    ).filter("records > 0")
    comparison = matched.selectExpr(
        "account_id", "coalesce(stored, first) AS kept", "last AS feed"
    )
    return comparison.select(
        "account_id",
        explode_changed_fields(insert_only_fields, "kept", "feed"),
        "feed.record_no",
    )


def latest_records(feed: DataFrame) -> DataFrame:
    """Return each account's latest valid record, with all source columns and its count of valid records."""
    latest = last_per_key(
        valid_records(feed, ACCOUNTS), "account_id", "count(*) AS records"
    )
    return latest.select(*ACCOUNTS.source_columns, "batch_date", "record_no", "records")


def balance_history(feed: DataFrame) -> DataFrame:
    """Build each account's SCD Type 2 balance history, with ``valid_from`` inclusive and ``valid_to`` exclusive."""
    # Pre-aggregate so the window gets one row per account and batch date, even for heavily duplicated accounts.
    records = valid_records(feed, ACCOUNTS)
    daily = records.groupBy("account_id", "batch_date").agg(
        max_by("balance", "record_no").alias("balance")
    )
    account_window = Window.partitionBy("account_id").orderBy("batch_date")
    return (
        daily.withColumn(
            "balance_change",
            (col("balance") - lag("balance").over(account_window)).cast(MONEY_TOTAL),
        )
        .filter("balance_change IS DISTINCT FROM 0")
        .select(
            "account_id",
            col("batch_date").alias("valid_from"),
            lead("batch_date").over(account_window).alias("valid_to"),
            "balance",
            "balance_change",
        )
    )
