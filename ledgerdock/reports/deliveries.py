"""Reports on resent and late-arriving data across the transaction and account feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, datediff, isnull

from ledgerdock.functions.banking import sum_amounts, signed_amount
from ledgerdock.functions.values import is_missing_sql
from ledgerdock.operators.keyed import first_per_key
from ledgerdock.operators.screening import valid_records
from ledgerdock.schemas import ACCOUNTS, TRANSACTIONS


def delivery_overlap(feed: DataFrame) -> DataFrame:
    """Count each batch's transaction IDs by the batch in which they first appeared.

    A resent file appears as one large overlap; ordinary corrections appear as small overlaps with many batches.
    """
    # Pre-aggregation limits each window partition to one row per batch date, even for heavily duplicated IDs.
    first_batch_date = F.min("batch_date").over(Window.partitionBy("transaction_id"))
    return (
        feed.filter(f"NOT {is_missing_sql('transaction_id')}")
        .groupBy("transaction_id", "batch_date")
        .count()
        .withColumn("first_batch_date", first_batch_date)
        .groupBy("batch_date", "first_batch_date")
        .agg(count("*").alias("ids"), F.sum("count").alias("records"))
    )


def late_arriving_accounts(
    transaction_feed: DataFrame, account_feed: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find accounts that arrived after their transactions or never arrived.

    No foreign key prevents these transactions from loading, so until the account arrives, inner joins of the two
    tables drop its ``orphaned_records``.
    """
    return (
        _aggregate_account_days(
            valid_records(transaction_feed, TRANSACTIONS), account_feed, accounts
        )
        .filter("NOT stored AND (arrived_on IS NULL OR batch_date < arrived_on)")
        .groupBy("account_id", "arrived_on")
        .agg(
            F.min("batch_date").alias("first_used_on"),
            F.sum("records").alias("orphaned_records"),
        )
        .withColumn("days_late", datediff("arrived_on", "first_used_on"))
        .select(
            "account_id", "first_used_on", "arrived_on", "days_late", "orphaned_records"
        )
    )


def stale_account_balances(
    transaction_feed: DataFrame, account_feed: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find accounts in the master with transactions delivered since the source last sent their balance.

    ``refreshed_on`` is null for a stored account that never appears in the feed. Transactions are deduplicated to
    their first valid record, since resending one does not affect the balance.
    """
    columns = [
        "transaction_id",
        "batch_date",
        "record_no",
        "account_id",
        "amount",
        "transaction_type",
    ]
    deduplicated = first_per_key(
        valid_records(transaction_feed, TRANSACTIONS).select(columns), TRANSACTIONS.key
    )
    return (
        _aggregate_account_days(deduplicated, account_feed, accounts)
        .filter("coalesce(batch_date > refreshed_on, stored)")
        .groupBy("account_id", "refreshed_on")
        .agg(
            F.max("batch_date").alias("last_used_on"),
            F.sum("records").alias("records_since"),
            sum_amounts("moved").alias("movement_since"),
        )
    )


def _aggregate_account_days(
    valid_transactions: DataFrame, account_feed: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the valid transaction count (``records``) and net amount (``moved``) per account and batch date.

    Each row also indicates whether the account is ``stored`` and gives the batch dates of its first and last valid
    account records: ``arrived_on`` and ``refreshed_on``.
    """
    movements = valid_transactions.withColumn("moved", signed_amount())
    account_arrivals = valid_records(account_feed, ACCOUNTS).selectExpr(
        "account_id", "batch_date", "batch_date AS came_on"
    )
    # Each window partition has one row per batch date plus a null-dated master row, even for high-volume accounts.
    account_window = Window.partitionBy("account_id")
    return (
        movements.select("account_id", "batch_date", "amount", "moved")
        .unionByName(account_arrivals, allowMissingColumns=True)
        .unionByName(accounts.select("account_id"), allowMissingColumns=True)
        .groupBy("account_id", "batch_date")
        .agg(
            count("amount").alias("records"),
            F.sum("moved").alias("moved"),
            F.max("came_on").alias("came_on"),
        )
        .withColumns(
            {
                "stored": bool_or(isnull("batch_date")).over(account_window),
                "arrived_on": F.min("came_on").over(account_window),
                "refreshed_on": F.max("came_on").over(account_window),
            }
        )
        .filter("records > 0")
    )
