"""Distributions of categorical values, compared with code lists, expected shares and historical data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ledgerdock.codes import CODE_LISTS, EXPECTED_SHARES
from ledgerdock.operators.screening import valid_records
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.storage import materialize

DRIFT_COLUMNS = (
    "transaction_type",
    "merchant_category",
    "merchant_state",
    "channel",
    "status",
)

_VALUE_KEYS = ["column_name", "value"]


def code_list_report(rows: DataFrame) -> DataFrame:
    """Count the rows per value of each coded column and flag whether the value is in its code list."""
    columns = [name for name in rows.columns if name in CODE_LISTS]
    code_checks = [
        when(col("column_name") == name, col("value").isin(*CODE_LISTS[name]))
        for name in columns
    ]
    return _value_counts(rows, columns).withColumn(
        "known", coalesce(*code_checks, lit(False))
    )


def category_mix(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each merchant category's share of transactions with its expected frequency."""
    observed = transactions.groupBy("merchant_category").agg(
        count("*").alias("row_count")
    )
    expected = profiles.select(
        "merchant_category", col("frequency").alias("expected_share")
    )
    shares = _compare_shares(transactions, observed, expected, ["merchant_category"])
    return shares.withColumnRenamed("row_count", "transactions")


def expected_mix(rows: DataFrame, column: str) -> DataFrame:
    """Compare the distribution of ``status`` or ``account_type`` with its expected weights."""
    weights = [
        {"column_name": column, "value": value, "expected_share": share}
        for value, share in EXPECTED_SHARES[column].items()
    ]
    expected = create_small_dataframe(
        rows.sparkSession,
        weights,
        "column_name string, value string, expected_share double",
    )
    return _compare_shares(rows, _value_counts(rows, [column]), expected, _VALUE_KEYS)


def batch_mix_drift(feed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the total variation distance between each batch's code distributions and the loaded history's.

    Both distributions sum to 1, so the distance is the sum of the batch's excess shares, and values
    that appear only in the history can be omitted.
    """
    batch_counts = materialize(
        _value_counts(
            valid_records(feed, TRANSACTIONS), DRIFT_COLUMNS, by=["batch_date"]
        )
    )
    # Five rows per batch date, so safe to broadcast.
    batch_sizes = batch_counts.groupBy("batch_date", "column_name").agg(
        F.sum("row_count").alias("records")
    )
    history_counts = _value_counts(transactions, DRIFT_COLUMNS).toDF(
        "past_column", "past_value", "past_rows"
    )
    excess = col("row_count") / col("records") - try_divide(
        zeroifnull("past_rows"), _row_count(transactions)
    )
    return (
        batch_counts.join(
            history_counts,
            expr("column_name = past_column AND value <=> past_value"),
            "left",
        )
        .join(broadcast(batch_sizes), ["batch_date", "column_name"])
        .withColumn("excess", excess)
        .groupBy("batch_date", "column_name", "records")
        .agg(
            expr("sum(IF(excess < 0, 0, excess)) AS distance"),
            expr("count_if(value IS NOT NULL AND past_rows IS NULL) AS new_values"),
        )
    )


def _value_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    unpivoted = rows.unpivot(list(by), list(columns), *_VALUE_KEYS)
    return unpivoted.groupBy(*by, *_VALUE_KEYS).agg(count("*").alias("row_count"))


def _compare_shares(
    rows: DataFrame, observed: DataFrame, expected: DataFrame, join_keys: list[str]
) -> DataFrame:
    return (
        observed.join(expected, join_keys, "full")
        .fillna(0, ["row_count"])
        .withColumn("share", try_divide("row_count", _row_count(rows)))
        .select(
            *join_keys,
            "row_count",
            "share",
            "expected_share",
            try_divide("share", "expected_share").alias("ratio")
        )
    )


def _row_count(rows: DataFrame) -> Column:
    return rows.agg(count("*")).scalar()
