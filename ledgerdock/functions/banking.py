"""Business rules for bank transactions, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    expr,
    lit,
    log2,
    signum,
    when,
)

from ledgerdock.codes import MIN_AMOUNT, CREDIT_CATEGORY, DESCRIPTION_SEPARATOR
from ledgerdock.schemas import MONEY_TOTAL


def amount_of_type(transaction_type: str) -> Column:
    """Return the amount if the transaction type matches exactly, otherwise null."""
    return expr(f"CASE transaction_type WHEN '{transaction_type}' THEN amount END")


def signed_amount() -> Column:
    """Return the balance change: the amount for credits, its negation for debits, otherwise null."""
    return expr(
        "CASE transaction_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END"
    )


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def is_below_min_amount() -> Column:
    """Check whether the amount is below ``MIN_AMOUNT``, which includes all negative amounts."""
    return col("amount") < MIN_AMOUNT


def expected_type() -> Column:
    """Derive the expected transaction type from the merchant category; null if the category is null."""
    category = col("merchant_category")
    return when(category == CREDIT_CATEGORY, "CREDIT").when(
        category.isNotNull(), "DEBIT"
    )


def expected_description() -> Column:
    """Build the expected description from the merchant name and channel; null if either is null."""
    return concat("merchant_name", lit(DESCRIPTION_SEPARATOR), "channel")


def description_problem() -> Column:
    """Classify how the description differs from the expected one; null if it matches or can't be checked."""
    description = col("description")
    expected = expected_description()
    return (
        when(expected.isNull() | (description == expected), None)
        .when(description.isNull(), "missing")
        .when(description.startswith(expected), "extra_text")
        .otherwise("different")
    )


def amount_band() -> Column:
    """Bucket the amount on a signed log2 scale. Only a zero amount maps to bucket 0."""
    return (signum("amount") * ceil(log2(F.abs("amount") + 1))).cast("int")
