"""Reports on stored rows that violate the bank's business rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, isnotnull, lit, when

from ledgerdock.codes import MIN_AMOUNT, ID_FORMATS
from ledgerdock.functions.banking import (
    description_problem,
    expected_description,
    expected_type,
    is_below_min_amount,
)
from ledgerdock.functions.lists import explode_rows_where
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.schemas import MONEY_TOTAL


def id_format_report(rows: DataFrame, table_name: str) -> DataFrame:
    """Count the malformed values in each identifier column of a table and include an example."""
    id_columns = [name for name in rows.columns if name in ID_FORMATS]
    malformed = explode_rows_where(
        (
            rf"{name} NOT RLIKE r'^{ID_FORMATS[name]}\z'",
            {"column_name": f"'{name}'", "value": name},
        )
        for name in id_columns
    )
    violation_counts = (
        rows.select(malformed)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("violations"),
            count("*").alias("distinct_bad"),
            F.min("value").alias("example"),
        )
    )
    row_counts = rows.select(
        lit(table_name).alias("table_name"),
        explode(lit(id_columns)).alias("column_name"),
        count("*").alias("total_rows"),
    )
    report = row_counts.join(violation_counts, "column_name", "left").fillna(0)
    return report.select(*row_counts.columns, "violations", "distinct_bad", "example")


def type_category_mismatches(transactions: DataFrame) -> DataFrame:
    """Find transactions whose type differs from the expected type for their category."""
    return (
        transactions.withColumn("expected_type", expected_type())
        .filter("transaction_type <> expected_type")
        .select(
            "transaction_id",
            "account_id",
            "merchant_category",
            "transaction_type",
            "expected_type",
            "amount",
        )
    )


def credit_limit_violations(accounts: DataFrame) -> DataFrame:
    """Find TRANSACTION accounts without a credit limit, and other accounts with one."""
    requires_limit = col("account_type") == "TRANSACTION"
    violation = when(requires_limit, "limit_missing").otherwise("limit_not_allowed")
    return accounts.filter(requires_limit != isnotnull("credit_limit")).select(
        "account_id",
        "customer_id",
        "account_type",
        "credit_limit",
        violation.alias("problem"),
    )


def description_mismatches(transactions: DataFrame) -> DataFrame:
    """Find transactions whose description doesn't match their merchant and channel joined by a dash."""
    return transactions.select(
        "transaction_id",
        "description",
        expected_description().alias("expected_description"),
        description_problem().alias("problem"),
    ).filter("problem IS NOT NULL")


def amount_clamp(transactions: DataFrame) -> DataFrame:
    """Report negative or below-minimum amounts, their absolute value clamped to the minimum, and the adjustment."""
    clamped = greatest(F.abs("amount"), lit(MIN_AMOUNT))
    return transactions.filter(is_below_min_amount()).select(
        "transaction_id",
        "account_id",
        "amount",
        clamped.alias("clamped_amount"),
        (clamped - col("amount")).cast(MONEY_TOTAL).alias("adjustment"),
        when(col("amount") < 0, "negative").otherwise("below_floor").alias("problem"),
    )


def account_reference_check(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find transactions with an unknown account, a mismatched branch or account number, or a date before it opened."""

    def build_violation(
        name: str, transaction_expr: str = "NULL", account_expr: str = "NULL"
    ) -> dict[str, str]:
        return {
            "problem": f"'{name}'",
            "transaction_value": f"string({transaction_expr})",
            "account_value": f"string({account_expr})",
        }

    def build_mismatch_check(column: str) -> tuple[str, dict[str, str]]:
        return f"{column} <> master.{column}", build_violation(
            f"{column}_differs", column, f"master.{column}"
        )

    transaction_day = "date(transaction_date)"
    open_date = "master.open_date"
    violations = explode_rows_where(
        [
            ("master IS NULL", build_violation("unknown_account")),
            build_mismatch_check("bsb"),
            build_mismatch_check("account_number"),
            (
                f"{transaction_day} < {open_date}",
                build_violation("before_open_date", transaction_day, open_date),
            ),
        ]
    )
    master = accounts.selectExpr(
        "account_id", "struct(bsb, account_number, open_date) AS master"
    )
    return (
        lookup_join(transactions, master, "account_id", spread_by="transaction_id")
        .select("transaction_id", "account_id", violations)
        .select(
            "transaction_id",
            "problem",
            "account_id",
            "transaction_value",
            "account_value",
        )
    )
