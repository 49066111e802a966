"""Data quality rules for transaction records. Violations are warnings and never block a record from loading."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerdock.codes import CODE_LISTS, SUCCESS, SUCCESS_WITH_WARNINGS
from ledgerdock.operators.screening import missing, unreadable


class QualityRule(NamedTuple):
    """A rule's name, the column it checks, and its optional audit log message template."""

    name: str
    column: str
    issue_line: str | None


CRITICAL_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_type",
)
DUPLICATE_RULE = "duplicate_transaction_id"

# Rules in reporting order. Audit log consumers depend on the exact message wording.
RULES = (
    *(
        QualityRule(f"null_{column}", column, f"NULL values in {column}: %d rows")
        for column in CRITICAL_COLUMNS
    ),
    QualityRule(DUPLICATE_RULE, "transaction_id", "Duplicate transaction_ids: %d"),
    QualityRule("negative_amount", "amount", "Negative amounts: %d rows"),
    QualityRule(
        "invalid_transaction_type",
        "transaction_type",
        "Invalid transaction_type values: %d rows",
    ),
    QualityRule(
        "future_transaction_date",
        "transaction_date",
        "Future-dated transactions: %d rows",
    ),
    QualityRule("unreadable_transaction_date", "transaction_date", None),
)
LOGGED_RULES = tuple(rule for rule in RULES if rule.issue_line)

# SQL predicate for a violation of each row-level rule, evaluated on typed records. Null counts as a pass.
_VIOLATION_CONDITIONS = {
    **{f"null_{column}": missing(column) for column in CRITICAL_COLUMNS},
    "negative_amount": "amount < 0",
    "invalid_transaction_type": f"coalesce(transaction_type, '') NOT IN {CODE_LISTS['transaction_type']}",
    "future_transaction_date": "transaction_date > checked_at",
    "unreadable_transaction_date": unreadable("transaction_date"),
}

# Matches rows from ``with_rule_flags`` that have any flag set.
ANY_VIOLATION_SQL = " OR ".join(_VIOLATION_CONDITIONS)

# Ids are never empty after casting, so the empty string is a safe sentinel that groups all null ids together.
DEDUP_KEY_SQL = "coalesce(transaction_id, '')"


def with_rule_flags(df: DataFrame, now: Column) -> DataFrame:
    """Add a violation flag to typed records for each rule except the duplicate rule, evaluated as of ``now``."""
    flag_exprs = (
        f"({condition}) IS TRUE AS {name}"
        for name, condition in _VIOLATION_CONDITIONS.items()
    )
    return df.withColumn("checked_at", now).selectExpr(
        "* EXCEPT (checked_at)", *flag_exprs
    )


def count_violations(
    df: DataFrame, now: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_rows`` and a violation count per rule in a single scan of typed records."""
    count_exprs = [
        "count(*) AS total_rows",
        f"count(*) - count(DISTINCT {DEDUP_KEY_SQL}) AS {DUPLICATE_RULE}",
        *(f"count_if({name}) AS {name}" for name in _VIOLATION_CONDITIONS),
    ]
    return with_rule_flags(df, now).groupBy(*group_by).agg(*map(expr, count_exprs))


def summarize_issues(
    df: DataFrame, now: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``total_rows``, ``issue_count``, ``quality_issues`` and ``status`` in the audit log's format."""
    message_exprs = (
        f"IF({rule.name} > 0, format_string('{rule.issue_line}', {rule.name}), NULL)"
        for rule in LOGGED_RULES
    )
    messages_df = count_violations(df, now, group_by).withColumn(
        "lines", expr(f"array_compact(array({', '.join(message_exprs)}))")
    )
    return messages_df.selectExpr(
        *group_by,
        "total_rows",
        "size(lines) AS issue_count",
        r"IF(size(lines) > 0, array_join(lines, '\n'), NULL) AS quality_issues",
        f"IF(size(lines) > 0, '{SUCCESS_WITH_WARNINGS}', '{SUCCESS}') AS status",
    )


def format_issues(df: DataFrame, now: Column) -> str | None:
    """Return the audit log's issue messages for a batch of typed records, or None if there are none."""
    [summary] = summarize_issues(df, now).collect()
    return summary.quality_issues
