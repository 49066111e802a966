"""Expressions over short lists of labels, rows and allowed values. Conditions and values are SQL strings."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import DataType


def concat_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return the labels whose condition is true, in order and comma-separated; null if none match."""
    labels = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return expr(f"nullif(concat_ws(',', {labels}), '')")


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Generate one row for each mapping of column names to values."""
    return expr(f"inline(array({', '.join(map(_struct_sql, rows))}))")


def explode_rows_where(cases: Iterable[tuple[str, Mapping[str, str]]]) -> Column:
    """Like ``explode_rows``, but generate only the rows whose condition is true."""
    cases = list(cases)
    rows_sql = ", ".join(
        f"IF({condition}, {_struct_sql(row)}, NULL)" for condition, row in cases
    )
    # Most input rows match no condition, so short-circuit to skip the slow array functions.
    any_match = " OR ".join(f"({condition})" for condition, _ in cases)
    return expr(f"inline(IF({any_match}, array_compact(array({rows_sql})), NULL))")


def is_in_array(value_col: str, array_col: str) -> Column:
    """Check whether ``array_col`` contains ``value_col``; null only if either column is null."""
    return expr(f"array_position({array_col}, {value_col}) > 0")


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Convert nested lists and dictionaries to a single literal, which Spark evaluates once at planning time."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def _struct_sql(row: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{value} AS {name}' for name, value in row.items())})"
