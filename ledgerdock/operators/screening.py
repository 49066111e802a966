"""Cast raw records and validate them against the constraints of their target table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerdock.functions.values import cast_sql, is_missing_sql, try_cast_sql
from ledgerdock.schemas import TEXT, Entity, Field

# Flags that a CSV reader sets on malformed records, whose values may be in the wrong columns.
MALFORMED_FLAGS = ("too_many_fields", "unclosed_quote")
# Matches records that ``validate_records`` rejected because of one of these flags.
IS_MALFORMED = "reasons LIKE 'record:%'"


class Constraint(NamedTuple):
    """A column check on raw records, with its rejection reason (``fault``) and SQL violation predicate (``broken``)."""

    column: str
    name: str
    fault: str
    broken: str


def build_constraints(entity: Entity) -> list[Constraint]:
    """Return all row-level constraints for the entity, in column order."""
    constraints = []
    for field in entity.source_fields:
        name = field.name
        is_present = f"NOT {is_missing_sql(field.name)}"
        if field.required:
            constraints.append(
                Constraint(name, "not_null", "missing", is_missing_sql(name))
            )
        if field.data_type != TEXT:
            constraints.append(
                Constraint(
                    name,
                    "readable",
                    "unreadable",
                    f"{_cast_field_sql(field)} IS NULL AND {is_present}",
                )
            )
        if field.max_length:
            is_too_long = f"length({name}) > {field.max_length} AND {is_present}"
            constraints.append(Constraint(name, "max_length", "too_long", is_too_long))
    return constraints


def cast_records(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast each source column to its target type, preserving the original string in ``raw_<column>``."""
    return _replace_source_columns(
        df, entity, _cast_field_sql, *_raw_column_exprs(entity)
    )


def validate_records(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast records as ``cast_records`` does and add their rejection ``reasons``, which is null for valid records."""
    reason_exprs = ", ".join(
        f"IF({check.broken}, '{check.column}:{check.fault}', NULL)"
        for check in build_constraints(entity)
    )
    validated_df = _replace_source_columns(
        df,
        entity,
        _cast_field_sql,
        *_raw_column_exprs(entity),
        f"concat_ws(',', {reason_exprs}) AS reasons",
    )
    reasons_sql = "nullif(reasons, '')"
    for flag in _get_malformed_flags(df):
        reasons_sql = f"IF({flag}, 'record:{flag}', {reasons_sql})"
    return validated_df.selectExpr(
        "* EXCEPT (reasons)", f"{reasons_sql} AS reasons"
    ).drop(*MALFORMED_FLAGS)


def valid_records(df: DataFrame, entity: Entity) -> DataFrame:
    """Filter to valid records and cast them. Cheaper than ``validate_records`` when reasons aren't needed."""
    reject_conditions = [
        *(check.broken for check in build_constraints(entity)),
        *_get_malformed_flags(df),
    ]
    valid_df = df.filter(
        " AND ".join(f"NOT ({condition})" for condition in reject_conditions)
    ).drop(*MALFORMED_FLAGS)
    return _replace_source_columns(valid_df, entity, _cast_if_optional_sql)


def raw(column: str) -> str:
    """Return the name of the column that preserves the original string value of ``column``."""
    return f"raw_{column}"


def missing(column: str) -> str:
    """Return a SQL predicate for typed records whose source value for ``column`` was missing."""
    return f"({column} IS NULL AND {is_missing_sql(raw(column))})"


def unreadable(column: str) -> str:
    """Return a SQL predicate for typed records whose source value for ``column`` was present but failed to cast."""
    return f"({column} IS NULL AND NOT {is_missing_sql(raw(column))})"


def _get_malformed_flags(df: DataFrame) -> list[str]:
    return [flag for flag in MALFORMED_FLAGS if flag in df.columns]


def _replace_source_columns(
    df: DataFrame, entity: Entity, build_expr: Callable[[Field], str], *extra_exprs: str
) -> DataFrame:
    column_exprs = {
        field.name: f"{build_expr(field)} AS {field.name}"
        for field in entity.source_fields
    }
    return df.selectExpr(
        *(column_exprs.get(name, name) for name in df.columns), *extra_exprs
    )


def _cast_field_sql(field: Field) -> str:
    return try_cast_sql(field.name, field.data_type)


def _cast_if_optional_sql(field: Field) -> str:
    if field.data_type != TEXT:
        return cast_sql(field.name, field.data_type)
    return field.name if field.required else _cast_field_sql(field)


def _raw_column_exprs(entity: Entity) -> list[str]:
    # Use separate columns to allow column pruning; with one struct, using any field would scan them all.
    return [f"{name} AS {raw(name)}" for name in entity.source_columns]
