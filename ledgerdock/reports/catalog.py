"""Schemas and statistics of the published tables, as read from storage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ledgerdock.functions.banking import sum_amounts
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.table import Table
from ledgerdock.sources.warehouse import Warehouse

_BALANCE_SCHEMA = "version int, balance decimal(12,2)"
_COLUMN_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, required boolean, max_length int, "
    "table_rows bigint, filled_rows bigint"
)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per raw table column with its type, constraints and non-null count."""
    tables = {
        name: Table.open(warehouse.spark, table.location)
        for name, table in warehouse.raw_tables.items()
    }
    return reduce(
        DataFrame.union, (_describe(name, table) for name, table in tables.items())
    )


def account_totals(master: Table) -> DataFrame:
    """Return the number of ``accounts`` and their ``balance_total`` for each ``version`` of the account master."""
    history = master.history()
    # A placeholder row with a null balance keeps empty versions in the result.
    placeholders = create_small_dataframe(
        master.spark,
        ({"version": version.number} for version in history),
        _BALANCE_SCHEMA,
    )
    balances = (
        master.read(version).selectExpr(f"{version.number} AS version", "balance")
        for version in history
    )
    per_version = reduce(DataFrame.union, balances, placeholders).groupBy("version")
    return per_version.agg(
        count("balance").alias("accounts"),
        sum_amounts("balance").alias("balance_total"),
    )


def _describe(name: str, table: Table) -> DataFrame:
    row_count, *non_null_counts = (
        table.read().agg(count("*"), *map(count, table.schema.names)).first()
    )
    columns = [
        {
            "table_name": name,
            "column_name": field.name,
            "position": index + 1,
            "data_type": field.dataType.simpleString(),
            "table_rows": row_count,
            "filled_rows": non_null_counts[index],
            **field.metadata,
        }
        for index, field in enumerate(table.schema)
    ]
    return create_small_dataframe(table.spark, columns, _COLUMN_SCHEMA)
