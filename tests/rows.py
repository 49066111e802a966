"""Helpers for building, writing and comparing small test datasets. All values are synthetic."""

import csv
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerdock.sources.data_folder import SCHEMAS, table_path


def transaction_record(
    transaction_id: str | None,
    transaction_date: str = "2024-07-01 10:00:00",
    **overrides,
) -> dict:
    """Build a raw transaction record from valid defaults; ``overrides`` may make it invalid."""
    return {
        "transaction_id": transaction_id,
        "account_id": "ACC0000001",
        "bsb": "001-001",
        "account_number": "0012345678",
        "transaction_date": transaction_date,
        "amount": "12.50",
        "transaction_type": "DEBIT",
        "merchant_name": "Corner Grocer",
        "merchant_category": "Groceries",
        "merchant_state": "NSW",
        "description": "Corner Grocer - EFTPOS",
        "balance_after": "87.50",
        "channel": "EFTPOS",
        "status": "SETTLED",
    } | overrides


def account_record(
    account_id: str | None, balance: str = "100.00", **overrides
) -> dict:
    """Build a raw account record from valid defaults; ``overrides`` may make it invalid."""
    return {
        "account_id": account_id,
        "customer_id": "CUS00000001",
        "bsb": "001-001",
        "account_number": "0012345678",
        "account_type": "SAVINGS",
        "open_date": "2020-01-01",
        "balance": balance,
        "credit_limit": None,
    } | overrides


def stored_transaction(
    transaction_id: str, transaction_date: datetime = datetime(2024, 6, 1), **overrides
) -> dict:
    typed = {
        "transaction_date": transaction_date,
        "amount": Decimal("12.50"),
        "balance_after": Decimal("87.50"),
    }
    return (
        transaction_record(transaction_id)
        | typed
        | {"loaded_at": datetime(2024, 6, 2, 6)}
        | overrides
    )


def as_feed(
    records: Iterable[Mapping], batch_date: date = date(2024, 11, 1)
) -> list[dict]:
    """Add a sequential ``record_no`` and a ``batch_date`` to each record, preserving any existing values."""
    return [
        {"record_no": number, "batch_date": batch_date, **record}
        for number, record in enumerate(records, 1)
    ]


def write_csv(path: Path, records: list[dict], columns: list[str] | None = None) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        header = columns or list(records[0])
        csv.writer(file).writerows(
            [header, *([record.get(name) for name in header] for record in records)]
        )
    return str(path)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            table_path(folder, name),
        )
    return str(folder)


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual

    def sort_key(row: dict) -> str:
        return str(
            [str(row[name]) for name in sorted(row) if not isinstance(row[name], float)]
        )

    def with_approx_floats(row: dict) -> dict:
        return {
            k: pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for k, v in row.items()
        }

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == with_approx_floats(
            expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
