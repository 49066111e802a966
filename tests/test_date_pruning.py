"""Test that date-range queries and the capped high-water mark scan only the table parts they need."""

from datetime import date, datetime
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from ledgerdock.jobs.staging import staged
from ledgerdock.jobs.transactions import append_transactions, get_high_water_mark
from ledgerdock.plans import activity, estimates
from ledgerdock.plans.rehearsal import RUN_TIME
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.frames import create_small_dataframe
from tests.rows import as_feed, transaction_record


@pytest.fixture
def loaded(spark, warehouse):
    """Load one batch: a transaction in each of ten months, two in the near future and one in 2999."""
    dates = [
        *(f"2024-{month:02d}-15" for month in range(1, 11)),
        "2024-11-03",
        "2024-11-20",
        "2999-01-01",
    ]
    feed_df = create_small_dataframe(
        spark,
        as_feed(transaction_record(day, day) for day in dates),
        TRANSACTIONS.feed_schema,
    )
    with staged(feed_df, TRANSACTIONS) as batch:
        append_transactions(batch, warehouse.transactions, RUN_TIME)
    return warehouse


def get_scanned_months(df) -> list[int]:
    tables = (pq.ParquetFile(urlsplit(path).path).read() for path in df.inputFiles())
    return sorted(
        timestamp.month
        for table in tables
        for timestamp in table["transaction_date"].to_pylist()
    )


def test_history_window_scans_only_required_months(spark, loaded):
    history_df = activity.history_window(spark, loaded.location)
    assert (
        get_scanned_months(history_df) == [5, 6, 7, 8, 9, 10]
        and history_df.count() == 6
    )


def test_volume_forecast_scans_only_required_months(spark, loaded):
    forecast_df = estimates.expected_daily_volume(
        spark, loaded.location, date(2024, 8, 1), date(2024, 8, 31)
    )
    assert get_scanned_months(forecast_df) == [4, 5, 6, 7, 8]


@pytest.mark.parametrize(
    "cap, mark, rows_scanned",
    [
        ((11, 2), (10, 15), 0),
        ((11, 10), (11, 3), 2),
        ((12, 1), (11, 20), 0),
        ((6, 20), (6, 15), 0),
    ],
)
def test_capped_high_water_mark_scans_only_parts_spanning_cap(
    loaded, monkeypatch, cap, mark, rows_scanned
):
    table = loaded.transactions
    read_parts = loaded.transactions.read_parts
    scanned_parts = []
    monkeypatch.setattr(
        table,
        "read_parts",
        lambda parts: scanned_parts.extend(parts) or read_parts(parts),
    )

    assert get_high_water_mark(table, table.latest(), datetime(2024, *cap)) == datetime(
        2024, *mark
    )
    assert sum(part.rows for part in scanned_parts) == rows_scanned
