"""Test quarantine reprocessing and the settlement, repair and rewind of stored transactions."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerdock.jobs.compaction import compact
from ledgerdock.jobs.daily import Source, run_daily_ingest
from ledgerdock.jobs.mending import reprocess_quarantine
from ledgerdock.jobs.repair import repair_history
from ledgerdock.jobs.rewind import rewind_and_reload
from ledgerdock.jobs.settlement import settle_pending
from ledgerdock.operators.screening import valid_records
from ledgerdock.plans import ingest
from ledgerdock.plans.rehearsal import RUN_TIME
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.frames import create_small_dataframe
from tests import brute_force
from tests.rows import (
    account_record,
    as_feed,
    assert_same_rows,
    collect_rows,
    stored_transaction,
    transaction_record,
    write_csv,
)

UUID = "0a1b2c3d-0000-4000-8000-00000000000a"

# Synthetic data errors, as (column, raw value, expected value after repair).
REPAIRABLE_CASES = [
    ("transaction_id", f"{{{UUID}}}", UUID),
    ("bsb", "001 - 002", "001-002"),
    ("bsb", "N/A", "009-009"),
    ("account_number", "0012345679.0", "0012345679"),
    ("account_number", "123456789.0", "0123456789"),
    ("account_number", None, "0000000009"),
    ("transaction_date", "03/07/2024 12:50", "2024-07-03 12:50:00"),
    ("amount", "$1,204.50", "1204.50"),
    ("amount", "12,50", "12.50"),
    ("balance_after", "(1,000,075.20)", "-1000075.20"),
    ("merchant_state", "N.S.W.", "NSW"),
    ("merchant_state", "QLD ", "QLD"),
]
UNREPAIRABLE_CASES = [
    {"amount": "1,204"},
    {"amount": "tbc"},
    {"amount": "$48.00", "transaction_type": None},
    {"transaction_date": "07/13/2024 12:50"},
    {"account_id": "unknown", "bsb": None},
]


def test_reprocessing_recovers_only_unambiguously_repairable_records(
    warehouse, tmp_path
):
    repairable = [
        transaction_record(f"c{n}") | {column: text}
        for n, (column, text, _) in enumerate(REPAIRABLE_CASES)
    ]
    unrepairable = [
        transaction_record(f"i{n}", **overrides)
        for n, overrides in enumerate(UNREPAIRABLE_CASES)
    ]
    superseded = [
        transaction_record("resent", amount="$1"),
        transaction_record("resent", "2024-10-01", amount="2"),
    ]
    transactions = write_csv(
        tmp_path / "t.csv",
        [*repairable, *unrepairable, *superseded, repairable[1] | {"amount": "9"}],
    )
    accounts = [
        account_record("ACC0000001", bsb="009-009", account_number="0000000009")
    ]
    run_daily_ingest(
        Source(transactions),
        Source(write_csv(tmp_path / "a.csv", accounts)),
        warehouse,
        RUN_TIME,
    )

    first_pass_df = reprocess_quarantine(warehouse, RUN_TIME)
    recovered_df = first_pass_df.union(
        reprocess_quarantine(warehouse, RUN_TIME, "day-first")
    )

    expected = [
        record | {column: text}
        for record, (column, _, text) in zip(repairable, REPAIRABLE_CASES)
    ]
    assert_same_rows(
        recovered_df,
        [
            brute_force.cast_record(record, TRANSACTIONS) | {"loaded_at": RUN_TIME}
            for record in expected
        ],
    )
    assert first_pass_df.count() == len(REPAIRABLE_CASES) - 1
    assert reprocess_quarantine(
        warehouse, RUN_TIME + timedelta(hours=1), "day-first"
    ).isEmpty()
    assert warehouse.transactions.read().filter(
        "transaction_id = 'resent'"
    ).first().amount == Decimal(2)
    assert [
        e["rows_ingested"]
        for e in collect_rows(warehouse.ingest_runs.read().orderBy("run_id"))
    ] == [1, len(REPAIRABLE_CASES), 0]


def test_reprocessing_adds_only_ids_not_already_loaded(spark, data_dir):
    table = brute_force.stored_by_id(data_dir)
    feed = brute_force.read_sorted_feed(data_dir, "transaction_feed")
    brute_force.load(feed, table, brute_force.get_high_water_mark(table), RUN_TIME)

    recovered = [
        row["transaction_id"]
        for row in collect_rows(ingest.mend_quarantined_transactions(spark, data_dir))
    ]

    assert len(recovered) == len(set(recovered) - table.keys())
    assert recovered or not table


def test_settlement_updates_only_status_and_preserves_older_parts(spark, warehouse):
    table = warehouse.transactions
    old = [stored_transaction("old", datetime(2024, 1, 1), status="PENDING")]
    recent = [
        stored_transaction(key, status=status)
        for key, status in zip("abc", ["PENDING", "PENDING", "DECLINED"])
    ]
    [old_part] = table.append(
        create_small_dataframe(spark, old, TRANSACTIONS.schema)
    ).parts
    table.append(create_small_dataframe(spark, recent, TRANSACTIONS.schema))
    updates = [
        ("a", "SETTLED"),
        ("a", "DECLINED"),
        ("a", "PENDING"),
        ("b", "HELD"),
        ("c", "SETTLED"),
        ("d", "SETTLED"),
    ]
    feed = as_feed(
        transaction_record(key, status=status, amount="99") for key, status in updates
    )
    valid_df = valid_records(
        create_small_dataframe(spark, feed, TRANSACTIONS.feed_schema), TRANSACTIONS
    )

    [change] = collect_rows(settle_pending(valid_df, warehouse))

    assert (change["transaction_id"], change["status"], change["record_no"]) == (
        "a",
        "DECLINED",
        2,
    )
    assert_same_rows(
        table.read(), [*old, recent[0] | {"status": "DECLINED"}, *recent[1:]]
    )
    settled_version = table.latest()
    assert old_part in settled_version.parts
    assert (
        settle_pending(valid_df, warehouse).isEmpty()
        and table.latest() == settled_version
    )


def create_three_monthly_parts(warehouse, **feb_overrides) -> tuple:
    """Create three compacted monthly parts, each with one transaction whose ID is the month number."""
    rows = [
        stored_transaction(
            str(n), datetime(2024, n, 9), **(feb_overrides if n == 2 else {})
        )
        for n in (1, 2, 3)
    ]
    warehouse.transactions.append(
        create_small_dataframe(warehouse.spark, rows, TRANSACTIONS.schema)
    )
    return compact(warehouse.transactions)[0].parts


def assert_only_february_was_rewritten(warehouse, parts_before: tuple) -> None:
    parts_after = warehouse.transactions.latest().parts
    assert [part.name for part in parts_after] == [part.name for part in parts_before]
    assert [old == new for old, new in zip(parts_before, parts_after)] == [
        True,
        False,
        True,
    ]


def fail(*_):
    raise OSError("storage went away")


def test_settlement_retry_preserves_monthly_parts_and_logs_once(
    spark, warehouse, monkeypatch
):
    parts_before = create_three_monthly_parts(warehouse, status="PENDING")
    feed_df = create_small_dataframe(
        spark, as_feed([transaction_record("2")]), TRANSACTIONS.feed_schema
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.transactions, "publish", fail)
        settle_pending(valid_records(feed_df, TRANSACTIONS), warehouse)

    changes_df = settle_pending(valid_records(feed_df, TRANSACTIONS), warehouse)

    assert (
        changes_df.count()
        == warehouse.derived("settlements", changes_df.schema).read().count()
        == 1
    )
    assert warehouse.transactions.read().filter("status = 'SETTLED'").count() == 3
    assert_only_february_was_rewritten(warehouse, parts_before)


def test_repair_preserves_monthly_parts(warehouse):
    parts_before = create_three_monthly_parts(warehouse, account_number="7")
    assert [
        row.account_number for row in repair_history(warehouse.transactions).collect()
    ] == ["0000000007"]
    assert_only_february_was_rewritten(warehouse, parts_before)


def test_rewind_and_reload_is_atomic(warehouse, tmp_path, monkeypatch):
    table, [january_part, *_] = warehouse.transactions, create_three_monthly_parts(
        warehouse
    )
    records = [
        transaction_record("2", "2024-02-09", amount="99"),
        transaction_record("4", "2024-01-20"),
    ]
    source = Source(
        write_csv(tmp_path / "t.csv", [*records, transaction_record("1", "2024-05-01")])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "publish", fail)
        rewind_and_reload(source, warehouse, datetime(2024, 2, 9), RUN_TIME)
    assert sorted(row.transaction_id for row in table.read().collect()) == [
        "1",
        "2",
        "3",
    ]

    result_df = rewind_and_reload(source, warehouse, datetime(2024, 2, 9), RUN_TIME)

    assert dict(result_df.select("transaction_id", "outcome").collect()) == {
        "2": "changed",
        "3": "dropped",
        "4": "new",
    }
    assert sorted(row.transaction_id for row in table.read().collect()) == [
        "1",
        "2",
        "4",
    ]
    assert january_part in table.latest().parts
    assert warehouse.derived("withdrawn_transactions", table.schema).read().count() == 2
