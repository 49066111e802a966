"""Test each rule of the daily ingest job against hand-written CSV files."""

import logging
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerdock.jobs.accounts import DuplicateAccountError
from ledgerdock.jobs.daily import (
    Source,
    run_backfill,
    run_daily_ingest,
    run_with_retries,
)
from ledgerdock.jobs.report import run_reports
from ledgerdock.jobs.transactions import get_high_water_mark
from ledgerdock.operators.incremental import high_water_mark
from ledgerdock.schemas import ACCOUNTS, TRANSACTIONS
from tests.rows import account_record, collect_rows, transaction_record, write_csv

MONDAY = datetime(2024, 7, 8, 6)
TUESDAY = datetime(2024, 7, 9, 6)


@pytest.fixture
def run(warehouse, tmp_path):
    def run(transactions, accounts=(account_record("A"),), run_time=MONDAY, **options):
        sources = (
            Source(
                write_csv(
                    tmp_path / "transactions.csv",
                    transactions,
                    TRANSACTIONS.source_columns,
                )
            ),
            Source(
                write_csv(tmp_path / "accounts.csv", accounts, ACCOUNTS.source_columns)
            ),
        )
        return run_daily_ingest(*sources, warehouse, run_time, **options)

    return run


def get_transaction_ids(warehouse) -> list[str]:
    return sorted(
        row["transaction_id"] for row in collect_rows(warehouse.transactions.read())
    )


def read_audit_log(warehouse) -> list[dict]:
    return collect_rows(warehouse.ingest_runs.read().orderBy("run_id"))


def test_clean_run_preserves_leading_zeros_and_nulls(run, warehouse):
    run([transaction_record("1", status="", merchant_name="NaN")])

    [row], [account] = collect_rows(warehouse.transactions.read()), collect_rows(
        warehouse.accounts.read()
    )
    assert (row["account_number"], row["status"], row["merchant_name"]) == (
        "0012345678",
        None,
        None,
    )
    assert (row["loaded_at"], account["loaded_at"], account["credit_limit"]) == (
        MONDAY,
        MONDAY,
        None,
    )
    [entry] = read_audit_log(warehouse)
    assert (entry["run_id"], entry["status"], entry["quality_issues"]) == (
        1,
        "SUCCESS",
        None,
    )


def test_quality_issues_warn_and_do_not_block(run, warehouse):
    run(
        [
            *(transaction_record(missing_id) for missing_id in ("", "None", None)),
            transaction_record("1", transaction_type="NA"),
            transaction_record("2", transaction_type="debit", amount="-1"),
            transaction_record("3", "2024-07-08 06:00:00", amount="-0.0"),
            transaction_record("4", "2999-01-01"),
            transaction_record("5", "not a date"),
        ]
    )

    [entry] = read_audit_log(warehouse)
    assert entry["quality_issues"].splitlines() == [
        "NULL values in transaction_id: 3 rows",
        "NULL values in transaction_type: 1 rows",
        "Duplicate transaction_ids: 2",
        "Negative amounts: 1 rows",
        "Invalid transaction_type values: 2 rows",
        "Future-dated transactions: 1 rows",
    ]
    assert (entry["status"], entry["rows_ingested"], entry["rows_rejected"]) == (
        "SUCCESS_WITH_WARNINGS",
        3,
        5,
    )
    assert get_transaction_ids(warehouse) == ["2", "3", "4"]


def test_loads_only_new_ids_strictly_after_high_water_mark(run, warehouse):
    run([transaction_record("old", "2024-07-05")])
    result = run(
        [
            transaction_record("late", "2024-07-04"),
            transaction_record("at the mark", "2024-07-05"),
            transaction_record("old", "2024-07-07"),
            transaction_record("new", "2024-07-06", amount="1"),
            transaction_record("new", "2024-07-07", amount="2"),
        ],
        run_time=TUESDAY,
    ).transactions

    assert (
        result.rows_below_mark,
        result.rows_known_id,
        result.rows_repeated,
        result.rows_ingested,
    ) == (2, 1, 1, 1)
    table = warehouse.transactions
    assert table.read().filter("transaction_id = 'new'").first().amount == 1
    assert (
        get_high_water_mark(table, table.latest())
        == high_water_mark(table.read()).first().mark
        == datetime(2024, 7, 6)
    )


@pytest.mark.parametrize("resent_on", ["2024-07-05", "2024-07-06"])
def test_run_without_new_transactions_writes_no_transaction_files(
    run, warehouse, resent_on
):
    run([transaction_record("1", "2024-07-05")])
    files_before = set(Path(warehouse.transactions.location).rglob("*"))

    run([transaction_record("1", resent_on)], run_time=TUESDAY)

    assert set(Path(warehouse.transactions.location).rglob("*")) == files_before
    assert [entry["rows_ingested"] for entry in read_audit_log(warehouse)] == [1, 0]


@pytest.mark.parametrize(
    "cap_mark, loaded", [(False, ["1", "typo"]), (True, ["1", "2", "typo"])]
)
def test_future_date_blocks_later_loads_unless_high_water_mark_is_capped(
    run, warehouse, cap_mark, loaded
):
    run(
        [
            transaction_record("1", "2024-07-07"),
            transaction_record("typo", "2042-07-07"),
        ],
        cap_mark=cap_mark,
    )
    run(
        [transaction_record("0", "2024-07-06"), transaction_record("2", "2024-07-08")],
        run_time=TUESDAY,
        cap_mark=cap_mark,
    )
    assert get_transaction_ids(warehouse) == loaded


def test_upsert_updates_only_balance_and_load_time(run, warehouse):
    run([], [account_record("A"), account_record("idle")])
    changes = [
        account_record("A", "7", account_type="OFFSET"),
        account_record("B", "1", account_type="OFFSET"),
        account_record("B", "2"),
    ]

    result = run([], changes, run_time=TUESDAY).accounts

    assert (result.inserted, result.updated) == (1, 1)
    accounts = collect_rows(warehouse.accounts.read())
    actual = {
        row["account_id"]: (row["account_type"], row["balance"], row["loaded_at"])
        for row in accounts
    }
    assert actual == {
        "A": ("SAVINGS", 7, TUESDAY),
        "B": ("OFFSET", 2, TUESDAY),
        "idle": ("SAVINGS", 100, MONDAY),
    }


def test_strict_run_raises_on_duplicate_account(run, warehouse):
    with pytest.raises(DuplicateAccountError, match="'A'"):
        run(
            [transaction_record("1")],
            [account_record("A"), account_record("A")],
            strict_accounts=True,
        )
    assert (warehouse.accounts.read().count(), get_transaction_ids(warehouse)) == (
        0,
        [],
    )


@pytest.mark.parametrize("absent", ["nowhere.csv", "empty-folder"])
def test_missing_source_raises_and_logs_path_before_loading(
    warehouse, tmp_path, absent
):
    (tmp_path / "empty-folder" / "deeper").mkdir(parents=True)
    (tmp_path / "empty-folder" / "_SUCCESS").touch()
    accounts = Source(write_csv(tmp_path / "accounts.csv", [account_record("A")]))

    with pytest.raises(FileNotFoundError, match=absent):
        run_daily_ingest(Source(str(tmp_path / absent)), accounts, warehouse, MONDAY)

    [entry] = read_audit_log(warehouse)
    assert entry["status"] == "FAILED" and absent in entry["quality_issues"]
    assert warehouse.accounts.read().count() == 0


def test_retry_after_failed_publish_loads_and_quarantines_once(
    run, warehouse, monkeypatch
):
    records = [transaction_record("1"), transaction_record("2", amount="?")]

    def fail_publish(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.transactions, "publish", fail_publish)
        run(records)
    assert (warehouse.accounts.read().count(), get_transaction_ids(warehouse)) == (
        1,
        [],
    )

    run(records)

    assert get_transaction_ids(warehouse) == ["1"]
    [quarantined] = collect_rows(warehouse.quarantine(TRANSACTIONS).read())
    assert (quarantined["amount"], quarantined["reasons"]) == ("?", "amount:unreadable")
    assert [(e["status"], e["rows_ingested"]) for e in read_audit_log(warehouse)] == [
        ("FAILED", 0),
        ("SUCCESS", 1),
    ]


def test_rerun_preserves_original_audit_entry_and_report(run, warehouse):
    records = [transaction_record("1"), transaction_record("2", amount="?")]
    run(records)
    entries = read_audit_log(warehouse)
    reports = collect_rows(run_reports(warehouse).read())

    assert run(records).entry.run_id == 1

    assert (read_audit_log(warehouse), collect_rows(run_reports(warehouse).read())) == (
        entries,
        reports,
    )
    assert [entry["rows_ingested"] for entry in entries] == [1]
    run([*records, transaction_record("3", "2024-07-02")])
    assert [
        (entry["run_id"], entry["rows_ingested"]) for entry in read_audit_log(warehouse)
    ] == [(1, 2)]


@pytest.mark.parametrize("minutes_later", [0, 5])
def test_retry_logs_rows_ingested_before_audit_write_failed(
    run, warehouse, monkeypatch, minutes_later
):
    def fail_publish(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.ingest_runs, "publish", fail_publish)
        run([transaction_record("1")])

    run([transaction_record("1")], run_time=MONDAY + timedelta(minutes=minutes_later))
    run([transaction_record("1")], run_time=MONDAY + timedelta(hours=1))

    assert [entry["rows_ingested"] for entry in read_audit_log(warehouse)] == [1, 0]


def test_same_day_loads_from_same_path_preserve_quarantined_records(run, warehouse):
    for hours, amount in enumerate(["morning?", "1.00", "evening?"]):
        run(
            [transaction_record("1", amount=amount)],
            run_time=MONDAY + timedelta(hours=hours),
        )
    quarantined = collect_rows(warehouse.quarantine(TRANSACTIONS).read())
    assert sorted(row["amount"] for row in quarantined) == ["evening?", "morning?"]


def test_run_logs_and_stores_record_outcome_counts(run, warehouse, caplog):
    first = run([transaction_record("old", "2024-07-05")]).report
    new = [
        transaction_record(str(n), "2024-07-06", description="x" * 100)
        for n in range(1200)
    ]
    excluded = [
        transaction_record("late"),
        transaction_record("old", "2024-07-06"),
        transaction_record("?", amount="?"),
    ]

    caplog.clear()
    with caplog.at_level(logging.INFO, "ledgerdock"):
        second = run([*new, *new[:2], *excluded], run_time=TUESDAY).report

    assert first.quality_message == "All quality checks passed. 1 rows."
    assert [
        record.message for record in caplog.records if record.name.endswith("report")
    ] == [
        "Sources: accounts 0.0 MB, transactions 0.3 MB",
        "Checked 1,205 transaction records against the mark 2024-07-05 00:00:00: 1 rejected, "
        "1 at or below the mark, 1 already stored, 2 repeated, 1,200 ingested",
        "Quality issues:\n  - Duplicate transaction_ids: 2",
        "Upserted 1 accounts.",
        "Loaded 1,200 transactions.",
    ]
    assert collect_rows(run_reports(warehouse).read().orderBy("run_date")) == [
        vars(first),
        vars(second),
    ]
    assert run(
        new, run_time=TUESDAY + timedelta(days=1)
    ).report.transactions_message.startswith("No new transactions")


def test_retries_are_five_minutes_apart_and_last_failure_is_raised():
    attempt_times, delays = [], []

    def fail_attempt(run_time):
        attempt_times.append(run_time)
        raise OSError(f"attempt {len(attempt_times)}")

    with pytest.raises(OSError, match="attempt 3"):
        run_with_retries(fail_attempt, MONDAY, sleep=delays.append)
    assert attempt_times == [
        MONDAY + timedelta(minutes=minutes) for minutes in (0, 5, 10)
    ]
    assert delays == [300, 300]


def test_backfill_loads_late_records_once_without_advancing_high_water_mark(
    run, warehouse, tmp_path
):
    run([transaction_record("1", "2024-07-05")])
    records = [
        transaction_record("late", "2024-07-04", amount="3"),
        transaction_record("ahead", "2024-07-06"),
    ]
    source = Source(write_csv(tmp_path / "late.csv", records))

    [backfilled] = collect_rows(run_backfill(source, warehouse, TUESDAY))

    assert (backfilled["amount"], backfilled["seconds_behind"]) == (
        Decimal("3.00"),
        86_400,
    )
    assert run_backfill(source, warehouse, TUESDAY).isEmpty()
    assert get_transaction_ids(warehouse) == ["1", "late"]
