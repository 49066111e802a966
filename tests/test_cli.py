"""End-to-end tests that run CLI commands in sequence against a warehouse."""

import subprocess
import sys

import pytest

from ledgerdock.cli import main
from ledgerdock.jobs.export import read_export
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.data_folder import table_path
from ledgerdock.sources.frames import create_small_dataframe
from tests.rows import (
    account_record,
    collect_rows,
    stored_transaction,
    transaction_record,
    write_csv,
    write_data_folder,
)


@pytest.fixture
def command(warehouse):
    def run_command(name: str, **options) -> None:
        main(
            [
                name,
                "--target",
                warehouse.location,
                *(f"--{k.replace('_', '-')}={v}" for k, v in options.items()),
            ]
        )

    return run_command


def test_commands_cover_warehouse_lifecycle(spark, warehouse, command, tmp_path):
    history = write_data_folder(
        tmp_path / "old",
        stored_transactions=[stored_transaction("old", account_number="7")],
    )
    accounts = write_csv(
        tmp_path / "accounts" / "delivery=2024-07-04" / "a.csv", [account_record("A")]
    )
    write_csv(
        tmp_path / "inbox" / "delivery=2024-07-04" / "t.csv",
        [transaction_record("streamed", "2024-07-03")],
    )
    malformed = transaction_record(
        "mended", "2024-07-04", amount="$1", status="PENDING"
    )

    command(
        "adopt", table="transactions", path=table_path(history, "stored_transactions")
    )
    command("repair")
    command(
        "ingest",
        transactions=write_csv(tmp_path / "t.csv", [transaction_record("daily")]),
        accounts=accounts,
    )
    command(
        "landed",
        transactions=write_csv(
            tmp_path / "b.csv", [transaction_record("landed", "2024-07-02")]
        ),
    )
    command(
        "backfill",
        transactions=write_csv(
            tmp_path / "l.csv", [transaction_record("late", "2024-06-15")]
        ),
    )
    command("stream", transactions=tmp_path / "inbox", accounts=tmp_path / "accounts")
    command(
        "ingest",
        transactions=write_csv(tmp_path / "m.csv", [malformed]),
        accounts=accounts,
        layout="declared",
    )
    command("mend")
    command(
        "settle",
        transactions=write_csv(
            tmp_path / "s.csv", [malformed | {"amount": "1", "status": "DECLINED"}]
        ),
    )
    command("compact")
    command("export", output=tmp_path / "export")

    exported = collect_rows(
        read_export(spark, str(tmp_path / "export")).orderBy("position")
    )
    assert [row["transaction_id"] for row in exported] == [
        "old",
        "late",
        "daily",
        "landed",
        "streamed",
        "mended",
    ]
    assert (exported[0]["account_number"], exported[-1]["status"]) == (
        "0000000007",
        "DECLINED",
    )

    command("restore", table="transactions", version=0)
    command("register")
    assert spark.sql("SELECT account_number FROM raw.transactions").collect() == [
        ("7",)
    ]
    assert spark.table("raw.ingest_runs").count() == 6


def test_ingest_retries_and_then_fails(warehouse, command, tmp_path):
    with pytest.raises(FileNotFoundError):
        command(
            "ingest",
            transactions=tmp_path / "t.csv",
            accounts=tmp_path / "a.csv",
            retry_delay=0,
        )
    assert [
        entry["status"] for entry in collect_rows(warehouse.ingest_runs.read())
    ] == ["FAILED"] * 3


def test_check_reports_row_counts_and_violations(spark, tmp_path, capsys):
    transactions = write_csv(
        tmp_path / "t.csv",
        [transaction_record("1", amount="-1"), transaction_record("2")],
    )

    main(
        [
            "check",
            "--transactions",
            transactions,
            "--accounts",
            write_csv(tmp_path / "a.csv", [account_record("A")]),
        ]
    )

    output = capsys.readouterr().out.replace(" ", "")
    assert "|accounts|true|1|0|" in output and "|negative_amount|1|2|" in output


def test_versions_lists_folders_referenced_only_by_older_versions(
    warehouse, command, tmp_path, capsys
):
    transactions = write_csv(tmp_path / "t.csv", [transaction_record("1")])
    for key in "AB":
        command(
            "ingest",
            transactions=transactions,
            accounts=write_csv(tmp_path / "a.csv", [account_record(key)]),
        )

    command("versions", table="accounts", last=1)

    [superseded] = warehouse.accounts.version(0).parts
    assert capsys.readouterr().out.splitlines() == [
        "version 1: 2 rows in 1 parts",
        f"unused: {superseded.path}",
    ]


def test_queries_read_warehouse_and_dry_run_changes(spark, warehouse, tmp_path):
    invalid_row = stored_transaction("1", account_number="7", transaction_type="CREDIT")
    initial_version = warehouse.transactions.append(
        create_small_dataframe(spark, [invalid_row], TRANSACTIONS.schema)
    )

    def run_query(name: str) -> list[dict]:
        main(
            [
                "query",
                name,
                "--data",
                warehouse.location,
                "--save",
                str(tmp_path / name),
            ]
        )
        return collect_rows(spark.read.parquet(str(tmp_path / name)))

    assert [row["expected_type"] for row in run_query("type_category_mismatches")] == [
        "DEBIT"
    ]
    assert [row["account_number"] for row in run_query("repair_stored_history")] == [
        "0000000007"
    ]
    assert (
        warehouse.transactions.latest() == initial_version
        and not warehouse.transactions.unused_folders(keep=1)
    )


def test_queries_are_listed_with_descriptions_without_spark_session(pytestconfig):
    output = subprocess.check_output(
        [sys.executable, "-m", "ledgerdock", "queries"], cwd=pytestconfig.rootpath
    )
    descriptions = dict(line.split(": ", 1) for line in output.decode().splitlines())
    assert "daily_ingest_run" in descriptions and all(
        text.endswith(".") for text in descriptions.values()
    )
