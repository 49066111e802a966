"""Test bulk CSV reads and the sorted CSV export."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from ledgerdock.jobs.export import export_transactions, read_export
from ledgerdock.operators.keyed import first_per_key
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources import csv_files
from ledgerdock.sources.csv_files import Layout, read_csv
from ledgerdock.sources.data_folder import read_table
from ledgerdock.sources.frames import create_small_dataframe
from tests.rows import (
    assert_same_rows,
    collect_rows,
    stored_transaction,
    transaction_record,
    write_csv,
)

COLUMNS = TRANSACTIONS.source_columns


def test_columns_are_resolved_by_name_in_each_file(spark, tmp_path):
    records = [
        transaction_record(str(n), description='two\nlines, "quoted"', status="PENDING")
        for n in range(4)
    ]
    write_csv(tmp_path / "declared.csv", records[:1])
    write_csv(tmp_path / "back to front + [100%].csv", records[1:2], COLUMNS[::-1])
    write_csv(tmp_path / "deeper" / "extra.csv", records[2:3], ["note", *COLUMNS])
    write_csv(tmp_path / "fewer.csv", records[3:], COLUMNS[:-2])
    (tmp_path / "empty.csv").touch()

    records[3] |= {"channel": None, "status": "SETTLED"}
    assert_same_rows(
        read_csv(spark, str(tmp_path), TRANSACTIONS).select(COLUMNS), records
    )


def test_handles_byte_order_mark_and_ragged_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufefftransaction_id,bsb\n1,"a,b"\n\n2\n3,a,\n', encoding="utf-8"
    )
    records_df = read_csv(spark, str(tmp_path), TRANSACTIONS).select(
        "transaction_id", "bsb", "too_many_fields"
    )
    assert sorted(map(tuple, records_df.collect())) == [
        ("1", "a,b", False),
        ("2", None, False),
        ("3", "a", True),
    ]


@pytest.mark.parametrize("layout", [Layout.DECLARED, Layout.NUMBERED])
def test_fixed_layout_rejects_mismatched_header(spark, tmp_path, layout):
    write_csv(tmp_path / "a.csv", [transaction_record("1")], COLUMNS[::-1])
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, str(tmp_path), TRANSACTIONS, layout).collect()


def test_declared_layout_flags_records_with_too_many_fields(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv", [transaction_record("whole", description="a,b\nc")]
    )
    with open(path, "a") as file:
        file.write("short,x\r\nlong" + "," * 14)
    records = read_csv(spark, path, TRANSACTIONS, Layout.DECLARED).collect()
    assert {r.transaction_id: r.too_many_fields for r in records} == {
        "whole": False,
        "short": False,
        "long": True,
    }


def test_numbered_layout_orders_by_batch_date_and_record_no(spark, tmp_path):
    header = TRANSACTIONS.feed_schema.names
    for name, batch_date, record_no in (
        ("a", "2024-07-02", 1),
        ("b", "2024-07-01", 10),
        ("c", "2024-07-01", 9),
    ):
        record = transaction_record("1", description=name) | {
            "batch_date": batch_date,
            "record_no": record_no,
        }
        write_csv(tmp_path / f"{name}.csv", [record], header)
    records_df = read_csv(spark, str(tmp_path), TRANSACTIONS, Layout.NUMBERED)
    assert first_per_key(records_df, "transaction_id").first().description == "c"


@pytest.mark.parametrize("layout", [Layout.ANY, Layout.DECLARED])
def test_first_per_key_orders_by_file_name_not_file_size(spark, tmp_path, layout):
    for file_no in range(12):
        records = [
            transaction_record(str(n % 3), amount=f"{file_no}.{n}")
            for n in range(6 + 20 * file_no)
        ]
        write_csv(tmp_path / f"{file_no:02d}.csv", records)
    deduplicated_df = first_per_key(
        read_csv(spark, str(tmp_path), TRANSACTIONS, layout), "transaction_id"
    )
    assert sorted(row["amount"] for row in collect_rows(deduplicated_df)) == [
        "0.0",
        "0.1",
        "0.2",
    ]


@pytest.mark.parametrize(
    "records_per_file, most_tasks, least_files",
    [(700, 100, 11), (1, 8, 900), (9, 400, 1001)],
)
def test_export_is_ordered_across_many_files(
    spark,
    sample_dir,
    tmp_path,
    configure,
    monkeypatch,
    records_per_file,
    most_tasks,
    least_files,
):
    # In the second case, each task has enough rows to exceed the file count at which Spark's file names still sort.
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", records_per_file)
    monkeypatch.setattr(csv_files, "_MAX_ORDERED_TASKS", most_tasks)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 300})
    transactions_df = read_table(spark, sample_dir, "stored_transactions")
    folder = tmp_path / "new" / "export"
    sorted_ids = [
        row["transaction_id"]
        for row in collect_rows(
            transactions_df.orderBy("transaction_date", "transaction_id")
        )
    ]

    assert export_transactions(transactions_df, str(folder)) == len(sorted_ids)

    files = [
        path.read_text(encoding="utf-8").splitlines(keepends=True)
        for path in sorted(folder.glob("*.csv"))
    ]
    assert len(files) >= least_files
    assert [
        record["transaction_id"] for lines in files for record in csv.DictReader(lines)
    ] == sorted_ids
    export_df = read_export(spark, str(folder))
    # Change how files are assigned to tasks, as can happen when a cluster loses executors.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 200_000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    assert sum(path.endswith(".csv") for path in export_df.inputFiles()) == len(files)
    assert {
        row["position"]: row["transaction_id"] for row in collect_rows(export_df)
    } == dict(enumerate(sorted_ids, 1))


def test_export_uses_source_csv_dialect(spark, tmp_path):
    row = stored_transaction(
        "1",
        datetime(2024, 10, 6, 2, 30, 0, 999),
        description=' say "hi"\\',
        merchant_name=None,
    )
    export_transactions(
        create_small_dataframe(spark, [row], TRANSACTIONS.schema),
        str(tmp_path / "export"),
    )
    [file] = (tmp_path / "export").glob("*.csv")
    assert file.read_text().splitlines() == [
        ",".join(COLUMNS),
        "1,ACC0000001,001-001,0012345678,2024-10-06 02:30:00,12.50,DEBIT,,Groceries,NSW,"
        '" say ""hi""\\",87.50,EFTPOS,SETTLED',
    ]


def test_export_of_empty_table_writes_no_files(warehouse, tmp_path):
    assert (
        export_transactions(warehouse.transactions.read(), str(tmp_path / "export"))
        == 0
    )
    assert list(Path(tmp_path / "export").iterdir()) == []
