"""Test ingestion of landed branch files, using Python's CSV reader as the reference."""

import random
from collections import Counter
from pathlib import Path

import pytest

from ledgerdock.jobs.landed import load_folder
from ledgerdock.plans import files
from ledgerdock.plans.rehearsal import RUN_TIME
from ledgerdock.schemas import ACCOUNTS, SOURCE_ENTITIES, TRANSACTIONS
from ledgerdock.sources import csv_blocks, csv_by_header
from ledgerdock.sources.csv_by_header import read_by_header
from ledgerdock.sources.storage import materialize
from tests import brute_force
from tests.rows import (
    assert_same_rows,
    collect_rows,
    table_rows,
    transaction_record,
    write_csv,
)

OUTCOME_COUNT_COLUMNS = (
    "rows_malformed",
    "rows_rejected",
    "rows_below_mark",
    "rows_known_id",
    "rows_repeated",
    "rows_ingested",
)


@pytest.mark.parametrize(
    "entity, query",
    [
        (TRANSACTIONS, files.read_transaction_files),
        (ACCOUNTS, files.read_account_files),
    ],
)
def test_columns_are_mapped_by_header_name(spark, data_dir, entity, query):
    expected = [
        {
            "file_id": record["file_id"],
            "record_index": record["record_index"],
            **brute_force.cast_record(record, entity),
        }
        for record in brute_force.read_landed_records(data_dir, entity)
        if not record["too_many_fields"]
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_block_read_matches_whole_file_read(spark, awkward_dir, configure, monkeypatch):
    whole_file_rows = collect_rows(files.read_transaction_files(spark, awkward_dir))
    monkeypatch.setattr(csv_by_header, "WHOLE_FILE_BYTES", 1000)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    assert_same_rows(files.read_transaction_files(spark, awkward_dir), whole_file_rows)


@pytest.mark.parametrize(
    "block_bytes, batch_rows", [(17, 10_000), (150, 10_000), (150, 3)]
)
def test_handles_block_boundaries_in_quoted_fields(
    spark, tmp_path, configure, monkeypatch, block_bytes, batch_rows
):
    # Synthetic fields. Some resemble complete records or the start or end of a quoted field.
    fields = [
        "plain",
        "",
        '5" nail',
        '"a\nb"',
        '"\n\n\n"',
        '"x,y\r\n1,2\r\n"',
        '""""',
        '"\n""\n"',
        '",\n,"',
        '"é\r"',
    ]
    fields.append('"' + "long line\n" * 9 + '"')
    rng = random.Random(1)
    lines = (
        ",".join(rng.choices(fields, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(block_bytes)
    )
    content = '\ufeff\n"un\nknown",bsb\n' + "".join(lines)
    (tmp_path / "large.csv").write_bytes(content.encode())
    monkeypatch.setattr(csv_by_header, "WHOLE_FILE_BYTES", 0)
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})

    def materialize_and_change_block_size(df, location):
        materialized_df = materialize(df, location)
        configure({"spark.sql.files.maxPartitionBytes": "128m"})
        return materialized_df

    monkeypatch.setattr(csv_blocks, "materialize", materialize_and_change_block_size)

    records_df = read_by_header(
        spark, str(tmp_path / "large.csv"), ACCOUNTS, str(tmp_path / "scratch")
    )

    _, expected = brute_force.parse_csv(content)
    assert_same_rows(
        records_df.select("record_no", "bsb", "too_many_fields"),
        [
            {"record_no": n, "bsb": bsb, "too_many_fields": False}
            for n, (_, bsb) in enumerate(expected, 1)
        ],
    )


def test_load_reports_outcome_counts_per_file(spark, data_dir):
    table = brute_force.stored_by_id(data_dir)
    records = list(brute_force.read_landed_records(data_dir, TRANSACTIONS))
    outcomes = brute_force.load(
        records, table, brute_force.get_high_water_mark(table), RUN_TIME
    )
    counts = Counter(zip((record["file_id"] for record in records), outcomes))
    file_ids = [
        file["file_id"]
        for file in table_rows(data_dir, "landed_files")
        if file["entity"] == "transactions"
    ]
    expected = [
        {
            "file_id": file_id,
            "rows_read": sum(
                counts[file_id, outcome] for outcome in OUTCOME_COUNT_COLUMNS
            ),
        }
        | {outcome: counts[file_id, outcome] for outcome in OUTCOME_COUNT_COLUMNS}
        for file_id in file_ids
    ]
    assert_same_rows(files.load_landed_files(spark, data_dir), expected)


def test_file_structure_report(spark, data_dir):
    columns = {entity.name: entity.source_columns for entity in SOURCE_ENTITIES}
    landed_files = [
        file
        for file in table_rows(data_dir, "landed_files")
        if file["entity"] in columns
    ]
    expected, original_file_ids = [], {}
    for file in sorted(landed_files, key=lambda file: file["file_id"]):
        source_columns, (header, records) = columns[
            file["entity"]
        ], brute_force.parse_csv(file["content"])
        positions = [header.index(name) for name in source_columns if name in header]
        expected.append(
            {
                "file_id": file["file_id"],
                "entity": file["entity"],
                "header_fields": len(header),
                "absent_columns": ",".join(
                    name for name in source_columns if name not in header
                )
                or None,
                "unknown_fields": sum(name not in source_columns for name in header),
                "reordered": positions != sorted(positions),
                "records": len(records),
                "short_records": sum(len(record) < len(header) for record in records),
                "long_records": sum(len(record) > len(header) for record in records),
                "copy_of": original_file_ids.get((file["entity"], file["content"])),
            }
        )
        original_file_ids.setdefault((file["entity"], file["content"]), file["file_id"])
    assert_same_rows(files.file_structure_report(spark, data_dir), expected)


def test_rejected_records_are_quarantined_with_source_file_and_record_number(
    warehouse, tmp_path
):
    records = [transaction_record("1"), transaction_record("2", amount="?")]
    path = write_csv(tmp_path / "in" / "north" / "a.csv", records)
    with open(path, "a") as file:
        file.write("3" + "," * 14)

    load_folder(str(tmp_path / "in"), warehouse, RUN_TIME)

    quarantined = collect_rows(
        warehouse.quarantine(TRANSACTIONS).read().orderBy("record_no")
    )
    reasons = [(row["record_no"], row["reasons"]) for row in quarantined]
    assert reasons == [(2, "amount:unreadable"), (3, "record:too_many_fields")]
    assert all(row["source_file"].endswith("north/a.csv") for row in quarantined)
    [entry] = collect_rows(warehouse.ingest_runs.read())
    assert (entry["rows_ingested"], entry["rows_rejected"]) == (1, 2)


@pytest.fixture(params=["whole", "in blocks"])
def route(request, configure, monkeypatch):
    """Run the test with both the whole-file reader (small files) and the block reader (large files)."""
    if request.param == "in blocks":
        monkeypatch.setattr(csv_by_header, "WHOLE_FILE_BYTES", 0)
        configure({"spark.sql.files.maxPartitionBytes": 1500})


@pytest.mark.parametrize(
    "broken_line, counts", [(0, (0, 0, 50)), (3, (49, 1, 0)), (50, (49, 1, 0))]
)
def test_unclosed_quote_corrupts_only_its_own_line_at_any_file_size(
    warehouse, tmp_path, route, broken_line, counts
):
    path = Path(
        write_csv(
            tmp_path / "in" / "a.csv", [transaction_record(str(n)) for n in range(50)]
        )
    )
    lines = path.read_text().splitlines()
    # Deliberately malformed synthetic data. In the header, the quote makes the ID column unrecognizable.
    lines[broken_line] = '"' + lines[broken_line]
    path.write_text("\n".join(lines))

    [result] = collect_rows(load_folder(str(path.parent), warehouse, RUN_TIME))

    assert [
        result[f"rows_{name}"] for name in ("read", "ingested", "malformed", "rejected")
    ] == [50, *counts]
    unclosed_quote_df = (
        warehouse.quarantine(TRANSACTIONS)
        .read()
        .filter("reasons = 'record:unclosed_quote'")
    )
    assert [row.record_no for row in unclosed_quote_df.collect()] == [
        broken_line
    ] * counts[1]


def test_block_read_matches_whole_file_read_with_malformed_quoting(
    spark, tmp_path, configure, monkeypatch
):
    # Deliberately malformed synthetic data.
    rng = random.Random(2)
    for index in range(150):
        tokens = rng.choices(
            ['"', '""', ",", "\n", "\r\n", "\r", "ab"],
            [2, 1, 4, 6, 2, 1, 8],
            k=rng.randint(1, 50),
        )
        (tmp_path / f"{index}.csv").write_bytes(
            ("account_id,bsb\n" * (index % 9 > 0) + "".join(tokens)).encode()
        )
    whole_file_rows = collect_rows(read_by_header(spark, str(tmp_path), ACCOUNTS))
    monkeypatch.setattr(csv_by_header, "WHOLE_FILE_BYTES", 0)
    configure(
        {"spark.sql.files.maxPartitionBytes": 24, "spark.sql.files.maxPartitionNum": 8}
    )

    assert_same_rows(read_by_header(spark, str(tmp_path), ACCOUNTS), whole_file_rows)
    assert any(row["unclosed_quote"] for row in whole_file_rows)


def test_very_long_quoted_field_is_one_record_at_any_file_size(spark, tmp_path, route):
    long_text = 'a "b",\r\n' * 10_000
    path = write_csv(
        tmp_path / "a.csv", [{"account_id": long_text}, {"account_id": "next"}]
    )
    records_df = read_by_header(spark, path, ACCOUNTS).select(
        "record_no", "account_id", "unclosed_quote"
    )
    assert sorted(map(tuple, records_df.collect())) == [
        (1, long_text, False),
        (2, "next", False),
    ]


def test_reader_tolerates_malformed_files_and_huge_fields(spark, tmp_path):
    # Deliberately malformed synthetic data.
    (tmp_path / "unclosed.csv").write_text('account_id,bsb\n"open,1\nx"y,"2"z\n"')
    (tmp_path / "binary.csv").write_bytes(bytes(range(256)) * 4)
    (tmp_path / "old_line_ends.csv").write_bytes(b"account_id\rA\rB\r")
    long_text = 'a "b",\r\n' * 200_000
    write_csv(tmp_path / "sound.csv", [{"account_id": long_text}])

    records_df = read_by_header(spark, str(tmp_path), ACCOUNTS)

    assert [
        row["account_id"]
        for row in collect_rows(records_df)
        if row["source_file"].endswith("sound.csv")
    ] == [long_text]
