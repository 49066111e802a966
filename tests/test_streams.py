"""Check that streaming output tables are unaffected by micro-batch boundaries and crashes."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ledgerdock.plans import streams
from ledgerdock.schemas import ACCOUNTS, TRANSACTIONS
from ledgerdock.sources import csv_by_header
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.table import Table
from ledgerdock.sources.warehouse import Warehouse
from ledgerdock.streaming.arrivals import stream_feed_records, read_deliveries
from ledgerdock.streaming.late_records import LateRecords
from ledgerdock.streaming.loads import AccountUpsert, DailyIngest, NewTransactions
from ledgerdock.streaming.totals import AccountPositions, DailyTotals, QualityCounts
from tests.rows import (
    account_record,
    as_feed,
    assert_same_rows,
    collect_rows,
    transaction_record,
    write_csv,
)

TRANSACTION_DAYS = {
    date(2024, 7, 2): [
        transaction_record("1"),
        transaction_record("1", "2024-07-01 11:00:00"),
        transaction_record(None),
    ],
    date(2024, 7, 3): [
        transaction_record("1"),
        transaction_record("2", "2024-07-02"),
        transaction_record("3"),
    ],
}
ACCOUNT_DAYS = {
    date(2024, 7, 2): [account_record("A", "1"), account_record("B", "?")],
    date(2024, 7, 4): [account_record("A", "2", account_type="OFFSET")],
}


def run_with_injected_crashes(run_stream, monkeypatch) -> int:
    """Crash the stream right after each change is first published, restarting until it completes.

    Returns the number of injected crashes.
    """
    publish, published_changes = Table.publish, set()

    def publish_then_crash(table, base, parts):
        version = publish(table, base, parts)
        change = (
            table.location,
            tuple(part.name for part in version.parts if part.name),
        )
        if change not in published_changes:
            published_changes.add(change)
            raise OSError("power cut")
        return version

    with monkeypatch.context() as patch:
        patch.setattr(Table, "publish", publish_then_crash)
        for restarts in count():
            try:
                run_stream()
                return len(published_changes)
            except StreamingQueryException as error:
                assert "power cut" in str(error) and restarts < 20


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_ingest,
        streams.stream_account_upsert,
        streams.stream_new_transactions,
        streams.stream_late_records,
        streams.stream_quality_counts,
        streams.stream_daily_totals,
        streams.stream_account_positions,
    ],
)
def test_incremental_processing_matches_single_batch(spark, awkward_dir, query):
    assert_same_rows(
        query(spark, awkward_dir, instalments=99),
        collect_rows(query(spark, awkward_dir, instalments=1)),
    )


@pytest.mark.parametrize(
    "job",
    [
        AccountUpsert,
        NewTransactions,
        LateRecords,
        QualityCounts,
        DailyTotals,
        AccountPositions,
    ],
)
def test_micro_batch_replay_is_idempotent(spark, tmp_path, monkeypatch, job):
    entity, records_by_day = (
        (ACCOUNTS, ACCOUNT_DAYS)
        if job is AccountUpsert
        else (TRANSACTIONS, TRANSACTION_DAYS)
    )
    for day, records in records_by_day.items():
        create_small_dataframe(
            spark, as_feed(records, day), entity.feed_schema
        ).write.parquet(f"{tmp_path}/inbox/delivery={day}")
    baseline, recovered = (
        Warehouse(spark, str(tmp_path / name)) for name in ("calm", "troubled")
    )

    def run_stream(warehouse):
        job(warehouse).catch_up(
            stream_feed_records(spark, f"{tmp_path}/inbox", entity),
            f"{warehouse.location}/progress",
        )

    run_stream(baseline)
    assert run_with_injected_crashes(lambda: run_stream(recovered), monkeypatch) > 0

    assert not job(baseline).table.read().isEmpty()
    assert_same_rows(
        job(recovered).table.read(), collect_rows(job(baseline).table.read())
    )
    assert_same_rows(
        recovered.quarantine(entity).read(),
        collect_rows(baseline.quarantine(entity).read()),
    )


COMPLETED_DAYS = [
    (date(2024, 7, 2), 1, 2, "SUCCESS_WITH_WARNINGS"),
    (date(2024, 7, 3), 1, 0, "SUCCESS"),
    (date(2024, 7, 4), 0, 0, "SUCCESS"),
]


@pytest.fixture
def inboxes(tmp_path) -> dict:
    for entity in (TRANSACTIONS, ACCOUNTS):
        (tmp_path / entity.name).mkdir()
    return {entity: str(tmp_path / entity.name) for entity in (TRANSACTIONS, ACCOUNTS)}


def write_deliveries(tmp_path, *entities) -> None:
    for entity in entities:
        for day, records in (
            ACCOUNT_DAYS if entity == ACCOUNTS else TRANSACTION_DAYS
        ).items():
            write_csv(
                tmp_path / entity.name / f"delivery={day}" / "records.csv",
                records,
                entity.source_columns[::-1],
            )


def logged(warehouse, condition: str = "true") -> list[tuple]:
    runs = warehouse.ingest_runs.read().filter(condition).orderBy("run_date", "run_id")
    return list(
        map(
            tuple,
            runs.select(
                "run_date", "rows_ingested", "rows_rejected", "status"
            ).collect(),
        )
    )


def assert_deliveries_ingested_exactly_once(warehouse) -> None:
    assert logged(warehouse, "status <> 'FAILED'") == COMPLETED_DAYS
    assert sorted(
        row["transaction_id"] for row in collect_rows(warehouse.transactions.read())
    ) == ["1", "2"]
    assert [
        (row["account_type"], row["balance"])
        for row in collect_rows(warehouse.accounts.read())
    ] == [("SAVINGS", 2)]
    assert [
        warehouse.quarantine(entity).read().count()
        for entity in (TRANSACTIONS, ACCOUNTS)
    ] == [1, 1]


def test_daily_ingest_logs_each_delivery_once_despite_crashes_and_replay(
    warehouse, inboxes, tmp_path, monkeypatch
):
    write_deliveries(tmp_path, TRANSACTIONS, ACCOUNTS)

    assert (
        run_with_injected_crashes(
            lambda: DailyIngest(warehouse, inboxes).run(f"{tmp_path}/progress"),
            monkeypatch,
        )
        >= 8
    )

    assert_deliveries_ingested_exactly_once(warehouse)
    files_before_replay = set((tmp_path / "warehouse").rglob("*"))
    DailyIngest(warehouse, inboxes).run(f"{tmp_path}/new-progress")
    assert set((tmp_path / "warehouse").rglob("*")) == files_before_replay


@pytest.mark.parametrize("order", [(TRANSACTIONS, ACCOUNTS), (ACCOUNTS, TRANSACTIONS)])
def test_day_with_sources_in_two_micro_batches_has_one_log_entry(
    warehouse, inboxes, tmp_path, order
):
    for entity in order:
        write_deliveries(tmp_path, entity)
        DailyIngest(warehouse, inboxes).run(f"{tmp_path}/progress")
    assert_deliveries_ingested_exactly_once(warehouse)


@pytest.mark.parametrize("failing", ["accounts", "transactions"])
def test_failed_delivery_is_logged_and_loaded_on_restart(
    warehouse, inboxes, tmp_path, monkeypatch, failing
):
    write_deliveries(tmp_path, TRANSACTIONS, ACCOUNTS)

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(getattr(warehouse, failing), "publish", raise_storage_error)
        DailyIngest(warehouse, inboxes).run(f"{tmp_path}/progress")
    assert (
        logged(warehouse) == [(date(2024, 7, 2), 0, 0, "FAILED")]
        and warehouse.transactions.read().isEmpty()
    )

    DailyIngest(warehouse, inboxes).run(f"{tmp_path}/progress")

    assert_deliveries_ingested_exactly_once(warehouse)


def test_large_delivery_file_is_split_across_tasks(
    spark, tmp_path, configure, monkeypatch
):
    records = [
        transaction_record(str(n), description="two\nlines" * (n % 9 == 0))
        for n in range(1, 400)
    ]
    write_csv(tmp_path / "delivery=2024-07-02" / "large.csv", records)
    monkeypatch.setattr(csv_by_header, "WHOLE_FILE_BYTES", 1000)
    configure({"spark.sql.files.maxPartitionBytes": 10_000})

    df = read_deliveries(
        spark,
        [f"{tmp_path}/delivery=2024-07-02"],
        TRANSACTIONS,
        False,
        f"{tmp_path}/scratch",
    )

    actual = collect_rows(
        df.selectExpr(
            "record_no", "transaction_id", "batch_date", "spark_partition_id() AS task"
        )
    )
    assert len({row.pop("task") for row in actual}) > 3
    expected = [
        {"record_no": n, "transaction_id": str(n), "batch_date": date(2024, 7, 2)}
        for n in range(1, 400)
    ]
    assert_same_rows(actual, expected)
