"""Test multi-step loads against a record-by-record reference implementation."""

import pytest

from ledgerdock.jobs.staging import accept_or_quarantine
from ledgerdock.plans import ingest, streams
from ledgerdock.plans.rehearsal import RUN_TIME, read_feed
from ledgerdock.schemas import ACCOUNTS, SOURCE_ENTITIES
from ledgerdock.sources.data_folder import FEEDS
from tests import brute_force
from tests.rows import assert_same_rows, collect_rows, table_rows


def compute_expected_upsert_result(data_dir: str) -> tuple[dict, set, int]:
    """Return the post-upsert balance per account, the upserted account IDs and the invalid record count."""
    feed = brute_force.read_sorted_feed(data_dir, "account_feed")
    valid = [
        brute_force.cast_record(record, ACCOUNTS)
        for record in feed
        if brute_force.is_valid(record, ACCOUNTS)
    ]
    balances = {
        row["account_id"]: row["balance"]
        for row in table_rows(data_dir, "stored_accounts") + valid
    }
    return balances, {row["account_id"] for row in valid}, len(feed) - len(valid)


def load_full_feed(data_dir: str, table: dict) -> list[str]:
    feed = brute_force.read_sorted_feed(data_dir, "transaction_feed")
    return brute_force.load(
        feed, table, brute_force.get_high_water_mark(table), RUN_TIME
    )


@pytest.mark.parametrize("entity", SOURCE_ENTITIES, ids=lambda entity: entity.name)
def test_every_record_is_either_accepted_or_quarantined(
    spark, warehouse, awkward_dir, entity
):
    feed = table_rows(awkward_dir, FEEDS[entity])

    accept_or_quarantine(read_feed(spark, awkward_dir, entity), entity, warehouse)

    accepted = [
        record | brute_force.cast_record(record, entity)
        for record in feed
        if brute_force.is_valid(record, entity)
    ]
    assert_same_rows(warehouse.accepted(entity).read(), accepted)
    rejected = [record for record in feed if not brute_force.is_valid(record, entity)]
    assert_same_rows(
        warehouse.quarantine(entity).read().drop("source_file", "reasons"), rejected
    )


def test_daily_run_logs_exact_counts(spark, data_dir):
    table = brute_force.stored_by_id(data_dir)
    outcomes = load_full_feed(data_dir, table)
    balances, _, invalid_account_count = compute_expected_upsert_result(data_dir)
    check_only_entry = max(
        collect_rows(ingest.log_ingest_run(spark, data_dir)),
        key=lambda entry: entry["run_id"],
    )

    [entry] = collect_rows(ingest.daily_ingest_run(spark, data_dir))

    assert entry["completed_at"] >= RUN_TIME
    assert entry == check_only_entry | {
        "completed_at": entry["completed_at"],
        "rows_ingested": outcomes.count("rows_ingested"),
        "rows_rejected": outcomes.count("rows_rejected") + invalid_account_count,
        "accounts_after": len(balances),
        "transactions_after": len(table),
    }


def test_rerun_is_idempotent(spark, data_dir):
    table = brute_force.stored_by_id(data_dir)
    initial_high_water_mark = brute_force.get_high_water_mark(table)
    ingested_count = load_full_feed(data_dir, table).count("rows_ingested")
    balances, upserted_ids, _ = compute_expected_upsert_result(data_dir)
    existing = {
        row["account_id"]: row["loaded_at"]
        for row in table_rows(data_dir, "stored_accounts")
    }
    totals = {
        "transactions_after": len(table),
        "accounts_after": len(balances),
        "balance_total": sum(balances.values()),
    }

    first_run, second_run = collect_rows(
        ingest.ingest_rerun(spark, data_dir).orderBy("run_no")
    )

    assert first_run == totals | {
        "run_no": 1,
        "mark": initial_high_water_mark,
        "rows_ingested": ingested_count,
        "accounts_inserted": len(upserted_ids - existing.keys()),
        "accounts_updated": len(upserted_ids & existing.keys()),
        "accounts_stamped": len(
            upserted_ids
            | {key for key, loaded_at in existing.items() if loaded_at == RUN_TIME}
        ),
    }
    assert second_run == totals | {
        "run_no": 2,
        "mark": brute_force.get_high_water_mark(table),
        "rows_ingested": 0,
        "accounts_inserted": 0,
        "accounts_updated": len(upserted_ids),
        "accounts_stamped": len(upserted_ids),
    }


@pytest.mark.parametrize("cap_mark", [False, True])
def test_daily_runs_load_incrementally(spark, data_dir, cap_mark):
    expected = list(
        brute_force.simulate_daily_loads(
            data_dir, brute_force.stored_by_id(data_dir), cap_mark
        )
    )
    if cap_mark:
        assert_same_rows(ingest.daily_runs_capped_mark(spark, data_dir), expected)
    else:
        expected = [
            {name: value for name, value in row.items() if name != "future_ingested"}
            for row in expected
        ]
        assert_same_rows(ingest.daily_runs_in_order(spark, data_dir), expected)


def test_daily_runs_match_reference_on_large_data_code_path(
    spark, awkward_dir, as_if_large
):
    expected = list(
        brute_force.simulate_daily_loads(
            awkward_dir, brute_force.stored_by_id(awkward_dir), cap_mark=True
        )
    )
    assert_same_rows(ingest.daily_runs_capped_mark(spark, awkward_dir), expected)


def test_streaming_ingest_matches_daily_batch_runs(spark, data_dir):
    table = brute_force.stored_by_id(data_dir)
    existing_ids = set(table)
    list(brute_force.simulate_daily_loads(data_dir, table, cap_mark=False))
    assert_same_rows(
        streams.stream_ingest(spark, data_dir),
        [row for key, row in table.items() if key not in existing_ids],
    )
