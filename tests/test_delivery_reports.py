"""Test delivery reconciliation and quality reports against hand-calculated values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerdock.plans import quality, reconciliation
from ledgerdock.schemas import ACCOUNTS
from tests import brute_force
from tests.rows import (
    account_record,
    as_feed,
    stored_transaction,
    transaction_record,
    write_data_folder,
)

FIRST, SECOND, THIRD = (date(2024, 10, day) for day in (1, 2, 3))


def make_delivered_transaction(
    batch_date: date, transaction_id: str, account_id: str = "stored", **overrides
) -> dict:
    return transaction_record(
        transaction_id, account_id=account_id, batch_date=batch_date, **overrides
    )


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    transactions = [
        make_delivered_transaction(FIRST, "resent", amount="10"),
        make_delivered_transaction(FIRST, "early", "late", amount="-1"),
        make_delivered_transaction(FIRST, "refused", amount="?"),
        make_delivered_transaction(FIRST, "corrected", amount="?"),
        make_delivered_transaction(SECOND, "resent", amount="10"),
        make_delivered_transaction(SECOND, "resent", amount="10"),
        make_delivered_transaction(
            SECOND, "corrected", amount="4", transaction_type="CREDIT"
        ),
        make_delivered_transaction(SECOND, "old", amount="?"),
        make_delivered_transaction(THIRD, "early", "late", amount="-1"),
        make_delivered_transaction(THIRD, "refused", bsb=None),
        make_delivered_transaction(
            THIRD, "typo", "never", transaction_date="2024-11-11", amount="-2"
        ),
    ]
    # The baseline is one negative amount per run. One recent outlier and all runs before the lookback window have 500.
    negative_counts = [500] * 10 + [1] * 20 + [500] + [1] * 9
    runs = [
        {
            "run_id": n,
            "run_date": date(2024, 8, 1) + timedelta(n),
            "quality_issues": f"Negative amounts: {count} rows",
        }
        for n, count in enumerate(negative_counts)
    ]
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("deliveries"),
        transaction_feed=as_feed(transactions),
        account_feed=as_feed([account_record("late")], SECOND),
        stored_accounts=[brute_force.cast_record(account_record("stored"), ACCOUNTS)],
        stored_transactions=[stored_transaction("old")],
        ingest_runs=runs,
    )
    return lambda query, *columns: sorted(
        map(tuple, query(spark, data_dir).select(*columns or "*").collect())
    )


def test_stale_balance_report_counts_resent_transaction_once(result_of):
    assert result_of(reconciliation.stale_account_balances) == [
        ("stored", None, SECOND, 2, Decimal(-6))
    ]


def test_reports_late_arriving_and_missing_accounts(result_of):
    late_account = ("late", FIRST, SECOND, 1, 1)
    missing_account = ("never", THIRD, None, None, 1)
    assert result_of(reconciliation.late_arriving_accounts) == [
        late_account,
        missing_account,
    ]


def test_delivery_overlap_counts_ids_by_first_seen_batch(result_of):
    assert result_of(reconciliation.delivery_overlap) == [
        (FIRST, FIRST, 4, 4),
        (SECOND, FIRST, 2, 3),
        (SECOND, SECOND, 1, 1),
        (THIRD, FIRST, 2, 2),
        (THIRD, THIRD, 1, 1),
    ]


def test_rejection_is_unresolved_only_if_id_was_never_accepted(result_of):
    actual = result_of(
        reconciliation.unresolved_rejections,
        "transaction_id",
        "batch_date",
        "reasons",
        "records",
    )
    assert actual == [("refused", THIRD, "bsb:missing", 2)]


def test_future_dated_transaction_blocks_high_water_mark_until_its_date(result_of):
    actual = result_of(
        reconciliation.mark_blockers,
        "transaction_id",
        "transaction_date",
        "days_blocked",
    )
    assert actual == [("typo", datetime(2024, 11, 11), 10)]


def test_injected_spike_is_flagged_despite_outliers_in_audit_log(result_of):
    actual = result_of(
        quality.quality_issue_spikes,
        "rule",
        "batch_date",
        "violations",
        "usual_high",
        "is_spike",
    )
    negative_amount_rows = [
        tuple(values) for rule, *values in actual if rule == "negative_amount"
    ]
    assert negative_amount_rows == [
        (FIRST, 1, 1.0, False),
        (SECOND, 0, 1.0, False),
        (THIRD, 2, 1.0, True),
    ]
