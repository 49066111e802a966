"""Check scans and shuffles in physical plans, which results on small datasets can't reveal."""

import re

import pytest
from pyspark.sql import DataFrame

from ledgerdock.functions.times import EPOCH, time_literal
from ledgerdock.jobs.staging import staged
from ledgerdock.operators.incremental import with_load_outcomes
from ledgerdock.plans import activity, balances, conformance, files, quality
from ledgerdock.reports.enrichment import conformance_scorecard
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources import storage
from ledgerdock.sources.data_folder import read_tables


@pytest.fixture
def steps_of(capsys):
    def find_plan_nodes(df: DataFrame, operator: str) -> list[str]:
        """Return the descriptions of the physical plan nodes that match ``operator``."""
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) {operator}.*(?:\n.+)*", capsys.readouterr().out, re.MULTILINE
        )

    return find_plan_nodes


@pytest.fixture
def readers_of(monkeypatch):
    input_files = []
    write_parquet = storage.write_parquet

    def record_inputs_and_write(df: DataFrame, *args) -> None:
        input_files.append(df.inputFiles())
        write_parquet(df, *args)

    def count_readers(pattern: str, result: DataFrame) -> int:
        """Count the DataFrames (those written so far, plus ``result``) that read a path matching ``pattern``."""
        return sum(
            any(re.search(pattern, path) for path in paths)
            for paths in [*input_files, result.inputFiles()]
        )

    monkeypatch.setattr(storage, "write_parquet", record_inputs_and_write)
    return count_readers


@pytest.mark.parametrize(
    "query", [files.read_transaction_files, files.read_account_files]
)
def test_landed_files_are_parsed_in_one_step(spark, sample_dir, readers_of, query):
    assert readers_of(r"/landed-.*(?<!\.parquet)$", query(spark, sample_dir)) == 1


def test_loading_landed_files_reads_history_in_one_step(spark, sample_dir, readers_of):
    assert (
        readers_of("/stored_transactions", files.load_landed_files(spark, sample_dir))
        == 1
    )


def test_quality_report_uses_single_column_pruned_scan(spark, sample_dir, steps_of):
    [scan] = steps_of(quality.quality_report(spark, sample_dir), "Scan parquet")
    assert "Output [5]" in scan


def test_history_window_pushes_down_filter_and_does_not_shuffle(
    spark, sample_dir, steps_of
):
    window = activity.history_window(spark, sample_dir)
    [scan] = steps_of(window, "Scan parquet")
    assert "GreaterThanOrEqual(transaction_date" in scan and not steps_of(
        window, "Exchange"
    )


def test_load_scans_only_stored_ids_and_shuffles_no_payload_columns(
    spark, sample_dir, steps_of
):
    feed, stored = read_tables(
        spark, sample_dir, "transaction_feed", "stored_transactions"
    )
    with staged(feed, TRANSACTIONS) as batch:
        outcomes = with_load_outcomes(
            batch.records, batch.rows_valid, stored, time_literal(EPOCH)
        )
        [shuffle] = steps_of(outcomes, "Exchange")
        [history_scan] = (
            scan
            for scan in steps_of(outcomes, "Scan parquet")
            if "stored_transactions" in scan
        )
    assert "ReadSchema: struct<transaction_id:string>" in history_scan
    assert [name for name in TRANSACTIONS.source_columns if name in shuffle] == [
        "transaction_id"
    ]


def test_scorecard_shuffles_only_partial_aggregates(spark, sample_dir, steps_of):
    [shuffle] = steps_of(
        conformance.conformance_scorecard(spark, sample_dir), "Exchange"
    )
    assert "account_id" not in shuffle


def test_scorecard_shuffles_no_text_when_joining_large_account_master(
    spark, sample_dir, steps_of
):
    stored, *lookups = read_tables(
        spark, sample_dir, "stored_transactions", "branch_codes", "category_profiles"
    )
    accounts = spark.range(10**8).selectExpr(
        "string(id) AS account_id", "hex(id) AS customer_id", "'' AS account_type"
    )
    shuffles = "".join(
        steps_of(conformance_scorecard(stored, accounts, *lookups), "Exchange")
    )
    assert "salt#" in shuffles and not re.search(
        r"\b(transaction_id|description|merchant_name|merchants)#", shuffles
    )


def test_running_balance_shuffles_transactions_once_by_account_and_slice(
    spark, sample_dir, steps_of
):
    shuffles = steps_of(balances.running_balance(spark, sample_dir), "Exchange")
    [transaction_shuffle] = (
        shuffle for shuffle in shuffles if "transaction_id" in shuffle
    )
    assert re.search(r"hashpartitioning\(account_id#\d+, slice#", transaction_shuffle)
