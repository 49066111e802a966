"""Compare every query expressible in SQL with its SQL equivalent run in DuckDB."""

import duckdb
import pytest

from ledgerdock.plans import sql
from ledgerdock.plans.registry import discover_queries
from ledgerdock.sources.data_folder import SCHEMAS, table_path
from tests.rows import assert_same_rows

# Queries that choose between a broadcast and a shuffle based on input size.
SIZE_AWARE = (
    "account_reference_check",
    "amount_outliers",
    "backfill_late_transactions",
    "channel_conformance",
    "conformance_scorecard",
    "duplicate_id_conflicts",
    "enriched_transactions",
    "load_disposition",
    "load_transactions",
    "mark_blockers",
    "merchant_conformance",
    "quality_violations",
    "resent_transaction_changes",
    "settle_pending_transactions",
    "source_target_reconciliation",
    "stream_account_positions",
    "stream_new_transactions",
    "unresolved_rejections",
)


def assert_matches_sql(spark, data_dir: str, query_name: str) -> int:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        expected = connection.sql(sql.build_statement(query_name)).to_arrow_table()
    actual = discover_queries()[query_name](spark, data_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return expected.num_rows


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql_equivalent(spark, data_dir, empty_dir, name):
    rows_compared = assert_matches_sql(spark, data_dir, name)
    assert rows_compared or data_dir == empty_dir


@pytest.mark.parametrize("name", SIZE_AWARE)
def test_query_matches_sql_equivalent_on_large_input_code_path(
    spark, awkward_dir, as_if_large, name
):
    assert assert_matches_sql(spark, awkward_dir, name)
