"""Test queries that can be expressed in SQL against their SQL equivalents in DuckDB."""

import duckdb
import pytest

from ledgerdock.llm import queries, sql
from ledgerdock.sources.data_folder import table_path
from tests.rows import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.best_scoring_vectors, sql.BEST_SCORING_VECTORS),
        (queries.repeated_line_runs, sql.REPEATED_LINE_RUNS),
    ],
    ids=["vectors", "lines"],
)
def test_query_matches_sql_equivalent(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(sample_dir, table)}'"
            )
        expected = conn.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
