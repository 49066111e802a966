"""Tests for connected components whose edges span multiple partitions."""

import pytest

from ledgerdock.llm import components
from ledgerdock.llm.components import find_connected_components


def test_contracts_edges_per_partition_then_merges_with_star_passes(
    spark, tmp_path, configure
):
    # Read each stored file as a separate partition.
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    path_edges_df = spark.range(0, 400, numPartitions=4).selectExpr(
        "id + 1 AS high", "id AS low"
    )

    roots_df = find_connected_components(path_edges_df, str(tmp_path))

    assert "Coalesce" not in roots_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, 401)]
    contracted_df = spark.read.parquet(f"{tmp_path}/edges")
    assert sorted(contracted_df.collect()) == [
        (low + 1, low // 100 * 100) for low in range(400)
    ]


@pytest.mark.parametrize("size", [0, 100])
def test_chunked_partition_contraction_preserves_connectivity(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
    edges_df = spark.range(-50, size - 50, numPartitions=1).selectExpr(
        "id + 2 AS high", "id AS low"
    )
    batches = components._contract_partition(
        edges_df.toArrow().to_batches(max_chunksize=7)
    )
    contracted_df = spark.createDataFrame(
        [edge for batch in batches for edge in batch.to_pylist()], edges_df.schema
    )

    roots_df = find_connected_components(contracted_df, str(tmp_path))

    assert sorted(roots_df.collect()) == [
        (node, node % 2 - 50) for node in range(-48, size - 48)
    ]
