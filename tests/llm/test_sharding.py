"""Test that the permutation is bijective and that shards are balanced, gapless and deterministic."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerdock.llm import queries
from ledgerdock.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.samples import EDGE_CASE_TEXTS, write_data_folder, document_table
from tests.rows import assert_same_rows, collect_rows


def assert_even_and_gapless(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-7)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert sorted(positions) == list(indices) == list(permutation.invert(positions))


def test_permutation_handles_huge_domain_and_rejects_out_of_range_indices():
    permutation = FeistelPermutation(2**62 + 1)
    indices = np.array([0, 12345, 2**62])
    assert list(permutation.invert(permutation.apply(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.apply(np.array([-1]))


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).apply(indices) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, positions_a, positions_b, np.roll(positions_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )


def test_assigns_shards_by_row_number_regardless_of_partitioning(spark, as_if_large):
    docs_df = spark.range(0, 3003, 3).toDF("doc_id")
    positions = FeistelPermutation(1001, seed=5).apply(np.arange(1001)).tolist()
    expected = [
        {"doc_id": 3 * index, "shard": position % 8, "slot": position // 8}
        for index, position in enumerate(positions)
    ]
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(7)):
        assert_same_rows(assign_shards(partitioned_df, 8, seed=5), expected)


def test_query_assigns_every_row_when_most_are_duplicates(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        *[(3, "again")] * 400,
    ]

    actual = collect_rows(
        queries.shuffled_shards(
            spark, write_data_folder(tmp_path, documents=document_table(rows))
        )
    )

    assert_even_and_gapless(actual, 8)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        {"doc_id": doc_id, "size": len(text) + 1, "text_crc32": zlib.crc32(text)}
        for doc_id, text in encoded_rows
    ]
    actual_payloads = [
        {name: row[name] for name in row.keys() - {"shard", "slot"}} for row in actual
    ]
    assert_same_rows(
        actual_payloads,
        [row | {"law": "rows", "grown_shard": None} for row in expected],
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path, as_if_large):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard, size in enumerate([167, 167, 166]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
