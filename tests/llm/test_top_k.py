"""Test M-tree top-k search against brute-force pairwise scoring."""

import math
from unittest.mock import Mock

import numpy as np
import pytest

from ledgerdock.llm import queries, top_k
from ledgerdock.llm.m_tree import LEAF_ENTRIES, TopKSearch, build_pages
from tests.llm.samples import write_data_folder, embedding_table, embeddings
from tests.rows import assert_same_rows, table_rows


def generate_vectors(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return {
        "clustered": rng.integers(-500, 500, (30, 6)).repeat(count // 30, axis=0)
        + rng.integers(-5, 5, (count, 6)),
        "scattered": rng.integers(-64, 64, (count, 32))
        * rng.integers(0, 4, (count, 1)),
        "tied": rng.integers(-1, 2, (count, 3)),
        "identical": np.full((count, 4), 7),
        "zero": np.zeros((count, 2)),
    }[kind].astype(float)


def brute_force_top_k(rows: list[dict]) -> list[dict]:
    valid_vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]]
        for row in rows
        if None not in row.values()
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    results = []
    for query_id, query in (
        (key, vector) for key, vector in valid_vectors.items() if key % 20 == 0
    ):
        candidate_ids = (
            key
            for key, vector in valid_vectors.items()
            if key != query_id and len(vector) == len(query)
        )
        top_matches = sorted(
            (-sum(a * b for a, b in zip(query, valid_vectors[key])), key)
            for key in candidate_ids
        )[:20]
        for rank, (negated_score, key) in enumerate(top_matches, 1):
            results.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": key,
                    "score": -negated_score,
                }
            )
    return results


@pytest.mark.parametrize(
    "kind", ["clustered", "scattered", "tied", "identical", "zero"]
)
def test_search_across_multiple_trees_is_exact(kind):
    vectors = generate_vectors(kind, 6000)
    ids = np.random.default_rng(2).permutation(6000) - 100
    search = TopKSearch(ids[::150], vectors[::150], k=9)

    for shard in (slice(0, 4500), slice(4500, 5999), slice(5999, None)):
        search.visit(build_pages(ids[shard], vectors[shard]))

    for query_id, scores, result_ids in zip(
        ids[::150], vectors[::150] @ vectors.T, search.ids
    ):
        assert (
            result_ids.tolist()
            == [key for key in ids[np.lexsort((ids, -scores))] if key != query_id][:9]
        )


def test_pruning_skips_most_computations_on_clustered_vectors():
    vectors = generate_vectors("clustered", 12_000)
    ids = np.arange(12_000)
    search = TopKSearch(ids[::100], vectors[::100], k=5)
    search.visit(build_pages(ids, vectors))
    assert search.computed < 0.25 * 120 * 12_000


def test_pages_store_correct_covering_radii_and_parent_distances():
    pages = build_pages(np.arange(6000), generate_vectors("scattered", 6000))

    def validate_subtree(page_id: int, parent: np.ndarray) -> np.ndarray:
        page = pages[page_id]
        assert len(page.refs) <= LEAF_ENTRIES
        assert page.parent_distances == pytest.approx(
            np.linalg.norm(page.points - parent, axis=1)
        )
        if page.is_leaf:
            return page.points
        child_points = [
            validate_subtree(child, centre)
            for child, centre in zip(page.refs, page.points)
        ]
        radii = [
            np.linalg.norm(points - centre, axis=1).max()
            for points, centre in zip(child_points, page.points)
        ]
        assert page.radii == pytest.approx(radii)
        return np.concatenate(child_points)

    assert len(validate_subtree(0, np.zeros(33))) == 6000


@pytest.mark.parametrize("in_many_tiles", [False, True])
def test_query_skips_invalid_vectors_and_breaks_ties_by_id(
    spark, tmp_path, monkeypatch, in_many_tiles
):
    if in_many_tiles:
        monkeypatch.setattr(top_k, "SHARD_COMPONENTS", 90)
        monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 300)
        monkeypatch.setattr(top_k, "BATCH_COMPONENTS", 70)
    edge_cases = [
        None,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [-math.inf, 0.0, 0.0],
        [],
        [],
        [0.5],
        [-1e-9],
        [9e3, 0.3, 0],
    ]
    rows = [
        *enumerate((generate_vectors("tied", 510) / 3).tolist(), -100),
        *zip(range(1000, 2000, 20), edge_cases),
    ]
    data_dir = write_data_folder(
        tmp_path, embeddings=embedding_table([*rows, rows[0], (None, [9.0, 9.0, 9.0])])
    )
    expected = brute_force_top_k(table_rows(data_dir, "embeddings"))
    assert_same_rows(queries.best_scoring_vectors(spark, data_dir), expected)


def test_each_search_pass_replicates_small_index_at_most_once_per_core(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 15)
    monkeypatch.setattr(top_k, "BATCH_COMPONENTS", 6)
    one_pass_spy = Mock(wraps=top_k._one_pass)
    monkeypatch.setattr(top_k, "_one_pass", one_pass_spy)
    num_cores = spark.sparkContext.defaultParallelism
    index = top_k.build_index(embeddings(spark, [(-1, [1.0, 0.0]), (-2, [0.0, 1.0])]))
    query_rows = [(key, [float(key), 6.5]) for key in range(12 * num_cores)]

    result_df = top_k.search_top_k(index, embeddings(spark, query_rows), k=1)

    assert sorted(map(tuple, result_df.collect())) == [
        (key, 1, -1 if key > 6 else -2, max(key, 6.5)) for key, _ in query_rows
    ]
    assert [len(call.args[3]) for call in one_pass_spy.call_args_list] == [
        num_cores
    ] * 3


def test_saved_index_can_be_reloaded_and_queried(spark, tmp_path):
    top_k.build_index(
        embeddings(spark, [(1, [1.0, 0.0]), (2, [0.0, 2.0])]), str(tmp_path / "index")
    )
    result_df = top_k.search_top_k(
        spark.read.parquet(str(tmp_path / "index")),
        embeddings(spark, [(7, [0.5, 0.5])]),
        k=5,
    )
    assert sorted(map(tuple, result_df.collect())) == [(7, 1, 2, 1.0), (7, 2, 1, 0.5)]
