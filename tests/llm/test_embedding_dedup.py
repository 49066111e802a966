"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from ledgerdock.llm import embedding_dedup, queries
from ledgerdock.llm.embedding_dedup import HashFamily, embedding_groups
from ledgerdock.llm.vector_sketches import may_have_neighbor, compute_sketches
from tests.llm.brute_force import components
from tests.llm.samples import write_data_folder, embedding_table, embeddings
from tests.rows import assert_same_rows, collect_rows


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("table_size", [10, 50_000, 10**8])
def test_tuning_maintains_recall_across_table_sizes(table_size):
    rng = np.random.default_rng(1)
    family = HashFamily.tuned(table_size, min_cosine=0.9, recall=0.98, seed=0)
    vectors = normalize_vectors(rng.standard_normal((1500, 64)))
    keys = family.keys(vectors)
    assert (keys == family.keys(generate_vectors_at_cosine(vectors, 0.9, rng))).any(
        axis=1
    ).mean() > 0.96
    assert (keys[7:8] == family.keys(vectors[7:8])).all()


@pytest.mark.parametrize("width", [2, 3, 64, 769])
@pytest.mark.parametrize("cosine", [0.05, 0.9, 0.9999, 1.0])
def test_sketch_filter_has_no_false_negatives_at_threshold(width, cosine):
    rng = np.random.default_rng(width)
    gaussian = rng.standard_normal((500, width))
    heavy_tailed = rng.standard_cauchy((500, width))
    vectors = normalize_vectors(
        np.concatenate([gaussian, heavy_tailed, np.eye(width), np.sign(gaussian)])
    )
    pairs = np.stack(
        (vectors, generate_vectors_at_cosine(vectors, cosine, rng)), axis=1
    ).reshape(-1, width)
    assert may_have_neighbor(
        compute_sketches(pairs),
        np.arange(0, len(pairs), 2),
        np.full(len(vectors), 2),
        cosine,
    ).all()


def test_sketch_filter_prunes_dissimilar_vectors_and_cross_bucket_matches():
    dissimilar_vectors = normalize_vectors(
        np.random.default_rng(4).standard_normal((300, 64))
    )
    sketches = compute_sketches(
        np.concatenate([dissimilar_vectors, dissimilar_vectors[:2]])
    )
    is_candidate = may_have_neighbor(
        sketches, np.array([0, 301]), np.array([301, 1]), 0.9
    )
    assert is_candidate.nonzero()[0].tolist() == [0, 300]
    assert sketches.shape[1] == 33


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    above, below = normalize_vectors(rng.standard_normal((2000, 64))).reshape(
        2, 1000, 64
    )
    vectors = np.concatenate(
        [
            above,
            generate_vectors_at_cosine(above, 0.9001, rng),
            below,
            generate_vectors_at_cosine(below, 0.8999, rng),
        ]
    )

    groups = collect_rows(
        embedding_groups(embeddings(spark, enumerate(vectors.tolist()))).orderBy(
            "vec_id"
        )
    )

    assert sum(row["n_links"] for row in groups[:1000]) >= 950
    assert all(
        row["component_id"] == row["vec_id"] - 1000 * row["n_links"]
        for row in groups[1000:2000]
    )
    assert all(row["kept"] and not row["n_links"] for row in groups[2000:])


@pytest.mark.parametrize("in_tiles", [False, True])
def test_counts_each_link_once_for_clusters_chains_and_duplicates(
    spark, request, monkeypatch, in_tiles
):
    if in_tiles:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(embedding_dedup, "BLOCK_SIZE", 25)
        monkeypatch.setattr(embedding_dedup, "BUNDLE_COMPONENTS", 20_000)
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((150, 16)))
    chain = [base_vectors[:1]]
    for _ in range(20):
        chain.append(generate_vectors_at_cosine(chain[-1], 0.92, rng))
    clusters = [
        generate_vectors_at_cosine(base_vectors[[row] * 90], cosine, rng)
        for row, cosine in ((1, 0.95), (2, 0.9999))
    ]
    vectors = np.concatenate(
        [base_vectors, *chain, *clusters, clusters[0][[0] * 30], 5 * base_vectors[3:6]]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.9
    )
    expected = [
        {
            "vec_id": vec_id,
            "n_links": int(adjacency[vec_id].sum()) - 1,
            "component_id": root,
            "kept": vec_id == root,
        }
        for vec_id, root in components(
            range(len(vectors)), lambda a, b: adjacency[a, b]
        ).items()
    ]
    assert_same_rows(
        embedding_groups(
            embeddings(spark, enumerate(vectors.tolist())), recall=1 - 1e-7
        ),
        expected,
    )


def test_invalid_vectors_have_no_links(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    usable_rows = [
        (20, [3e38, 3e38]),
        (21, [1e-44, 1e-44]),
        (21, None),
        (22, [1.0, 1.0, 1.0]),
        (22, [1.0, 1.0, 1.0]),
    ]
    table = embedding_table(
        [*enumerate(invalid_vectors), *usable_rows, (None, [1.0, 1.0])]
    )

    groups_df = queries.near_duplicate_vectors(
        spark, write_data_folder(tmp_path, embeddings=table)
    )

    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert sorted(map(tuple, groups_df.collect())) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
