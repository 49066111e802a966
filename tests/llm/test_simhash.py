"""Test SimHash groups against an all-pairs comparison of fingerprints computed bit by bit."""

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerdock.llm import queries, simhash
from ledgerdock.llm.bk_tree import BKTree
from ledgerdock.llm.components import find_connected_components
from tests.llm.brute_force import components
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_table,
    documents,
    generate_text,
)
from tests.rows import assert_same_rows, collect_rows, table_rows


def compute_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    return components(
        fingerprints,
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        <= radius,
    )


def clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprints from random walks (1-4 bit flips per step), plus one dense cluster."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(0, 64, 5), 4))
        for _ in range(150)
    }
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize("odd", [False, True])
def test_query_matches_brute_force(spark, sample_dir, tmp_path, odd):
    long_text = generate_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        "Mixed CASE text here",
        "mixed case\ttext\nhere",
        "ÉTÉ",
        "été",
    ]
    data_dir = (
        write_data_folder(tmp_path, documents=document_table(enumerate(texts, -3)))
        if odd
        else sample_dir
    )
    fingerprints = {
        row["doc_id"]: compute_simhash(row["text"])
        for row in table_rows(data_dir, "documents")
    }
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in group_by_hamming_distance(fingerprints, 2).items()
    ]
    assert not all(row["kept"] for row in expected)
    assert_same_rows(queries.near_duplicate_documents(spark, data_dir), expected)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.array([*clustered_fingerprints(radius), 0, 0, -1])
    tree = BKTree.of(fingerprints)
    probes = np.append(fingerprints[::3], fingerprints[::7] ^ 1)

    probe_indices, node_indices = tree.search(probes, radius)

    expected = {
        (p, v)
        for p in probes.tolist()
        for v in fingerprints.tolist()
        if ((p ^ v) % 2**64).bit_count() <= radius
    }
    assert (
        set(zip(probes[probe_indices].tolist(), tree.values[node_indices].tolist()))
        == expected
    )


@pytest.mark.parametrize("radius, is_large", [(2, True), (3, False)])
def test_splitting_oversized_buckets_preserves_components(
    spark, tmp_path, monkeypatch, request, radius, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("ledgerdock.llm.components.EDGES_PER_TASK", 0)
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 16)
    monkeypatch.setattr(simhash, "SHARD_SIZE", 16)
    fingerprints = clustered_fingerprints(7)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )

    edges_df = simhash.build_fingerprint_edges(fingerprints_df, radius, str(tmp_path))

    expected = group_by_hamming_distance(
        {value: value for value in fingerprints}, radius
    )
    roots = dict(find_connected_components(edges_df, f"{tmp_path}/roots").collect())
    assert roots == {value: root for value, root in expected.items() if root != value}
    assert (tmp_path / "buckets-1").exists()


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    docs_df = documents(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (None, text_a),
            (9, text_a),
            (5, text_b),
            *[(None, text_c)] * 2,
        ],
    )

    groups = collect_rows(simhash.find_simhash_groups(docs_df))

    assert (
        sorted(str(row["component_id"]) for row in groups) == ["5"] * 5 + ["None"] * 2
    )
    expected = [
        {"doc_id": 5, "text": text_a},
        {"doc_id": 5, "text": text_b},
        {"doc_id": None, "text": text_c},
    ]
    assert_same_rows(simhash.drop_near_duplicates(docs_df), expected)


def test_drop_near_duplicates_does_not_shuffle_text(spark, capsys):
    docs_df = documents(
        spark, [(1, "kalo mi ter"), (2, "Kalo  mi ter"), (3, "sha vu pra")]
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    deduped_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]


def test_keeps_one_row_per_group_without_broadcast_joins(spark, as_if_large):
    unique_rows = [(1, "kalo mi ter"), (3, "sha vu pra"), (4, None), (None, "on ding")]
    rows = [
        *unique_rows,
        *[(1, "kalo mi ter"), (2, "Kalo mi ter"), (None, "on ding")] * 20,
        (5, ""),
    ]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, rows).selectExpr("*", "'own' AS kept", "'own' AS key")
    )
    assert sorted(map(tuple, deduped_df.collect()), key=str) == [
        (*row, "own", "own") for row in unique_rows
    ]
