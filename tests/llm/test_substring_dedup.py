"""Test suffix array construction and substring deduplication against brute-force implementations."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerdock.llm import queries, shared_passages, substring_dedup
from ledgerdock.llm.suffix_sorting import suffix_array
from tests.llm.brute_force import mask_to_ranges, repeated_bytes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_table,
    documents,
    generate_text,
)
from tests.rows import assert_same_rows, collect_rows, table_rows


def assert_suffix_array_sorted(text: bytes) -> None:
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def remove_marked_bytes(text: str, mask: list[bool]) -> bytes:
    return bytes(byte for byte, is_marked in zip(text.encode(), mask) if not is_marked)


def assert_matches_brute_force(spark, rows: list[tuple], min_length: int) -> None:
    expected = [
        {"doc_id": doc_id, "text": text, "removed_spans": mask_to_ranges(mask)}
        | {"kept_bytes": None if text is None else remove_marked_bytes(text, mask)}
        for (doc_id, text), mask in zip(rows, repeated_bytes(rows, min_length))
    ]
    assert any(row["removed_spans"] for row in expected)
    actual_df = substring_dedup.remove_repeated_strings(
        documents(spark, rows), min_length
    )
    assert_same_rows(actual_df.drop("kept_text"), expected)


def spliced_corpus(seed: int) -> list[tuple]:
    """Build documents from shared source snippets, with duplicate and null IDs and a footer on every third text."""
    rng = random.Random(seed)
    sources = [generate_text(source_seed, 150) for source_seed in range(6)]
    texts = []
    for i in range(120):
        spans = (
            (rng.choice(sources), rng.randrange(700), rng.choice([20, 49, 50, 51, 200]))
            for _ in range(3)
        )
        text = generate_text(1000 + i, 6).join(
            source[start : start + size] for source, start, size in spans
        )
        texts.append(
            text + (generate_text(99, 14) + generate_text(i, 2) if i % 3 == 0 else "")
        )
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[texts[5]] * 30], -20)
    )
    return rng.sample(rows, len(rows)) + [
        rows[7],
        (rows[7][0], texts[8]),
        (None, texts[9]),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff", b"abcabc"]),
        max_size=40,
    )
)
def test_suffix_array_on_short_repetitive_texts(parts):
    assert_suffix_array_sorted(b"".join(parts))


def test_suffix_array_on_long_and_periodic_texts():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 4000:
        previous, fibonacci = fibonacci, fibonacci + previous
    ascending = " ".join(f"{number:04d}" for number in range(900)).encode()
    for text in (
        fibonacci,
        ascending,
        b"z" * 3000,
        bytes(range(256)) * 9,
        generate_text(1, 900).encode() * 2,
    ):
        assert_suffix_array_sorted(text)


@pytest.mark.parametrize("length", [1, 7, 50])
def test_dedup_handles_overlaps_duplicate_rows_and_edge_cases(spark, length):
    assert_matches_brute_force(spark, spliced_corpus(length), length)


@pytest.mark.parametrize("part_bytes", [150, 2000])
def test_dedup_handles_many_batches_and_skewed_groups(
    spark, monkeypatch, as_if_large, part_bytes
):
    monkeypatch.setattr(shared_passages, "ANCHORS_PER_BATCH", 500)
    monkeypatch.setattr(shared_passages, "PIECE_BYTES", 128)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "PART_BYTES", part_bytes)
    assert_matches_brute_force(spark, spliced_corpus(3), 50)


def test_very_long_texts_are_compared_in_full(spark):
    text = generate_text(1, 40_000)
    assert_matches_brute_force(
        spark,
        [(1, text), (2, f"{text[:150_001]}|{text[150_001:]}"), (3, text[-60:])],
        50,
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    # In UTF-8, U+00E9 shares its first byte with U+00E8 and its last byte with U+00A9.
    docs_df = documents(spark, [(1, f"é{'x' * 50}é"), (2, f"a©{'x' * 50}èb")])
    [row] = collect_rows(
        substring_dedup.remove_repeated_strings(docs_df).filter("doc_id = 2")
    )
    assert (row["kept_bytes"], row["kept_text"]) == (b"a\xc2\xa8b", "ab")


@pytest.mark.parametrize("odd", [False, True])
def test_query_hashes_deduplicated_bytes(spark, sample_dir, tmp_path, odd):
    data_dir = (
        write_data_folder(
            tmp_path, documents=document_table(enumerate(EDGE_CASE_TEXTS * 2))
        )
        if odd
        else sample_dir
    )
    rows = [
        (row["doc_id"], row["text"] or "") for row in table_rows(data_dir, "documents")
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(mask),
            "n_removed": sum(mask),
            "n_spans": len(mask_to_ranges(mask)),
        }
        | {"kept_sha256": hashlib.sha256(remove_marked_bytes(text, mask)).hexdigest()}
        for (doc_id, text), mask in zip(rows, repeated_bytes(rows, 50))
    ]
    assert_same_rows(queries.repeated_strings(spark, data_dir), expected)
