"""Test packing against piece-by-piece placement, and token IDs against whole-text tokenization."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerdock.llm import queries
from ledgerdock.llm.packing import (
    DEFAULT_TOKENIZER,
    pack_pieces,
    assemble_sequences,
    plan_packs,
    token_pieces,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_table,
    documents,
    generate_text,
    vocabulary_path,
)
from tests.rows import assert_same_rows, collect_rows, table_rows


def encode_texts(
    texts: list[str | None], tokenizer_name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def sequence_sizes(pieces: list[dict]) -> list[int]:
    """Return each sequence's token count, asserting that sequence IDs and offsets have no gaps."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        sizes[piece["sequence_id"]] += piece["length"]
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def test_histogram_plan_matches_naive_shortest_pack_first():
    rng = random.Random(1)
    for _ in range(200):
        histogram = {
            length: rng.choice([1, 2, 30])
            for length in rng.sample(range(1, 33), rng.randint(0, 12))
        }
        lengths, pack_sizes = sorted(Counter(histogram).elements(), reverse=True), []
        for rank, length in enumerate(lengths):
            if not pack_sizes or min(pack_sizes) + length > 32:
                pack_sizes += [0] * -(-lengths[rank:].count(length) // (32 // length))
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length

        packed_pieces = [
            {
                "sequence_id": first_sequence + i,
                "offset": offset,
                "length": lengths[rank + i],
            }
            for rank, count, first_sequence, offset in plan_packs(histogram, 32)
            for i in range(count)
        ]

        assert len(packed_pieces) == len(lengths) and sorted(
            sequence_sizes(packed_pieces)
        ) == sorted(pack_sizes)


def test_plan_size_does_not_grow_with_piece_count():
    [*_, last] = placements = plan_packs({100: 10**12}, 2048)
    assert len(placements) == 20 and last.first_sequence + last.count == 10**12 // 20


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, as_if_large, name):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices([*"aAsΣé1.,!?'< \t\ń ", "'ll", "the"], k=40))
        for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *["the same short text"] * 200]
    pieces_df = token_pieces(
        documents(spark, enumerate(texts)),
        capacity=48,
        tokenizer_path=vocabulary_path(name),
    )
    packed_df = pack_pieces(pieces_df, capacity=48)

    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(packed_df, capacity=48, pad_id=7))
    }

    unpacked_ids = defaultdict(list)
    for piece in collect_rows(packed_df.orderBy("start")):
        sequence = sequences[piece["sequence_id"]]
        assert piece["offset"] in sequence["offsets"]
        unpacked_ids[piece["doc_id"]] += list(
            np.frombuffer(sequence["ids"], "<u4", piece["length"], 4 * piece["offset"])
        )
    assert unpacked_ids == dict(enumerate(encode_texts(texts, name)))
    for sequence in sequences.values():
        padding = (
            0 if sequence["n_tokens"].bit_count() == 1 else 48 - sequence["n_tokens"]
        )
        assert (
            np.frombuffer(sequence["ids"], "<u4")[sequence["n_tokens"] :].tolist()
            == [7] * padding
        )


@pytest.mark.parametrize("length", ["NULL", "0", "9"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS start, int({length}) AS length"),
            capacity=8,
        )


@pytest.mark.parametrize("odd", [False, True])
def test_query_packs_each_token_once_with_low_padding(spark, sample_dir, tmp_path, odd):
    edge_case_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 90_000), "a " * 2047, "a " * 2048]
        ),
        (None, "no id"),
        (4, "x"),
    ]
    data_dir = (
        write_data_folder(tmp_path, documents=document_table(edge_case_rows))
        if odd
        else sample_dir
    )
    rows = table_rows(data_dir, "documents")
    expected = [
        {
            "doc_id": row["doc_id"],
            "start": start,
            "length": len(piece),
            "doc_tokens": len(token_ids),
        }
        | {"ids_crc32": zlib.crc32(np.array(piece, "<u4"))}
        for row, token_ids in zip(rows, encode_texts([row["text"] for row in rows]))
        for start in range(0, len(token_ids), 2048)
        for piece in [token_ids[start : start + 2048]]
    ]

    packed_df = queries.packed_pieces(spark, data_dir)

    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sizes = sequence_sizes(collect_rows(packed_df))
    assert max(sizes) <= 2048 and sum(sizes) > 0.98 * 2048 * len(sizes)
