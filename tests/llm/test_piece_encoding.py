"""Test the backtracking encoder and the decoder against the SentencePiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerdock.llm import piece_encoding, queries, words
from ledgerdock.llm.piece_encoding import (
    DEFAULT_MODEL,
    BacktrackingEncoder,
    Decoder,
    decode_pieces,
    get_normal_pieces,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_table,
    generate_text,
    vocabulary_path,
)
from tests.rows import assert_same_rows, table_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def encoder(library) -> BacktrackingEncoder:
    return BacktrackingEncoder(library)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\r\n\t=-*/abe.é"), min_size=1, max_size=5))
def test_encoder_matches_sentencepiece_on_arbitrary_text(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoder_backtracks_on_concatenated_pieces_and_long_runs(library, encoder):
    rng = random.Random(1)
    pieces = list(get_normal_pieces(library))
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(4000)]
    texts += [
        pattern * count + suffix
        for pattern in (" ", "-", "=", "ab", "/*")
        for count in range(70)
        for suffix in ("", "x")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_cache_eviction_does_not_change_encoding(library, monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(piece_encoding, "REMEMBERED_PAIRS", 10)
    small_cache_encoder = BacktrackingEncoder(library)
    for text in (generate_text(seed % 4, 120) for seed in range(10)):
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            library.encode(text)
        ]


def test_decoder_matches_sentencepiece_on_arbitrary_ids(library):
    # Cover control IDs, spaces, and byte tokens for complete, truncated and invalid UTF-8 sequences.
    rng = random.Random(2)
    byte_ids = [3 + byte for byte in " é€😀▁�".encode() + b"\xff\xed\xa0\xc0"]
    choices = [
        0,
        1,
        2,
        *byte_ids,
        *library.encode("  a the,"),
        *rng.sample(range(len(library)), 10),
    ]
    encoded = [rng.choices(choices, k=rng.randint(0, 8)) for _ in range(20_000)] + [
        byte_ids
    ]
    assert Decoder(library).decode(
        pa.array(encoded, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(encoded)


def test_null_and_out_of_range_ids_decode_as_unknown(spark, library):
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, len(library)],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_pieces(encoded_df).collect()] == [
        "",
        "",
        library.decode([0, 0, 0]),
    ]


def test_rejects_model_without_dummy_prefix(spark, library, tmp_path):
    # The appended bytes deliberately disable the normalizer's dummy prefix (the leading space).
    (tmp_path / "other.model").write_bytes(
        library.serialized_model_proto() + b"\x1a\x02\x18\x00"
    )
    with pytest.raises(ValueError, match="supported"):
        piece_encoding.encode_pieces(
            spark.sql("SELECT '' AS text"), str(tmp_path / "other.model")
        )


@pytest.mark.parametrize("odd", [False, True])
def test_query_digests_match_sentencepiece_output(
    spark, library, sample_dir, tmp_path, odd
):
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 700_000), "ab" * 20_000]),
        (None, "no id"),
        (4, "x"),
    ]
    data_dir = (
        write_data_folder(tmp_path, documents=document_table(edge_case_rows))
        if odd
        else sample_dir
    )
    expected = []
    for row in table_rows(data_dir, "documents"):
        token_ids = library.encode(row["text"] or "")
        hash_inputs = {
            "ids_sha256": ",".join(map(str, token_ids)),
            "decoded_sha256": library.decode(token_ids),
        }
        digests = {
            name: hashlib.sha256(text.encode()).hexdigest()
            for name, text in hash_inputs.items()
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(token_ids)} | digests)
    assert_same_rows(queries.piece_round_trip(spark, data_dir), expected)
