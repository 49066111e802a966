"""Encoding and decoding with a SentencePiece BPE model.

BPE yields the only segmentation of a text in which every adjacent pair of pieces is compatible, meaning that running
BPE on the pair alone reproduces the same two pieces. The encoder therefore greedily takes the longest piece compatible
with the previous one and backtracks on failure, recording failed positions so that none is tried twice.
"""

import codecs

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from ledgerdock.llm.arrays import (
    flatten_binary_array,
    build_list_array,
    sizes_to_offsets,
    iter_chunk_bounds,
)
from ledgerdock.llm.words import (
    WordCache,
    split_words,
    build_boundary_table,
    ids_by_text,
)
from ledgerdock.llm.workers import (
    TEXT_BYTES,
    sanitized_text,
    resident,
    ship_library,
    text_udf,
    read_vocabulary_file,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's marker for a space.
SPACE_MARK = "▁"
REMEMBERED_PAIRS = 500_000

_NO_MERGE = float("-inf")


def encode_pieces(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``ids``: the full ``text`` as the sentencepiece library encodes it, without BOS or EOS ids.

    Requires a BPE model with byte fallback and no normalisation other than the leading space. Null or empty text
    yields no ids. Rows are encoded independently, so duplicate rows, other columns and empty input pass through.
    Running time is linear in text length.
    """
    model_proto = _load_validated_model(model_path)
    encode_udf = text_udf(
        documents.sparkSession,
        lambda texts: resident(_Codec, model_proto).encode(texts),
        "array<int>",
    )
    return documents.withColumn("ids", encode_udf(sanitized_text()))


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``decoded``: the text of ``ids`` as the sentencepiece library decodes them.

    Control ids are dropped, and each invalid UTF-8 byte becomes U+FFFD. A null list is treated as empty, and null
    or out-of-vocabulary ids map to the unknown piece.
    """
    model_proto = _load_validated_model(model_path)
    ship_library(encoded_df.sparkSession)
    decode_udf = arrow_udf(
        lambda ids: resident(_Codec, model_proto).decode(ids), "string"
    ).asNondeterministic()
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one worker per task, showing the text a model would see."""
    model_proto = _load_validated_model(model_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = resident(_Codec, model_proto).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, resident(_Codec, model_proto).decode(ids)], ["ids", "decoded"]
        )

    result = text_udf(
        documents.sparkSession, round_trip, "ids array<int>, decoded string"
    )(sanitized_text())
    return documents.withColumn("ids", result).withColumns(
        {"decoded": col("ids.decoded"), "ids": col("ids.ids")}
    )


def get_normal_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Map the text of each non-special piece to its id, replacing space markers with spaces."""
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in ids
    }


class BacktrackingEncoder:
    """Encodes text using a model's vocabulary and merge scores."""

    def __init__(self, model: SentencePieceProcessor):
        self._ids = get_normal_pieces(model)
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._compatible: dict[tuple[str, str], bool] = {}
        self._memo = WordCache(self._encode_words, pa.list_(pa.int32()))

        pieces = {piece: piece for piece in self._ids if self._merge(piece) == [piece]}
        # Matched against the reversed word, the automaton reports the pieces that start at each position.
        self._automaton = ahocorasick.Automaton()
        self._may_cut = build_boundary_table(piece.encode() for piece in pieces)
        self._next_shorter = {}
        for piece in pieces:
            self._automaton.add_word(piece[::-1], piece)
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self._next_shorter[piece] = next(
                (pieces[prefix] for prefix in prefixes if prefix in pieces), None
            )
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null text."""
        normalised = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = flatten_binary_array(
            pc.if_else(pc.equal(texts, ""), texts, normalised)
        )
        return build_list_array(
            *ids_by_text(self._memo, *split_words(data, offsets, self._may_cut))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        return pa.array(
            map(self.encode_word, texts), pa.list_(pa.int32()), size=len(texts)
        )

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids of a normalised word, using byte fallback for out-of-vocabulary characters."""
        size = len(word)
        longest_matches: list[str | None] = [None] * (size + 1)
        for end, piece in self._automaton.iter(word[::-1]):
            if longest_matches[size - 1 - end] is None:
                longest_matches[size - 1 - end] = piece
        ids, start = [], 0
        while start < size:
            stop = longest_matches.index(None, start)
            ids += map(
                self._ids.__getitem__, self._backtrack(longest_matches, start, stop)
            )
            if stop < size:
                ids += map(self._byte_ids.__getitem__, word[stop].encode())
            start = stop + 1
        return ids

    def _backtrack(
        self, longest_matches: list[str | None], start: int, stop: int
    ) -> list[str]:
        """Segment ``[start, stop)`` into compatible pieces, given the longest match at each position."""
        pieces = []
        failed_bitmap = bytearray((stop - start) // 8 + 1)
        position, piece = start, longest_matches[start]
        while position < stop:
            if piece is None:
                failed_bitmap[position - start >> 3] |= 1 << (position - start & 7)
                piece = pieces.pop()
                position -= len(piece)
            end_offset = position + len(piece) - start
            if failed_bitmap[end_offset >> 3] >> (end_offset & 7) & 1 or (
                pieces and not self._fit(pieces[-1], piece)
            ):
                piece = self._next_shorter[piece]
            else:
                pieces.append(piece)
                position = start + end_offset
                piece = longest_matches[position]
        return pieces

    def _fit(self, left: str, right: str) -> bool:
        """Return whether running BPE on two concatenated pieces reproduces the same pair."""
        is_compatible = self._compatible.get((left, right))
        if is_compatible is None:
            if len(self._compatible) >= REMEMBERED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[left, right] = self._merge(
                left + right
            ) == [left, right]
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, taking the highest-scoring pair first and the leftmost on ties."""
        get_score, pieces = self._scores.get, list(text)
        pair_scores = [
            get_score(left + right, _NO_MERGE) for left, right in zip(text, text[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            index = pair_scores.index(best_score)
            pieces[index] += pieces.pop(index + 1)
            del pair_scores[index]
            if index:
                pair_scores[index - 1] = get_score(
                    pieces[index - 1] + pieces[index], _NO_MERGE
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    pieces[index] + pieces[index + 1], _NO_MERGE
                )
        return pieces


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, model: SentencePieceProcessor):
        codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))
        piece_bytes = [b""] * len(model)
        self._unknown = model.unk_id()
        self._has_space_mark = np.zeros(len(model), bool)
        piece_bytes[self._unknown] = model.decode([self._unknown]).encode()
        for byte in range(256):
            piece_bytes[model.piece_to_id(f"<0x{byte:02X}>")] = bytes([byte])
        for piece, piece_id in get_normal_pieces(model).items():
            piece_bytes[piece_id], self._has_space_mark[piece_id] = (
                piece.encode(),
                piece.startswith(" "),
            )
        self._spellings = pa.array(piece_bytes, pa.binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        offsets = sizes_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ids = encoded.flatten().fill_null(self._unknown).to_numpy()
        chunks = [
            self._decode(
                ids[offsets[start] : offsets[stop]],
                offsets[start : stop + 1] - offsets[start],
            )
            for start, stop in iter_chunk_bounds(offsets, TEXT_BYTES // 4)
        ]
        return pa.concat_arrays(chunks)

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, byte_offsets = flatten_binary_array(self._spellings.take(ids))
        # A control id has no text, but the bytes on either side of it must not combine into one character.
        control_indices = (byte_offsets[1:] == byte_offsets[:-1]).nonzero()[0]
        splits_by_text = np.split(
            byte_offsets[control_indices],
            np.searchsorted(control_indices, offsets[1:-1]),
        )
        raw_bytes, texts = data.tobytes(), []
        for start, stop, splits in zip(
            byte_offsets[offsets[:-1]].tolist(),
            byte_offsets[offsets[1:]].tolist(),
            splits_by_text,
        ):
            bounds = [start, *splits.tolist(), stop]
            text = "".join(
                raw_bytes[low:high].decode(errors="replace_each_byte")
                for low, high in zip(bounds, bounds[1:])
            )
            has_leading_space = (
                start < stop
                and self._has_space_mark[
                    ids[byte_offsets.searchsorted(start, "right") - 1]
                ]
            )
            texts.append(text[1:] if has_leading_space else text)
        return pa.array(texts, pa.string())


class _Codec:
    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self.encode = BacktrackingEncoder(model).encode
        self.decode = Decoder(model).decode


def _load_validated_model(path: str | None) -> bytes:
    """Read a model file, raising ``ValueError`` if this encoder and sentencepiece disagree on a probe string."""
    model_proto = read_vocabulary_file(path, DEFAULT_MODEL)
    probe = " Unbelievably  ﬁne\tＡ é thereinafter 12345\n\U000e0041 "
    reference_model = SentencePieceProcessor(model_proto=model_proto)
    if resident(_Codec, model_proto).encode(pa.array([probe])).to_pylist() != [
        reference_model.encode(probe)
    ]:
        raise ValueError(
            "Only merge-type models with byte fallback and without normalisation are supported"
        )
    return model_proto
