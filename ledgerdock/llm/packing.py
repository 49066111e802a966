"""Packing tokenized documents into training sequences with little padding.

Uses shortest-pack-first histogram packing, from Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Planning needs only the length histogram, so its cost is independent of corpus size.
"""

import heapq
import os
import string
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from ledgerdock.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    concat_ranges,
)
from ledgerdock.llm.rows import numbered, partition_count
from ledgerdock.llm.words import WordCache, split_words, ids_by_text
from ledgerdock.llm.workers import (
    sanitized_text,
    resident,
    ship_library,
    text_slices,
    read_vocabulary_file,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
ID_BYTES = 4

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_ENCODE_BATCH_WORDS = 1024


class Placement(NamedTuple):
    """Assigns ``count`` consecutively ranked pieces to consecutive sequences, one each, at the same offset."""

    first_rank: int
    count: int
    first_sequence: int
    offset: int


def token_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (packed as little-endian uint32). Null or
    empty text yields only the end id. Every row produces its own pieces, even with a null or duplicate id.
    """
    content = read_vocabulary_file(tokenizer_path, DEFAULT_TOKENIZER)
    ship_library(documents.sparkSession)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = resident(_CachingTokenizer, content)
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                ids, offsets = tokenizer.encode(batch["text"][chunk])
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence, both zero-based and without gaps.

    Pieces need ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises ``ValueError``.
    Ties in length are broken by a hash of id and start, so packing is deterministic and shuffles the corpus.
    Duplicate rows are all packed, and empty input gives an empty result.
    """
    order_by = [
        -col("length"),
        xxhash64("doc_id", "start"),
        col("doc_id"),
        col("start"),
    ]
    ranked_df, materialized_df = numbered(
        pieces.drop("sequence_id", "offset"), order_by
    )
    valid_length = when(col("row.length").between(1, capacity), col("row.length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.array(plan_packs(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, placements.T)))
    )

    # Bin the range join between ranks and placements, using as many bins as placements. Regardless of corpus size,
    # there is at most one placement per offset in each of 2 * capacity patterns.
    bin_size = partition_count(sum(histogram.values()), max(len(placements), 1))
    bins = expr(
        f"sequence(first_rank DIV {bin_size}, (first_rank + count - 1) DIV {bin_size})"
    )
    join_condition = expr(
        f"cell = number DIV {bin_size} AND number BETWEEN first_rank AND first_rank + count - 1"
    )
    return ranked_df.join(
        broadcast(plan_df.withColumn("cell", explode(bins))), join_condition
    ).selectExpr(
        "row.*", "first_sequence + number - first_rank AS sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into sequences with ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    padding = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    concat_expr = "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    size_expr = f"int({ID_BYTES} * IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.offset AS offsets",
            f"rpad({concat_expr}, {size_expr}, {padding}) AS ids",
        )
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign piece lengths in descending order, each to the pattern with the shortest packs.

    A pattern is a range of sequences that hold the same lengths. When no pattern has room, allocate only as many
    sequences as the remaining pieces of that length need, so a very common length doesn't get one sequence per piece.
    """
    patterns: list[tuple[int, int, int]] = []
    placements, rank, num_sequences = [], 0, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, count = heapq.heappop(patterns)
            else:
                used_tokens = 0
                first_sequence = num_sequences
                count = partition_count(remaining, capacity // length)
                num_sequences += count
            num_assigned = min(count, remaining)
            placements.append(
                Placement(rank, num_assigned, first_sequence, used_tokens)
            )
            heapq.heappush(
                patterns, (used_tokens + length, first_sequence, num_assigned)
            )
            if num_assigned < count:
                heapq.heappush(
                    patterns,
                    (used_tokens, first_sequence + num_assigned, count - num_assigned),
                )
            rank = rank + num_assigned
            remaining = remaining - num_assigned
    return placements


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.arange(len(piece_counts)).repeat(piece_counts)
    start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": build_binary_array(
                ids.astype("<u4").view(np.uint8), ID_BYTES * sizes_to_offsets(length)
            ),
        }
    )


class _CachingTokenizer:
    """Caches token ids per distinct word if the tokenizer discards whitespace. Otherwise encodes whole texts."""

    def __init__(self, content: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memo = WordCache(self._encode_each, pa.list_(pa.int32()))
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, list(b" \t\r\n")] = self._may_cut[list(b"\t\r\n"), :] = True
        self._may_cut[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = (
            True
        )
        probe = pa.array(["It's  one, Two.\n\n(three!)   4.5\tend?! \r\n"])
        ids_by_word = self._encode_each(
            split_words(*flatten_binary_array(probe), self._may_cut)[0]
        )
        drops_whitespace = not tokenizer.encode(" \t\r\n", add_special_tokens=False).ids
        self._goes_by_word = (
            drops_whitespace
            and ids_by_word.flatten() == self._encode_each(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if self._goes_by_word:
            return ids_by_text(
                self._memo, *split_words(*flatten_binary_array(texts), self._may_cut)
            )
        encoded = self._encode_each(texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(np.int64)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunks = []
        for start in range(0, len(strings), _ENCODE_BATCH_WORDS):
            batch = strings[start : start + _ENCODE_BATCH_WORDS]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(chunks)
