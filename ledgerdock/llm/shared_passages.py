"""Partition a corpus to co-locate equal substrings without shuffling a copy of the text for each one.

A *window* is a substring of the target length. Its *anchor* (minimizer) is the smallest hash of its shorter byte
n-grams, so equal windows have equal anchors and consecutive windows often share one. Texts are hash-partitioned
into batches. Each batch emits its distinct anchors, and every repeated anchor is assigned a *home* ID: a grouping
key that identifies the first text region to emit it. Adjacent anchors of a duplicated passage get the same home ID,
so the passage stays contiguous. A window with a unique anchor cannot be a duplicate.

Hashes only determine where text is compared. Collisions add a little work but never change the result.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from ledgerdock.llm.arrays import (
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    concat_ranges,
    runs,
    mix64,
    iter_chunk_bounds,
)
from ledgerdock.llm.rows import (
    DOCUMENT_KEY,
    group_for_udf,
    hash_partition_id,
    partition_count,
)

ANCHORS_PER_BATCH = 600_000
# Texts longer than this are split into overlapping pieces.
PIECE_BYTES = 2**16
REGION_BYTES = 2**11

_HASH_BATCH_BYTES = 2**15
_ANCHOR_SCHEMA = "bucket bigint, batch bigint, first bigint, marks array<int>, regions array<smallint>"
_ASSIGNMENT_SCHEMA = "batch bigint, anchors array<int>, homes array<bigint>"
_PASSAGE_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, bytes binary, home bigint"
)


def find_candidate_passages(
    texts: DataFrame, length: int, ngram_size: int
) -> DataFrame:
    """Return passages that may share a ``length``-byte substring with another document, with their ``home`` IDs.

    Input and output rows hold a document key and the ``bytes`` at offset ``start`` of that document. All occurrences
    of a window shared by two documents fall in passages with the same home ID. A larger ``ngram_size`` yields fewer
    false positives but more anchors.
    """
    texts = texts.filter(F.length("bytes") >= length)
    stats = texts.groupBy("doc_id", "start").agg(
        F.sum(F.length("bytes")).alias("size"), count("*").alias("rows")
    )
    total_bytes, has_duplicates = stats.agg(F.sum("size"), F.max("rows") > 1).first()
    if has_duplicates:
        # Duplicate rows would all hash to one batch. Deduplicating costs an extra shuffle, so only do it when needed.
        texts = texts.dropDuplicates([*DOCUMENT_KEY, "start"])
    num_batches = partition_count(
        total_bytes, ANCHORS_PER_BATCH * (length - ngram_size + 2) // 2
    )
    pieces = (
        texts.withColumn(
            "shift",
            explode(expr(f"sequence(0, length(bytes) - {length}, {PIECE_BYTES})")),
        )
        .withColumn(
            "bytes", expr(f"substring(bytes, shift + 1, {PIECE_BYTES + length - 1})")
        )
        .selectExpr(*DOCUMENT_KEY, "start + shift AS start", "bytes")
        .withColumn("batch", hash_partition_id(num_batches, *DOCUMENT_KEY, "start"))
    )

    def emit_batch_anchors(batch: pa.Table) -> pa.Table:
        return _emit_anchors(_SegmentedBatch.of(batch, length, ngram_size), num_batches)

    def extract_batch_passages(batch: pa.Table, assignments: pa.Table) -> pa.Table:
        return _extract_passages(
            _SegmentedBatch.of(batch, length, ngram_size), assignments, length
        )

    anchors = group_for_udf(pieces, num_batches, "batch").applyInArrow(
        emit_batch_anchors, _ANCHOR_SCHEMA
    )
    assignments = group_for_udf(anchors, num_batches, "bucket").applyInArrow(
        _assign_home_ids, _ASSIGNMENT_SCHEMA
    )
    return (
        group_for_udf(pieces, num_batches, "batch")
        .cogroup(group_for_udf(assignments, num_batches, "batch"))
        .applyInArrow(extract_batch_passages, _PASSAGE_SCHEMA)
    )


@dataclass
class _SegmentedBatch:
    """Concatenated text pieces split into *segments*: runs of consecutive windows with the same anchor."""

    number: int
    pieces: pa.Table
    data: np.ndarray
    offsets: np.ndarray
    # Per segment: the piece index and the range [first, stop) of window offsets.
    piece: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    # Segment indices sorted by anchor, then each distinct anchor's hash and its range in that sort order.
    by_anchor: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Table, length: int, ngram_size: int) -> Self:
        # Region IDs derive from batch offsets, so sort to keep them deterministic across task retries.
        pieces = pieces.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
        )
        data, offsets = flatten_binary_array(pieces["bytes"])
        cache_sized_chunks = iter_chunk_bounds(offsets, _HASH_BATCH_BYTES)
        segments = [
            _split_segments(data, offsets[low : high + 1], length, ngram_size)
            for low, high in cache_sized_chunks
        ]
        first, stop, anchors = map(np.concatenate, zip(*segments))
        piece_idx = np.repeat(
            np.arange(len(pieces)), np.diff(np.searchsorted(first, offsets))
        )
        by_anchor = anchors.argsort()
        anchors = anchors[by_anchor]
        starts, sizes = runs(anchors)
        batch_id = pieces["batch"][0].as_py()
        return cls(
            batch_id,
            pieces,
            data,
            offsets,
            piece_idx,
            first,
            stop,
            by_anchor,
            anchors[starts],
            starts,
            sizes,
        )

    def regions(self) -> np.ndarray:
        """Return each distinct anchor's first region ID. Overflow in an oversized batch only merges home groups."""
        return (
            np.minimum.reduceat(self.first[self.by_anchor], self.starts) // REGION_BYTES
        ).astype(np.int16)


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Segment the pieces delimited by ``offsets`` and return each segment's start, exclusive stop and anchor."""
    base, ends = offsets[0], offsets[1:] - offsets[0]
    anchors = _window_anchors(data[base : offsets[-1]], length, ngram_size)
    is_boundary = np.ones(len(anchors) + 1, bool)
    np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
    is_boundary[ends] = is_boundary[ends - length + 1] = True
    boundaries = is_boundary.nonzero()[0]
    first, stop = boundaries[:-1], boundaries[1:]
    in_bounds = first + length <= ends[np.searchsorted(ends, first, "right")]
    return (
        first[in_bounds] + base,
        stop[in_bounds] + base,
        mix64(anchors[first[in_bounds]]),
    )


def _window_anchors(data: np.ndarray, length: int, ngram_size: int) -> np.ndarray:
    """Compute the anchor of the window at each byte offset, zero-padding the end of the data."""
    ngrams_per_window = length - ngram_size + 1
    num_ngrams = len(data) + ngrams_per_window - 1
    padded = np.concatenate((data, np.zeros(length + 8, np.uint8)))
    words64 = np.ndarray(len(data) + length, "<u8", padded, strides=1).copy()
    if ngram_size < 8:
        words64 &= np.uint64(256**ngram_size - 1)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)]:
        hashes ^= words64[offset : offset + num_ngrams]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _encode_home_id(batch: int | np.ndarray, regions: np.ndarray) -> np.ndarray:
    return np.int64(batch) << 16 | regions.view(np.uint16)


def _emit_anchors(batch: _SegmentedBatch, num_buckets: int) -> pa.Table:
    """Emit one row per anchor bucket. An anchor's upper 32 bits select the bucket; ``marks`` holds the lower 32."""
    bucket_ids = ((batch.anchors >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)
    bucket_starts, _ = runs(bucket_ids)
    offsets = np.append(bucket_starts, len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[bucket_starts],
            "batch": np.full(len(bucket_starts), batch.number),
            "first": bucket_starts,
            "marks": build_list_array(batch.anchors.astype(np.int32), offsets),
            "regions": build_list_array(batch.regions(), offsets),
        }
    )


def _assign_home_ids(announcements: pa.Table) -> pa.Table:
    """Return, per batch, the indices and home IDs of this bucket's anchors that were emitted more than once."""
    announcements = announcements.sort_by("batch")
    batch_ids = announcements["batch"].to_numpy()
    bucket_starts = announcements["first"].to_numpy()
    (hashes, offsets), (regions, _) = flatten_list_array(
        announcements["marks"]
    ), flatten_list_array(announcements["regions"])
    entries = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes)))
    starts, sizes = runs(entries >> 32)
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    entries = entries & 0xFFFFFFFF
    first_idx = entries[starts]
    member_idx = entries[concat_ranges(starts, sizes)]
    home_ids = _encode_home_id(
        batch_ids[np.searchsorted(offsets, first_idx, "right") - 1], regions[first_idx]
    ).repeat(sizes)
    input_order = member_idx.argsort()
    member_idx = member_idx[input_order]
    home_ids = home_ids[input_order]
    batch_offsets = np.searchsorted(member_idx, offsets)
    anchor_idx = member_idx + (bucket_starts - offsets[:-1]).repeat(
        np.diff(batch_offsets)
    )
    assignments = pa.table(
        {
            "batch": batch_ids,
            "anchors": build_list_array(anchor_idx.astype(np.int32), batch_offsets),
            "homes": build_list_array(home_ids, batch_offsets),
        }
    )
    return assignments.filter(np.diff(batch_offsets) > 0)


def _extract_passages(
    batch: _SegmentedBatch, assignments: pa.Table, length: int
) -> pa.Table:
    """Merge adjacent segments with the same home ID and extract their text."""
    doc_ids = batch.pieces["doc_id"].to_numpy()[batch.piece[batch.by_anchor]]
    is_shared_in_batch = np.minimum.reduceat(
        doc_ids, batch.starts
    ) < np.maximum.reduceat(doc_ids, batch.starts)
    anchor_home_ids = np.where(
        is_shared_in_batch, _encode_home_id(batch.number, batch.regions()), -1
    )
    if len(assignments):
        anchor_home_ids[flatten_list_array(assignments["anchors"])[0]] = (
            flatten_list_array(assignments["homes"])[0]
        )
    home_ids = np.empty(len(batch.first), np.int64)
    home_ids[batch.by_anchor] = anchor_home_ids.repeat(batch.sizes)

    starts, sizes = runs(np.cumsum(np.diff(home_ids, prepend=0) != 0) + batch.piece)
    has_home_id = home_ids[starts] >= 0
    starts, last_idx = starts[has_home_id], (starts + sizes - 1)[has_home_id]
    piece_idx = batch.piece[starts]
    byte_starts = batch.first[starts]
    byte_stops = batch.stop[last_idx] + length - 1
    text = batch.data.tobytes()
    return pa.table(
        {
            **{name: batch.pieces[name].take(piece_idx) for name in DOCUMENT_KEY},
            "start": batch.pieces["start"].to_numpy()[piece_idx]
            + byte_starts
            - batch.offsets[piece_idx],
            "bytes": pa.array(
                [
                    text[low:high]
                    for low, high in zip(byte_starts.tolist(), byte_stops.tolist())
                ],
                pa.binary(),
            ),
            "home": home_ids[starts],
        }
    )
