"""Exact substring deduplication across documents using suffix arrays.

Passages that may share substrings are co-located in blocks (see ``shared_passages``). Equal windows are adjacent in
a block's suffix array, so a single pass finds the first document containing each window.

A home group too large for one block is split into parts that are sorted separately. Windows that occur first in
their own part remain *unresolved*: they are regrouped and sorted again, using the hash of the full window as the
anchor. If those groups are still skewed, an aggregation merges the first occurrences across parts.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
)

from ledgerdock.llm.arrays import (
    flatten_binary_array,
    sizes_to_offsets,
    concat_ranges,
    runs,
    whole,
)
from ledgerdock.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    group_for_udf,
    hash_partition_id,
    partition_count,
    join_document_results,
    workspace,
)
from ledgerdock.llm.shared_passages import find_candidate_passages
from ledgerdock.llm.suffix_sorting import suffix_array
from ledgerdock.llm.workers import ship_library
from ledgerdock.operators.lookups import sparse_lookup_join
from ledgerdock.sources.storage import materialize

# Average bytes per block, and the size above which a home group is split. Sorting uses about 60 bytes per input byte.
BLOCK_BYTES = 2 * 2**20
PART_BYTES = 2**19

_WINDOW_BATCH_SIZE = 2**14
_WINDOW_RUN_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, stop bigint, bytes binary"
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [("spans", pa.list_(_SPAN_TYPE)), ("bytes", pa.binary()), ("text", pa.string())]
)


def remove_repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller ID.

    Adds ``removed_spans`` (merged, sorted byte ranges ``[start, stop)``), ``kept_bytes`` (the remaining bytes) and
    ``kept_text`` (the remaining text without partial characters). Substrings are matched against the original input,
    never cross document boundaries and may overlap. Repetition within a document does not trigger removal.

    Null text and text shorter than ``length`` are unchanged. Rows with the same ID do not affect each other, and
    each gets its own result. Rows with a null ID are unchanged and excluded from matching. Text length is
    unlimited, and empty input returns an empty result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    ship_library(documents.sparkSession)
    with workspace(documents.sparkSession, "passages") as work_dir:
        joined_df = join_document_results(
            documents,
            _find_duplicate_spans(documents, length, work_dir),
            are_rare=False,
        )
    remove_spans_udf = arrow_udf(
        _remove_spans_batch,
        "spans array<struct<start: bigint, stop: bigint>>, bytes binary, text string",
    )
    affected_bytes = expr("IF(removed_spans IS NULL, NULL, binary(text))")
    return joined_df.withColumn(
        "removed_spans",
        remove_spans_udf.asNondeterministic()(affected_bytes, "removed_spans"),
    ).withColumns(
        {
            "kept_bytes": expr("coalesce(removed_spans.bytes, binary(text))"),
            "kept_text": expr(
                "coalesce(removed_spans.text, string(removed_spans.bytes), text)"
            ),
            "removed_spans": expr("coalesce(removed_spans.spans, array())"),
        }
    )


def _find_duplicate_spans(
    documents: DataFrame, length: int, work_dir: str
) -> DataFrame:
    """Return ``removed_spans`` per document key: sorted, possibly overlapping byte ranges of duplicate windows."""
    texts = documents.filter("doc_id IS NOT NULL").select(
        *document_key(), col("text").cast("binary").alias("bytes")
    )
    unresolved_df = texts.withColumn("start", lit(0))
    span_dfs = []
    for pass_name, ngram_size in (("first", (length + 1) // 2), ("second", length)):
        passages = materialize(
            find_candidate_passages(unresolved_df, length, ngram_size),
            f"{work_dir}/{pass_name}/passages",
        )
        classified_df = _classify_windows_by_block(
            passages, length, f"{work_dir}/{pass_name}/crowded"
        )
        classified_df = materialize(classified_df, f"{work_dir}/{pass_name}/verdicts")
        span_dfs.append(classified_df.filter("bytes IS NULL").drop("bytes"))
        unresolved_df = classified_df.filter("bytes IS NOT NULL")
        if unresolved_df.isEmpty():
            break
    else:
        span_dfs.append(
            _find_cross_part_duplicates(unresolved_df, length, f"{work_dir}/merged")
        )
    sorted_spans = sort_array(collect_set(struct("start", "stop"))).alias(
        "removed_spans"
    )
    return (
        reduce(DataFrame.unionByName, span_dfs).groupBy(*DOCUMENT_KEY).agg(sorted_spans)
    )


def _classify_windows_by_block(
    passages: DataFrame, length: int, work_dir: str
) -> DataFrame:
    total_bytes = F.sum(F.length("bytes"))
    num_blocks = partition_count(passages.agg(total_bytes).first()[0], BLOCK_BYTES)
    skewed_keys = (
        passages.groupBy("home")
        .agg(ceil(total_bytes / PART_BYTES).alias("parts"))
        .filter("parts > 1")
    )
    salt = hash_partition_id(col("parts"), *DOCUMENT_KEY, "start")
    partitioned_df = sparse_lookup_join(
        passages, skewed_keys, "home", "doc_id, text_hash, start", work_dir
    ).select(
        *DOCUMENT_KEY,
        "start",
        "bytes",
        col("parts").isNotNull().alias("is_part"),
        hash_partition_id(num_blocks, "home", salt).alias("block"),
    )
    return group_for_udf(partitioned_df, num_blocks, "block").applyInArrow(
        lambda block: _classify_windows(block, length), _WINDOW_RUN_SCHEMA
    )


def _classify_windows(block: pa.Table, length: int) -> pa.Table:
    """Return a block's runs of duplicate and unresolved windows. Only unresolved runs have non-null ``bytes``."""
    doc_ids = block["doc_id"].to_numpy()
    passages = whole(block["bytes"]).dictionary_encode()
    (data, offsets), dict_idx = (
        flatten_binary_array(passages.dictionary),
        passages.indices.to_numpy(),
    )
    owner_ids = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
    np.minimum.at(owner_ids, dict_idx, doc_ids)
    min_doc_ids = _min_owner_per_window(data, offsets, owner_ids, length)

    window_counts = (np.diff(offsets) - length + 1)[dict_idx]
    is_duplicate = min_doc_ids[
        concat_ranges(offsets[dict_idx], window_counts)
    ] < doc_ids.repeat(window_counts)
    passage_idx = np.arange(len(block), dtype=np.int32).repeat(window_counts)
    starts, sizes = runs(2 * passage_idx + is_duplicate)
    should_emit = (
        is_duplicate[starts] | block["is_part"].to_numpy()[passage_idx[starts]]
    )
    starts = starts[should_emit]
    sizes = sizes[should_emit] + length - 1
    passage_idx, is_duplicate = passage_idx[starts], is_duplicate[starts]
    relative_offsets = starts - sizes_to_offsets(window_counts)[passage_idx]
    doc_offsets = block["start"].to_numpy()[passage_idx] + relative_offsets
    text = data.tobytes()
    window_runs = zip(
        is_duplicate.tolist(),
        (offsets[dict_idx[passage_idx]] + relative_offsets).tolist(),
        sizes.tolist(),
    )
    return pa.table(
        {
            **{name: block[name].take(passage_idx) for name in DOCUMENT_KEY},
            "start": doc_offsets,
            "stop": doc_offsets + sizes,
            "bytes": pa.array(
                [
                    None if is_resolved else text[offset : offset + size]
                    for is_resolved, offset, size in window_runs
                ],
                pa.binary(),
            ),
        }
    )


def _min_owner_per_window(
    data: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the smallest owner ID among the passages containing each window, indexed by window start offset."""
    suffixes = suffix_array(data)
    passage_idx = np.arange(len(owner_ids), dtype=np.int32).repeat(np.diff(offsets))[
        suffixes
    ]
    in_bounds = suffixes + length <= offsets[1:][passage_idx]
    suffixes = suffixes[in_bounds]
    passage_idx = passage_idx[in_bounds]
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    is_run_start = np.ones(len(suffixes), bool)
    for low in range(0, len(suffixes), _WINDOW_BATCH_SIZE):
        sorted_windows = windows[suffixes[low : low + _WINDOW_BATCH_SIZE + 1]]
        is_run_start[low + 1 : low + len(sorted_windows)] = (
            sorted_windows[1:] != sorted_windows[:-1]
        )
    starts = is_run_start.nonzero()[0]
    min_doc_ids = np.empty(len(data), np.int64)
    min_doc_ids[suffixes] = np.minimum.reduceat(owner_ids[passage_idx], starts).repeat(
        np.diff(starts, append=len(is_run_start))
    )
    return min_doc_ids


def _find_cross_part_duplicates(
    unresolved_df: DataFrame, length: int, work_dir: str
) -> DataFrame:
    """Find windows that occur first in their own part of a skewed home group, but not across all its parts."""
    windows = unresolved_df.selectExpr(
        "*", f"explode(sequence(0, length(bytes) - {length})) AS shift"
    ).selectExpr(
        *DOCUMENT_KEY,
        "start + shift AS start",
        f"substring(bytes, shift + 1, {length}) AS content",
    )
    doc_id_bounds = windows.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return (
        sparse_lookup_join(
            windows,
            doc_id_bounds.filter("first < last"),
            "content",
            "doc_id, text_hash, start",
            work_dir,
        )
        .filter("first < doc_id")
        .selectExpr(*DOCUMENT_KEY, "start", f"start + {length} AS stop")
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        _remove_spans(text.as_py(), row_spans.as_py()) if row_spans.is_valid else None
        for text, row_spans in zip(texts, spans)
    ]
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_spans(
    text: bytes, spans: list[dict]
) -> tuple[list[dict], bytes, str | None]:
    """Return the merged spans, remaining bytes and decoded text (``None`` unless a span splits a character)."""
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] > merged[-1]["stop"]:
            merged.append(span)
        else:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
    boundaries = [
        0,
        *(offset for span in merged for offset in (span["start"], span["stop"])),
        len(text),
    ]
    remaining = [
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]
    splits_character = any(
        offset < len(text) and text[offset] >> 6 == 0b10 for offset in boundaries
    )
    return (
        merged,
        b"".join(remaining),
        (
            "".join(part.decode(errors="ignore") for part in remaining)
            if splits_character
            else None
        ),
    )
