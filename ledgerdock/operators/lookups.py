"""Skew-resistant joins against lookup tables with a unique join key."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)

from ledgerdock.operators import bloom
from ledgerdock.operators.sizes import (
    MEGABYTE,
    estimate_size_bytes,
    collect_sample,
    get_shuffle_partitions,
)
from ledgerdock.sources.storage import materialize

# Broadcast limits: table size on storage, table rows, 8-byte key hashes and 40-byte Bloom filter blocks.
BROADCAST_BYTES = 16 * MEGABYTE
BROADCAST_ROWS = 250_000
BROADCAST_HASHES = 500_000
BROADCAST_BLOCKS = 4_000_000

MAX_HOT_KEYS = 2048
SAMPLES_PER_HOT_KEY = 16
# Salts are hash-partitioned, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``table`` without sending all rows of a hot key to one task.

    A small table is broadcast. Otherwise, hot keys are detected by sampling and their rows are salted by
    ``spread_by``, which should vary within a key. Only the table rows for hot keys are replicated across
    all salts.
    """
    if _is_broadcastable(table):
        return df.join(broadcast(table), key, how)
    num_partitions = get_shuffle_partitions(df)
    num_salts = SALTS_PER_PARTITION * num_partitions
    is_hot_key = xxhash64(key).isin(
        _find_hot_key_hashes(df, key, min(2 * num_partitions, MAX_HOT_KEYS))
    )
    salted_df = df.withColumn(
        "salt",
        when(is_hot_key, expr(f"pmod(hash({spread_by}), {num_salts})")).otherwise(0),
    )
    replicated_df = table.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def sparse_lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    folder: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Left ``lookup_join`` to a computed table that few rows match. Definite non-matches are never shuffled.

    Unless ``max_rows``, an upper bound on its row count, allows a broadcast, ``table`` is materialized in
    ``folder`` to measure its size, and the result reads from there.
    """
    if max_rows is not None and max_rows <= BROADCAST_ROWS:
        return df.join(broadcast(table), key, "left")
    table = materialize(table, folder)
    if _is_broadcastable(table):
        return lookup_join(df, table, key, spread_by)
    flagged_df = _with_bloom_filter_flag(df, table, key, table.count())
    candidates_df = flagged_df.filter("passed").drop("passed")
    unmatched_df = flagged_df.filter("NOT passed").drop("passed")
    return lookup_join(candidates_df, table, key, spread_by).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Return all rows whose key is in ``keys``, plus a few false positives, without shuffling ``df``.

    Use this to prune a large history before an exact join with one batch. ``key_count`` must be an upper bound
    on the number of ``keys``. Small key sets are broadcast as hashes and large ones as a size-capped Bloom
    filter, which yields more false positives as it saturates but never a false negative.
    """
    if key_count <= BROADCAST_HASHES:
        hashes_df = keys.selectExpr(f"xxhash64({key}) AS key_hash")
        return df.join(
            broadcast(hashes_df), expr(f"xxhash64({key}) = key_hash"), "left_semi"
        )
    return (
        _with_bloom_filter_flag(df, keys, key, key_count)
        .filter("passed")
        .drop("passed")
    )


def bloom_prefilter_with_fallback(
    df: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Apply ``bloom_prefilter``, then an exact semi join if the filter is over capacity. Use for persisted results."""
    candidates_df = bloom_prefilter(df, keys, key, key_count)
    if bloom.required_blocks(key_count) <= BROADCAST_BLOCKS:
        return candidates_df
    return candidates_df.join(keys.select(key).distinct(), key, "left_semi")


def select_candidate_keys(
    table: DataFrame, records: DataFrame, key: str, record_count: int
) -> DataFrame:
    """Return the key column of ``table``, applying ``bloom_prefilter`` against ``records`` unless it is small."""
    keys_df = table.select(key)
    # Ids compress poorly, so they account for much more of a table's size than Spark estimates.
    is_small = estimate_size_bytes(keys_df) <= BROADCAST_BYTES / 16
    return keys_df if is_small else bloom_prefilter(keys_df, records, key, record_count)


def _is_broadcastable(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= BROADCAST_BYTES


def _with_bloom_filter_flag(
    df: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Add a ``passed`` column that is false if the row's key is definitely not in ``keys``."""
    if key_count > BROADCAST_BLOCKS * bloom.KEYS_IN_FULL_BLOCK:
        return df.withColumn("passed", lit(True))
    num_blocks = min(bloom.required_blocks(key_count), BROADCAST_BLOCKS)
    return bloom.with_membership(
        df,
        key,
        broadcast(bloom.build_filter(keys, key, num_blocks)),
        "passed",
        num_blocks,
    )


def _find_hot_key_hashes(df: DataFrame, key: str, max_keys: int) -> list[int]:
    """Return the hashes of keys, including null, that occur in more than ``1 / max_keys`` of the sampled rows."""
    counts = Counter(
        key_hash
        for (key_hash,) in collect_sample(
            df.select(xxhash64(key)), SAMPLES_PER_HOT_KEY * max_keys
        )
    )
    return [
        key_hash
        for key_hash, count in counts.items()
        if count * max_keys > counts.total()
    ]
