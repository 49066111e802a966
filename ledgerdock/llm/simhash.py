"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Two fingerprints within Hamming distance r match on at least one of any r + 1 disjoint bit sets. Fingerprints that
match on a set form a *bucket*, and oversized buckets are split recursively on their remaining bits. Buckets are
hash-partitioned into bounded shards with one tree each, so searching only a fingerprint's own shards misses no match.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    struct,
)
from xxhash import xxh64_intdigest

from ledgerdock.llm.arrays import label_components
from ledgerdock.llm.bk_tree import BKTree
from ledgerdock.llm.components import find_connected_components
from ledgerdock.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    group_for_udf,
    hash_partition_id,
    partition_count,
    workspace,
)
from ledgerdock.llm.workers import text_udf
from ledgerdock.operators.lookups import lookup_join, sparse_lookup_join
from ledgerdock.sources.storage import materialize

HASH_SEED = 42
# Average fingerprints per shard and maximum fingerprints per bucket.
SHARD_SIZE = 4096
BUCKET_SIZE = 1024

_HASH_BATCH_SIZE = 2**15
_BIT_MASKS = (*(2**power for power in range(63)), -(2**63))


def find_simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's document key, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest ID in the
    connected component, and that document is kept. See ``simhash`` for fingerprinting; null text is treated as empty.

    Duplicate rows get the same result, and different texts with the same ID are separate documents. Rows with a
    null ID are matched normally but rank last, so ``component_id`` is null only if every ID in the group is null.
    Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < BUCKET_SIZE.bit_length():
        raise ValueError(
            f"Shingles need a word, and max_distance must be from 0 to {BUCKET_SIZE.bit_length() - 1}"
        )
    spark = documents.sparkSession

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint = text_udf(spark, compute_fingerprints, "bigint")(
        expr("binary(coalesce(text, ''))")
    )
    hashed_df = materialize(
        documents.select(*document_key(), fingerprint.alias("fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), *DOCUMENT_KEY)
    with workspace(spark, "simhash") as work_dir:
        fingerprints = materialize(
            hashed_df.select("fingerprint").distinct(), f"{work_dir}/distinct"
        )
        roots = find_connected_components(
            build_fingerprint_edges(fingerprints, max_distance, work_dir),
            f"{work_dir}/components",
        )
        labeled_df = lookup_join(
            hashed_df,
            materialize(roots.toDF("fingerprint", "root")),
            "fingerprint",
            "doc_id, text_hash",
        )
        labeled_df = labeled_df.withColumn("root", coalesce("root", "fingerprint"))
        groups = labeled_df.groupBy("root").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("members")
        )
        canonical_df = materialize(groups.filter("members > 1").drop("members"))
    canonical_key = coalesce("leader", sort_key)
    return lookup_join(labeled_df, canonical_df, "root", "doc_id, text_hash").select(
        *DOCUMENT_KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_simhash_groups``, preserving all columns.

    Only dropped documents and duplicate rows are looked up, so the remaining texts are never shuffled.
    """
    groups = find_simhash_groups(documents, shingle_words, max_distance)
    key_counts = groups.groupBy(struct(*DOCUMENT_KEY).alias("key"), "kept").count()
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )
    keyed_df = documents.select(
        struct("*").alias("document"), struct(*document_key()).alias("key")
    )
    flagged_df = sparse_lookup_join(
        keyed_df, duplicate_keys, "key", spread_by="spark_partition_id()"
    )
    deduplicated_df = flagged_df.filter("kept IS NULL")
    if not duplicate_keys.filter("kept").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("kept").dropDuplicates(["key"])
        )
    return deduplicated_df.select("document.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. Text with fewer
    than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, work_dir: str
) -> DataFrame:
    """Build (``high``, ``low``) edges spanning each near-duplicate component of distinct ``fingerprint`` values.

    Each shard emits at most one edge per member, however many pairs match. Trees are broadcast if their stored size
    allows it; otherwise each is sent only to the task that searches it. The result reads from ``work_dir``.
    """
    members = _bucket_members(fingerprints, radius, work_dir)
    num_shards = partition_count(members.count(), SHARD_SIZE)
    members = members.select(
        hash_partition_id(num_shards, "bucket").alias("shard"), "fingerprint"
    )
    trees = group_for_udf(members, num_shards, "shard").applyInArrow(
        _build_bk_tree, "shard bigint, nodes binary, edges binary"
    )
    probes = group_for_udf(members, num_shards, "shard").agg(
        collect_set("fingerprint").alias("probes")
    )
    search_inputs = lookup_join(
        probes, materialize(trees, f"{work_dir}/trees"), "shard", "shard"
    )
    return search_inputs.mapInArrow(
        lambda batches: _search_bk_trees(batches, radius), "high bigint, low bigint"
    )


def _bucket_members(fingerprints: DataFrame, radius: int, work_dir: str) -> DataFrame:
    """Assign fingerprints to buckets of 2 to ``BUCKET_SIZE`` members that match on the bucket's masked bits."""
    pending_df = fingerprints.selectExpr("fingerprint", "0L AS mask")
    completed_dfs = []
    for depth in count():
        bucketed_df = pending_df.select(
            "fingerprint", explode(_refine_masks(radius)).alias("mask")
        )
        bucketed_df = bucketed_df.withColumn(
            "bucket", expr("struct(mask, fingerprint & mask AS bits)")
        )
        bucket_sizes = (
            bucketed_df.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        members = lookup_join(
            bucketed_df,
            materialize(bucket_sizes, f"{work_dir}/sizes-{depth}"),
            "bucket",
            "fingerprint",
            how="inner",
        )
        members = materialize(members, f"{work_dir}/buckets-{depth}")
        completed_dfs.append(members.filter(col("size") <= BUCKET_SIZE))
        pending_df = members.filter(col("size") > BUCKET_SIZE)
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs)
        # Different split sequences can produce the same mask.
        pending_df = pending_df.distinct()


def _refine_masks(radius: int) -> Column:
    """Build ``radius + 1`` masks, each extending ``mask`` with a disjoint subset of its unset bits."""
    unset_bits = f"filter(array{_BIT_MASKS}, bit -> (mask & bit) = 0)"
    assigned_bits = (
        f"filter({unset_bits}, (bit, place) -> place % {radius + 1} = share)"
    )
    refined_masks = f"transform(sequence(0, {radius}), share -> aggregate({assigned_bits}, mask, (so_far, bit) -> so_far | bit))"
    # Every fingerprint starts with an empty mask, so precompute that case.
    initial_masks = ", ".join(
        f"{sum(_BIT_MASKS[offset :: radius + 1])}L" for offset in range(radius + 1)
    )
    return expr(f"IF(mask = 0, array({initial_masks}), {refined_masks})")


def _build_bk_tree(shard: pa.Table) -> pa.Table:
    tree = BKTree.of(shard["fingerprint"].to_numpy())
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "nodes": [tree.values.tobytes()],
            "edges": [tree.edges.tobytes()],
        }
    )


def _search_bk_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probes, nodes, edges in zip(
            batch["probes"], batch["nodes"], batch["edges"]
        ):
            tree = BKTree(
                np.frombuffer(nodes.as_py(), np.int64),
                np.frombuffer(edges.as_py(), np.int64),
            )
            members = np.sort(probes.values.to_numpy())
            probe_idx, node_idx = tree.search(members, radius)
            roots = members[
                label_components(
                    len(members), probe_idx, members.searchsorted(tree.values[node_idx])
                )
            ]
            yield pa.record_batch(
                {"high": members[roots < members], "low": roots[roots < members]}
            )
