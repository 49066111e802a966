"""Exact top-k inner product search using M-trees.

Vectors are hash-partitioned by ID into bounded shards, and each shard's tree is stored as a table of pages. Queries
are partitioned into blocks. Each task searches one shard group (``grove``) for one query block, so bounds from one
tree prune the next, and only each group's top k results are shuffled for the final merge.

Every block must be searched against every shard group. In a single shuffle, the replicated data would scale with
queries times vectors. The search therefore runs in *passes* with just enough blocks to give each core a task. Each
pass writes its results and releases its shuffle files, so shuffle disk usage depends on index size, not query count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, row_number, size

from ledgerdock.llm.arrays import to_matrix, runs
from ledgerdock.llm.m_tree import Page, TopKSearch, build_pages
from ledgerdock.llm.rows import (
    group_for_udf,
    hash_partition_id,
    repartition_for_udf,
    partition_count,
    clean_embeddings,
    workspace,
)
from ledgerdock.llm.workers import ship_library
from ledgerdock.sources.storage import materialize, scratch_folder, write_parquet

# Sizes in 8-byte vector components. Query sizes include their results. Queries in a batch traverse pages together.
SHARD_COMPONENTS = 2**19
BLOCK_COMPONENTS = 2**21
BATCH_COMPONENTS = 2**16
SHARDS_PER_GROUP = 8

_PAGE_SCHEMA = """shard bigint, width int, page int, is_leaf boolean, refs array<bigint>, points array<double>,
            radii array<double>, parent_distances array<double>"""
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MATCH_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def build_index(embeddings: DataFrame, path: str | None = None) -> DataFrame:
    """Build M-trees over valid vectors and return their pages, stored at ``path`` (default: the shared directory)."""
    ship_library(embeddings.sparkSession)
    num_shards = partition_count(
        embeddings.agg(F.sum(array_size("embedding") + 1)).first()[0], SHARD_COMPONENTS
    )
    sharded_df = _partition_vectors(embeddings, num_shards, "shard")
    return materialize(
        sharded_df.groupBy("shard", "width").applyInArrow(
            _build_shard_index, _PAGE_SCHEMA
        ),
        path,
    )


def search_top_k(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by smallest ID, and a query's own ID is excluded. If there are fewer than ``k`` candidates, all
    are returned. Scores are doubles, exact for integer components while sums stay below 2**53. Only vectors of equal
    dimension are compared. Null IDs, null vectors and vectors with null or non-finite components are ignored, and
    rows are deduplicated by ID (see ``clean_embeddings``). The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = index.sparkSession
    ship_library(spark)
    num_cores = spark.sparkContext.defaultParallelism
    num_shards = index.agg(F.max("shard") + 1).first()[0] or 1
    # Use smaller shard groups for a small index, since replicating queries is usually cheaper than replicating it.
    num_groups = partition_count(
        num_shards, min(max(num_shards // num_cores, 1), SHARDS_PER_GROUP)
    )
    total_components = queries.agg(F.sum(array_size("embedding") + k)).first()[0]
    blocks_per_pass = min(
        partition_count(num_cores, num_groups),
        partition_count(total_components, BATCH_COMPONENTS),
    )
    num_blocks = blocks_per_pass * partition_count(
        total_components, blocks_per_pass * BLOCK_COMPONENTS
    )
    results_dir = scratch_folder(spark, "matches")
    with workspace(spark, "queries") as work_dir:
        query_blocks = materialize(
            _partition_vectors(queries, num_blocks, "block"), work_dir, by=["block"]
        )
        for start in range(0, num_blocks, blocks_per_pass):
            write_parquet(
                _one_pass(
                    index,
                    num_groups,
                    query_blocks,
                    range(start, start + blocks_per_pass),
                    k,
                ),
                f"{results_dir}/{start}",
            )
    return spark.read.schema(_MATCH_SCHEMA).parquet(
        results_dir, recursiveFileLookup=True
    )


def _partition_vectors(embeddings: DataFrame, parts: int, name: str) -> DataFrame:
    """Hash-partition valid vectors by ID in one shuffle, adding ``width`` and the partition ID column ``name``."""
    partitioned_df = embeddings.select(
        "vec_id",
        "embedding",
        hash_partition_id(parts, col("vec_id").cast("bigint")).alias(name),
    )
    vectors = clean_embeddings(repartition_for_udf(partitioned_df, parts, name), name)
    return vectors.filter("embedding IS NOT NULL").withColumn(
        "width", size("embedding")
    )


def _one_pass(
    index: DataFrame, groves: int, queries: DataFrame, blocks: range, k: int
) -> DataFrame:
    """Return the ranked top ``k`` matches for the queries in ``blocks``."""
    pages = index.selectExpr(
        "*",
        f"shard % {groves} AS grove",
        f"explode(sequence({blocks[0]}L, {blocks[-1]})) block",
    )
    pass_queries = queries.filter(col("block").between(blocks[0], blocks[-1]))
    pass_queries = pass_queries.selectExpr(
        "*", f"explode(sequence(0L, {groves - 1})) AS grove"
    )
    grouped_inputs = [
        group_for_udf(df, groves * len(blocks), "grove", "block", "width")
        for df in (pages, pass_queries)
    ]
    candidates = (
        grouped_inputs[0]
        .cogroup(grouped_inputs[1])
        .applyInArrow(
            lambda shard_group, block: _search_shard_group(shard_group, block, k),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _build_shard_index(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    pages = build_pages(shard["vec_id"].to_numpy(), to_matrix(shard["embedding"]))
    return pa.table(
        {
            **{
                name: pa.repeat(shard[name][0], len(pages))
                for name in ("shard", "width")
            },
            "page": np.arange(len(pages), dtype=np.int32),
            "is_leaf": [page.is_leaf for page in pages],
            **{
                name: [getattr(page, name).ravel() for page in pages]
                for name in Page._fields[1:]
            },
        }
    )


def _search_shard_group(shard_group: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not len(shard_group) or not len(block):
        return _CANDIDATE_SCHEMA.empty_table()
    shard_ids = shard_group["shard"].to_numpy()
    sort_order = np.lexsort((shard_group["page"].to_numpy(), shard_ids))
    trees = [
        [_deserialize_page(shard_group, row_idx) for row_idx in indices.tolist()]
        for indices in np.split(sort_order, runs(shard_ids[sort_order])[0][1:])
    ]
    batches = block.combine_chunks().to_batches(
        partition_count(BATCH_COMPONENTS, block["width"][0].as_py() + k)
    )
    return pa.concat_tables(_search_batch(trees, batch, k) for batch in batches)


def _search_batch(trees: list[list[Page]], batch: pa.RecordBatch, k: int) -> pa.Table:
    query_ids = batch["vec_id"].to_numpy()
    search = TopKSearch(query_ids, to_matrix(batch["embedding"]), k)
    for pages in trees:
        search.visit(pages)
    has_match = search.scores > -np.inf
    return pa.table(
        [
            query_ids[has_match.nonzero()[0]],
            search.ids[has_match],
            search.scores[has_match],
        ],
        schema=_CANDIDATE_SCHEMA,
    )


def _deserialize_page(pages: pa.Table, row_idx: int) -> Page:
    refs, points, radii, parent_distances = (
        pages[name][row_idx].values.to_numpy() for name in Page._fields[1:]
    )
    return Page(
        pages["is_leaf"][row_idx].as_py(),
        refs,
        points.reshape(len(refs), -1),
        radii,
        parent_distances,
    )
