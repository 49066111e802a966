"""Near-duplicate detection for embeddings using Euclidean locality-sensitive hashing (LSH).

The hash functions follow Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004). For
unit vectors, cosine similarity c corresponds to distance sqrt(2 - 2c). Each hash table buckets the vectors by randomly
shifted, quantized Gaussian projections, and pairs within a bucket are verified by exact cosine similarity.

Most vectors have no near duplicate, so buckets are first prefiltered using compact sketches. Full vectors are shuffled
only to buckets where the sketches cannot rule out a match, so the prefilter adds no false negatives.

Pairs are never shuffled: each task emits a link count and a local component root per linked vector. A pair is counted
only in the first table where it collides. Oversized buckets are split into blocks, and each pair of blocks is compared
in one *tile*.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from ledgerdock.llm.arrays import (
    flatten_binary_array,
    build_list_array,
    to_matrix,
    runs,
    mix64,
    label_components,
)
from ledgerdock.llm.components import find_connected_components
from ledgerdock.llm.rows import (
    group_for_udf,
    hash_partition_id,
    partition_count,
    clean_embeddings,
    workspace,
)
from ledgerdock.llm.vector_sketches import may_have_neighbor, compute_sketches
from ledgerdock.llm.workers import ship_library
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.sources.storage import materialize

# Target number of unrelated collisions per vector per table. Comparing them costs about as much as shuffling the vector.
FALSE_POSITIVES_PER_BUCKET = 256
BLOCK_SIZE = 1024
# Target number of vector components per bundle (the rows passed to one UDF call).
BUNDLE_COMPONENTS = 2**19

_ROW_OVERHEAD_COMPONENTS = 8
# Number of sketches that use as much task memory as one full vector, which is held in several float64 copies.
_SKETCHES_PER_VECTOR = 4
_CANDIDATE_SCHEMA = "key bigint, first_id bigint, width int, table int, blocks bigint"
_LINK_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "links": pa.int64(), "root": pa.int64()}
)


@dataclass(frozen=True)
class HashFamily:
    """LSH family with ``tables`` keys per unit vector, each from ``projections`` projections quantized by ``step``."""

    step: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "HashFamily":
        """Tune a family to keep buckets small for the given vector count and reach ``recall`` at ``min_cosine``."""
        near_distance = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        far_distance = math.sqrt(2)
        step = 3 * near_distance
        reduction_factor = max(vectors / FALSE_POSITIVES_PER_BUCKET, 2)
        projections = math.ceil(
            math.log(reduction_factor)
            / -math.log(_collision_probability(step / far_distance))
        )
        tables = math.log(1 - recall) / math.log1p(
            -(_collision_probability(step / near_distance) ** projections)
        )
        return cls(step, projections, math.ceil(tables), seed)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys, with one row per vector and one column per table.

        Components and directions are rounded to multiples of 2**-20, which makes the sums exact: a vector gets the
        same keys in every batch and on every machine.
        """
        directions, shifts, weights = _draw_lsh_parameters(self, unit_vectors.shape[1])
        projected = (np.rint(unit_vectors * 2**20) @ directions).reshape(
            -1, *shifts.shape
        ) / 2**40
        bins = np.floor(projected / self.step + shifts).astype(np.int64).view(np.uint64)
        return mix64((bins * weights[0] + weights[1]).sum(axis=2)).view(np.int64)


@lru_cache(maxsize=16)
def _draw_lsh_parameters(
    family: HashFamily, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample the projection directions and shifts, and the weights that combine a table's bins into one key."""
    rng = np.random.default_rng([family.seed, width])
    shape = (family.tables, family.projections)
    directions = np.rint(rng.standard_normal((width, math.prod(shape))) * 2**20)
    return (
        directions,
        rng.random(shape),
        rng.integers(2**64, size=(2, *shape), dtype=np.uint64),
    )


def embedding_groups(
    embeddings: DataFrame, min_cosine: float = 0.9, recall: float = 0.98, seed: int = 0
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Two vectors are linked if they share a bucket and their double-precision cosine similarity is at least
    ``min_cosine``. A pair at the threshold is found with probability ``recall`` regardless of input size, closer pairs
    with higher probability, and exact duplicates always. ``component_id`` is the smallest id in the connected
    component, and that row is marked ``kept``.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked, nor are vectors of
    different dimensions. Rows with a null id are dropped, duplicate ids count once (see ``clean_embeddings``), other
    columns are ignored, and empty input returns an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    spark = embeddings.sparkSession
    ship_library(spark)
    with workspace(spark, "embeddings") as work_dir:
        is_nonzero = exists("embedding", lambda x: x != 0)
        digest = unhex(sha2(col("embedding").cast("string"), 256))
        vectors = clean_embeddings(embeddings).withColumn(
            "digest", when(is_nonzero, digest)
        )
        vectors = materialize(vectors, f"{work_dir}/vectors")
        agg_exprs = [
            "min(vec_id) AS first_id",
            "count(*) AS copies",
            "any_value(embedding) AS embedding",
        ]
        distinct = (
            vectors.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(*map(expr, agg_exprs))
        )
        distinct = materialize(distinct, f"{work_dir}/distinct")

        family = HashFamily.tuned(distinct.count(), min_cosine, recall, seed)
        lsh_input = distinct.select(
            "first_id", "copies", "embedding", F.size("embedding").alias("width")
        )
        candidates = materialize(
            _find_candidate_buckets(
                lsh_input, family, min_cosine, f"{work_dir}/crowded"
            ),
            f"{work_dir}/suspects",
        )
        matches = materialize(
            _verify_candidates(lsh_input, candidates, family, min_cosine),
            f"{work_dir}/findings",
        )
        edges = matches.filter("root < vec_id").selectExpr(
            "vec_id AS high", "root AS low"
        )
        roots = find_connected_components(
            edges, f"{work_dir}/components"
        ).withColumnRenamed("node", "first_id")
        link_counts = matches.groupBy(col("vec_id").alias("first_id")).agg(
            F.sum("links").alias("links")
        )
        linked = (
            distinct.join(link_counts, "first_id", "left")
            .join(roots, "first_id", "left")
            .selectExpr(
                "digest",
                "coalesce(links, 0) + copies - 1 AS links",
                "coalesce(root, first_id) AS root",
            )
            .filter("links > 0")
        )
        groups = lookup_join(
            vectors, materialize(linked, f"{work_dir}/linked"), "digest", "vec_id"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        return materialize(groups).withColumn(
            "kept", col("vec_id") == col("component_id")
        )


def _find_candidate_buckets(
    vectors: DataFrame, family: HashFamily, min_cosine: float, work_dir: str
) -> DataFrame:
    """Return each vector's candidate buckets as ``first_id``, ``width``, ``table``, ``key`` and ``blocks``.

    Only sketches are shuffled. Oversized buckets skip the prefilter, which would load the entire bucket into one task.
    """
    keys_udf = arrow_udf(
        lambda batch: _compute_bucket_keys(batch, family), "array<bigint>"
    ).asNondeterministic()
    sketch_udf = arrow_udf(_compute_sketch_array, "binary").asNondeterministic()
    members = vectors.select(
        "first_id",
        "width",
        sketch_udf("embedding").alias("sketch"),
        keys_udf("embedding").alias("keys"),
    )
    members = members.select(
        "first_id", "width", "sketch", posexplode("keys").alias("table", "key")
    )
    buckets = members.groupBy("key").agg(ceil(count("*") / BLOCK_SIZE).alias("blocks"))
    assignments = lookup_join(
        members, materialize(buckets.filter("blocks > 1"), work_dir), "key", "first_id"
    ).fillna({"blocks": 1})
    num_bundles = _bundle_count(vectors, lit(family.tables / _SKETCHES_PER_VECTOR))
    assignments = assignments.withColumn(
        "bundle", hash_partition_id(num_bundles, expr("IF(blocks > 1, first_id, key)"))
    )
    return group_for_udf(assignments, num_bundles, "bundle", "width").applyInArrow(
        lambda bundle: _prefilter_bundle(bundle, min_cosine), _CANDIDATE_SCHEMA
    )


def _verify_candidates(
    vectors: DataFrame, candidates: DataFrame, family: HashFamily, min_cosine: float
) -> DataFrame:
    """Verify candidates and return, per bundle, each linked ``vec_id`` with its ``links`` count and local ``root``."""
    num_blocks = col("blocks")
    num_bundles = _bundle_count(candidates, num_blocks)
    tiled = (
        vectors.join(candidates.drop("width"), "first_id")
        .withColumn("block", hash_partition_id(num_blocks, "first_id"))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn(
            "tile",
            xxhash64("key", least("block", "partner"), greatest("block", "partner")),
        )
        .selectExpr(
            *vectors.columns, "table", "tile", "tinyint(sign(block - partner)) AS side"
        )
        .withColumn("bundle", hash_partition_id(num_bundles, "tile"))
    )
    return group_for_udf(tiled, num_bundles, "bundle", "width").applyInArrow(
        lambda bundle: _verify_bundle(bundle, family, min_cosine),
        "vec_id bigint, links bigint, root bigint",
    )


def _bundle_count(df: DataFrame, replication_factor: Column) -> int:
    """Return the number of bundles needed to hold ``replication_factor`` vectors of each row's ``width``."""
    total_components = ceil(
        F.sum((col("width") + _ROW_OVERHEAD_COMPONENTS) * replication_factor)
    )
    return partition_count(df.agg(total_components).first()[0], BUNDLE_COMPONENTS)


def _compute_bucket_keys(vectors: pa.Array, family: HashFamily) -> pa.Array:
    keys = np.empty((len(vectors), family.tables), np.int64)
    for mask, unit_vectors in _unit_vectors_by_width(vectors):
        keys[mask] = family.keys(unit_vectors)
    return build_list_array(keys.ravel(), np.arange(len(keys) + 1) * family.tables)


def _compute_sketch_array(vectors: pa.Array) -> pa.Array:
    sketches = np.empty(len(vectors), object)
    for mask, unit_vectors in _unit_vectors_by_width(vectors):
        sketches[mask] = np.fromiter(map(bytes, compute_sketches(unit_vectors)), object)
    return pa.array(sketches, pa.binary())


def _unit_vectors_by_width(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    widths = vectors.value_lengths().to_numpy()
    for width in np.unique(widths):
        yield widths == width, _l2_normalize(to_matrix(vectors.filter(widths == width)))


def _prefilter_bundle(bundle: pa.Table, min_cosine: float) -> pa.Table:
    is_oversized = bundle["blocks"].to_numpy() > 1
    members = bundle.filter(~is_oversized).sort_by("key")
    if len(members):
        sketches = flatten_binary_array(members["sketch"])[0].reshape(len(members), -1)
        members = members.filter(
            may_have_neighbor(sketches, *runs(members["key"].to_numpy()), min_cosine)
        )
    return pa.concat_tables([bundle.filter(is_oversized), members]).drop_columns(
        ["sketch", "bundle"]
    )


def _verify_bundle(bundle: pa.Table, family: HashFamily, min_cosine: float) -> pa.Table:
    """Verify the pairs in each tile of a bundle. ``side`` is -1 or 1 in a two-block tile and 0 in a single-block tile."""
    bundle = bundle.sort_by([("tile", "ascending"), ("first_id", "ascending")])
    unit_vectors = _l2_normalize(to_matrix(bundle["embedding"]))
    ids, copies, tables, sides = (
        bundle[name].to_numpy() for name in ("first_id", "copies", "table", "side")
    )
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    starts, sizes = runs(bundle["tile"].to_numpy())
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        tile = slice(start, start + size)
        left, right = _find_new_pairs(
            unit_vectors[tile], sides[tile], tables[start], family, min_cosine
        )
        if len(left):
            link_counts[tile] = np.bincount(
                left, copies[tile][right], size
            ) + np.bincount(right, copies[tile][left], size)
            roots[tile] = ids[tile][label_components(size, left, right)]
    return pa.table([ids, link_counts, roots], schema=_LINK_SCHEMA).filter(
        link_counts > 0
    )


def _find_new_pairs(
    unit_vectors: np.ndarray,
    sides: np.ndarray,
    table: int,
    family: HashFamily,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs in a tile that meet ``min_cosine`` and do not collide in an earlier table."""
    lower = (sides <= 0).nonzero()[0]
    upper = (sides >= 0).nonzero()[0]
    row, column = np.divmod(
        np.flatnonzero(unit_vectors[lower] @ unit_vectors[upper].T >= min_cosine),
        max(len(upper), 1),
    )
    unique_pairs = slice(None) if sides[0] else row < column
    left = lower[row[unique_pairs]]
    right = upper[column[unique_pairs]]
    if len(left) and table:
        is_linked = np.zeros(len(unit_vectors), bool)
        is_linked[left] = is_linked[right] = True
        keys = np.zeros((table, len(unit_vectors)), np.int64)
        keys[:, is_linked] = family.keys(unit_vectors[is_linked]).T[:table]
        for earlier_keys in keys:
            no_collision = earlier_keys[left] != earlier_keys[right]
            left = left[no_collision]
            right = right[no_collision]
    return left, right


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute component first so that squaring does not overflow or underflow.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin in one projection. ``ratio`` is bin width over distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )
