"""Deterministically shuffle rows into equally sized shards.

Rows are numbered in key order, and a seeded permutation maps each row number to its position in the shuffled
corpus. The shard and slot are derived arithmetically from that position, and the mapping is invertible.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ledgerdock.llm.arrays import mix64
from ledgerdock.llm.rows import numbered
from ledgerdock.llm.workers import ship_library

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``[0, size)`` that needs no lookup table.

    A Feistel network permutes the integers below the next power of four. Cycle walking reapplies it until the
    result is in range, which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def apply(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(
            row_numbers, lambda values: self._network(values, self._keys())
        )

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Map positions back to row numbers. Slot ``s`` of shard ``h`` is position ``s * shards + h``."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64)
        )

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return right << half_bits | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, shards: int, keys: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Slots are contiguous, and shard sizes differ by at most one.

    The result depends on the keys, row count and seed, not on storage layout, partitioning or text content. Null
    keys are numbered first. Rows with duplicate keys get distinct positions, but their order may differ between
    runs. Empty input returns an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    ship_library(df.sparkSession)
    numbered_df, materialized_df = numbered(
        df.drop("shard", "slot"), [col(key) for key in keys]
    )
    permutation = FeistelPermutation(materialized_df.count(), seed)
    position_udf = arrow_udf(
        lambda row_numbers: pa.array(permutation.apply(row_numbers.to_numpy())),
        "bigint",
    )
    return numbered_df.withColumn("place", position_udf("number")).selectExpr(
        "row.*", f"int(place % {shards}) AS shard", f"place DIV {shards} AS slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=N`` Parquet directory, sorted by slot when files are read in name order.

    Rows are range-partitioned by shard and slot, so a large shard can span many tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
