"""A blocked Bloom filter stored as a DataFrame so it can scale beyond a single machine.

Each key sets two bits in each of the four 64-bit words of one block. At 16 keys per block, this uses two bytes
per key with a false positive rate of about 0.2%. A membership test is one equi-join on the block index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

KEYS_PER_BLOCK = 16
# At this many keys a block is saturated and nearly every lookup is positive.
KEYS_IN_FULL_BLOCK = 128


def _bit_mask_sql(offset: int) -> str:
    return f"shiftleft(1L, int(shiftright(key_hash, {offset}) & 63))"


# The two-bit mask for each word, derived from twelve bits of the key's hash.
_MASKS = {
    f"word_{index}": f"({_bit_mask_sql(12 * index)} | {_bit_mask_sql(12 * index + 6)})"
    for index in range(4)
}


def required_blocks(key_count: int) -> int:
    """Return the number of blocks needed to hold ``key_count`` keys at the target false positive rate."""
    return key_count // KEYS_PER_BLOCK + 1


def build_filter(df: DataFrame, key: str, num_blocks: int | None = None) -> DataFrame:
    """Build a Bloom filter over ``key`` with one row per non-empty block, each including the total block count."""
    num_blocks_col = lit(num_blocks or required_blocks(df.count())).cast("bigint")
    word_aggs = (expr(f"bit_or{mask} AS {word}") for word, mask in _MASKS.items())
    return (
        _with_hash_columns(df, key, num_blocks_col)
        .groupBy("block")
        .agg(*word_aggs)
        .withColumn("blocks", num_blocks_col)
    )


def with_membership(
    df: DataFrame,
    key: str,
    bloom_filter: DataFrame,
    output_col: str,
    num_blocks: int | None = None,
) -> DataFrame:
    """Add a boolean ``output_col`` that is false if the key is definitely not in the filter.

    Keys should be distinct unless the filter is broadcast. Pass ``num_blocks`` to skip looking up its size.
    """
    num_blocks_col = (
        lit(num_blocks)
        if num_blocks
        else bloom_filter.select("blocks").limit(1).scalar()
    )
    membership_sql = " AND ".join(
        f"({word} & {mask}) = {mask}" for word, mask in _MASKS.items()
    )
    joined_df = _with_hash_columns(df, key, num_blocks_col).join(
        bloom_filter, "block", "left"
    )
    return joined_df.selectExpr(
        *df.columns, f"({membership_sql}) IS TRUE AS {output_col}"
    )


def _with_hash_columns(df: DataFrame, key: str, num_blocks: Column) -> DataFrame:
    return df.withColumn("key_hash", xxhash64(key)).withColumn(
        "block", pmod(xxhash64("key_hash"), num_blocks)
    )
