"""Skew-resistant running totals and lag over ordered groups of any size.

A plain window sorts a whole group in one task. Here a bounded sample detects the large groups, which are
range-partitioned into slices. Windows run per slice, and one aggregate per slice carries over to the
next. The sample only affects load balancing: results do not depend on the slice boundaries.

Keys must not be null, and ``order_by`` must be unique within a group. Nulls in ``order_by`` sort first.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lag, lit, max_by, struct, when
from pyspark.sql.types import ArrayType

from ledgerdock.functions.lists import nested_literal
from ledgerdock.operators.sizes import collect_sample, get_shuffle_partitions

MAX_SLICE_BOUNDARIES = 8192
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 8


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each of ``values`` with its cumulative sum within the group, including the current row.

    As with any sum, nulls are skipped and the total is null until the first non-null value.
    """
    sliced_df, split_groups_df = _assign_slices(df, keys, order_by)
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        split_groups_df.groupBy(*keys, "slice")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            "slice",
            struct(
                *(
                    F.sum(name).over(preceding_slices_window).alias(name)
                    for name in values
                )
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    windowed_df = sliced_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in values.items()}
    )
    total_exprs = {
        name: f"coalesce({name} + carried.{name}, {name}, carried.{name})"
        for name in values
    }
    return _apply_slice_carryover(windowed_df, carryover_df, keys, total_exprs)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group, or null for the first row."""
    sliced_df, split_groups_df = _assign_slices(df, keys, order_by)
    row_struct = struct(*columns)
    carryover_df = (
        split_groups_df.groupBy(*keys, "slice")
        .agg(max_by(row_struct, struct(*order_by)).alias("last"))
        .select(
            *keys, "slice", lag("last").over(Window.partitionBy(*keys).orderBy("slice"))
        )
    )
    windowed_df = sliced_df.withColumn(
        "previous",
        lag(row_struct).over(Window.partitionBy(*keys, "slice").orderBy(*order_by)),
    )
    return _apply_slice_carryover(
        windowed_df, carryover_df, keys, {"previous": "coalesce(previous, carried)"}
    )


def _apply_slice_carryover(
    windowed_df: DataFrame,
    carryover_df: DataFrame,
    keys: Sequence[str],
    merge_exprs: dict[str, str],
) -> DataFrame:
    # Each boundary is adjacent to two slices, so at most 2 * MAX_SLICE_BOUNDARIES rows are broadcast.
    joined_df = windowed_df.join(
        broadcast(carryover_df.toDF(*keys, "slice", "carried")),
        [*keys, "slice"],
        "left",
    )
    return joined_df.withColumns(
        {name: F.expr(expr) for name, expr in merge_exprs.items()}
    ).drop("slice", "carried")


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``slice`` index and return both all rows and the subset whose group was split.

    Groups are identified by a hash. Collisions are harmless: a group that collides with a large one is split too.
    """
    keyed_df = df.selectExpr(
        "*",
        f"struct(xxhash64({', '.join(keys)}) AS group_hash, {', '.join(order_by)}) AS place",
    )
    boundaries = _choose_slice_boundaries(keyed_df.select("place.*"))
    sliced_df = _with_slice_index(keyed_df, boundaries)
    is_split_group = col("place.group_hash").isin(
        sorted({boundary.group_hash for boundary in boundaries})
    )
    return sliced_df.drop("place"), sliced_df.filter(is_split_group).drop("place")


def _choose_slice_boundaries(sort_keys_df: DataFrame) -> list[Row]:
    """Return ascending sort keys that split large groups into slices, each a fraction of a shuffle partition."""
    num_slices = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(sort_keys_df),
        MAX_SLICE_BOUNDARIES,
    )
    sample = sorted(
        collect_sample(sort_keys_df, SAMPLES_PER_SLICE * num_slices),
        key=_nulls_first_sort_key,
    )
    step = max(SAMPLES_PER_SLICE, len(sample) // MAX_SLICE_BOUNDARIES + 1)
    return [
        boundary
        for _, group in groupby(sample, lambda place: place.group_hash)
        for boundary in list(group)[step::step]
    ]


def _nulls_first_sort_key(place: Row) -> list[tuple]:
    return [(value is not None, value) for value in place]


def _with_slice_index(keyed_df: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Add ``slice``, the number of boundaries at or before the row's sort key (``place``).

    A binary search computes one bit of the index per step. Each step embeds only the boundaries it can probe,
    so each boundary appears in the plan once. A step references the partial index only twice, because the
    optimiser inlines all steps into one expression when it traces a join key.
    """
    boundaries_type = ArrayType(keyed_df.schema["place"].dataType)
    sliced_df = keyed_df.withColumn("slice", lit(0))
    # Use one projection per step to stay in codegen; a higher-order function would fall back to interpreted mode.
    for power in reversed(range(len(boundaries).bit_length())):
        pivots = nested_literal(
            [
                boundary.asDict()
                for boundary in boundaries[2**power - 1 :: 2 ** (power + 1)]
            ],
            boundaries_type,
        )
        bit = when(get(pivots, col("slice")) <= col("place"), 1).otherwise(0)
        sliced_df = sliced_df.withColumn("slice", 2 * col("slice") + bit)
    return sliced_df
