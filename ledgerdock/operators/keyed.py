"""Per-key deduplication and aggregation that avoid shuffling all rows of a hot key to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from ledgerdock.operators.lookups import select_candidate_keys, sparse_lookup_join

# Arrival order is by batch date, then file, then position in the file. Not every source has all three columns.
ARRIVAL_COLUMNS = ("batch_date", "source_file", "record_no")

NUM_SALT_BUCKETS = 4096

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def get_arrival_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that define arrival order."""
    return [name for name in ARRIVAL_COLUMNS if name in df.columns]


def arrival_order_sql(df: DataFrame) -> str:
    """Return SQL for a unique sort key that orders records by arrival."""
    return struct_sql(get_arrival_columns(df))


def struct_sql(columns: Sequence[str]) -> str:
    """Return SQL for a struct of the given columns."""
    return f"struct({', '.join(columns)})"


def first_per_key(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Return the first record to arrive for each key, plus any SQL ``agg_exprs`` computed over all its records.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, key, "min_by", agg_exprs)


def last_per_key(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Return the last record to arrive for each key. See ``first_per_key``."""
    return _deduplicate_by_key(df, key, "max_by", agg_exprs)


def first_per_new_key(
    df: DataFrame, existing_df: DataFrame, key: str, record_count: int
) -> DataFrame:
    """Apply ``first_per_key`` to keys not in ``existing_df``. Shuffles full rows, so it suits small or narrow inputs.

    ``record_count`` must be an upper bound on the rows in ``df``. Only the key column of ``existing_df`` is read,
    and only candidate matches are shuffled. The sort-merge anti join reuses the aggregation's partitioning.
    """
    candidate_keys_df = select_candidate_keys(
        existing_df, df, key, record_count
    ).distinct()
    return first_per_key(df, key).join(
        candidate_keys_df.hint("merge"), key, "left_anti"
    )


def with_duplicate_flags(
    df: DataFrame,
    existing_df: DataFrame,
    key: str,
    record_count: int,
    folder: str | None = None,
    among: str = "true",
) -> DataFrame:
    """Add ``known`` (the key is in ``existing_df``) and ``winner`` (the arrival position of the key's first record).

    ``winner`` is null for the first record itself. Only records matching ``among`` count towards duplicate detection.

    Only keys are shuffled. The few duplicate keys are joined back in place, so records keep their source order.
    ``record_count`` must be an upper bound on the rows in ``df``. The result may read from ``folder``.
    """
    arrival_sql = arrival_order_sql(df)
    eligible_df = df.filter(among)
    duplicates_df = (
        eligible_df.selectExpr(key, f"{arrival_sql} AS place")
        .unionByName(
            select_candidate_keys(existing_df, eligible_df, key, record_count),
            allowMissingColumns=True,
        )
        .groupBy(key)
        .agg(
            *map(
                expr,
                [
                    "count(*) AS claims",
                    "any(place IS NULL) AS known",
                    "min(place) AS first",
                ],
            )
        )
        .filter("claims > 1 AND first IS NOT NULL")
    )
    return sparse_lookup_join(
        df, duplicates_df, key, arrival_sql, folder, max_rows=record_count
    ).selectExpr(
        "* EXCEPT (claims, known, first)",
        "known IS TRUE AS known",
        f"IF({arrival_sql} > first, first, NULL) AS winner",
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    aggregates: dict[str, AggregateSpec],
    having: Column | None = None,
) -> DataFrame:
    """Add ``aggregates`` to each row, like an unordered window partitioned by the non-null ``keys``.

    Each aggregate is ``(F.min, F.max or F.sum, value)``. Groups are salted by ``spread_by``, which should vary
    within a group. Only the partial aggregates are merged in one task, then joined back on the keys and salt.
    If ``having`` is given, only groups whose aggregates satisfy it are returned.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    agg_exprs = (
        agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()
    )
    partial_df = salted_df.groupBy(*keys, "salt").agg(*agg_exprs)
    window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(
        merged_df if having is None else merged_df.filter(having), [*keys, "salt"]
    ).drop("salt")


def _deduplicate_by_key(
    df: DataFrame, key: str, agg_func: str, agg_exprs: Sequence[str]
) -> DataFrame:
    record_sql = struct_sql([name for name in df.columns if name != key])
    deduped_df = df.groupBy(key).agg(
        *map(
            expr,
            [
                f"{agg_func}({record_sql}, {arrival_order_sql(df)}) AS picked",
                *agg_exprs,
            ],
        )
    )
    return deduped_df.selectExpr(key, "picked.*", *deduped_df.columns[2:])
