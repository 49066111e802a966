"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerdock.operators.lookups import sparse_lookup_join
from ledgerdock.operators.ordered import with_running_totals
from ledgerdock.operators.sizes import get_shuffle_partitions
from ledgerdock.sources.storage import materialize, temporary_folder

# Composite key that distinguishes documents even when different texts share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_TASKS_PER_CORE = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary shared folder for an operator's intermediate results.

    Each step's result is materialized, so within this context Spark is configured to delete a step's shuffle files
    as soon as it finishes instead of waiting for garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with temporary_folder(spark, label) as temp_dir:
            yield temp_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, derived from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def join_document_results(
    documents: DataFrame, results: DataFrame, are_rare: bool
) -> DataFrame:
    """Materialize ``results``, which must be unique by ``DOCUMENT_KEY``, and left join it to ``documents``.

    Set ``are_rare`` when results are sparse to avoid shuffling unmatched documents.
    """
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    keyed_df = documents.drop(*result_cols).select(
        struct("*").alias("document"), struct(*document_key()).alias("key")
    )
    results = results.select(struct(*DOCUMENT_KEY).alias("key"), *result_cols)
    if not are_rare:
        return keyed_df.join(materialize(results), "key", "left").select(
            "document.*", *result_cols
        )
    # Spread by partition id, since duplicate rows differ only in their physical location.
    return sparse_lookup_join(
        keyed_df, results, "key", spread_by="spark_partition_id()"
    ).select("document.*", *result_cols)


def numbered(df: DataFrame, order_by: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of ``row`` structs: one with a zero-based row ``number`` by ``order_by``, one without.

    The input is materialized once, so the second result is cheap to count. Ties are broken by materialized row order,
    which is stable across retries and lets any number of identical rows be split across tasks.
    """
    sort_keys = {
        f"key_{index}": key
        for index, key in enumerate([*order_by, monotonically_increasing_id()])
    }
    materialized_df = materialize(
        df.select(
            struct("*").alias("row"),
            *(key.alias(name) for name, key in sort_keys.items()),
        )
    )
    ranked_df = with_running_totals(
        materialized_df.withColumn("everything", lit(0)),
        ["everything"],
        list(sort_keys),
        upto=lit(1),
    )
    return ranked_df.select(
        "row", (col("upto") - 1).alias("number")
    ), materialized_df.select("row")


def partition_count(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def hash_partition_id(num_partitions: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a deterministic partition id from 0 to ``num_partitions - 1``."""
    return pmod(xxhash64(*columns), lit(num_partitions))


def repartition_for_udf(df: DataFrame, num_groups: int, *keys: str) -> DataFrame:
    """Repartition for a compute-heavy Python UDF, whose small input AQE would coalesce into too few tasks."""
    max_partitions = max(
        get_shuffle_partitions(df),
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(min(2 * num_groups - 1, max_partitions), *keys)


def group_for_udf(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Apply ``repartition_for_udf`` and group by the same keys."""
    return repartition_for_udf(df, num_groups, *keys).groupBy(*keys)


def clean_embeddings(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-null ``vec_id``, with ``embedding`` set to null unless all its components are finite.

    Duplicate ids keep the smallest finite vector in array order. ``extra_cols`` are preserved and must be functionally
    dependent on the id. Input already partitioned by them is not shuffled again.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    finite_embedding = when(is_finite, col("embedding")).alias("finite")
    return (
        embeddings.filter("vec_id IS NOT NULL")
        .select(
            *extra_cols, col("vec_id").cast("bigint").alias("vec_id"), finite_embedding
        )
        .groupBy(*extra_cols, "vec_id")
        .agg(F.min("finite").alias("embedding"))
    )
