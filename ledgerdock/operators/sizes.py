"""Estimate a DataFrame's size and skew, at a cost that is independent of its key distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

MEGABYTE = 2**20

# Inputs in this range of bytes per core are worth parallelising, yet may have fewer row groups than there are cores.
_SPREAD_FROM = MEGABYTE // 8
_SPREAD_UP_TO = 32 * MEGABYTE


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which for a scan is based on file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of partitions for a shuffle of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def collect_sample(df: DataFrame, sample_size: int) -> list[Row]:
    """Collect about ``sample_size`` rows to plan a balanced shuffle. Results must not depend on the rows sampled."""
    return df.sample(sample_size / max(df.count(), sample_size), seed=0).collect()


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap a scan's task count at the larger of the shuffle partition count and the default parallelism.

    This bounds the merge cost, since each task sends full sketches to the task that merges them.
    """
    return df.coalesce(
        max(get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism)
    )


def repartition_small_scan(
    df: DataFrame, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a scan across all cores by a unique ``key`` if it would otherwise leave most of them idle.

    A Parquet row group is read by one task. Large inputs have enough row groups and are never shuffled. If
    the rows are later processed one group at a time, pass the grouping columns as ``group_by``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not _SPREAD_FROM <= estimate_size_bytes(df) / num_cores <= _SPREAD_UP_TO:
        return df
    group_partitions = (
        df.selectExpr(*group_by, "spark_partition_id()").distinct().collect()
    )
    groups = {row[:-1] for row in group_partitions}
    return (
        df
        if 2 * len(group_partitions) > num_cores * len(groups)
        else df.repartition(num_cores, key)
    )
