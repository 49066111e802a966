"""Compact the transaction table's daily appends into one part per month."""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    octet_length,
    regexp_replace,
)

from ledgerdock.functions.times import day_of, month_of
from ledgerdock.operators.sizes import MEGABYTE
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.table import Part, Table, Version

ROWS_PER_FILE = 5_000_000
# One task sorts each file's uncompressed rows, so this bounds task memory regardless of monthly volume or row width.
BYTES_PER_FILE = 256 * MEGABYTE

_MONTH_PART_PREFIX = "month="
_STORAGE_SCHEMA = "month date, rows bigint, bytes bigint, parts bigint, files bigint"


def append_by_load_day(df: DataFrame, table: Table) -> Version:
    """Append previously loaded rows as one part per ``loaded_at`` date, reproducing the original daily appends."""
    base = table.latest()
    load_day = coalesce(day_of("loaded_at").cast("string"), lit("unknown"))
    rebalanced = df.withColumn("load_day", load_day).hint("rebalance", "load_day")
    return table.extend(base, table.write_parts(rebalanced, "load_day"))


def get_monthly_storage_stats(df: DataFrame) -> DataFrame:
    """Return ``rows``, in-memory ``bytes``, ``parts`` and ``files`` per month. ``df`` must be a direct table scan."""
    per_file = df.groupBy(
        month_of("transaction_date").alias("month"),
        col("_metadata.file_path").alias("file"),
    )
    return (
        per_file.agg(
            F.count("*").alias("rows"), F.sum(_estimate_row_bytes(df)).alias("bytes")
        )
        .groupBy("month")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("bytes").alias("bytes"),
            count_distinct(regexp_replace("file", "/[^/]*$", "")).alias("parts"),
            F.count("*").alias("files"),
        )
    )


def compact(
    table: Table,
    rows_per_file: int = ROWS_PER_FILE,
    bytes_per_file: int = BYTES_PER_FILE,
) -> tuple[Version, DataFrame]:
    """Compact all appends into monthly parts without changing the data. Months without new rows aren't rewritten.

    Output files target about ``rows_per_file`` rows and ``bytes_per_file`` uncompressed bytes at most,
    but a month's file count never increases.

    Returns the published version and the pre-compaction ``get_monthly_storage_stats`` of the rewritten months.
    """
    base = table.latest()
    appended_parts = [part for part in base.parts if not _is_monthly(part)]
    df = table.read_parts(appended_parts)
    monthly_stats = get_monthly_storage_stats(df).collect()
    affected_parts = [
        part
        for stats in monthly_stats
        for part in base.named(f"{_MONTH_PART_PREFIX}{stats.month}")
    ]
    if affected_parts:
        df = table.read_parts(appended_parts + affected_parts)
        monthly_stats = get_monthly_storage_stats(df).collect()
    stats_before = create_small_dataframe(
        table.spark, (stats.asDict() for stats in monthly_stats), _STORAGE_SCHEMA
    )
    if not appended_parts:
        return base, stats_before
    unchanged_parts = [
        part for part in base.parts if _is_monthly(part) and part not in affected_parts
    ]
    file_counts = [
        _target_file_count(stats, rows_per_file, bytes_per_file)
        for stats in monthly_stats
    ]
    new_parts = (
        table.write_parts(
            _repartition_for_write(df, monthly_stats, file_counts), "month"
        )
        if monthly_stats
        else []
    )
    return table.publish(base, unchanged_parts + new_parts), stats_before


def read_month(table: Table, month: date) -> DataFrame:
    """Read the month starting on ``month``, pruning the compacted parts of other months."""
    parts = [
        part
        for part in table.latest().parts
        if part.name == f"{_MONTH_PART_PREFIX}{month}" or not _is_monthly(part)
    ]
    start = f"TIMESTAMP_NTZ '{month}'"
    month_filter = (
        f"transaction_date >= {start} AND transaction_date < {start} + INTERVAL 1 MONTH"
    )
    return table.read_parts(parts).filter(month_filter)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size during a sort: 8 bytes per column, word-aligned string data, and sorter overhead."""
    string_sizes = (
        coalesce(octet_length(name) + 4, lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return sum(string_sizes, lit(8 * len(df.columns) + 32).cast("bigint"))


def _target_file_count(stats: Row, rows_per_file: int, bytes_per_file: int) -> int:
    return min(
        stats.files,
        max(-(-stats.rows // rows_per_file), -(-stats.bytes // bytes_per_file)),
    )


def _repartition_for_write(
    df: DataFrame, monthly_stats: list[Row], file_counts: list[int]
) -> DataFrame:
    """Hash-partition each month into one partition per output file, and sort by date within partitions."""
    partition_plan = (
        {"month": stats.month, "files": count, "first_task": first_task}
        for stats, count, first_task in zip(
            monthly_stats, file_counts, accumulate(file_counts, initial=0)
        )
    )
    # One row per calendar month, so safe to broadcast.
    partition_plan = broadcast(
        create_small_dataframe(
            df.sparkSession, partition_plan, "month date, files int, first_task int"
        )
    )
    return (
        df.withColumn("month", month_of("transaction_date"))
        .join(partition_plan, "month")
        .repartitionById(
            sum(file_counts), expr("first_task + pmod(hash(transaction_id), files)")
        )
        .withColumn("month", col("month").cast("string"))
        .sortWithinPartitions("month", "transaction_date")
    )


def _is_monthly(part: Part) -> bool:
    return (part.name or "").startswith(_MONTH_PART_PREFIX)
