"""Stream files or raw records from an inbox, where each delivery lands as a ``delivery=yyyy-MM-dd`` folder.

Deliveries must land atomically and in date order. After an outage, one micro-batch contains several deliveries.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamReader

from ledgerdock.schemas import Entity
from ledgerdock.sources.csv_by_header import read_by_header

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_file_arrivals(
    spark: SparkSession, inboxes: Mapping[Entity, str]
) -> DataFrame:
    """Stream the ``entity`` and ``batch_date`` of each file that lands in an inbox, without reading its contents."""
    streams = (
        _create_stream_reader(spark)
        .load(inbox, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True)
        .select(
            lit(entity.name).alias("entity"),
            _extract_batch_date("path").alias("batch_date"),
        )
        for entity, inbox in inboxes.items()
    )
    return reduce(DataFrame.union, streams)


def read_deliveries(
    spark: SparkSession,
    folders: list[str],
    entity: Entity,
    numbered: bool,
    scratch: str,
) -> DataFrame:
    """Read raw records by header from the CSV files in the delivery folders. Large files are split across tasks."""
    records = read_by_header(spark, folders, entity, scratch, numbered).withColumn(
        "batch_date", _extract_batch_date("source_file")
    )
    # For numbered records, record_no alone defines arrival order, regardless of the source file.
    return records.drop("source_file") if numbered else records


def stream_feed_records(spark: SparkSession, inbox: str, entity: Entity) -> DataFrame:
    """Stream records from a numbered feed's Parquet files as they arrive."""
    return (
        _create_stream_reader(spark)
        .schema(entity.feed_schema)
        .parquet(inbox, recursiveFileLookup=True)
    )


def _extract_batch_date(path_col: str) -> Column:
    return expr(
        f"date(substring_index(substring_index({path_col}, '/delivery=', -1), '/', 1))"
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores files last modified more than a week before the newest file.
    return spark.readStream.option("maxFileAge", "36500d")
