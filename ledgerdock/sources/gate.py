"""Check that source files have arrived before a run starts."""

from collections.abc import Mapping
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from ledgerdock.sources import storage
from ledgerdock.sources.frames import create_small_dataframe

BYTES_PER_MB = 1_000_000


class SourceSize(NamedTuple):
    """A source's file count, including empty files, and total size in bytes."""

    files: int
    total_bytes: int

    @property
    def megabytes(self) -> Decimal:
        return (Decimal(self.total_bytes) / BYTES_PER_MB).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )


def require_sources(spark: SparkSession, *locations: str) -> None:
    """Raise FileNotFoundError listing any locations that have no files. Empty files count as present."""
    missing = [
        location for location in locations if not storage.has_file(spark, location)
    ]
    if missing:
        raise FileNotFoundError(f"No source files at {', '.join(missing)}")


def get_source_size(spark: SparkSession, location: str) -> SourceSize:
    """Return an existing source's size from Spark's file index, without running a job or copying paths to Python."""
    file_index = (
        _list_files(spark, location)
        ._jdf.queryExecution()
        .analyzed()
        .relation()
        .location()
    )
    return SourceSize(len(file_index.inputFiles()), file_index.sizeInBytes())


def measure_sources(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Return the availability, file counts and size of each named source, without reading file contents."""
    return reduce(
        DataFrame.union,
        (
            _measure_source(spark, name, location)
            for name, location in locations.items()
        ),
    )


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.load(location, format="binaryFile", recursiveFileLookup=True)


def _measure_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    if storage.exists(spark, location):
        size = get_source_size(spark, location)
        files_df = _list_files(spark, location)
    else:
        size = SourceSize(0, 0)
        files_df = create_small_dataframe(spark, [], "length bigint")
    return files_df.agg(
        lit(name).alias("entity"),
        lit(size.files > 0).alias("found"),
        lit(size.files).cast("bigint").alias("files"),
        # Empty files appear in Spark's file index but produce no rows.
        (size.files - count_if(col("length") > 0)).alias("empty_files"),
        lit(size.total_bytes).cast("bigint").alias("total_bytes"),
        lit(size.megabytes).cast("decimal(18,1)").alias("size_mb"),
    )
