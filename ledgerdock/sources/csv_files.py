"""Read and write the source CSV dialect: a header row, comma delimiters, and quotes escaped by doubling."""

from collections.abc import Iterator, Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from ledgerdock.functions.csv_text import count_fields
from ledgerdock.schemas import TEXT, Entity, build_schema
from ledgerdock.sources.csv_by_header import read_by_header

RECORDS_PER_FILE = 1_000_000

# Spark pads output file names to five task digits and three counter digits. Past these limits, name order breaks.
_MAX_ORDERED_TASKS = 100_000
_MAX_ORDERED_FILES_PER_TASK = 1_000
_MIN_RECORDS_PER_TASK = 10_000
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Layout(StrEnum):
    """The column layout that a source guarantees for its files.

    ``ANY`` makes no guarantees: columns are matched by name, and large files are split across tasks.
    ``DECLARED`` files have exactly the source columns, in order. ``NUMBERED`` files prepend ``record_no``
    and ``batch_date``, so record order doesn't depend on file names. The last two are faster, but each
    file must use consistent line endings and is read by a single task, because quoted fields may
    contain line breaks.
    """

    ANY = "any"
    DECLARED = "declared"
    NUMBERED = "numbered"


def read_csv(
    spark: SparkSession,
    location: str,
    entity: Entity,
    layout: Layout = Layout.ANY,
    scratch: str | None = None,
) -> DataFrame:
    """Read raw records from the CSV file or folder at ``location``. Each file has a header row.

    The result contains the source columns, ``too_many_fields`` and the columns that define arrival order.
    ``scratch`` is a new folder for intermediate data, which must be retained while the result is in use.
    """
    if layout == Layout.ANY:
        return read_by_header(spark, location, entity, scratch)
    if layout == Layout.NUMBERED:
        schema, lineage_columns = entity.feed_schema, {}
    else:
        schema = build_schema(**dict.fromkeys(entity.source_columns, TEXT))
        lineage_columns = {
            "source_file": col("_metadata.file_path"),
            "record_no": _record_number_in_file(),
        }
    too_many_fields = coalesce(
        count_fields(col("ragged_record")) > len(schema), lit(False)
    )
    return (
        spark.read.schema(schema.add("ragged_record", TEXT))
        .options(
            **_DIALECT,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord="ragged_record",
        )
        .option("recursiveFileLookup", True)
        .csv(location)
        .withColumns({"too_many_fields": too_many_fields, **lineage_columns})
        .drop("ragged_record")
    )


def write_csv(
    rows: DataFrame,
    folder: str,
    by: Sequence[str] = (),
    records_per_file: int | None = None,
) -> None:
    """Write CSV files with headers to a new folder. By default, each is small enough for one task to read."""
    max_records = records_per_file or RECORDS_PER_FILE
    rows.write.partitionBy(*by).options(
        **_DIALECT, emptyValue="", maxRecordsPerFile=max_records
    ).csv(folder)


def write_ordered_csv(
    rows: DataFrame,
    count: int,
    folder: str,
    sort_by: Sequence[str],
    columns: Sequence[str],
) -> None:
    """Write the SQL expressions in ``columns`` to files that are sorted by ``sort_by`` when read in name order.

    ``count`` is the number of rows, used to allocate a task per expected file. The per-file record limit is high
    enough that even a task receiving every row would not overflow the file name's three-digit counter.
    """
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        count // _MIN_RECORDS_PER_TASK,
    )
    num_partitions = min(
        max(count // RECORDS_PER_FILE + 1, parallelism), _MAX_ORDERED_TASKS
    )
    sorted_df = (
        rows.repartitionByRange(num_partitions, *sort_by)
        .sortWithinPartitions(*sort_by)
        .selectExpr(*columns)
    )
    write_csv(
        sorted_df,
        folder,
        records_per_file=max(
            RECORDS_PER_FILE, count // _MAX_ORDERED_FILES_PER_TASK + 1
        ),
    )


def _record_number_in_file() -> Column:
    """Number the records in each file from 1, without a shuffle or sort. Each task must read whole files."""

    def number_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_file, last_number = None, 0
        for files in (batch.to_numpy() for batch in batches):
            indices = np.arange(len(files))
            is_file_start = np.append(files[0] != last_file, files[1:] != files[:-1])
            record_numbers = (
                indices
                + 1
                - np.maximum.accumulate(np.where(is_file_start, indices, -last_number))
            )
            last_file = files[-1]
            last_number = record_numbers[-1]
            yield pa.array(record_numbers)

    # Mark the UDF nondeterministic so that filters are not pushed down below the numbering.
    return arrow_udf(number_records, "bigint").asNondeterministic()(
        xxhash64("_metadata.file_path")
    )
