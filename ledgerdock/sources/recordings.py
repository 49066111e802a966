"""Convert recorded feeds and archived files back into input files for the load jobs."""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lpad,
    rpad,
    substring_index,
    translate,
)

from ledgerdock.schemas import Entity
from ledgerdock.sources import storage
from ledgerdock.sources.csv_files import write_csv


def deliver_feed(feed: DataFrame, folder: str) -> None:
    """Write a recorded feed as CSV files with headers, using the numbered layout so no sort is needed."""
    write_csv(feed, folder)


def deliver_by_day(feed: DataFrame, folder: str, as_csv: bool) -> None:
    """Write a recorded feed as CSV or Parquet, with one ``delivery=yyyy-MM-dd`` partition per batch."""
    write = write_csv if as_csv else storage.write_parquet
    write(feed.withColumn("delivery", col("batch_date")), folder, ["delivery"])


def unpack_files(archive: DataFrame, entity: Entity, folder: str) -> None:
    """Write an entity's archived files to ``folder``, byte for byte, from the executors.

    File names sort by ``landed_at``, then ``file_id``. Task retries are idempotent: they rewrite the same files.
    """
    spark = archive.sparkSession
    storage.make_folder(spark, folder)
    uri = quote(storage.qualify_path(spark, folder), safe="/:@").replace(
        "s3a://", "s3://", 1
    )

    # Spark's built-in writers add a trailing newline, which would change file sizes and make empty files non-empty.
    def write_files(batches):
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    files = archive.filter(col("entity") == entity.name).select(
        _file_name().alias("name"), "content"
    )
    files.mapInArrow(write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def extract_file_id(path_col: str) -> Column:
    """Extract the ``file_id`` from a column of paths produced by ``unpack_files``."""
    return substring_index(substring_index(path_col, "_", -1), ".", 1).cast("bigint")


def _file_name() -> Column:
    arrival_time = rpad(translate(col("landed_at").cast("string"), "-:. ", ""), 20, "0")
    # Flip the sign bit so that the hexadecimal strings sort in numeric order.
    tiebreaker = lpad(F.hex(col("file_id").bitwiseXOR(-(2**63))), 16, "0")
    return format_string("%s_%s_%d.csv", arrival_time, tiebreaker, "file_id")
