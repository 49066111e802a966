"""Helpers for running jobs against a data folder without modifying it."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.jobs.daily import Source, ingest_source
from ledgerdock.jobs.staging import Batch
from ledgerdock.operators.sizes import repartition_small_scan
from ledgerdock.schemas import Entity
from ledgerdock.session import run_concurrently
from ledgerdock.sources.csv_files import Layout
from ledgerdock.sources.data_folder import FEEDS, STORED_TABLES, read_table, start_from
from ledgerdock.sources.recordings import deliver_feed
from ledgerdock.sources.storage import scratch_folder, temporary_folder
from ledgerdock.sources.table import publish_table
from ledgerdock.sources.warehouse import Warehouse

# Default run timestamp for the queries.
RUN_TIME = datetime(2024, 11, 1, 6)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_entities: Entity
) -> Warehouse:
    """Create an isolated warehouse, seeding the ``seed_entities`` tables from the data folder without copying rows."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    tables = {
        STORED_TABLES[entity]: warehouse.raw_tables[entity.name]
        for entity in seed_entities
    }
    run_concurrently(
        spark,
        *(partial(start_from, table, data_dir, name) for name, table in tables.items()),
    )
    return warehouse


def read_feed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read the recorded raw feed for an entity."""
    return read_table(spark, data_dir, FEEDS[entity])


def read_repartitioned_feed(
    spark: SparkSession, data_dir: str, entity: Entity, by_day: bool = False
) -> DataFrame:
    """Read a feed and repartition it, or each day of it, across all cores for steps that write or score every row."""
    return repartition_small_scan(
        read_feed(spark, data_dir, entity),
        "record_no",
        ["batch_date"] if by_day else [],
    )


@contextmanager
def csv_sources(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> Iterator[list[Source]]:
    """Recreate the recorded feeds' CSV files and yield them as sources. The files are deleted on exit."""
    with temporary_folder(spark, "sources") as folder:
        feeds = {
            f"{folder}/{entity.name}": read_repartitioned_feed(spark, data_dir, entity)
            for entity in entities
        }
        run_concurrently(
            spark,
            *(
                partial(deliver_feed, feed, location)
                for location, feed in feeds.items()
            ),
        )
        yield [Source(location, Layout.NUMBERED) for location in feeds]


@contextmanager
def received_feed(
    warehouse: Warehouse, data_dir: str, entity: Entity, run_time: datetime
) -> Iterator[Batch]:
    """Ingest a recorded feed from CSV, quarantine its invalid records and yield the staged batch."""
    spark = warehouse.spark
    with csv_sources(spark, data_dir, entity) as [source], temporary_folder(
        spark, "staging"
    ) as folder:
        yield ingest_source(source, entity, warehouse, run_time.date(), folder)


def publish_scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a new scratch table and read it back."""
    return publish_table(df, scratch_folder(df.sparkSession, name))
