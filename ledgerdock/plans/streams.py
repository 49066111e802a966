"""Streaming queries that replay the recorded batches in a data folder.

The batches are split into ``instalments`` groups. After each group arrives, a new stream resumes from the
checkpoint, processes the available data and stops.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.plans.rehearsal import create_scratch_warehouse, read_feed
from ledgerdock.schemas import ACCOUNTS, SOURCE_ENTITIES, TRANSACTIONS, Entity
from ledgerdock.streaming.arrivals import stream_feed_records
from ledgerdock.streaming.job import StreamJob
from ledgerdock.streaming.late_records import LateRecords
from ledgerdock.streaming.loads import AccountUpsert, DailyIngest, NewTransactions
from ledgerdock.streaming.replay import replay
from ledgerdock.streaming.totals import AccountPositions, DailyTotals, QualityCounts


def stream_ingest(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Run the daily job on a stream of CSV batches and return the inserted transactions."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    initial_version = warehouse.transactions.latest()
    feeds = {entity: read_feed(spark, data_dir, entity) for entity in SOURCE_ENTITIES}
    for input_dirs in replay(spark, feeds, instalments, as_csv=True):
        DailyIngest(warehouse, input_dirs, numbered=True).run(
            f"{warehouse.location}/progress"
        )
    return warehouse.transactions.read_parts(
        warehouse.transactions.latest().added_since(initial_version)
    )


def stream_account_upsert(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Upsert a stream of account records into the account master and return the final table."""
    return _replay_through_job(
        AccountUpsert(create_scratch_warehouse(spark, data_dir, ACCOUNTS)),
        data_dir,
        instalments,
        ACCOUNTS,
    )


def stream_new_transactions(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Append each new transaction exactly once, deduplicating by ID only, however late it arrives."""
    return _replay_through_job(
        NewTransactions(create_scratch_warehouse(spark, data_dir, TRANSACTIONS)),
        data_dir,
        instalments,
    )


def stream_late_records(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Return the records that arrived behind the stream's high-water mark, with their lateness."""
    return _replay_through_job(
        LateRecords(create_scratch_warehouse(spark, data_dir, TRANSACTIONS)),
        data_dir,
        instalments,
    )


def stream_quality_counts(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Compute running quality counts per source batch, including IDs duplicated across batches."""
    return _replay_through_job(
        QualityCounts(create_scratch_warehouse(spark, data_dir)), data_dir, instalments
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Compute control totals per transaction day and channel across all batches."""
    return _replay_through_job(
        DailyTotals(create_scratch_warehouse(spark, data_dir)), data_dir, instalments
    )


def stream_account_positions(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Track each account's net movement and latest reported balance, handling duplicate and out-of-order records."""
    return _replay_through_job(
        AccountPositions(create_scratch_warehouse(spark, data_dir)),
        data_dir,
        instalments,
    )


def _replay_through_job(
    job: StreamJob, data_dir: str, instalments: int, entity: Entity = TRANSACTIONS
) -> DataFrame:
    """Stream a recorded feed through a job and read the job's output table."""
    spark = job.table.spark
    for input_dirs in replay(
        spark, {entity: read_feed(spark, data_dir, entity)}, instalments
    ):
        job.catch_up(
            stream_feed_records(spark, input_dirs[entity], entity),
            f"{job.table.location}/progress",
        )
    return job.table.read()
