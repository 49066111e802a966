"""Table maintenance: create, compact, repair and export the stored tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from ledgerdock.functions.banking import sum_amounts
from ledgerdock.functions.times import month_of
from ledgerdock.jobs.compaction import append_by_load_day, compact
from ledgerdock.jobs.export import export_transactions, read_export
from ledgerdock.jobs.repair import repair_history
from ledgerdock.plans.rehearsal import create_scratch_warehouse
from ledgerdock.reports.catalog import describe_tables
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.data_folder import STORED_TABLES, read_table
from ledgerdock.sources.storage import scratch_folder


def create_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load and describe the raw tables. Creation is repeated after the load to show it is idempotent."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.create()
    for entity, table_name in STORED_TABLES.items():
        warehouse.raw_tables[entity.name].append(
            read_table(spark, data_dir, table_name)
        )
    warehouse.create()
    return describe_tables(warehouse)


def compact_transaction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily appends by month and return monthly statistics with file counts before and after."""
    table = create_scratch_warehouse(spark, data_dir).transactions
    append_by_load_day(read_table(spark, data_dir, "stored_transactions"), table)
    version, compaction_stats = compact(table)
    monthly_stats = (
        table.read(version)
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(
            count("*").alias("transactions"),
            sum_amounts("amount").alias("amount_total"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            count_distinct("_metadata.file_path").alias("files_after"),
        )
    )
    return monthly_stats.join(compaction_stats, "month").selectExpr(
        "month",
        "transactions",
        "parts AS loads_merged",
        "amount_total",
        "first_date",
        "last_date",
        "files AS files_before",
        "files_after",
    )


def repair_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions with leading zeros and nulls restored and return the changed rows."""
    return repair_history(
        create_scratch_warehouse(spark, data_dir, TRANSACTIONS).transactions
    )


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transactions as date-ordered CSV files and read the records back."""
    folder = scratch_folder(spark, "export")
    export_transactions(read_table(spark, data_dir, "stored_transactions"), folder)
    return read_export(spark, folder)
