"""Unpack branch source files from a data folder's ``landed_files``, then validate, read or load them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerdock.jobs.landed import load_folder
from ledgerdock.operators.screening import MALFORMED_FLAGS, cast_records
from ledgerdock.plans.rehearsal import RUN_TIME, create_scratch_warehouse
from ledgerdock.reports import files
from ledgerdock.schemas import ACCOUNTS, SOURCE_ENTITIES, TRANSACTIONS, Entity
from ledgerdock.sources.csv_files import read_csv
from ledgerdock.sources.data_folder import read_table
from ledgerdock.sources.gate import measure_sources
from ledgerdock.sources.recordings import extract_file_id, unpack_files
from ledgerdock.sources.storage import materialize, scratch_folder, temporary_folder


def check_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file presence, count and size for each expected source folder."""
    return measure_sources(
        spark,
        {
            entity.name: _unpack_landed_files(spark, data_dir, entity)
            for entity in SOURCE_ENTITIES
        },
    )


def file_structure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files with schema drift or inconsistent field counts, and files that were delivered twice."""
    return files.file_structure_report(read_table(spark, data_dir, "landed_files"))


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the transaction files, excluding malformed ones such as those with too many fields."""
    return _parse_landed_files(spark, data_dir, TRANSACTIONS)


def read_account_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the account files, excluding malformed ones such as those with too many fields."""
    return _parse_landed_files(spark, data_dir, ACCOUNTS)


def load_landed_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load all transaction files in one run and return each file's record counts by outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRANSACTIONS)
    outcomes_df = load_folder(
        _unpack_landed_files(spark, data_dir, TRANSACTIONS), warehouse, run_time
    )
    file_counts_df = outcomes_df.withColumn(
        "file_id", extract_file_id("source_file")
    ).drop("source_file")
    all_files_df = read_table(spark, data_dir, "landed_files").filter(
        col("entity") == TRANSACTIONS.name
    )
    return (
        all_files_df.select("file_id").join(file_counts_df, "file_id", "left").fillna(0)
    )


def _unpack_landed_files(spark: SparkSession, data_dir: str, entity: Entity) -> str:
    folder = scratch_folder(spark, f"landed-{entity.name}")
    unpack_files(read_table(spark, data_dir, "landed_files"), entity, folder)
    return folder


def _parse_landed_files(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Parse the files once, materialize the result and return the well-formed records, cast to their types.

    Malformed records remain in the ``malformed=true`` partition.
    """
    with temporary_folder(spark, f"landed-{entity.name}") as folder:
        unpack_files(
            read_table(spark, data_dir, "landed_files"), entity, f"{folder}/files"
        )
        parsed_df = read_csv(
            spark, f"{folder}/files", entity, scratch=f"{folder}/scan"
        ).select(
            extract_file_id("source_file").alias("file_id"),
            col("record_no").alias("record_index"),
            *entity.source_columns,
            expr(" OR ".join(MALFORMED_FLAGS)).alias("malformed"),
        )
        well_formed_df = (
            materialize(parsed_df, by=["malformed"])
            .filter("NOT malformed")
            .drop("malformed")
        )
    return cast_records(well_formed_df, entity).select(well_formed_df.columns)
