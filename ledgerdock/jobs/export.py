"""Export the transaction table as date-ordered CSV files in the source format."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from ledgerdock.functions.values import to_text_sql
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources import storage
from ledgerdock.sources.csv_files import Layout, read_csv, write_ordered_csv


def export_transactions(transactions: DataFrame, folder: str) -> int:
    """Write transactions to a new folder of CSV files, sorted by date then id, and return the row count.

    An empty table produces an empty folder.
    """
    row_count = transactions.count()
    if row_count:
        columns = [
            f"{to_text_sql(field.name, field.data_type)} AS {field.name}"
            for field in TRANSACTIONS.source_fields
        ]
        write_ordered_csv(
            transactions,
            row_count,
            folder,
            ["transaction_date", "transaction_id"],
            columns,
        )
    else:
        storage.make_folder(transactions.sparkSession, folder)
    return row_count


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported records as strings, adding a 1-based ``position`` across all files in file name order."""
    records = read_csv(spark, folder, TRANSACTIONS, Layout.DECLARED)
    # The window runs over one row per file. The records themselves are never sorted or copied.
    preceding_files = Window.orderBy("source_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_offset = zeroifnull(F.sum("count").over(preceding_files)).alias("earlier")
    offsets = storage.materialize(
        records.groupBy("source_file").count().select("source_file", row_offset)
    )
    with_offsets = lookup_join(records, offsets, "source_file", spread_by="record_no")
    return with_offsets.selectExpr(
        "earlier + record_no AS position", *TRANSACTIONS.source_columns
    )
