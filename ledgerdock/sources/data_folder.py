"""Read a data folder of recorded feeds, stored tables and lookup tables, each saved as ``<name>.parquet``.

A warehouse can also be used as a data folder. Its published tables take precedence over the stored ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from ledgerdock.schemas import (
    ACCOUNTS,
    COUNT,
    INGEST_RUNS,
    MONEY,
    TEXT,
    TIME,
    TRANSACTIONS,
    build_schema,
)
from ledgerdock.sources import storage
from ledgerdock.sources.table import Table
from ledgerdock.sources.warehouse import Warehouse

STORED_TABLES = {
    TRANSACTIONS: "stored_transactions",
    ACCOUNTS: "stored_accounts",
    INGEST_RUNS: "ingest_runs",
}
FEEDS = {TRANSACTIONS: "transaction_feed", ACCOUNTS: "account_feed"}

SCHEMAS = {
    "transaction_feed": TRANSACTIONS.feed_schema,
    "account_feed": ACCOUNTS.feed_schema,
    "landed_files": build_schema(
        file_id=COUNT, file_name=TEXT, entity=TEXT, landed_at=TIME, content=TEXT
    ),
    "stored_transactions": TRANSACTIONS.schema,
    "stored_accounts": ACCOUNTS.schema,
    "ingest_runs": INGEST_RUNS.schema,
    "category_profiles": build_schema(
        merchant_category=TEXT,
        avg_amount=MONEY,
        std_dev=MONEY,
        frequency=DoubleType(),
        channels=ArrayType(TEXT),
        merchants=ArrayType(TEXT),
    ),
    "branch_codes": build_schema(bsb=TEXT, branch_state=TEXT),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder using its declared schema."""
    published = _find_published_table(spark, data_dir, name)
    return (
        published.read()
        if published
        else spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_transactions_for_period(
    spark: SparkSession, data_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Read a superset of a period's stored transactions. For a warehouse, parts outside the period are pruned."""
    published = _find_published_table(spark, data_dir, "stored_transactions")
    return (
        published.read_around(start, end)
        if published
        else read_table(spark, data_dir, "stored_transactions")
    )


def start_from(table: Table, data_dir: str, name: str) -> None:
    """Initialize a new ``table`` from one of the folder's stored tables, without copying the data."""
    published = _find_published_table(table.spark, data_dir, name)
    if published:
        table.clone(published)
    else:
        table.adopt(table_path(data_dir, name))


def _find_published_table(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    raw_tables = Warehouse(spark, data_dir).raw_tables
    table = {
        stored_name: raw_tables[entity.name]
        for entity, stored_name in STORED_TABLES.items()
    }.get(name)
    return table if table and storage.exists(spark, table.location) else None
