"""Roll back a bad load. Warnings never block a load, and the insert-only load can't correct existing rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ledgerdock.functions.times import time_literal
from ledgerdock.jobs.audit import audited
from ledgerdock.jobs.daily import Source, ingest_source
from ledgerdock.jobs.transactions import prepare_load
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.session import run_concurrently
from ledgerdock.sources.gate import require_sources
from ledgerdock.sources.storage import temporary_folder
from ledgerdock.sources.table import Version
from ledgerdock.sources.warehouse import Warehouse

REWIND_JOB = "rewind_and_reload"


def rewind_and_reload(
    source: Source, warehouse: Warehouse, rewind_to: datetime, run_time: datetime
) -> DataFrame:
    """Delete transactions dated ``rewind_to`` or later and reload from the source, as an audited run.

    The delete and reload are published as one table version, and the delete skips parts that end before ``rewind_to``.
    Deleted rows are first archived in the derived table ``withdrawn_transactions``. Returns the ``compare_reload`` diff.
    """
    spark = warehouse.spark
    table = warehouse.transactions
    should_delete = col("transaction_date") >= time_literal(rewind_to)
    with audited(warehouse, run_time, REWIND_JOB) as entry, temporary_folder(
        spark, "staging"
    ) as folder:
        require_sources(spark, source.location)
        base = table.latest()
        archive = warehouse.derived("withdrawn_transactions", table.schema)
        affected_parts = [
            part for part in base.parts if part.overlaps(rewind_to, datetime.max)
        ]
        batch, deleted, remaining_parts = run_concurrently(
            spark,
            lambda: ingest_source(
                source, TRANSACTIONS, warehouse, run_time.date(), folder
            ),
            lambda: archive.append_once(
                table.read_parts(affected_parts).filter(should_delete),
                f"{base.number} {rewind_to}",
            ),
            lambda: table.rewrite(
                base, affected_parts, lambda df: df.filter(~should_delete)
            ),
        )
        entry.rows_rejected = batch.rows_rejected
        new_parts, _ = prepare_load(
            batch,
            table,
            Version(base.number, tuple(remaining_parts)),
            run_time,
            name=entry.name,
        )
        table.publish(base, remaining_parts + new_parts)
    return compare_reload(deleted, table.read_parts(new_parts))


def compare_reload(deleted: DataFrame, inserted: DataFrame) -> DataFrame:
    """Classify each id as new, dropped, unchanged or changed, with its old and new date, amount and status."""
    key = TRANSACTIONS.key
    row_struct = struct(*TRANSACTIONS.source_columns)
    output_columns = {
        "date": "transaction_date",
        "amount": "amount",
        "status": "status",
    }
    return (
        deleted.select(key, row_struct.alias("old"))
        .join(inserted.select(key, row_struct.alias("new")), key, "full")
        .selectExpr(
            key,
            """CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'dropped'
                    WHEN old = new THEN 'unchanged' ELSE 'changed' END AS outcome""",
            *(
                f"{side}.{column} AS {side}_{name}"
                for side in ("old", "new")
                for name, column in output_columns.items()
            ),
        )
    )
