"""Load a folder of branch transaction files in a single run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerdock.functions.times import time_literal
from ledgerdock.jobs.audit import audited
from ledgerdock.jobs.daily import Source, ingest_source
from ledgerdock.jobs.transactions import (
    ids_for_backlog,
    get_high_water_mark,
    write_inserted,
)
from ledgerdock.operators.incremental import with_load_outcomes
from ledgerdock.operators.quality import format_issues
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.session import run_concurrently
from ledgerdock.sources.storage import materialize, temporary_folder
from ledgerdock.sources.warehouse import Warehouse

LANDED_JOB = "landed_files"

OUTCOME_COUNTS = {
    "malformed": "rows_malformed",
    "rejected": "rows_rejected",
    "below_mark": "rows_below_mark",
    "known_id": "rows_known_id",
    "repeated": "rows_repeated",
    "inserted": "rows_ingested",
}


def load_folder(folder: str, warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Load all files under ``folder``, in name order, as one audited run.

    Returns record counts by outcome for each ``source_file`` that contains data records. The counts
    are also stored in the derived table ``file_outcomes``.
    """
    spark = warehouse.spark
    table = warehouse.transactions
    with audited(warehouse, run_time, LANDED_JOB) as entry, temporary_folder(
        spark, "staging"
    ) as staging:
        batch = ingest_source(
            Source(folder), TRANSACTIONS, warehouse, run_time.date(), staging
        )
        entry.rows_rejected, base = batch.rows_rejected, table.latest()
        mark = time_literal(get_high_water_mark(table, base))
        with ids_for_backlog(batch, table) as stored_ids:
            outcomes = with_load_outcomes(
                batch.records,
                batch.rows_valid,
                stored_ids(base),
                mark,
                f"{staging}/collisions",
            )
            entry.quality_issues, file_counts, (new_parts, _) = run_concurrently(
                spark,
                lambda: format_issues(batch.records, time_literal(run_time)),
                lambda: materialize(_count_per_file(outcomes), f"{staging}/outcomes"),
                lambda: write_inserted(
                    outcomes, batch.rows_valid, table, run_time, entry.name
                ),
            )
        table.extend(base, new_parts)
        report_table = warehouse.derived("file_outcomes", file_counts.schema)
        part_name = f"{run_time} {folder}"
        return report_table.read_parts(
            report_table.replace_part(file_counts, part_name).named(part_name)
        )


def _count_per_file(outcomes: DataFrame) -> DataFrame:
    counts = (
        expr(f"count_if(outcome = '{outcome}') AS {name}")
        for outcome, name in OUTCOME_COUNTS.items()
    )
    return outcomes.groupBy("source_file").agg(expr("count(*) AS rows_read"), *counts)
