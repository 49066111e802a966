"""Incrementally append transaction records to the transaction table."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerdock.functions.times import EPOCH, seconds_between, time_literal
from ledgerdock.jobs.staging import Batch
from ledgerdock.operators.incremental import (
    KEY,
    find_missed_late_records,
    with_load_outcomes,
)
from ledgerdock.operators.lookups import bloom_prefilter_with_fallback
from ledgerdock.sources.storage import materialize, temporary_folder
from ledgerdock.sources.table import Part, Table, Version

logger = logging.getLogger(__name__)

# Returns ids from a table version, including at least all those that also appear in the current batch.
StoredIdsReader = Callable[[Version], DataFrame]

# Small batches are coalesced so that each task writes about this many records, to avoid small files.
MIN_RECORDS_PER_TASK = 15_000

_OUTCOME_AGGREGATES = (
    "count_if(outcome = 'known_id') AS rows_known_id",
    "count_if(outcome = 'repeated') AS rows_repeated",
    "count_if(outcome = 'inserted') AS rows_ingested",
    "count_if(outcome = 'inserted' AND transaction_date > loaded_at) AS future_ingested",
)

# A load writes one part per month so that readers can prune by date. Future dates would widen a part's date range
# and defeat pruning, so they get separate parts: one for dates up to a year ahead and one for anything later.
_PERIOD_SQL = """CASE WHEN transaction_date <= loaded_at THEN string(trunc(date(transaction_date), 'month'))
                  WHEN transaction_date <= loaded_at + INTERVAL 1 YEAR THEN 'future' ELSE 'far_future' END"""


@dataclass(frozen=True)
class TransactionLoadResult:
    """Batch load metrics. Each record is rejected, below the high-water mark, already stored, duplicate or ingested."""

    mark: datetime
    rows_read: int
    rows_rejected: int
    rows_after: int
    rows_known_id: int = 0
    rows_repeated: int = 0
    rows_ingested: int = 0
    future_ingested: int = 0

    @property
    def rows_below_mark(self) -> int:
        return (
            self.rows_read
            - self.rows_rejected
            - self.rows_known_id
            - self.rows_repeated
            - self.rows_ingested
        )


def get_high_water_mark(
    table: Table, version: Version, cap: datetime | None = None
) -> datetime:
    """Return a version's latest transaction date at or before ``cap``, or the epoch if there is none.

    Part metadata includes min and max dates, so only parts whose date range spans the cap are scanned.
    """
    cap = cap or datetime.max
    candidate_parts = [
        part for part in version.parts if part.overlaps(datetime.min, cap)
    ]
    max_dates = [part.peak for part in candidate_parts if part.peak <= cap]
    if parts_to_scan := [part for part in candidate_parts if part.peak > cap]:
        within_cap = table.read_parts(parts_to_scan).filter(
            col("transaction_date") <= time_literal(cap)
        )
        max_dates.append(within_cap.agg(F.max("transaction_date")).first()[0])
    return max(filter(None, max_dates), default=EPOCH)


def append_transactions(
    batch: Batch,
    table: Table,
    run_time: datetime,
    cap_mark: bool = False,
    name: str | None = None,
    stored_ids: StoredIdsReader | None = None,
) -> TransactionLoadResult:
    """Append valid records dated after the high-water mark, keeping the first record for each new id.

    A future-dated record is loaded and advances the mark, blocking subsequent normal records. With ``cap_mark``,
    dates after ``run_time`` are ignored when computing the mark. New parts are tagged with the run's ``name``.
    """
    base = table.latest()
    new_parts, result = prepare_load(
        batch, table, base, run_time, cap_mark, name, stored_ids
    )
    table.extend(base, new_parts)
    logger.info(
        "Inserted %d transactions after the mark %s", result.rows_ingested, result.mark
    )
    return result


def prepare_load(
    batch: Batch,
    table: Table,
    base: Version,
    run_time: datetime,
    cap_mark: bool = False,
    name: str | None = None,
    stored_ids: StoredIdsReader | None = None,
) -> tuple[list[Part], TransactionLoadResult]:
    """Write the parts that ``append_transactions`` would add to ``base``, without publishing them."""
    mark = get_high_water_mark(table, base, run_time if cap_mark else None)
    new_parts, counts = [], {}
    if batch.newest and batch.newest > mark:
        candidates = batch.records.filter(
            col("transaction_date") > time_literal(mark)
        ).filter("reasons IS NULL")
        existing = (stored_ids or table.read)(base)
        with temporary_folder(table.spark, "collisions") as folder:
            outcomes = with_load_outcomes(
                candidates, batch.rows_valid, existing, time_literal(mark), folder
            )
            new_parts, counts = write_inserted(
                outcomes, batch.rows_valid, table, run_time, name
            )
    rows_after = base.rows + sum(part.rows for part in new_parts)
    return new_parts, TransactionLoadResult(
        mark, batch.rows_read, batch.rows_rejected, rows_after, **counts
    )


def write_inserted(
    outcomes: DataFrame,
    record_count: int,
    table: Table,
    run_time: datetime,
    name: str | None,
) -> tuple[list[Part], dict[str, int]]:
    """Write records labeled as inserted by ``with_load_outcomes`` to unpublished parts, and count the outcomes."""
    # Observe metrics in the write stage, where Spark counts each task only once even if it is retried.
    observation = Observation()
    inserted = (
        outcomes.withColumn("loaded_at", time_literal(run_time))
        .coalesce(record_count // MIN_RECORDS_PER_TASK + 1)
        .observe(observation, *map(expr, _OUTCOME_AGGREGATES))
        .filter("outcome = 'inserted'")
    )
    return write_by_period(inserted, table, name), observation.get


def write_by_period(df: DataFrame, table: Table, name: str | None) -> list[Part]:
    """Write transactions to unpublished parts tagged with ``name``, one per month or future-date bucket."""
    new_parts = table.write_parts(df.withColumn("period", expr(_PERIOD_SQL)), "period")
    return [replace(part, name=name) for part in new_parts]


@contextmanager
def ids_for_backlog(backlog: Batch, table: Table) -> Iterator[StoredIdsReader]:
    """Scan the table once for the backlog's ids, and yield a reader of the candidate matches plus ids loaded since."""
    base = table.latest()
    with temporary_folder(table.spark, "recurring-ids") as folder:
        candidate_ids = bloom_prefilter_with_fallback(
            table.read(base).select(KEY), backlog.valid, KEY, backlog.rows_valid
        )
        candidate_ids = materialize(candidate_ids, folder)
        yield lambda version: candidate_ids.union(
            table.read_parts(version.added_since(base)).selectExpr(KEY)
        )


def backfill(
    valid: DataFrame, table: Table, run_time: datetime, name: str | None = None
) -> DataFrame:
    """Append and return the late-arriving ``valid`` records that the high-water mark would permanently exclude.

    ``seconds_behind`` is each record's lag behind the mark. The mark does not advance.
    """
    base = table.latest()
    mark = time_literal(get_high_water_mark(table, base))
    with temporary_folder(table.spark, "late") as folder:
        late_records = find_missed_late_records(valid, table.read(base), mark, folder)
        new_parts = write_by_period(
            late_records.withColumn("loaded_at", time_literal(run_time)), table, name
        )
    table.extend(base, new_parts)
    return table.read_parts(new_parts).withColumn(
        "seconds_behind", seconds_between(col("transaction_date"), mark)
    )
