"""Audit log with one entry per run, including failed runs.

A run is identified by its job and start time, and tags the parts it publishes with that name. This lets a rerun
find its existing entry, and lets row counts be derived from the data actually committed to the table.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from ledgerdock.codes import FAILED, SUCCESS, SUCCESS_WITH_WARNINGS
from ledgerdock.functions.times import time_literal
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.table import Part, Table
from ledgerdock.sources.warehouse import Warehouse

DAILY_JOB = "daily_ingest"

# The audit table has no error column, so failures are stored as the last line of ``quality_issues``.
FAILURE_PREFIX = "Run failed: "

logger = logging.getLogger(__name__)


@dataclass
class AuditEntry:
    """A run's audit entry, populated as the run proceeds. ``run_id`` is set when it is logged.

    ``deliveries`` identifies the ingested inputs. These names are stored with the entry and must not contain spaces.
    """

    run_date: date
    started_at: datetime
    completed_at: datetime | None = None
    dag_id: str = DAILY_JOB
    rows_ingested: int = 0
    rows_rejected: int = 0
    quality_issues: str | None = None
    error: str | None = None
    run_id: int | None = None
    deliveries: list[str] = field(default_factory=list)

    @property
    def name(self) -> str:
        return f"{self.dag_id}@{self.started_at.isoformat()}"

    @property
    def status(self) -> str:
        if self.error:
            return FAILED
        return SUCCESS_WITH_WARNINGS if self.quality_issues else SUCCESS


def log_run(log: Table, entry: AuditEntry) -> None:
    """Write an audit entry. Each failure gets a new run id, and each completed run is logged once.

    A rerun updates the existing entry only if it ingested additional rows or deliveries.
    """
    base = log.latest()
    existing_parts = [
        part
        for part in base.parts
        if not entry.error and _part_labels(part)[:1] == [entry.name]
    ]
    entry.run_id = existing_parts[0].peak if existing_parts else (base.peak or 0) + 1
    if existing_parts:
        existing_entry = log.read_parts(existing_parts).first()
        if entry.rows_ingested <= existing_entry.rows_ingested and not entry.deliveries:
            return
        entry.rows_ingested = max(entry.rows_ingested, existing_entry.rows_ingested)
        entry.quality_issues = entry.quality_issues or existing_entry.quality_issues
    lines = [entry.quality_issues, entry.error and FAILURE_PREFIX + entry.error]
    row = asdict(entry) | {
        "status": entry.status,
        "quality_issues": "\n".join(filter(None, lines)) or None,
    }
    labels = (
        []
        if entry.error
        else [
            *(_part_labels(existing_parts[0]) if existing_parts else [entry.name]),
            *entry.deliveries,
        ]
    )
    new_parts = log.write_part(
        create_small_dataframe(log.spark, [row], log.schema), " ".join(labels) or None
    )
    log.publish(
        base, [part for part in base.parts if part not in existing_parts] + new_parts
    )
    level = {
        SUCCESS: logging.INFO,
        SUCCESS_WITH_WARNINGS: logging.WARNING,
        FAILED: logging.ERROR,
    }[entry.status]
    logger.log(
        level,
        "Run %(run_id)d of %(dag_id)s: %(status)s, %(rows_ingested)d rows ingested",
        row,
    )
    if row["quality_issues"]:
        logger.log(level, row["quality_issues"])


def log_run_once(log: Table, entry: AuditEntry) -> None:
    """Append an entry unless one exists for the same job, run date and start time, such as after a retry."""
    is_same_run = (
        (col("dag_id") == entry.dag_id)
        & (col("run_date") == entry.run_date)
        & (col("started_at") == time_literal(entry.started_at))
    )
    if log.read().filter(is_same_run).isEmpty():
        log_run(log, entry)


def get_logged_deliveries(log: Table) -> set[str]:
    """Return the names of the deliveries ingested by completed runs."""
    return {label for part in log.latest().parts for label in _part_labels(part)[1:]}


def count_published_rows(entry: AuditEntry, warehouse: Warehouse) -> int:
    """Count the transactions published by this run and by failed same-day attempts immediately before it."""
    completed_runs = (
        label
        for part in warehouse.ingest_runs.latest().parts
        for label in _part_labels(part)[:1]
    )
    lower_bound = max(
        [
            f"{entry.dag_id}@{entry.run_date}",
            *(name for name in completed_runs if name < entry.name),
        ]
    )
    return sum(
        part.rows
        for part in warehouse.transactions.latest().parts
        if lower_bound < (part.name or "") <= entry.name
    )


@contextmanager
def attempted(
    log: Table, run_time: datetime, job: str = DAILY_JOB
) -> Iterator[AuditEntry]:
    """Yield an audit entry starting at ``run_time`` and time the block. On error, log the entry and re-raise."""
    entry = AuditEntry(run_time.date(), run_time, dag_id=job)
    timer_start = time.monotonic()
    try:
        yield entry
    except BaseException as error:
        entry.error = f"{type(error).__name__}: {error}".splitlines()[0]
        raise
    finally:
        entry.completed_at = run_time + timedelta(
            seconds=time.monotonic() - timer_start
        )
        if entry.error:
            log_run(log, entry)


@contextmanager
def audited(
    warehouse: Warehouse, run_time: datetime, job: str = DAILY_JOB
) -> Iterator[AuditEntry]:
    """Log the block as one run, even if it fails. The block must publish transactions under the entry's ``name``."""
    with attempted(warehouse.ingest_runs, run_time, job) as entry:
        yield entry
    entry.rows_ingested = count_published_rows(entry, warehouse)
    log_run(warehouse.ingest_runs, entry)


def _part_labels(part: Part) -> list[str]:
    """Parse the name of a completed run's audit part into the run name followed by its delivery names."""
    return (part.name or "").split()
