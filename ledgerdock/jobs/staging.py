"""Validate and stage a source once, so that downstream checks and loads read typed Parquet."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr

from ledgerdock.operators.keyed import get_arrival_columns
from ledgerdock.operators.screening import raw, validate_records
from ledgerdock.schemas import Entity
from ledgerdock.sources.storage import UniqueFolder, materialize, temporary_folder
from ledgerdock.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Batch:
    """Staged records from one source. For transactions, ``newest`` is the latest date among the valid records.

    ``rejects_digest`` is equal for batches whose rejected records have the same raw values.
    """

    entity: Entity
    records: DataFrame
    rows_read: int
    rows_rejected: int
    rejects_digest: Decimal
    newest: datetime | None = None

    @property
    def rows_valid(self) -> int:
        return self.rows_read - self.rows_rejected

    @property
    def valid(self) -> DataFrame:
        """The valid records, with typed values and arrival order columns."""
        columns = [*self.entity.source_columns, *get_arrival_columns(self.records)]
        return self.records.filter("reasons IS NULL").selectExpr(*columns)

    @property
    def rejected(self) -> DataFrame:
        """The rejected records, with raw values, source metadata and rejection reasons."""
        source_file = (
            "source_file"
            if "source_file" in self.records.columns
            else "string(NULL) AS source_file"
        )
        raw_exprs = (f"{raw(name)} AS {name}" for name in self.entity.source_columns)
        rejected = self.records.filter("reasons IS NOT NULL")
        return rejected.selectExpr(
            "record_no", "batch_date", source_file, *raw_exprs, "reasons"
        )


@dataclass(frozen=True)
class Backlog:
    """Multiple deliveries staged together, as one combined batch and as daily batches in ascending date order."""

    whole: Batch
    days: dict[date, Batch]


def prepare_for_staging(records: DataFrame, entity: Entity) -> DataFrame:
    """Validate records, retaining raw values only for the rejected ones."""
    raw_columns = [raw(name) for name in entity.source_columns]
    raw_exprs = (
        f"IF(reasons IS NULL, NULL, {column}) AS {column}" for column in raw_columns
    )
    return validate_records(records, entity).selectExpr(
        f"* EXCEPT ({', '.join(raw_columns)})", *raw_exprs
    )


def stage(records: DataFrame, entity: Entity, location: str) -> Batch:
    """Validate raw records, which must have a ``batch_date``, and write them to a new table at ``location``."""
    return _write_batch(prepare_for_staging(records, entity), entity, location)


@contextmanager
def staged(records: DataFrame, entity: Entity) -> Iterator[Batch]:
    """Run ``stage`` in a temporary folder that is deleted when the context exits."""
    with temporary_folder(records.sparkSession, f"staged-{entity.name}") as folder:
        yield stage(records, entity, folder)


@contextmanager
def staged_by_day(records: DataFrame, entity: Entity) -> Iterator[Backlog]:
    """Run ``stage_by_day`` in a temporary folder that is deleted when the context exits."""
    with temporary_folder(records.sparkSession, f"staged-{entity.name}") as folder:
        yield stage_by_day(records, entity, folder)


def stage_by_day(records: DataFrame, entity: Entity, location: str) -> Backlog:
    """Stage records partitioned by ``batch_date``, so that each daily batch reads only its own partition."""
    staged_df = materialize(
        prepare_for_staging(records, entity), location, by=["batch_date"]
    )
    daily_metrics = sorted(
        staged_df.groupBy("batch_date").agg(*_figures(entity)).collect()
    )
    batches = {
        day: Batch(entity, staged_df.filter(f"batch_date = DATE '{day}'"), *metrics)
        for day, *metrics in daily_metrics
    }
    combined_batch = Batch(
        entity,
        staged_df,
        rows_read=sum(batch.rows_read for batch in batches.values()),
        rows_rejected=sum(batch.rows_rejected for batch in batches.values()),
        rejects_digest=sum(batch.rejects_digest for batch in batches.values()),
        newest=max(
            (batch.newest for batch in batches.values() if batch.newest), default=None
        ),
    )
    return Backlog(combined_batch, batches)


def with_default_batch_date(day: date, records: DataFrame) -> DataFrame:
    """Add a ``batch_date`` column set to ``day``, unless the column already exists."""
    if "batch_date" in records.columns:
        return records
    return records.withColumn("batch_date", expr(f"DATE '{day}'"))


def quarantine(batch: Batch, warehouse: Warehouse, delivery: str) -> None:
    """Publish a batch's rejected records, unless an earlier attempt at ``delivery`` published identical ones.

    Different records under the same name, e.g. from a second file at the same path on the same day, are appended.
    """
    if batch.rows_rejected:
        # Rebalance to avoid small files: the few rejected records are spread across all of the batch's files.
        rejected = batch.rejected.hint("rebalance", "record_no")
        warehouse.quarantine(batch.entity).append_once(
            rejected, f"{delivery} {batch.rejects_digest}"
        )


def quarantine_by_day(backlog: Backlog, warehouse: Warehouse) -> None:
    """Publish rejected records for complete days, overwriting any this function already published for those days."""
    table = warehouse.quarantine(backlog.whole.entity)
    base = table.latest()
    part_names = {f"day={day}" for day in backlog.days}
    retained_parts = [part for part in base.parts if part.name not in part_names]
    if backlog.whole.rows_rejected or len(retained_parts) < len(base.parts):
        rejected = backlog.whole.rejected.withColumn("day", col("batch_date")).hint(
            "rebalance", "day"
        )
        table.publish(base, retained_parts + table.write_parts(rejected, "day"))


def count_quarantined(day: date, entity: Entity, warehouse: Warehouse) -> int:
    """Return the number of records ``quarantine_by_day`` has published for a day."""
    return sum(
        part.rows for part in warehouse.quarantine(entity).latest().named(f"day={day}")
    )


def accept_or_quarantine(
    records: DataFrame, entity: Entity, warehouse: Warehouse
) -> None:
    """Append typed valid records to the entity's accepted table and quarantine the rest with rejection reasons.

    The source is read once, and the accepted records are published in place from the staging location.
    """
    folder = UniqueFolder(
        warehouse.spark, f"{warehouse.location}/staging", entity.name
    ).path
    validated = prepare_for_staging(records, entity).withColumn(
        "verdict", expr("IF(reasons IS NULL, 'accepted', 'rejected')")
    )
    batch = _write_batch(validated, entity, folder, by=["verdict"])
    quarantine(batch, warehouse, folder)
    if batch.rows_valid:
        warehouse.accepted(entity).adopt(f"{folder}/verdict=accepted")


def _write_batch(
    df: DataFrame, entity: Entity, location: str, by: Sequence[str] = ()
) -> Batch:
    observation = Observation()
    staged_df = materialize(df.observe(observation, *_figures(entity)), location, by)
    return Batch(entity, staged_df, **observation.get)


def _figures(entity: Entity) -> list[Column]:
    row_hash = f"CAST(xxhash64(reasons, {', '.join(map(raw, entity.source_columns))}) AS DECIMAL(28))"
    digest = f"zeroifnull(sum(IF(reasons IS NULL, NULL, {row_hash}))) AS rejects_digest"
    metrics = ["count(*) AS rows_read", "count(reasons) AS rows_rejected", digest]
    if entity.peak_column:
        metrics.append(
            f"max(IF(reasons IS NULL, {entity.peak_column}, NULL)) AS newest"
        )
    return [expr(metric) for metric in metrics]
