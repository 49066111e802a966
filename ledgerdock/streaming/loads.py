"""Streaming jobs that load the warehouse."""

from collections.abc import Mapping
from contextlib import ExitStack
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerdock.functions.times import batch_run_time, scheduled_run_time
from ledgerdock.jobs.accounts import upsert_accounts
from ledgerdock.jobs.audit import AuditEntry, attempted, audited, get_logged_deliveries
from ledgerdock.jobs.daily import summarize_issues_by_day
from ledgerdock.jobs.staging import (
    Backlog,
    Batch,
    quarantine,
    quarantine_by_day,
    count_quarantined,
    stage_by_day,
    staged,
)
from ledgerdock.jobs.transactions import StoredIdsReader, ids_for_backlog, prepare_load
from ledgerdock.operators.keyed import with_duplicate_flags
from ledgerdock.schemas import ACCOUNTS, SOURCE_ENTITIES, TRANSACTIONS, Entity
from ledgerdock.session import run_concurrently
from ledgerdock.sources.gate import get_source_size
from ledgerdock.sources.storage import temporary_folder
from ledgerdock.sources.table import Part, Version
from ledgerdock.sources.warehouse import Warehouse
from ledgerdock.streaming.arrivals import stream_file_arrivals, read_deliveries
from ledgerdock.streaming.job import StreamJob


class Delivery(NamedTuple):
    """One source's folder for one day. Its ``name`` includes its size, so a folder that has grown is reprocessed."""

    entity: Entity
    day: date
    folder: str
    name: str


class DailyIngest(StreamJob):
    """Ingests the CSV deliveries from two inboxes, with one run and one completed audit entry per day.

    The stream only identifies folders with new files. Ingested deliveries are tracked in the audit log rather than
    the checkpoint, so replays are idempotent and a day's second source updates the entry created for its first.
    Failures are logged and re-raised. Set ``numbered`` if the files include each record's ``record_no``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inboxes: Mapping[Entity, str],
        numbered: bool = False,
        cap_mark: bool = False,
    ):
        self.warehouse = warehouse
        self.table = warehouse.transactions
        self.inboxes = inboxes
        self.numbered = numbered
        self.cap_mark = cap_mark

    def run(self, checkpoint_dir: str) -> None:
        """Ingest all files currently available in the inboxes, then stop."""
        self.catch_up(
            stream_file_arrivals(self.warehouse.spark, self.inboxes), checkpoint_dir
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        spark = self.warehouse.spark
        audit_log = self.warehouse.ingest_runs
        deliveries = run_concurrently(
            spark,
            *(partial(self._delivery, *row) for row in batch_df.distinct().collect()),
        )
        ingested_names = get_logged_deliveries(audit_log)
        pending = [
            delivery for delivery in deliveries if delivery.name not in ingested_names
        ]
        days = sorted({delivery.day for delivery in pending})
        if not days:
            return
        with temporary_folder(spark, "arrivals") as temp_dir, ExitStack() as stack:
            # All days are read together, so a read failure is logged against the earliest day.
            with attempted(audit_log, scheduled_run_time(days[0])):
                tasks = (
                    partial(self._receive, pending, entity, temp_dir)
                    for entity in (ACCOUNTS, TRANSACTIONS)
                )
                accounts, transactions = run_concurrently(spark, *tasks)
                issues_by_day = summarize_issues_by_day(transactions)
                stored_ids = stack.enter_context(
                    ids_for_backlog(transactions.whole, self.table)
                )
            for day in days:
                with audited(self.warehouse, scheduled_run_time(day)) as entry:
                    entry.quality_issues = issues_by_day.get(day)
                    self._load_day(
                        accounts.days.get(day),
                        transactions.days.get(day),
                        entry,
                        stored_ids,
                    )
                    entry.rows_rejected = sum(
                        count_quarantined(day, entity, self.warehouse)
                        for entity in SOURCE_ENTITIES
                    )
                    entry.deliveries = [
                        delivery.name for delivery in pending if delivery.day == day
                    ]

    def write_transactions(
        self,
        batch: Batch,
        base: Version,
        entry: AuditEntry,
        stored_ids: StoredIdsReader,
    ) -> list[Part]:
        """Write the transactions that one day adds to ``base``, without committing them."""
        return prepare_load(
            batch,
            self.table,
            base,
            entry.started_at,
            self.cap_mark,
            entry.name,
            stored_ids,
        )[0]

    def _load_day(
        self,
        accounts: Batch | None,
        transactions: Batch | None,
        entry: AuditEntry,
        stored_ids: StoredIdsReader,
    ) -> None:
        """Write both tables concurrently. Transactions are committed atomically after the accounts are committed."""
        base = self.table.latest()
        _, new_parts = run_concurrently(
            self.warehouse.spark,
            lambda: (
                upsert_accounts(accounts, self.warehouse.accounts, batch_run_time())
                if accounts
                else None
            ),
            lambda: (
                self.write_transactions(transactions, base, entry, stored_ids)
                if transactions
                else []
            ),
        )
        self.table.extend(base, new_parts)

    def _delivery(self, entity_name: str, day: date) -> Delivery:
        [entity] = (entity for entity in self.inboxes if entity.name == entity_name)
        folder = f"{self.inboxes[entity]}/delivery={day}"
        size = get_source_size(self.warehouse.spark, folder)
        return Delivery(
            entity, day, folder, f"{entity_name}/{day}/{size.files}/{size.total_bytes}"
        )

    def _receive(
        self, pending: list[Delivery], entity: Entity, temp_dir: str
    ) -> Backlog:
        paths = [delivery.folder for delivery in pending if delivery.entity == entity]
        raw_df = read_deliveries(
            self.warehouse.spark,
            paths,
            entity,
            self.numbered,
            f"{temp_dir}/{entity.name}-scan",
        )
        backlog = stage_by_day(raw_df, entity, f"{temp_dir}/{entity.name}")
        quarantine_by_day(backlog, self.warehouse)
        return backlog


class AccountUpsert(StreamJob):
    """Upserts each micro-batch into the account master. Applying a micro-batch is idempotent."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.accounts

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        with staged(batch_df, ACCOUNTS) as batch:
            quarantine(batch, self.warehouse, batch_name)
            upsert_accounts(batch, self.table, batch_run_time())


class NewTransactions(StreamJob):
    """Appends the first valid record of each new transaction id to ``table``, regardless of its date.

    Ids must be retained indefinitely, so records are deduplicated against the stored tables rather than
    a state store, which no watermark could bound.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.derived("new_transactions", TRANSACTIONS.record_schema)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        key = TRANSACTIONS.key
        with staged(batch_df, TRANSACTIONS) as batch, temporary_folder(
            batch_df.sparkSession, "collisions"
        ) as temp_dir:
            quarantine(batch, self.warehouse, batch_name)
            stored_ids_df = (
                self.warehouse.transactions.read()
                .select(key)
                .union(self.table.read().select(key))
            )
            flagged_df = with_duplicate_flags(
                batch.valid, stored_ids_df, key, batch.rows_valid, temp_dir
            )
            self.table.append_once(
                flagged_df.filter("NOT known AND winner IS NULL"), batch_name
            )
