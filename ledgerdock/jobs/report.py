"""Daily run summaries for operators, logged and stored in the derived table ``run_reports``."""

import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import Self

from ledgerdock.jobs.accounts import AccountLoadResult
from ledgerdock.jobs.audit import AuditEntry
from ledgerdock.jobs.transactions import TransactionLoadResult
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.gate import SourceSize
from ledgerdock.sources.table import Table
from ledgerdock.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SCHEMA = """
    run_date date, accounts_mb decimal(18,1), transactions_mb decimal(18,1), rows_checked bigint, mark timestamp_ntz,
    rows_rejected bigint, rows_below_mark bigint, rows_known_id bigint, rows_repeated bigint, rows_ingested bigint,
    accounts_upserted bigint, quality_message string, accounts_message string, transactions_message string
"""
_LOG_TEMPLATES = (
    "Sources: accounts {accounts_mb:,} MB, transactions {transactions_mb:,} MB",
    "Checked {rows_checked:,} transaction records against the mark {mark}: {rows_rejected:,} rejected, "
    "{rows_below_mark:,} at or below the mark, {rows_known_id:,} already stored, {rows_repeated:,} repeated, "
    "{rows_ingested:,} ingested",
    "{quality_message}",
    "{accounts_message}",
    "{transactions_message}",
)

# Operators' alerts match on the exact wording of these three messages.
_CLEAN = "All quality checks passed. {:,} rows."
_ISSUES = "Quality issues:"
_ISSUE_BULLET = "\n  - "
_UPSERT_LOG_TEMPLATE = "Upserted {:,} accounts."
_LOADED = "Loaded {:,} transactions."
_NOTHING_NEW = "No new transactions since high-water mark; nothing to load."


@dataclass(frozen=True)
class RunReport:
    """Source sizes and load metrics for a run. The five transaction outcome counts sum to ``rows_checked``."""

    run_date: date
    accounts_mb: Decimal
    transactions_mb: Decimal
    rows_checked: int
    mark: datetime
    rows_rejected: int
    rows_below_mark: int
    rows_known_id: int
    rows_repeated: int
    rows_ingested: int
    accounts_upserted: int
    quality_message: str
    accounts_message: str
    transactions_message: str

    @classmethod
    def of(
        cls,
        entry: AuditEntry,
        accounts: AccountLoadResult,
        transactions: TransactionLoadResult,
        accounts_size: SourceSize,
        transactions_size: SourceSize,
    ) -> Self:
        upserted = accounts.inserted + accounts.updated
        issues = (entry.quality_issues or "").splitlines()
        rows_above_mark = (
            transactions.rows_known_id
            + transactions.rows_repeated
            + transactions.rows_ingested
        )
        return cls(
            run_date=entry.run_date,
            accounts_mb=accounts_size.megabytes,
            transactions_mb=transactions_size.megabytes,
            rows_checked=transactions.rows_read,
            mark=transactions.mark,
            rows_rejected=transactions.rows_rejected,
            rows_below_mark=transactions.rows_below_mark,
            rows_known_id=transactions.rows_known_id,
            rows_repeated=transactions.rows_repeated,
            rows_ingested=transactions.rows_ingested,
            accounts_upserted=upserted,
            quality_message=(
                _ISSUE_BULLET.join([_ISSUES, *issues])
                if issues
                else _CLEAN.format(transactions.rows_read)
            ),
            accounts_message=_UPSERT_LOG_TEMPLATE.format(upserted),
            transactions_message=(
                _LOADED.format(transactions.rows_ingested)
                if rows_above_mark
                else _NOTHING_NEW
            ),
        )


def run_reports(warehouse: Warehouse) -> Table:
    """Return the table that stores one report per run."""
    return warehouse.derived("run_reports", _SCHEMA)


def publish_report(report: RunReport, run_name: str, warehouse: Warehouse) -> None:
    """Log a report, and store it unless one already exists for the run."""
    metrics = asdict(report)
    table = run_reports(warehouse)
    for template in _LOG_TEMPLATES:
        logger.info(template.format_map(metrics))
    table.append_once(
        create_small_dataframe(table.spark, [metrics], table.schema), run_name
    )
