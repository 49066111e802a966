"""Reprocess quarantined transaction records whose errors have an unambiguous fix."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from ledgerdock.functions.times import time_literal
from ledgerdock.functions.values import is_missing_sql
from ledgerdock.jobs.audit import audited
from ledgerdock.jobs.transactions import write_by_period
from ledgerdock.operators.keyed import first_per_new_key
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.operators.screening import IS_MALFORMED, valid_records
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.storage import materialize, temporary_folder
from ledgerdock.sources.warehouse import Warehouse

REMEDIATION_JOB = "mend_quarantine"

# Formats used by other systems, as (pattern, replacement) pairs. Each pattern must match the entire value.
_MONEY_CLEANUP_RULES = (
    (r"\$([0-9,.]+)", "$1"),
    (r"\(([0-9,.]+)\)", "-$1"),
    (r"(-?[0-9]{1,3}),([0-9]{3}\.[0-9]+)", "$1$2"),
    (r"(-?[0-9]{1,3}),([0-9]{3}),([0-9]{3}\.[0-9]+)", "$1$2$3"),
    (r"(-?[0-9]+),([0-9]{2})", "$1.$2"),
)
CLEANUP_RULES = {
    "transaction_id": ((r"\{([0-9a-f-]{36})\}", "$1"),),
    "bsb": ((r"([0-9]{3}) - ([0-9]{3})", "$1-$2"),),
    "account_number": ((r"([0-9]{10})\.0", "$1"), (r"([0-9]{9})\.0", "0$1")),
    "amount": _MONEY_CLEANUP_RULES,
    "merchant_state": (
        (r"([A-Z])\.([A-Z])\.([A-Z])\.", "$1$2$3"),
        (r"([A-Z]{3}) +", "$1"),
    ),
    "balance_after": _MONEY_CLEANUP_RULES,
}

# A date such as 03/07/2024 is ambiguous, so the caller must specify the source's date order.
_SLASH_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})"
DATE_ORDERS = {"day-first": "$3-$2-$1 $4:00", "month-first": "$3-$1-$2 $4:00"}

# Columns that can be filled from the account master when missing.
MASTER_LOOKUP_COLUMNS = ("bsb", "account_number")


def mended(
    rejected: DataFrame, accounts: DataFrame, date_order: str | None = None
) -> DataFrame:
    """Normalize value formats in raw records and fill missing account details from the account master."""
    master = accounts.select(
        "account_id", struct(*MASTER_LOOKUP_COLUMNS).alias("master")
    )
    records = lookup_join(rejected, master, "account_id", spread_by="record_no")
    exprs = {
        name: f"IF({is_missing_sql(name)}, master.{name}, {name})"
        for name in MASTER_LOOKUP_COLUMNS
    }
    date_rules = ((_SLASH_DATE_PATTERN, DATE_ORDERS[date_order]),) if date_order else ()
    for name, rules in (CLEANUP_RULES | {"transaction_date": date_rules}).items():
        for pattern, replacement in rules:
            exprs[name] = (
                rf"regexp_replace({exprs.get(name, name)}, r'^{pattern}\z', '{replacement}')"
            )
    return records.selectExpr(
        *(f"{exprs.get(name, name)} AS {name}" for name in rejected.columns)
    )


def reprocess_quarantine(
    warehouse: Warehouse, run_time: datetime, date_order: str | None = None
) -> DataFrame:
    """Append and return the quarantined transactions that are valid after cleanup, as an audited run.

    Records are deduplicated by id only, since they are usually below the high-water mark. Existing ids are skipped,
    so the job is idempotent. The original records remain in quarantine unchanged. Slash-separated dates are
    parsed only if ``date_order`` is one of ``DATE_ORDERS``.
    """
    spark = warehouse.spark
    table = warehouse.transactions
    quarantine = warehouse.quarantine(TRANSACTIONS)
    with audited(warehouse, run_time, REMEDIATION_JOB) as entry, temporary_folder(
        spark, "mended"
    ) as folder:
        base = table.latest()
        quarantine_version = quarantine.latest()
        well_formed = quarantine.read(quarantine_version).filter(f"NOT {IS_MALFORMED}")
        cleaned = materialize(
            mended(well_formed, warehouse.accounts.read(), date_order), folder
        )
        recovered = first_per_new_key(
            valid_records(cleaned, TRANSACTIONS),
            table.read(base),
            TRANSACTIONS.key,
            quarantine_version.rows,
        )
        new_parts = write_by_period(
            recovered.withColumn("loaded_at", time_literal(run_time)), table, entry.name
        )
        table.extend(base, new_parts)
    return table.read_parts(new_parts)
