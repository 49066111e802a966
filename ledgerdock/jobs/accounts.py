"""Load account records into the account master table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerdock.jobs.staging import Batch
from ledgerdock.operators.upsert import UPDATE_COLUMNS, upsert
from ledgerdock.sources.table import Table, Version

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AccountLoadResult:
    """Insert and update counts for an account load, and the table version it published."""

    inserted: int
    updated: int
    version: Version


class DuplicateAccountError(ValueError):
    """Raised in strict mode when a batch contains duplicate account ids."""

    def __init__(self, repeated_ids: int, example_id: str):
        super().__init__(
            f"The batch repeats {repeated_ids} account id(s), such as {example_id!r}"
        )
        self.repeated_ids = repeated_ids
        self.example_id = example_id


def upsert_accounts(
    batch: Batch,
    table: Table,
    loaded_at: Column,
    strict: bool = False,
    update_cols: Sequence[str] = UPDATE_COLUMNS,
) -> AccountLoadResult:
    """Upsert the batch's valid records into the account master in arrival order and publish the result.

    If ``strict`` is set, a duplicate account id rejects the whole batch with DuplicateAccountError.
    """
    if strict:
        _raise_on_duplicates(batch.valid)
    base = table.latest()
    if not batch.rows_valid:
        return AccountLoadResult(0, 0, table.publish(base, base.parts))
    metrics = Observation()
    merged = upsert(
        table.read(base), batch.valid.withColumn("loaded_at", loaded_at), update_cols
    ).observe(
        metrics,
        expr("count_if(action = 'insert') AS inserted"),
        expr("count_if(action = 'update') AS updated"),
    )
    version = table.replace(merged, base=base)
    result = AccountLoadResult(version=version, **metrics.get)
    logger.info("Inserted %d accounts and updated %d", result.inserted, result.updated)
    return result


def _raise_on_duplicates(df: DataFrame) -> None:
    duplicates = df.groupBy("account_id").count().filter("count > 1")
    duplicate_count, example_id = duplicates.agg(
        count("*"), F.min("account_id")
    ).first()
    if duplicate_count:
        raise DuplicateAccountError(duplicate_count, example_id)
