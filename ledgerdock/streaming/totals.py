"""Streaming jobs that maintain running aggregates over incoming transaction records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct

from ledgerdock.functions.banking import amount_of_type, sum_amounts, signed_amount
from ledgerdock.functions.times import batch_run_time, day_of
from ledgerdock.operators.keyed import first_per_new_key
from ledgerdock.operators.quality import CRITICAL_COLUMNS, with_rule_flags
from ledgerdock.operators.screening import cast_records, valid_records
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.storage import materialize, temporary_folder
from ledgerdock.sources.table import Table
from ledgerdock.sources.warehouse import Warehouse
from ledgerdock.streaming.job import StreamJob

KEY = TRANSACTIONS.key

# Maps each count column to its quality rule condition. These checks don't depend on earlier records.
_VIOLATION_CONDITIONS = {
    "null_rows": " OR ".join(f"null_{column}" for column in CRITICAL_COLUMNS),
    "negative_rows": "negative_amount",
    "invalid_type_rows": "invalid_transaction_type",
    "future_rows": "future_transaction_date",
}


class DailyTotals(StreamJob):
    """Maintains control totals per transaction day and channel in ``table``, counting every valid record.

    The state is one row per day and channel. It needs no watermark, so late records are never dropped.
    """

    output_mode = "complete"

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.derived(
            "daily_totals",
            "day date, channel string, records bigint, debit_total decimal(22,2), credit_total decimal(22,2), "
            "other_records bigint",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return (
            valid_records(raw_df, TRANSACTIONS)
            .groupBy(day_of("transaction_date").alias("day"), "channel")
            .agg(
                count("*").alias("records"),
                sum_amounts(amount_of_type("DEBIT")).alias("debit_total"),
                sum_amounts(amount_of_type("CREDIT")).alias("credit_total"),
                count_if(signed_amount().isNull()).alias("other_records"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.replace(batch_df, batch_name)


class QualityCounts(StreamJob):
    """Maintains data quality counts per delivery in ``table``. Any previously seen id counts as a duplicate."""

    def __init__(self, warehouse: Warehouse):
        self.seen = warehouse.derived(
            "seen_ids", "transaction_id string, batch_date date, faultless boolean"
        )
        self.table = warehouse.derived(
            "quality_counts",
            "batch_date date, total_rows bigint, null_rows bigint, duplicate_rows bigint, negative_rows bigint, "
            "invalid_type_rows bigint, future_rows bigint, clean_rows bigint",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        flagged_df = with_rule_flags(
            cast_records(raw_df, TRANSACTIONS), batch_run_time()
        )
        violation_exprs = (
            f"{condition} AS {column}"
            for column, condition in _VIOLATION_CONDITIONS.items()
        )
        return flagged_df.selectExpr(
            "batch_date",
            "record_no",
            KEY,
            *violation_exprs,
            f"NOT ({' OR '.join(_VIOLATION_CONDITIONS)}) AS faultless",
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        with temporary_folder(batch_df.sparkSession, "arrivals") as temp_dir:
            records_df = materialize(batch_df, temp_dir)
            keyed_df = records_df.filter(isnotnull(KEY)).select(
                KEY, "batch_date", "record_no", "faultless"
            )
            first_seen_df = self.seen.append_once(
                first_per_new_key(keyed_df, self.seen.read(), KEY, records_df.count()),
                batch_name,
            )
            # Count every record with an id as a duplicate, then subtract one for each id's first occurrence.
            counts_df = records_df.withColumns(
                {"total_rows": lit(1), "duplicate_rows": isnotnull(KEY)}
            )
            corrections_df = first_seen_df.withColumns(
                {"duplicate_rows": lit(-1), "clean_rows": col("faultless")}
            )
            count_columns = self.table.schema.names[1:]
            changes_df = _select_counts(counts_df, count_columns).union(
                _select_counts(corrections_df, count_columns)
            )
            _merge_running_totals(
                self.table,
                changes_df,
                "batch_date",
                [F.sum(column).alias(column) for column in count_columns],
                batch_name,
            )


class AccountPositions(StreamJob):
    """Maintains each account's net movement and latest reported balance in ``table``, deduplicating transaction ids."""

    def __init__(self, warehouse: Warehouse):
        self.postings = warehouse.derived(
            "first_postings",
            "transaction_id string, account_id string, transaction_date timestamp_ntz, balance_after decimal(12,2), "
            "signed_amount decimal(12,2)",
        )
        self.table = warehouse.derived(
            "account_positions",
            "account_id string, transactions bigint, net_movement decimal(22,2), last_id string, "
            "last_date timestamp_ntz, last_balance decimal(12,2)",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        valid_df = valid_records(raw_df, TRANSACTIONS).withColumn(
            "signed_amount", signed_amount()
        )
        return valid_df.select("batch_date", "record_no", *self.postings.schema.names)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        with temporary_folder(batch_df.sparkSession, "arrivals") as temp_dir:
            records_df = materialize(batch_df, temp_dir)
            first_seen_df = self.postings.append_once(
                first_per_new_key(
                    records_df, self.postings.read(), KEY, records_df.count()
                ),
                batch_name,
            )
        changes_df = first_seen_df.selectExpr(
            "account_id",
            "1L AS transactions",
            "signed_amount AS net_movement",
            "transaction_id AS last_id",
            "transaction_date AS last_date",
            "balance_after AS last_balance",
        )
        latest_posting = F.max(struct("last_date", "last_id", "last_balance"))
        aggregations = [
            F.sum("transactions").alias("transactions"),
            sum_amounts("net_movement").alias("net_movement"),
            *(
                latest_posting[column].alias(column)
                for column in ("last_id", "last_date", "last_balance")
            ),
        ]
        _merge_running_totals(
            self.table, changes_df, "account_id", aggregations, batch_name
        )


def _select_counts(df: DataFrame, count_columns: list[str]) -> DataFrame:
    count_exprs = (
        f"bigint({column if column in df.columns else 0}) AS {column}"
        for column in count_columns
    )
    return df.selectExpr("batch_date", *count_exprs)


def _merge_running_totals(
    table: Table,
    changes_df: DataFrame,
    key: str,
    aggregations: list[Column],
    batch_name: str,
) -> None:
    """Merge a micro-batch into a table of running totals. Skip it if it is empty or was the last batch committed."""
    base = table.latest()
    if not base.named(batch_name) and not changes_df.isEmpty():
        table.replace(
            table.read(base).unionByName(changes_df).groupBy(key).agg(*aggregations),
            batch_name,
            base,
        )
