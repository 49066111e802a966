"""Reports on transaction load outcomes, with reconciliation against the target table and audit log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from ledgerdock.functions.banking import sum_amounts
from ledgerdock.functions.changes import explode_changed_fields
from ledgerdock.functions.times import day_of, seconds_between, time_literal
from ledgerdock.operators.incremental import KEY, high_water_mark, with_load_outcomes
from ledgerdock.operators.keyed import (
    get_arrival_columns,
    first_per_key,
    first_per_new_key,
    last_per_key,
    struct_sql,
)
from ledgerdock.operators.lookups import (
    bloom_prefilter_with_fallback,
    bloom_prefilter,
    sparse_lookup_join,
)
from ledgerdock.operators.ordered import with_running_totals
from ledgerdock.operators.screening import validate_records, valid_records
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.storage import materialize


def load_disposition(feed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Report whether a single load of the whole feed would insert each record and, if not, why."""
    watermark = _high_water_mark_literal(transactions)
    # Validation reads every column, so run it once and materialize only the columns that determine the outcome.
    required_columns = [*get_arrival_columns(feed), KEY, "transaction_date", "reasons"]
    records = materialize(validate_records(feed, TRANSACTIONS).select(required_columns))
    return with_load_outcomes(records, records.count(), transactions, watermark).select(
        "record_no",
        KEY,
        watermark.alias("mark"),
        "outcome",
        col("winner.record_no").alias("winner_record_no"),
    )


def mark_blockers(
    feed: DataFrame, transactions: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the future-dated records a load would insert, with the days each would block the high-water mark.

    Once such a record is loaded, all normally dated records are skipped until its date has passed.
    """
    event_time = col("transaction_date")
    now = time_literal(run_time)
    above_watermark = valid_records(feed, TRANSACTIONS).filter(
        event_time > _high_water_mark_literal(transactions)
    )
    candidates = materialize(
        above_watermark.select(
            KEY, "account_id", "transaction_date", *get_arrival_columns(feed)
        )
    )
    inserted = first_per_new_key(candidates, transactions, KEY, candidates.count())
    days_blocked = datediff(day_of("transaction_date"), lit(run_time.date()))
    return inserted.filter(event_time > now).withColumn("days_blocked", days_blocked)


def unresolved_rejections(feed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the ids with no target row and no valid record, along with their latest rejection reasons."""
    records = (
        validate_records(feed, TRANSACTIONS)
        .filter(isnotnull(KEY))
        .select(KEY, *get_arrival_columns(feed), "reasons")
    )
    latest_per_id = last_per_key(
        records, KEY, "count(*) AS records", "count(reasons) AS refusals"
    )
    rejected = materialize(latest_per_id.filter("refusals = records").drop("refusals"))
    return rejected.join(
        bloom_prefilter(transactions.select(KEY), rejected, KEY, rejected.count()),
        KEY,
        "left_anti",
    )


def resent_transaction_changes(feed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return corrections the load ignores: one row per field where a valid record differs from its stored row."""
    non_key_fields = [
        field for field in TRANSACTIONS.source_fields if field.name != KEY
    ]
    resent = bloom_prefilter_with_fallback(transactions, feed, KEY, feed.count())
    stored = resent.selectExpr(
        KEY, f"{struct_sql([field.name for field in non_key_fields])} AS stored"
    )
    matched = valid_records(
        sparse_lookup_join(feed, stored, KEY, "record_no").filter("stored IS NOT NULL"),
        TRANSACTIONS,
    )
    changes = matched.alias("feed").select(
        "record_no", KEY, explode_changed_fields(non_key_fields, "stored", "feed")
    )
    return changes.select("record_no", "column_name", KEY, "stored_value", "feed_value")


def source_target_reconciliation(
    valid_df: DataFrame, record_count: int, target_df: DataFrame
) -> DataFrame:
    """Count the source transactions that match, differ from or are missing from the target, per transaction day."""
    compare_columns = ["transaction_date", "amount"]
    stored = bloom_prefilter(target_df, valid_df, KEY, record_count).select(
        KEY, struct(*compare_columns).alias("held")
    )
    source_values = struct(*compare_columns)
    is_absent = isnull("held")
    return (
        first_per_key(
            valid_df.select(KEY, *compare_columns, *get_arrival_columns(valid_df)), KEY
        )
        .join(stored.hint("merge"), KEY, "left")
        .groupBy(day_of("transaction_date").alias("day"))
        .agg(
            count("*").alias("source_rows"),
            sum_amounts("amount").alias("source_amount"),
            count_if(col("held") == source_values).alias("matched_rows"),
            count_if(col("held") != source_values).alias("differing_rows"),
            count_if(is_absent).alias("absent_rows"),
            sum_amounts(when(is_absent, col("amount"))).alias("absent_amount"),
        )
    )


def audit_reconciliation(ingest_runs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare the audit log's daily row counts with the rows actually loaded. A retried run counts once."""
    logged_counts = (
        ingest_runs.groupBy(col("run_date").alias("day"), "dag_id", "started_at")
        .agg(
            count("*").alias("entries"),
            max_by("rows_ingested", "run_id").alias("claimed"),
        )
        .groupBy("day")
        .agg(
            F.sum("entries").alias("entries"),
            count("*").alias("runs"),
            F.sum("claimed").alias("logged_rows"),
        )
    )
    stored_counts = (
        transactions.filter("loaded_at IS NOT NULL")
        .groupBy(day_of("loaded_at").alias("day"))
        .agg(count("*").alias("stored_rows"))
    )
    status = (
        when(col("entries") == 0, "not_logged")
        .when(col("logged_rows") < col("stored_rows"), "under")
        .when(col("logged_rows") > col("stored_rows"), "over")
        .otherwise("match")
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    days_skipped = datediff("day", lag("day").over(Window.orderBy("day"))) - 1
    return (
        logged_counts.join(stored_counts, "day", "full")
        .fillna(0)
        .withColumns({"verdict": status, "days_skipped": days_skipped})
    )


def load_freshness(transactions: DataFrame) -> DataFrame:
    """Compute exact load latency statistics and the resulting high-water mark for each load day.

    Percentiles use cumulative counts over a day's distinct delays, so no single task holds a full day's rows.
    """
    delay = seconds_between(col("transaction_date"), col("loaded_at"))
    delays = materialize(
        transactions.filter("loaded_at IS NOT NULL")
        .groupBy(day_of("loaded_at").alias("load_day"), delay.alias("delay"))
        .agg(
            count("*").alias("rows"),
            F.min("transaction_date").alias("oldest"),
            F.max("transaction_date").alias("newest"),
        )
    )
    # One row per calendar day, so small enough for a broadcast join and an unpartitioned window.
    daily_stats = delays.groupBy("load_day").agg(
        F.sum("rows").alias("transactions"),
        F.min("oldest").alias("oldest_date"),
        F.max("newest").alias("newest_date"),
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(delay) FILTER (WHERE 100 * reached >= {percent} * transactions)"
        )

    delay_counts = delays.select("load_day", "delay", "rows")
    delay_stats = (
        with_running_totals(delay_counts, ["load_day"], ["delay"], reached=col("rows"))
        .join(broadcast(daily_stats), "load_day")
        .groupBy(daily_stats.columns)
        .agg(
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    watermark = F.max("newest_date").over(Window.orderBy("load_day"))
    return delay_stats.select(
        *daily_stats.columns,
        watermark.alias("mark_after"),
        "median_delay",
        "p95_delay",
        "max_delay",
    )


def _high_water_mark_literal(transactions: DataFrame) -> Column:
    [(watermark,)] = high_water_mark(transactions).collect()
    return time_literal(watermark)
