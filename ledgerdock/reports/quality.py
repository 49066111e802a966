"""Data quality reports on raw source records before loading."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr

from ledgerdock.functions.lists import (
    concat_matching_labels,
    explode_rows,
    explode_rows_where,
)
from ledgerdock.functions.times import batch_run_time, time_literal
from ledgerdock.functions.values import is_missing_sql, try_cast_sql
from ledgerdock.operators.keyed import arrival_order_sql
from ledgerdock.operators.lookups import bloom_prefilter, sparse_lookup_join
from ledgerdock.operators.quality import (
    DUPLICATE_RULE,
    LOGGED_RULES,
    DEDUP_KEY_SQL,
    RULES,
    count_violations,
    summarize_issues,
    with_rule_flags,
)
from ledgerdock.operators.screening import (
    build_constraints,
    missing,
    raw,
    cast_records,
    unreadable,
)
from ledgerdock.schemas import TEXT, TRANSACTIONS, Entity
from ledgerdock.sources.frames import create_small_dataframe
from ledgerdock.sources.storage import materialize

KEY = TRANSACTIONS.key


def quality_report(feed: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per quality rule with the number of transaction records that violate it."""
    counts = count_violations(cast_records(feed, TRANSACTIONS), time_literal(run_time))
    per_rule = explode_rows(
        {"rule_no": str(rule_no), "rule": f"'{rule.name}'", "violations": rule.name}
        for rule_no, rule in enumerate(RULES, start=1)
    )
    return counts.select(per_rule, "total_rows")


def quality_issues_by_batch(feed: DataFrame) -> DataFrame:
    """Return each batch's issue text and status, evaluated independently as of its own run time."""
    return summarize_issues(
        cast_records(feed, TRANSACTIONS), batch_run_time(), ["batch_date"]
    )


def issue_spikes(
    feed: DataFrame,
    ingest_runs: DataFrame,
    lookback_runs: int = 30,
    percentile: float = 0.9,
) -> DataFrame:
    """Compare each batch's violations per rule with ``usual_high``, a percentile of the preceding runs' counts.

    Every run logs some warning, so status alone can't identify an anomalous batch. Historical counts are
    parsed from the audit log's issue lines, and a rule without a line counts as zero. Using a percentile
    prevents a single outlier run from masking later spikes.
    """
    counts = count_violations(
        cast_records(feed, TRANSACTIONS), batch_run_time(), ["batch_date"]
    )
    batch_violations = explode_rows(
        {"rule": f"'{rule.name}'", "violations": rule.name} for rule in LOGGED_RULES
    )
    patterns = {
        rule.name: rule.issue_line.replace("%d", "([0-9]+)") for rule in LOGGED_RULES
    }
    logged_violations = explode_rows(
        {
            "rule": f"'{name}'",
            "logged": f"try_cast(regexp_extract(quality_issues, '(?md)^{pattern}$') AS bigint)",
        }
        for name, pattern in patterns.items()
    )
    # Both sides are aggregated to one row per day or run, so each rule's window partition is small.
    batches = counts.select(
        col("batch_date").alias("day"), "total_rows", batch_violations
    )
    runs = ingest_runs.select(
        col("run_date").alias("day"), "run_id", logged_violations
    ).fillna({"logged": 0})
    rule_window = Window.partitionBy("rule").orderBy("day", "run_id")
    lookback_sql = f"OVER (PARTITION BY rule ORDER BY runs_before RANGE BETWEEN {lookback_runs} PRECEDING AND 1 PRECEDING)"
    return (
        batches.unionByName(runs, allowMissingColumns=True)
        .withColumn(
            "runs_before",
            count("run_id").over(
                rule_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "usual_high",
            expr(
                f"round(zeroifnull(percentile(logged, {percentile}) {lookback_sql}), 2)"
            ),
        )
        .filter("violations IS NOT NULL")
        .selectExpr(
            "day AS batch_date", "rule", "violations", "total_rows", "usual_high"
        )
        .withColumn("is_spike", expr("violations > usual_high"))
    )


def quality_violations(feed: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per record and violated rule, with the offending raw value."""
    records = cast_records(feed, TRANSACTIONS).withColumn("id", expr(DEDUP_KEY_SQL))
    arrival_order = arrival_order_sql(records)
    first_arrivals = records.groupBy("id").agg(
        expr(f"min({arrival_order}) AS first"), expr("count(*) AS records")
    )
    duplicate_ids = first_arrivals.filter("records > 1").drop("records")
    flagged = with_rule_flags(
        sparse_lookup_join(records, duplicate_ids, "id", spread_by="record_no"),
        time_literal(run_time),
    )
    per_rule = explode_rows_where(
        (rule.name, {"rule": f"'{rule.name}'", "raw_value": raw(rule.column)})
        for rule in RULES
    )
    return (
        flagged.withColumn(DUPLICATE_RULE, expr(f"{arrival_order} <> first"))
        .select("record_no", KEY, per_rule)
        .select("record_no", "rule", KEY, "raw_value")
    )


def duplicate_id_conflicts(feed: DataFrame) -> DataFrame:
    """Report the number of distinct versions of each duplicate id and the columns in which they differ.

    Duplicates are identified first, using only the id column, so only their records are cast and shuffled.
    """
    with_id = feed.filter(f"NOT {is_missing_sql(KEY)}")
    duplicate_ids = materialize(
        with_id.groupBy(KEY, "batch_date")
        .agg(expr("count(*) AS records"), expr("min(record_no) AS record_no"))
        .groupBy(KEY)
        .agg(
            expr("sum(records) AS records"),
            expr("count(*) AS batches"),
            expr("min_by(record_no, batch_date) AS first_record_no"),
        )
        .filter("records > 1")
    )
    non_key_columns = [name for name in TRANSACTIONS.source_columns if name != KEY]
    conflict_checks = {
        name: f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in non_key_columns
    }
    versions = (
        cast_records(
            bloom_prefilter(with_id, duplicate_ids, KEY, duplicate_ids.count()),
            TRANSACTIONS,
        )
        .selectExpr(*TRANSACTIONS.source_columns)
        .distinct()
        .groupBy(KEY)
        .agg(
            count("*").alias("versions"),
            concat_matching_labels(conflict_checks).alias("differing_columns"),
        )
    )
    return duplicate_ids.join(versions, KEY)


def typed_feed(feed: DataFrame, entity: Entity) -> DataFrame:
    """Cast every record, valid or not, and count its missing and unparseable values."""
    parsed_columns = [
        field.name for field in entity.source_fields if field.data_type != TEXT
    ]
    return cast_records(feed, entity).selectExpr(
        *feed.columns,
        " + ".join(f"int{missing(name)}" for name in entity.source_columns)
        + " AS missing_values",
        " + ".join(f"int{unreadable(name)}" for name in parsed_columns)
        + " AS unreadable_values",
    )


def constraint_summary(feed: DataFrame, entity: Entity) -> DataFrame:
    """Count a feed's violations of each not-null, length, type and key constraint of its target table."""
    per_check = explode_rows(
        {
            "column_name": f"'{check.column}'",
            "check_name": f"'{check.name}'",
            "violations": f"count_if({check.broken})",
        }
        for check in build_constraints(entity)
    )
    # Check uniqueness in a separate pass so that only the key column is shuffled.
    key_check = feed.selectExpr(f"{try_cast_sql(entity.key, TEXT)} AS id").selectExpr(
        f"'{entity.key}'", "'unique'", "count(id) - count(DISTINCT id)", "count(*)"
    )
    checks = feed.select(per_check, count("*").alias("total_rows")).union(key_check)
    return checks.selectExpr(f"'{entity.name}' AS entity", "*")


def column_profile(feed: DataFrame, entity: Entity) -> DataFrame:
    """Profile each raw column: nulls, null markers, and the count, cardinality, lengths and mode of other values."""
    value_counts = (
        feed.unpivot([], entity.source_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
        .withColumn("real", expr(try_cast_sql("value", TEXT)))
    )
    metrics = (
        "zeroifnull(sum(rows) FILTER (WHERE value IS NULL)) AS null_rows",
        "zeroifnull(sum(rows) FILTER (WHERE value IS NOT NULL AND real IS NULL)) AS marker_rows",
        "zeroifnull(sum(rows) FILTER (WHERE real IS NOT NULL)) AS value_rows",
        "count(real) AS distinct_values",
        "min(length(real)) AS min_length",
        "max(length(real)) AS max_length",
        "min_by(real, struct(-rows, real)) FILTER (WHERE real IS NOT NULL) AS top_value",
        "zeroifnull(max(rows) FILTER (WHERE real IS NOT NULL)) AS top_rows",
    )
    # A placeholder row with a null count keeps each column in the report when the feed is empty.
    placeholder_rows = ({"column_name": name} for name in entity.source_columns)
    placeholders = create_small_dataframe(
        feed.sparkSession, placeholder_rows, "column_name string"
    )
    per_column = value_counts.unionByName(
        placeholders, allowMissingColumns=True
    ).groupBy("column_name")
    return per_column.agg(*map(expr, metrics)).selectExpr(
        f"'{entity.name}' AS entity", "*"
    )
