"""Statistical models and sketch-based estimates over a data folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from ledgerdock.functions.times import time_literal
from ledgerdock.models import amounts, categories, oddness, volume
from ledgerdock.operators import bloom
from ledgerdock.operators.quality import ANY_VIOLATION_SQL, with_rule_flags
from ledgerdock.operators.screening import validate_records, cast_records
from ledgerdock.operators.sizes import repartition_small_scan
from ledgerdock.plans.rehearsal import (
    RUN_TIME,
    publish_scratch_table,
    read_feed,
    read_repartitioned_feed,
)
from ledgerdock.reports import sketches
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.data_folder import (
    read_table,
    read_tables,
    read_transactions_for_period,
)


def fit_amount_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each category's amount mean and standard deviation on historical data and return the published profiles."""
    profiles_df = amounts.fit_amount_profiles(
        read_table(spark, data_dir, "stored_transactions")
    )
    return publish_scratch_table(profiles_df, "amount-profiles")


def predict_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a category model, then use the saved model to predict a category for each valid feed record."""
    model_df = categories.train_category_model(
        *read_tables(spark, data_dir, "stored_transactions", "category_profiles")
    )
    validated_df = validate_records(
        read_feed(spark, data_dir, TRANSACTIONS), TRANSACTIONS
    )
    return (
        categories.predict_categories(
            validated_df, publish_scratch_table(model_df, "category-model")
        )
        .filter("reasons IS NULL")
        .selectExpr(
            "record_no",
            "merchant_category AS given_category",
            "predicted_category",
            "confidence",
        )
    )


def expected_daily_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 6, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Compare actual and forecast transaction counts per channel and day, flagging days that look incomplete."""
    transactions_df = read_transactions_for_period(
        spark, data_dir, *volume.required_time_range(first_day, last_day)
    )
    return volume.forecast_daily_volume(transactions_df, first_day, last_day)


def unusual_record_scores(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rank feed records by anomaly score against historical data, starting with those that pass every static rule."""
    history_df = repartition_small_scan(
        read_table(spark, data_dir, "stored_transactions"), TRANSACTIONS.key
    )
    model_df = publish_scratch_table(
        oddness.train_anomaly_model(history_df), "trait-model"
    )
    validated_df = validate_records(
        read_repartitioned_feed(spark, data_dir, TRANSACTIONS), TRANSACTIONS
    )
    flagged_df = with_rule_flags(validated_df, time_literal(run_time))
    return oddness.rank_by_anomaly_score(
        flagged_df,
        model_df,
        already_caught=f"reasons IS NOT NULL OR {ANY_VIOLATION_SQL}",
    )


def approx_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of duplicate transaction ids, per batch and cumulatively."""
    return sketches.approx_duplicate_ids(read_feed(spark, data_dir, TRANSACTIONS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category."""
    return sketches.approx_amount_quantiles(
        read_table(spark, data_dir, "stored_transactions")
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day, then use the sketches to estimate daily, weekly and monthly active accounts."""
    daily_sketches_df = sketches.daily_account_sketches(
        read_table(spark, data_dir, "stored_transactions")
    )
    return sketches.active_accounts(
        publish_scratch_table(daily_sketches_df, "account-sketches")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's hot keys: its most frequent accounts, branches and merchants."""
    return sketches.approx_hot_keys(read_feed(spark, data_dir, TRANSACTIONS))


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Bloom filter of the stored ids, then use only the filter to flag feed ids that may already exist."""
    key = TRANSACTIONS.key
    bloom_filter_df = publish_scratch_table(
        bloom.build_filter(read_table(spark, data_dir, "stored_transactions"), key),
        "id-filter",
    )
    feed_df = cast_records(
        read_feed(spark, data_dir, TRANSACTIONS), TRANSACTIONS
    ).filter(isnotnull(key))
    id_counts_df = feed_df.groupBy(key).agg(count("*").alias("records"))
    return bloom.with_membership(id_counts_df, key, bloom_filter_df, "maybe_stored")
