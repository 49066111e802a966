"""Conformance checks of stored transactions against their merchant category profiles."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    stddev_samp,
    struct,
    translate,
    trim,
    when,
)

from ledgerdock.functions.banking import is_below_min_amount, sum_amounts
from ledgerdock.functions.lists import is_in_array
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.operators.similar_text import find_fuzzy_matches
from ledgerdock.sources.storage import materialize

CATEGORY = "merchant_category"


def channel_conformance(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report each observed category and channel pair, and whether the category allows the channel."""
    observed = transactions.groupBy(CATEGORY, "channel").agg(
        count("*").alias("transactions"),
        count_distinct("account_id").alias("accounts"),
        sum_amounts("amount").alias("amount_total"),
    )
    status = (
        when(isnull(CATEGORY) | isnull("channel"), "unchecked")
        .when(isnull("channels"), "unknown_category")
        .when(is_in_array("channel", "channels"), "allowed")
        .otherwise("not_allowed")
    )
    return lookup_join(observed, profiles, CATEGORY, spread_by="channel").select(
        CATEGORY,
        "channel",
        status.alias("verdict"),
        "transactions",
        "accounts",
        "amount_total",
    )


def merchant_conformance(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find merchants booked under a category that doesn't list them, with the category that does, if any."""
    listed = _listed_merchants(profiles)
    expected_categories = listed.groupBy("merchant_name").agg(
        F.min(CATEGORY).alias("listed_under")
    )
    observed = (
        transactions.dropna(subset=[CATEGORY, "merchant_name"])
        .groupBy(CATEGORY, "merchant_name")
        .agg(
            count("*").alias("transactions"),
            F.min("transaction_date").alias("first_seen"),
            F.max("transaction_date").alias("last_seen"),
        )
    )
    issue_type = (
        when(isnull("merchants"), "unknown_category")
        .when(isnotnull("listed_under"), "wrong_category")
        .otherwise("unknown_merchant")
    )
    return (
        lookup_join(observed, profiles, CATEGORY, spread_by="merchant_name")
        .filter(isnull("merchants") | ~is_in_array("merchant_name", "merchants"))
        .join(expected_categories, "merchant_name", "left")
        .withColumn("problem", issue_type)
        .select(
            CATEGORY,
            "merchant_name",
            "problem",
            "listed_under",
            "transactions",
            "first_seen",
            "last_seen",
        )
    )


def nearest_listed_merchant(
    transactions: DataFrame, profiles: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match each unlisted merchant name to the closest listed name within ``max_distance`` edits.

    Matching ignores ASCII case and leading or trailing spaces.
    """
    listed = _listed_merchants(profiles)
    unlisted = materialize(
        transactions.filter("merchant_name IS NOT NULL")
        .groupBy("merchant_name")
        .agg(count("*").alias("transactions"))
        .join(listed, "merchant_name", "left_anti")
        .withColumn("probe", _normalize_name("merchant_name"))
    )
    candidates = listed.select(
        col("merchant_name").alias("suggested_name"),
        _normalize_name("merchant_name").alias("entry"),
    )
    best_matches = (
        find_fuzzy_matches(unlisted, candidates, max_distance)
        .join(candidates, "entry")
        .groupBy("probe")
        .agg(F.min(struct("distance", "suggested_name")).alias("nearest"))
    )
    return unlisted.join(best_matches, "probe", "left").select(
        "merchant_name", "nearest.suggested_name", "nearest.distance", "transactions"
    )


def amount_profile(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each category's observed amount statistics with its expected mean and standard deviation."""
    amount = col("amount").cast("double")
    observed = transactions.groupBy(CATEGORY).agg(
        count("*").alias("transactions"),
        (F.sum("amount").cast("double") / count("*")).alias("mean_amount"),
        stddev_samp(amount).alias("stddev_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        count_if(is_below_min_amount()).alias("below_floor"),
    )
    expected = profiles.selectExpr(
        CATEGORY, "avg_amount AS expected_mean", "std_dev AS expected_stddev"
    )
    return observed.join(expected, CATEGORY, "left")


def amount_outliers(
    transactions: DataFrame, profiles: DataFrame, z_threshold: int = 4
) -> DataFrame:
    """Return transactions more than ``z_threshold`` standard deviations from their category profile's mean."""
    deviation = col("amount") - col("avg_amount")
    return (
        lookup_join(
            transactions,
            profiles.filter("std_dev > 0"),
            CATEGORY,
            spread_by="transaction_id",
            how="inner",
        )
        .filter(F.abs(deviation) > col("std_dev") * z_threshold)
        .select(
            "transaction_id",
            "account_id",
            CATEGORY,
            "amount",
            col("avg_amount").alias("expected_mean"),
            (deviation.cast("double") / col("std_dev").cast("double")).alias(
                "deviations"
            ),
        )
    )


def _listed_merchants(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        CATEGORY, explode("merchants").alias("merchant_name")
    ).filter("merchant_name IS NOT NULL")


def _normalize_name(column: str) -> Column:
    return translate(trim(column), ascii_uppercase, ascii_lowercase)
