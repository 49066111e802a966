"""Approximate aggregations using fixed-size sketches, for when an exact result would shuffle every row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from ledgerdock.functions.lists import explode_rows
from ledgerdock.functions.times import day_of
from ledgerdock.operators.screening import cast_records
from ledgerdock.operators.sizes import coalesce_for_sketching
from ledgerdock.schemas import MONEY, TRANSACTIONS

# HyperLogLog sizes as powers of two. Their standard errors are 0.15% and 0.6%.
ID_SKETCH_BITS = 19
ACCOUNT_SKETCH_BITS = 15

PERCENTILES = (1, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 5_000

# With this many counters, the count error is below 0.1% of the total records.
HOT_KEY_COLUMNS = ("account_id", "bsb", "merchant_name")
HOT_KEY_COUNTERS = 5_000
HOT_KEY_SHARE = 0.0075


def approx_duplicate_ids(feed: DataFrame) -> DataFrame:
    """Estimate distinct and duplicate transaction id counts, per batch and cumulatively."""
    per_batch = (
        cast_records(coalesce_for_sketching(feed), TRANSACTIONS)
        .groupBy("batch_date")
        .agg(
            count("transaction_id").alias("rows"),
            hll_sketch_agg("transaction_id", ID_SKETCH_BITS).alias("ids"),
        )
    )

    def build_metrics(
        count_column: str, sketch_column: str, suffix: str
    ) -> list[Column]:
        distinct_count = least(hll_sketch_estimate(sketch_column), col(count_column))
        return [
            col(count_column).alias(f"id_rows{suffix}"),
            distinct_count.alias(f"distinct_ids{suffix}"),
            (col(count_column) - distinct_count).alias(f"duplicates{suffix}"),
        ]

    # The unpartitioned window is safe because there is only one sketch per batch date.
    running_window = Window.orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_aggs = {
        "all_rows": F.sum("rows").over(running_window),
        "all_ids": hll_union_agg("ids").over(running_window),
    }
    return per_batch.withColumns(running_aggs).select(
        "batch_date",
        *build_metrics("rows", "ids", ""),
        *build_metrics("all_rows", "all_ids", "_to_date"),
    )


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount percentiles per category. Each result is an observed amount, never interpolated."""
    cents = (col("amount") * 100).cast("bigint")
    by_category = coalesce_for_sketching(transactions).groupBy("merchant_category")
    quantiles = by_category.agg(
        count("*").alias("transactions"),
        percentile_approx(
            cents, [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    per_percentile = explode(
        map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    ).alias("percentile", "cents")
    return quantiles.select("*", per_percentile).select(
        "merchant_category",
        "percentile",
        "transactions",
        expr("cents * 0.01").cast(MONEY).alias("amount"),
    )


def daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Return each day's transaction count and an HLL sketch of its accounts that can be stored and merged."""
    # Hash the ids first: the sketch ignores empty strings, which count as ids here.
    return transactions.groupBy(day_of("transaction_date").alias("day")).agg(
        count("*").alias("transactions"),
        hll_sketch_agg(xxhash64("account_id"), ACCOUNT_SKETCH_BITS).alias("accounts"),
    )


def active_accounts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per day, week and month using only the daily sketches."""
    period_starts = {
        "day": "day",
        "week": "trunc(day, 'week')",
        "month": "trunc(day, 'month')",
    }
    periods = explode_rows(
        {"period": f"'{period}'", "period_start": start}
        for period, start in period_starts.items()
    )
    return (
        daily_sketches.select(periods, "transactions", "accounts")
        .groupBy("period", "period_start")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def approx_hot_keys(feed: DataFrame) -> DataFrame:
    """Find a feed's hot account, branch and merchant keys: all with at least 1% of rows, and none below 0.5%."""
    top_k = int(1 / HOT_KEY_SHARE) * 2
    per_column = explode_rows(
        {
            "column_name": f"'{name}'",
            "frequent": f"approx_top_k({name}, {top_k}, {HOT_KEY_COUNTERS}) FILTER (WHERE {name} <> '')",
            "total_rows": f"count({name})",
        }
        for name in HOT_KEY_COLUMNS
    )
    return (
        cast_records(coalesce_for_sketching(feed), TRANSACTIONS)
        .select(per_column)
        .select(
            "column_name",
            inline("frequent").alias("value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= col("total_rows") * HOT_KEY_SHARE)
    )
