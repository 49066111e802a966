"""Forecast daily transaction counts per channel to detect days with missing data."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regr_r2,
    regr_slope,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from ledgerdock.codes import CODE_LISTS
from ledgerdock.functions.times import day_of, time_literal

LEVEL_WEEKS = 8
TREND_WEEKS = 16
MAX_GROWTH = 0.1
LOW_VOLUME_SHARE = 0.5


def required_time_range(first_day: date, last_day: date) -> tuple[datetime, datetime]:
    """Return the inclusive range of transaction timestamps that ``forecast_daily_volume`` reads."""
    return datetime.combine(
        first_day - timedelta(weeks=TREND_WEEKS), time.min
    ), datetime.combine(last_day, time.max)


def forecast_daily_volume(
    transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return actual and expected row counts per channel and day, training only on data before ``first_day``.

    The forecast is the channel's recent mean for that weekday, extrapolated along its weekly trend. The trend
    is the median of the recent slope, the earlier slope and zero, so a one-off spike or level shift adds none.
    It is also weighted by R-squared and capped.
    """
    counts_df = (
        transactions.filter(
            col("transaction_date").between(
                *map(time_literal, required_time_range(first_day, last_day))
            )
        )
        .groupBy(
            "channel",
            datediff(day_of("transaction_date"), lit(first_day)).alias("offset"),
        )
        .agg(count("*").alias("actual_rows"))
    )
    offsets_df = transactions.sparkSession.range(
        -7 * TREND_WEEKS, (last_day - first_day).days + 1, numPartitions=1
    )
    calendar_df = offsets_df.select(
        explode(lit(list(CODE_LISTS["channel"]))).alias("channel"),
        col("id").cast("int").alias("offset"),
    )
    daily_df = (
        calendar_df.join(counts_df, ["channel", "offset"], "left")
        .fillna(0)
        .selectExpr("*", "floor(offset / 7) AS week")
    )

    channel_window = Window.partitionBy("channel")
    recent_count = when(col("week").between(-LEVEL_WEEKS, -1), col("actual_rows"))
    past_level = when(
        col("week") < 0, avg("actual_rows").over(Window.partitionBy("channel", "week"))
    )
    is_recent = col("week") >= -LEVEL_WEEKS
    slopes = [
        regr_slope("past_level", when(in_period, col("week"))).over(channel_window)
        for in_period in (is_recent, ~is_recent)
    ]
    median_slope = sort_array(array(*slopes, lit(0.0)))[1]
    trend = median_slope * regr_r2("past_level", "week").over(channel_window)
    weeks_ahead = col("week") + (LEVEL_WEEKS + 1) / 2
    growth = zeroifnull(
        try_divide(trend * weeks_ahead, avg(recent_count).over(channel_window))
    )
    weekday_mean = avg(recent_count).over(
        Window.partitionBy("channel", pmod("offset", lit(7)))
    )
    forecast = weekday_mean * (
        1 + greatest(lit(-MAX_GROWTH), least(growth, lit(MAX_GROWTH)))
    )
    return (
        daily_df.repartition("channel")
        .withColumn("past_level", past_level)
        .withColumn("expected_rows", forecast)
        .filter("offset >= 0")
        .select(
            "channel",
            date_add(lit(first_day), "offset").alias("day"),
            "actual_rows",
            "expected_rows",
            (col("actual_rows") < col("expected_rows") * LOW_VOLUME_SHARE).alias(
                "low_volume"
            ),
        )
    )
