"""High-water mark filtering and deduplication for incremental transaction loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from ledgerdock.functions.times import EPOCH, time_literal
from ledgerdock.operators.keyed import first_per_new_key, with_duplicate_flags
from ledgerdock.operators.screening import IS_MALFORMED
from ledgerdock.sources.storage import materialize

KEY = "transaction_id"


def high_water_mark(transactions: DataFrame) -> DataFrame:
    """Return one row whose ``mark`` is the latest transaction date across all accounts, defaulting to the epoch."""
    return transactions.agg(
        coalesce(F.max("transaction_date"), time_literal(EPOCH)).alias("mark")
    )


def with_load_outcomes(
    records: DataFrame,
    record_count: int,
    existing_df: DataFrame,
    watermark: Column,
    folder: str | None = None,
) -> DataFrame:
    """Add each validated record's load ``outcome`` and, for duplicates, the retained record's position (``winner``).

    The load inserts exactly the records marked as inserted here, so reports built from this result always
    match the load. The result may read from ``folder``.
    """
    skip_reason = (
        when(expr(IS_MALFORMED), "malformed")
        .when(isnotnull("reasons"), "rejected")
        .when(col("transaction_date") <= watermark, "below_mark")
    )
    classified_df = records.withColumn("refusal", skip_reason)
    duplicate_reason_sql = (
        "CASE WHEN known THEN 'known_id' WHEN winner IS NOT NULL THEN 'repeated' END"
    )
    return with_duplicate_flags(
        classified_df, existing_df, KEY, record_count, folder, among="refusal IS NULL"
    ).selectExpr(
        "* EXCEPT (refusal, known, winner)",
        f"coalesce(refusal, {duplicate_reason_sql}, 'inserted') AS outcome",
        "IF(refusal IS NULL AND NOT known, winner, NULL) AS winner",
    )


def find_missed_late_records(
    valid_df: DataFrame, existing_df: DataFrame, watermark: Column, folder: str
) -> DataFrame:
    """Return the first record for each id that is not already loaded and has no record after the watermark.

    Late records are materialized in ``folder``, which the result reads from. Only their ids are looked up.
    """
    is_late = col("transaction_date") <= watermark
    late_df = materialize(valid_df.filter(is_late), folder)
    return first_per_new_key(
        late_df,
        existing_df.select(KEY).union(valid_df.filter(~is_late).select(KEY)),
        KEY,
        late_df.count(),
    )
