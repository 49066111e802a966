"""Business rule checks on the stored tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.plans.rehearsal import publish_scratch_table
from ledgerdock.reports import conformance, enrichment, mix, profiles
from ledgerdock.sources.data_folder import read_table, read_tables

_STORED_TABLES = ("stored_transactions", "stored_accounts")
_PROFILE_TABLES = ("stored_transactions", "category_profiles")
_ENRICHMENT_TABLES = (*_STORED_TABLES, "branch_codes", "category_profiles")


def id_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored identifiers that don't match their expected format."""
    return DataFrame.union(
        *map(
            conformance.id_format_report,
            read_tables(spark, data_dir, *_STORED_TABLES),
            _STORED_TABLES,
        )
    )


def code_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the coded columns and flag whether it is in the code list."""
    return DataFrame.union(
        *map(mix.code_list_report, read_tables(spark, data_dir, *_STORED_TABLES))
    )


def type_category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose type is inconsistent with their category. Only salary transactions are credits."""
    return conformance.type_category_mismatches(
        read_table(spark, data_dir, "stored_transactions")
    )


def credit_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose credit limit is invalid for their account type."""
    return conformance.credit_limit_violations(
        read_table(spark, data_dir, "stored_accounts")
    )


def description_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose description doesn't match the one derived from their merchant and channel."""
    return conformance.description_mismatches(
        read_table(spark, data_dir, "stored_transactions")
    )


def amount_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative and below-minimum amounts, and the impact of correcting them."""
    return conformance.amount_clamp(read_table(spark, data_dir, "stored_transactions"))


def account_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are inconsistent with the account master."""
    return conformance.account_reference_check(
        *read_tables(spark, data_dir, *_STORED_TABLES)
    )


def channel_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each category's observed channels against its allowed channels."""
    return profiles.channel_conformance(*read_tables(spark, data_dir, *_PROFILE_TABLES))


def merchant_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants booked under a category that doesn't list them."""
    return profiles.merchant_conformance(
        *read_tables(spark, data_dir, *_PROFILE_TABLES)
    )


def nearest_listed_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match names that differ in spelling or case to the closest listed merchant."""
    return profiles.nearest_listed_merchant(
        *read_tables(spark, data_dir, *_PROFILE_TABLES)
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are outliers relative to their category's expected amount."""
    return profiles.amount_outliers(*read_tables(spark, data_dir, *_PROFILE_TABLES))


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return transactions enriched with their account, home state and category checks."""
    enriched_df = enrichment.enriched_transactions(
        *read_tables(spark, data_dir, *_ENRICHMENT_TABLES)
    )
    return publish_scratch_table(enriched_df, "enriched")


def conformance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score conformance across all rules by month and home state."""
    return enrichment.conformance_scorecard(
        *read_tables(spark, data_dir, *_ENRICHMENT_TABLES)
    )
