"""Upsert account records into the account master."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerdock.operators.keyed import arrival_order_sql, struct_sql

KEY = "account_id"

# Columns that are updated when the account already exists.
UPDATE_COLUMNS = ("balance", "loaded_at")


def match_accounts(
    master_df: DataFrame,
    source_df: DataFrame,
    first_columns: Sequence[str],
    last_columns: Sequence[str],
) -> DataFrame:
    """Full outer join the master and source, returning one row per account with a ``records`` count and three structs.

    ``stored`` is the master row; ``first`` and ``last`` hold the given columns of the account's first and
    last source record. Each is null if the account is absent from that side. The source is aggregated to one
    row per account before the join, which reuses that partitioning.
    """
    aggregated_df = source_df.groupBy(KEY).agg(
        expr("count(*) AS records"),
        expr(
            f"min_by({struct_sql(first_columns)}, {arrival_order_sql(source_df)}) AS first"
        ),
        expr(
            f"max_by({struct_sql(last_columns)}, {arrival_order_sql(source_df)}) AS last"
        ),
    )
    stored_df = master_df.selectExpr(KEY, f"struct(* EXCEPT ({KEY})) AS stored")
    joined_df = stored_df.join(aggregated_df, KEY, "full")
    return joined_df.selectExpr(
        KEY, "zeroifnull(records) AS records", "stored", "first", "last"
    )


def upsert(
    master_df: DataFrame,
    source_df: DataFrame,
    update_columns: Sequence[str] = UPDATE_COLUMNS,
) -> DataFrame:
    """Return the master with ``source_df`` upserted in arrival order.

    A new account takes its insert-only columns from its first record; ``update_columns`` come from an account's
    last record. Rows also include the ``action``, the ``records`` count and the ``stored`` struct.
    """
    insert_only_columns = [
        name for name in master_df.columns if name != KEY and name not in update_columns
    ]
    column_exprs = {
        KEY: KEY,
        **{
            name: f"IF(stored IS NULL, first.{name}, stored.{name})"
            for name in insert_only_columns
        },
        **{
            name: f"IF(last IS NULL, stored.{name}, last.{name})"
            for name in update_columns
        },
    }
    return match_accounts(
        master_df, source_df, insert_only_columns, update_columns
    ).selectExpr(
        *(f"{column_exprs[name]} AS {name}" for name in master_df.columns),
        "CASE WHEN stored IS NULL THEN 'insert' WHEN last IS NULL THEN 'keep' ELSE 'update' END AS action",
        "records",
        "stored",
    )
