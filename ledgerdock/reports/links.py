"""Graph-based reports: linked account groups and reconstructed posting order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from ledgerdock.functions.banking import signed_amount
from ledgerdock.operators.chains import rank_chains
from ledgerdock.operators.components import component_roots
from ledgerdock.operators.keyed import with_group_aggregates
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.operators.screening import valid_records
from ledgerdock.schemas import ACCOUNTS
from ledgerdock.sources.storage import materialize, temporary_folder

# Only chains longer than this are salted. A typical chain is aggregated in a single bucket.
POSTINGS_PER_SALT = 1000


def linked_account_groups(accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a shared customer or a shared BSB and account number.

    The graph's nodes are customers. An account that only shares its customer adds no edge, so the
    connected components iteration processes only the cross-linked part of the account master.
    """
    spark = accounts.sparkSession
    columns = ["account_id", "customer_id", "bsb", "account_number"]
    with temporary_folder(spark, "account-groups") as temp_dir:
        holdings = (
            accounts.select(columns)
            .union(valid_records(feed, ACCOUNTS).select(columns))
            .distinct()
        )
        holdings = materialize(holdings, f"{temp_dir}/holdings")
        link_keys = holdings.selectExpr(
            "*", "explode(array(array(account_id), array(bsb, account_number))) AS tie"
        )
        aggs = {"low": (F.min, "customer_id"), "highest": (F.max, "customer_id")}
        edges = (
            with_group_aggregates(
                link_keys,
                ["tie"],
                struct(*columns),
                aggs,
                having=col("low") < col("highest"),
            )
            .filter("customer_id > low")
            .selectExpr("customer_id AS high", "low")
        )
        account_nodes = holdings.groupBy("account_id").agg(
            F.min("customer_id").alias("node")
        )
        with_roots = lookup_join(
            account_nodes,
            component_roots(edges, temp_dir),
            "node",
            spread_by="account_id",
        )
        members = materialize(
            with_roots.select("account_id", coalesce("root", "node").alias("root"))
        )
    aggs = {"group_id": (F.min, "account_id"), "group_size": (F.sum, lit(1))}
    return with_group_aggregates(members, ["root"], col("account_id"), aggs).drop(
        "root"
    )


def posting_order_chains(transactions: DataFrame) -> DataFrame:
    """Reconstruct the posting order of transactions from their balances.

    Within an account, one row follows another if its opening balance equals the other's closing balance
    and no other row opens or closes at that balance.
    """
    # The iterations shuffle numeric surrogate keys instead of ids. Materializing keeps the keys stable across them.
    postings = transactions.select(
        "transaction_id",
        "account_id",
        monotonically_increasing_id().alias("node"),
        _to_cents(col("balance_after")).alias("after"),
        _to_cents(col("balance_after") - signed_amount()).alias("before"),
    ).filter("before IS NOT NULL")
    with temporary_folder(transactions.sparkSession, "posting-chains") as temp_dir:
        postings = materialize(postings, f"{temp_dir}/postings")
        ranked = postings.join(
            rank_chains(_build_balance_edges(postings), temp_dir), "node", "left"
        )
        chains = materialize(
            ranked.selectExpr(
                "transaction_id", "account_id", "coalesce(head, node) AS head", "steps"
            )
        )

    # A chain starts at the row with no predecessor or, for a cycle, at its smallest id.
    chain_start = expr(
        "struct(steps IS NOT NULL AS linked, transaction_id, zeroifnull(steps) AS steps)"
    )
    aggs = {"start": (F.min, chain_start), "chain_length": (F.sum, lit(1))}
    return with_group_aggregates(
        chains, ["head"], expr(f"zeroifnull(steps) DIV {POSTINGS_PER_SALT}"), aggs
    ).selectExpr(
        "transaction_id",
        "account_id",
        "start.transaction_id AS chain_id",
        "pmod(zeroifnull(steps) - start.steps, chain_length) + 1 AS position",
        "chain_length",
    )


def _build_balance_edges(postings: DataFrame) -> DataFrame:
    """Link each ``node`` to its ``previous`` posting where their opening and closing balances match uniquely."""
    endpoints_sql = "stack(2, after, node, NULL, before, NULL, node) AS (balance, left_by, taken_by)"
    return (
        postings.selectExpr("account_id", endpoints_sql)
        .groupBy("account_id", "balance")
        .agg(
            count("*").alias("ends"),
            F.max("taken_by").alias("node"),
            F.max("left_by").alias("previous"),
        )
        .filter("ends = 2 AND node <> previous")
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")
