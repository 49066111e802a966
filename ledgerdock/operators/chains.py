"""Distributed list ranking by pointer jumping."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr

from ledgerdock.sources.storage import materialize


def rank_chains(links: DataFrame, folder: str) -> DataFrame:
    """For each ``(node, previous)`` link, return the ``head`` of the node's chain and its distance in ``steps``.

    Nodes must be unique within each column. A head is a node with no predecessor, or the smallest node of a
    cycle. Each iteration doubles the pointer distance, so a chain of n nodes takes about log2(n) iterations.
    No two nodes share a target, so long chains create no hot keys, and resolved nodes drop out of later
    iterations. Iterations are materialized under ``folder``, which the result reads from.
    """
    # An unresolved node has visited ``span`` nodes, from itself back to ``target`` (exclusive). Its
    # ``head`` is the smallest of them, at distance ``steps``. A resolved node has a null target.
    state_df = links.selectExpr(
        "node", "previous AS target", "node AS head", "0L AS steps"
    )
    state_df = materialize(state_df, f"{folder}/links")
    resolved_dfs, span, has_unresolved = [], 1, True
    while has_unresolved:
        observation = Observation()
        next_state_df = _jump_pointers(state_df, span).observe(
            observation, count("target").alias("unsettled")
        )
        state_df = materialize(next_state_df, f"{folder}/span-{span}")
        resolved_dfs.append(
            state_df.filter("advanced AND target IS NULL").select(
                "node", "head", "steps"
            )
        )
        span = 2 * span
        has_unresolved = observation.get["unsettled"] > 0
    return reduce(DataFrame.union, resolved_dfs)


def _jump_pointers(state_df: DataFrame, span: int) -> DataFrame:
    """Merge each unresolved node's state with its target's, retaining resolved targets for one more iteration."""
    unresolved_df = state_df.filter("target IS NOT NULL")
    joined_df = unresolved_df.alias("near").join(
        state_df.alias("far"), expr("near.target = far.node"), "left"
    )
    # If both spans have the same head, together they cover an entire cycle.
    next_state_sql = f"""
        CASE
            WHEN far.node IS NULL THEN named_struct('target', NULL, 'head', near.target, 'steps', {span}L)
            WHEN far.head = near.head THEN named_struct('target', NULL, 'head', near.head, 'steps', near.steps)
            WHEN far.target IS NULL OR far.head < near.head
                THEN named_struct('target', far.target, 'head', far.head, 'steps', far.steps + {span}L)
            ELSE named_struct('target', far.target, 'head', near.head, 'steps', near.steps)
        END"""
    output_rows_sql = """
        stack(2,
            near.node, view.target, view.head, view.steps, true,
            IF(far.target IS NULL, far.node, NULL), far.target, far.head, far.steps, false
        ) AS (node, target, head, steps, advanced)"""
    return (
        joined_df.withColumn("view", expr(next_state_sql))
        .selectExpr(output_rows_sql)
        .filter("node IS NOT NULL")
    )
