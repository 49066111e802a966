"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never increases, and long paths shorten geometrically.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least

from ledgerdock.operators.keyed import with_group_aggregates
from ledgerdock.sources.storage import materialize


def component_roots(edges: DataFrame, folder: str) -> DataFrame:
    """Return each non-root ``node`` with the ``root`` (smallest node) of its connected component.

    Each edge connects a ``high`` node to a smaller ``low`` node. Iterations are materialized under ``folder``,
    which the result reads from.
    """
    edges = materialize(edges.distinct(), f"{folder}/edges")
    for iteration in count():
        observation = Observation()
        updated_df = _small_star(_large_star(edges)).observe(
            observation, count_if("moved").alias("moved")
        )
        edges = materialize(updated_df.drop("moved"), f"{folder}/pass-{iteration}")
        if not observation.get["moved"]:
            return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    aggregates = {"smallest": (F.min, least("node", "neighbour"))}
    return (
        with_group_aggregates(adjacency_df, ["node"], col("neighbour"), aggregates)
        .filter("neighbour > node")
        .selectExpr(
            "neighbour AS high",
            "smallest AS low",
            "smallest <> node AS moved",
            "node AS via",
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    return (
        with_group_aggregates(edges, ["high"], col("via"), {"smallest": (F.min, "low")})
        .selectExpr(
            "IF(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low <> smallest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
