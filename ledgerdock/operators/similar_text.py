"""Fuzzy join of strings by edit distance, without comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one segment intact, shifted by at most k
positions (Li et al., "Pass-Join", 2011). An equi-join on segments therefore misses no match.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, levenshtein, lit


def find_fuzzy_matches(
    probes_df: DataFrame, entries_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return distinct ``probe`` and ``entry`` pairs whose edit ``distance`` is at most ``max_distance``."""
    offsets_sql = f"explode(sequence(-{max_distance}, {max_distance}))"
    index_df = entries_df.selectExpr(
        "entry", "length(entry) AS size", "0 AS shift"
    ).distinct()
    expanded_probes_df = (
        probes_df.selectExpr("probe", f"{offsets_sql} AS growth")
        .selectExpr(
            "probe", "length(probe) + growth AS size", f"{offsets_sql} AS shift"
        )
        .filter("size >= 0")
    )
    return (
        _extract_segments(expanded_probes_df, "probe", max_distance + 1)
        .join(
            _extract_segments(index_df, "entry", max_distance + 1),
            ["size", "piece_no", "piece"],
        )
        .select("probe", "entry", levenshtein("probe", "entry").alias("distance"))
        .filter(col("distance") <= max_distance)
        .distinct()
    )


def _extract_segments(df: DataFrame, column: str, num_segments: int) -> DataFrame:
    """Extract substrings at the segment positions of a string of length ``size``, offset by ``shift``."""
    start = f"piece_no * size DIV {num_segments}"
    end = f"(piece_no + 1) * size DIV {num_segments}"
    return df.withColumn(
        "piece_no", explode(lit(list(range(num_segments))))
    ).selectExpr(
        column,
        "size",
        "piece_no",
        f"substr({column}, int({start}) + shift + 1, int({end} - {start})) AS piece",
    )
