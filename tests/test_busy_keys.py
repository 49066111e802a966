"""Test operators against native Spark on skewed synthetic data, where one hot key holds a third of the rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id, struct

from ledgerdock.operators import lookups
from ledgerdock.operators.keyed import with_duplicate_flags, with_group_aggregates
from ledgerdock.operators.lookups import (
    lookup_join,
    bloom_prefilter,
    sparse_lookup_join,
)
from ledgerdock.operators.ordered import with_previous_row, with_running_totals
from tests.rows import assert_same_rows, collect_rows

ROWS = 12_000


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Build skewed rows. Hot key rows tie on ``moment`` (except one null); only IDs below 500 have an ``opening``."""
    return spark.range(ROWS, numPartitions=5).selectExpr(
        "nullif(id, -1) AS id",
        "IF(id % 3 = 0, 'busy', string(id % 1001)) AS key",
        "CASE WHEN id = 0 THEN NULL WHEN id % 3 = 0 THEN 7 ELSE hash(id) % 50 END AS moment",
        "IF(id % 7 = 0, NULL, id % 11 - 5) AS value",
        "IF(id < 500, id + 100, NULL) AS opening",
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    counts = (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .group_by("task")
        .aggregate([("id", "count")])
    )
    return max(counts["id_count"].to_pylist()) / ROWS


def test_running_totals_match_native_window(rows, as_if_large):
    window = (
        Window.partitionBy("key")
        .orderBy("moment", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = rows.withColumns(
        {"total": F.sum("value").over(window), "opened": F.sum("opening").over(window)}
    )

    actual = with_running_totals(
        rows, ["key"], ["moment", "id"], total=col("value"), opened=col("opening")
    )

    assert_same_rows(actual, collect_rows(expected))
    assert max_partition_share(actual) < 1 / 3 < max_partition_share(expected)


def test_previous_row_matches_native_lag(rows, as_if_large):
    window = Window.partitionBy("key").orderBy("moment", "id")
    expected = rows.withColumn("previous", lag(struct("id", "value")).over(window))

    actual = with_previous_row(rows, ["key"], ["moment", "id"], ["id", "value"])

    assert_same_rows(actual, collect_rows(expected))
    assert max_partition_share(actual) < 1 / 3


def test_plan_contains_each_range_boundary_at_most_twice(spark, capsys):
    labels_df = spark.range(ROWS).selectExpr(
        "id", "0 AS key", "format_string('label-%05d', id) AS label"
    )

    ranked_df = with_running_totals(labels_df, ["key"], ["label"], rank=lit(1))

    ranked_df.explain("formatted")
    boundary_counts = Counter(re.findall(r"label-\d{5}", capsys.readouterr().out))
    assert len(boundary_counts) > 16 and max(boundary_counts.values()) <= 2
    assert sorted((row["id"], row["rank"]) for row in collect_rows(ranked_df)) == [
        (n, n + 1) for n in range(ROWS)
    ]


def test_group_aggregates_match_native_window(rows, as_if_large):
    actual = with_group_aggregates(
        rows, ["key"], col("id"), {"total": (F.sum, "value")}
    )

    assert_same_rows(
        actual,
        collect_rows(
            rows.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
        ),
    )
    assert max_partition_share(actual) < 0.2


@pytest.mark.parametrize("busy_key", ["busy", None])
def test_salted_lookup_matches_native_join(spark, rows, as_if_large, busy_key):
    rows = rows.replace("busy", busy_key, "key")
    lookup_df = spark.range(700).selectExpr(
        "IF(id = 0, 'busy', string(id)) AS key", "id AS found"
    )

    actual = lookup_join(rows, lookup_df, "key", spread_by="id")

    assert_same_rows(actual, collect_rows(rows.join(lookup_df, "key", "left")))
    assert max_partition_share(actual) < 0.2


def test_sparse_lookup_matches_native_join(spark, rows, as_if_large):
    lookup_df = spark.range(20).selectExpr(
        "IF(id = 0, 'busy', string(id)) AS key", "id AS found"
    )

    actual = sparse_lookup_join(rows, lookup_df, "key", spread_by="id", max_rows=20)

    assert_same_rows(actual, collect_rows(rows.join(lookup_df, "key", "left")))
    assert max_partition_share(actual) < 0.2


@pytest.mark.parametrize("most_rows, most_bytes", [(ROWS, 0), (0, 2**20), (0, 0)])
def test_duplicate_flags_match_native_window_for_each_join_strategy(
    spark, rows, monkeypatch, most_rows, most_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", most_rows)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", most_bytes)
    records_df = rows.selectExpr(
        "id AS record_no", "IF(id % 3 = 1, concat('only ', id), key) AS key"
    )
    existing_keys_df = spark.range(4).selectExpr(
        "array('5', '5', 'only 4', 'never sent')[id] AS key"
    )
    first_expr = "min(struct(record_no)) OVER (PARTITION BY key)"
    expected = records_df.selectExpr(
        "*", "key IN ('5', 'only 4') AS known", f"{first_expr} AS first"
    ).selectExpr(
        "* EXCEPT (first)", "IF(first.record_no < record_no, first, NULL) AS winner"
    )

    assert_same_rows(
        with_duplicate_flags(records_df, existing_keys_df, "key", ROWS),
        collect_rows(expected),
    )


@pytest.mark.parametrize(
    "hashes, blocks, most_extra",
    [(1000, 0, 0), (0, 1000, 0.01), (0, 16, 0.4), (0, 2, 1)],
)
def test_bloom_prefilter_has_no_false_negatives(
    spark, monkeypatch, hashes, blocks, most_extra
):
    monkeypatch.setattr(lookups, "BROADCAST_HASHES", hashes)
    monkeypatch.setattr(lookups, "BROADCAST_BLOCKS", blocks)
    history_df = spark.range(ROWS).selectExpr("id", "md5(string(id)) AS key")

    candidate_ids = [
        row.id
        for row in bloom_prefilter(
            history_df, history_df.filter("id < 900"), "key", 900
        ).collect()
    ]

    assert len(candidate_ids) == len(set(candidate_ids)) <= 900 + most_extra * ROWS
    assert set(candidate_ids) >= set(range(900))
