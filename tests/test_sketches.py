"""Check that sketch estimates match exact counts within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, md5

from ledgerdock.operators import bloom
from ledgerdock.plans import estimates
from ledgerdock.reports import sketches
from ledgerdock.schemas import TRANSACTIONS
from tests import brute_force
from tests.rows import collect_rows, table_rows


def read_typed_feed(data_dir: str) -> list[dict]:
    return [
        record | brute_force.cast_record(record, TRANSACTIONS)
        for record in table_rows(data_dir, "transaction_feed")
    ]


def generate_synthetic_feed(spark, num_rows: int, **column_exprs: str):
    """Generate a large synthetic feed whose columns are SQL expressions over the record's ``id``."""
    select_exprs = (
        f"string({column_exprs.get(name, 'NULL')}) AS {name}"
        for name in TRANSACTIONS.source_columns
    )
    return spark.range(num_rows).selectExpr(
        "id AS record_no", "DATE '2024-11-01' AS batch_date", *select_exprs
    )


def test_duplicate_id_estimates(spark, data_dir):
    feed = read_typed_feed(data_dir)
    days = collect_rows(estimates.approx_duplicate_ids(spark, data_dir))
    assert sorted(day["batch_date"] for day in days) == sorted(
        {record["batch_date"] for record in feed}
    )
    for day in days:
        for suffix, in_period in (
            ("", day["batch_date"].__eq__),
            ("_to_date", day["batch_date"].__ge__),
        ):
            ids = [
                r["transaction_id"]
                for r in feed
                if r["transaction_id"] and in_period(r["batch_date"])
            ]
            assert (
                day[f"id_rows{suffix}"]
                == len(ids)
                == day[f"distinct_ids{suffix}"] + day[f"duplicates{suffix}"]
            )
            assert day[f"distinct_ids{suffix}"] == pytest.approx(
                len(set(ids)), rel=0.01, abs=2
            )
            assert day[f"duplicates{suffix}"] >= 0


def test_duplicate_id_estimate_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    day = sketches.approx_duplicate_ids(
        generate_synthetic_feed(spark, 3_000_000, transaction_id="id DIV 2")
    ).first()
    assert day.distinct_ids == pytest.approx(1_500_000, rel=0.01)
    assert day.distinct_ids_to_date == pytest.approx(1_500_000, rel=0.01)


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for row in table_rows(data_dir, "stored_transactions"):
        amounts[row["merchant_category"]].append(row["amount"])
    quantiles = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert Counter(row["percentile"] for row in quantiles) == Counter(
        [1, 25, 50, 75, 95, 99] * len(amounts)
    )
    for row in quantiles:
        values, probability = amounts[row["merchant_category"]], row["percentile"] / 100
        assert row["transactions"] == len(values) and row["amount"] in values
        assert (
            sum(value < row["amount"] for value in values)
            <= (probability + 0.001) * len(values) + 1
        )
        assert (
            sum(value <= row["amount"] for value in values)
            >= (probability - 0.001) * len(values) - 1
        )


def test_active_accounts(spark, data_dir):
    accounts_by_period = defaultdict(list)
    for row in table_rows(data_dir, "stored_transactions"):
        day = row["transaction_date"].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("month", day.replace(day=1)),
        ):
            accounts_by_period[period].append(row["account_id"])
    periods = collect_rows(estimates.approx_active_accounts(spark, data_dir))
    assert len(periods) == len(accounts_by_period)
    for row in periods:
        accounts = accounts_by_period[row["period"], row["period_start"]]
        assert row["transactions"] == len(accounts)
        assert row["active_accounts"] == pytest.approx(
            len(set(accounts)), rel=0.05, abs=2
        )


def test_hot_keys(spark, data_dir):
    feed = read_typed_feed(data_dir)
    reported = collect_rows(estimates.approx_hot_keys(spark, data_dir))
    for column in ("account_id", "bsb", "merchant_name"):
        counts = Counter(record[column] for record in feed if record[column])
        hot_keys = {
            row["value"]: row for row in reported if row["column_name"] == column
        }
        assert hot_keys.keys() >= {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        }
        for value, row in hot_keys.items():
            assert (
                row["total_rows"] == counts.total()
                and counts[value] >= 0.005 * counts.total()
            )
            assert abs(row["estimated_rows"] - counts[value]) <= max(
                1, 0.002 * counts.total()
            )


def test_hot_keys_are_detected_when_cardinality_far_exceeds_sketch_size(spark):
    account_expr = (
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'percent' "
    )
    account_expr += "WHEN id % 300 = 5 THEN 'warm' ELSE string(id) END"
    feed = generate_synthetic_feed(spark, 900_000, account_id=account_expr)
    hot_keys = {
        row.value: row.estimated_rows
        for row in sketches.approx_hot_keys(feed).collect()
    }
    assert hot_keys == pytest.approx({"third": 300_000, "percent": 9_000}, abs=1_800)


def test_known_id_screen(spark, data_dir):
    stored = brute_force.stored_by_id(data_dir)
    id_counts = Counter(
        record["transaction_id"]
        for record in read_typed_feed(data_dir)
        if record["transaction_id"]
    )
    screened = collect_rows(estimates.approx_known_id_screen(spark, data_dir))
    assert {row["transaction_id"]: row["records"] for row in screened} == id_counts
    assert all(
        row["maybe_stored"] for row in screened if row["transaction_id"] in stored
    )
    false_positive_flags = [
        row["maybe_stored"] for row in screened if row["transaction_id"] not in stored
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    keys = spark.range(400_000).select("id", md5(col("id").cast("string")).alias("key"))
    bloom.build_filter(keys.filter("id < 200000"), "key").write.parquet(
        str(tmp_path / "filter")
    )
    membership = bloom.with_membership(
        keys, "key", spark.read.parquet(str(tmp_path / "filter")), "maybe"
    )

    assert membership.filter("id < 200000 AND maybe").count() == 200_000
    assert membership.filter("id >= 200000 AND NOT maybe").count() > 0.995 * 200_000
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        < 3 * 200_000
    )


def test_empty_bloom_filter_matches_no_keys(spark):
    keys = spark.range(5).selectExpr("string(id) AS key")
    membership = bloom.with_membership(
        keys, "key", bloom.build_filter(keys.limit(0), "key"), "maybe"
    )
    assert [row.maybe for row in membership.collect()] == [False] * 5
