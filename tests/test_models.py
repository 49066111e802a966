"""Compare the trained models with simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from ledgerdock.models import amounts, categories, oddness, volume
from ledgerdock.operators.screening import cast_records
from ledgerdock.plans import estimates
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources import storage
from ledgerdock.sources.data_folder import read_table, read_tables
from ledgerdock.sources.frames import create_small_dataframe
from tests import brute_force
from tests.rows import assert_same_rows, collect_rows, stored_transaction, table_rows

JUNE_DATE_RANGE = (date(2024, 6, 1), date(2024, 6, 30))


def compute_ks_statistic(values: np.ndarray, mean: float, stddev: float) -> float:
    """Return the Kolmogorov-Smirnov distance between the empirical CDF and a folded normal CDF floored at 0.5."""
    erf = np.vectorize(math.erf)
    scale = stddev * math.sqrt(2)
    distinct, counts = np.unique(values, return_counts=True)
    model_cdf = (erf((distinct - mean) / scale) + erf((distinct + mean) / scale)) / 2
    empirical_cdf = np.cumsum(counts) / len(values)
    left_limit_diff = np.where(distinct > 0.5, model_cdf, 0) - (
        empirical_cdf - counts / len(values)
    )
    return max(np.abs(model_cdf - empirical_cdf).max(), np.abs(left_limit_diff).max())


def test_amount_fit_recovers_profile_parameters(spark, sample_dir):
    profiles = {
        row["merchant_category"]: row
        for row in table_rows(sample_dir, "category_profiles")
    }
    history = table_rows(sample_dir, "stored_transactions")
    sample_sizes = Counter(
        row["merchant_category"] for row in history if row["amount"] >= 0.5
    )
    fits = {
        row["merchant_category"]: row
        for row in collect_rows(estimates.fit_amount_profiles(spark, sample_dir))
    }
    assert {name: fit["amounts"] for name, fit in fits.items()} == {
        k: n for k, n in sample_sizes.items() if k and n >= 30
    }
    for name, profile in profiles.items():
        tolerance = 0.3 * float(profile["std_dev"])
        assert fits[name]["fitted_mean"] == pytest.approx(
            float(profile["avg_amount"]), abs=tolerance
        )
        assert fits[name]["fitted_stddev"] == pytest.approx(
            float(profile["std_dev"]), abs=tolerance
        )


def test_amount_fit_matches_grid_search_on_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    samples = {
        "huge few": [*rng.normal(50, 10, 380), *[9e9] * 20],
        "folded": rng.normal(5, 40, 400),
        "mostly floored": rng.normal(0, 0.4, 400),
        "all floored": [0.5] * 40,
        "all equal": [7e8] * 40,
        "narrow": rng.normal(1e6, 0.02, 400),
        "two peaks": [*rng.normal(10, 1, 200), *rng.normal(900, 5, 200)],
        "long tail": rng.lognormal(3, 2, 400),
    }
    samples = {
        name: np.maximum(np.abs(values), 0.5).round(2)
        for name, values in samples.items()
    }
    rows = [
        {"merchant_category": name, "amount": Decimal(f"{v:.2f}")}
        for name in samples
        for v in samples[name]
    ]

    fits = amounts.fit_amount_profiles(
        create_small_dataframe(spark, rows, TRANSACTIONS.schema)
    ).collect()

    assert len(fits) == len(samples)
    for name, _, mean, stddev in fits:
        values = samples[name]
        means = np.unique(
            [
                *np.quantile(values, np.linspace(0, 1, 11)),
                *np.linspace(0, np.quantile(values, 0.9), 15),
            ]
        )
        best_ks = min(
            compute_ks_statistic(values, m, s)
            for m in means
            for s in np.geomspace(0.005, 5000, 80)
        )
        assert mean >= 0 and stddev > 0
        assert compute_ks_statistic(values, mean, stddev) <= best_ks + 0.01, name


def test_category_predictions_match_or_beat_per_merchant_mode_baseline(spark, data_dir):
    known_categories = {
        row["merchant_category"] for row in table_rows(data_dir, "category_profiles")
    }
    stored = brute_force.stored_by_id(data_dir)
    overall_counts = Counter()
    counts_by_merchant = defaultdict(Counter)
    for row in (
        row for row in stored.values() if row["merchant_category"] in known_categories
    ):
        overall_counts[row["merchant_category"]] += 1
        counts_by_merchant[row["merchant_name"]][row["merchant_category"]] += 1
    counts_by_merchant[None] = overall_counts
    feed = table_rows(data_dir, "transaction_feed")
    valid = {
        r["record_no"]: brute_force.cast_record(r, TRANSACTIONS)
        for r in feed
        if brute_force.is_valid(r, TRANSACTIONS)
    }

    predictions = collect_rows(estimates.predict_merchant_category(spark, data_dir))

    assert sorted(row["record_no"] for row in predictions) == sorted(valid)
    accuracy_deltas = []
    for row in predictions:
        record = valid[row["record_no"]]
        assert row["given_category"] == record["merchant_category"]
        assert (
            row["predicted_category"] in overall_counts and 0 <= row["confidence"] <= 1
        )
        if (
            row["given_category"] in known_categories
            and record["transaction_id"] not in stored
        ):
            counts = counts_by_merchant.get(record["merchant_name"], overall_counts)
            baseline = min(counts, key=lambda category: (-counts[category], category))
            accuracy_deltas.append(
                (row["predicted_category"] == row["given_category"])
                - (baseline == row["given_category"])
            )
    assert sum(accuracy_deltas) >= -0.03 * len(accuracy_deltas)


def test_category_prediction_uses_fallback_features_for_recased_or_null_merchant(
    spark, awkward_dir
):
    history = [stored_transaction(str(n)) for n in range(5)]
    history.append(
        stored_transaction(
            "f", merchant_name="Bay Ferry", merchant_category="Fares", description=None
        )
    )
    history = create_small_dataframe(spark, history, TRANSACTIONS.schema)
    incoming = [
        stored_transaction("1", merchant_name=" BAY FERRY", description=None),
        stored_transaction("2", merchant_name=None, description="Bay Ferry - EFTPOS"),
        stored_transaction("3", merchant_name="River Ferry", description=None),
        stored_transaction(
            "4", merchant_name="Unheard Of", description=None, channel=None
        ),
    ]
    incoming = create_small_dataframe(spark, incoming, TRANSACTIONS.schema)
    profiles = read_table(spark, awkward_dir, "category_profiles")

    def predict(training_df):
        predictions = categories.predict_categories(
            incoming, categories.train_category_model(training_df, profiles)
        )
        return [
            row["predicted_category"]
            for row in collect_rows(predictions.orderBy("transaction_id"))
        ]

    assert predict(history) == ["Fares", "Fares", "Fares", "Groceries"]
    assert predict(history.limit(0)) == [None] * 4


def test_volume_forecast_error_is_comparable_to_weekday_mean_baseline(spark, data_dir):
    counts = Counter(
        (r["channel"], r["transaction_date"].date())
        for r in table_rows(data_dir, "stored_transactions")
    )
    lookback_dates = [JUNE_DATE_RANGE[0] - timedelta(days) for days in range(1, 57)]
    forecast = collect_rows(estimates.expected_daily_volume(spark, data_dir))
    errors = []
    baseline_errors = []
    assert (
        len({(row["channel"], row["day"]) for row in forecast}) == len(forecast) == 120
    )
    for row in forecast:
        baseline = (
            sum(
                counts[row["channel"], day]
                for day in lookback_dates
                if day.weekday() == row["day"].weekday()
            )
            / 8
        )
        assert row["actual_rows"] == counts[row["channel"], row["day"]]
        assert row["expected_rows"] >= 0 and row["low_volume"] == (
            row["actual_rows"] < row["expected_rows"] / 2
        )
        errors.append(abs(row["expected_rows"] - row["actual_rows"]))
        baseline_errors.append(abs(baseline - row["actual_rows"]))
    assert np.mean(errors) <= 1 + 1.1 * np.mean(baseline_errors)


def test_volume_forecast_has_no_data_leakage_and_flags_missing_days(spark, sample_dir):
    history = read_table(spark, sample_dir, "stored_transactions")
    full = volume.forecast_daily_volume(history, *JUNE_DATE_RANGE)
    truncated = volume.forecast_daily_volume(
        history.filter("transaction_date < TIMESTAMP_NTZ '2024-06-01'"),
        *JUNE_DATE_RANGE,
    )
    columns = ["channel", "day", "expected_rows"]
    assert_same_rows(truncated.select(columns), collect_rows(full.select(columns)))
    assert all(row["low_volume"] for row in collect_rows(truncated))


@pytest.mark.parametrize(
    "rows_per_day, most_error",
    [
        ("IF(day = 50, 20000, 200)", 1),
        ("IF(day < 80, 100, 200)", 1),
        ("300 + day DIV 2", 3),
    ],
    ids=["spike", "step", "steady growth"],
)
def test_volume_forecast_extrapolates_trend_but_not_spikes_or_steps(
    spark, rows_per_day, most_error
):
    days = spark.range(182).selectExpr("int(id) AS day")
    history = days.selectExpr(
        "CAST(DATE '2024-01-01' + day AS TIMESTAMP_NTZ) AS transaction_date",
        f"explode(array_repeat('ATM', int({rows_per_day}))) AS channel",
    )
    forecast = collect_rows(volume.forecast_daily_volume(history, *JUNE_DATE_RANGE))
    assert (
        max(abs(row["expected_rows"] - row["actual_rows"]) for row in forecast)
        <= most_error
    )


def test_injected_anomalies_rank_in_top_decile(spark, sample_dir):
    history, feed = read_tables(
        spark, sample_dir, "stored_transactions", "transaction_feed"
    )
    model = oddness.train_anomaly_model(history)
    base_record_no = (
        oddness.rank_by_anomaly_score(cast_records(feed, TRANSACTIONS), model)
        .orderBy("score")
        .first()
        .record_no
    )
    [base_record] = collect_rows(feed.filter(feed.record_no == base_record_no))
    # Synthetic anomalies that no quality rule or constraint catches.
    anomalies = {
        "amount_band": {"amount": "7200000.00"},
        "status": {"status": "SETTLED;"},
        "merchant_state": {"merchant_state": "ZZ"},
        "account_id_shape": {"account_id": "4190233ACC"},
    }
    assert history.filter("status = 'SETTLED;' OR merchant_state = 'ZZ'").isEmpty()
    injected = [
        base_record | anomaly | {"record_no": -n}
        for n, anomaly in enumerate(anomalies.values(), 1)
    ]
    feed = feed.union(create_small_dataframe(spark, injected, TRANSACTIONS.feed_schema))

    ranked = collect_rows(
        oddness.rank_by_anomaly_score(cast_records(feed, TRANSACTIONS), model).orderBy(
            "rank"
        )
    )

    assert [row["rank"] for row in ranked] == list(range(1, feed.count() + 1))
    assert all(
        row["score"] >= next_row["score"] for row, next_row in zip(ranked, ranked[1:])
    )
    detected = [row for row in ranked[: len(ranked) // 10] if row["record_no"] < 0]
    assert sorted(row["oddest_trait"] for row in detected) == sorted(anomalies)


def test_unseen_value_outranks_rare_value_in_large_history(spark, as_if_large):
    base_df = create_small_dataframe(
        spark, [stored_transaction("1")], TRANSACTIONS.schema
    )
    history = base_df.selectExpr(
        "* EXCEPT (bsb)", "explode(sequence(1, 60000)) AS n"
    ).selectExpr(
        "*",
        "CASE WHEN n = 1 THEN 'once' WHEN n < 5 THEN 'thrice' ELSE 'usual' END AS bsb",
    )
    incoming = base_df.selectExpr(
        "* EXCEPT (bsb)",
        "current_date() AS batch_date",
        "posexplode(array('usual', 'thrice', 'once', 'never')) AS (record_no, bsb)",
    )

    ranked = collect_rows(
        oddness.rank_by_anomaly_score(
            incoming, oddness.train_anomaly_model(history)
        ).orderBy("rank")
    )

    assert [row["record_no"] for row in ranked] == [3, 2, 1, 0]
    assert [row["score"] for row in ranked] == pytest.approx(
        [math.log(60_001 / count) for count in (1, 2, 5, 60_001)]
    )


def test_anomaly_scoring_does_not_explode_records_by_feature(
    spark, monkeypatch, capsys
):
    history = create_small_dataframe(
        spark, [stored_transaction("1"), stored_transaction("2")], TRANSACTIONS.schema
    )
    model = storage.materialize(oddness.train_anomaly_model(history))
    write_parquet = storage.write_parquet
    incoming = storage.materialize(
        history.selectExpr(
            "*", "bigint(transaction_id) AS record_no", "1 AS batch_date"
        )
    )

    def explain_and_write(df, *args) -> None:
        df.explain()
        write_parquet(df, *args)

    monkeypatch.setattr(storage, "write_parquet", explain_and_write)

    oddness.rank_by_anomaly_score(incoming, model)

    plans = capsys.readouterr().out
    assert "oddest_trait" in plans and "Generate" not in plans


def test_anomaly_scores_are_unchanged_when_high_cardinality_features_are_joined(
    spark, monkeypatch, request
):
    def make_transaction(n: int, modulus: int, num_categories: int) -> dict:
        overrides = {
            "merchant_name": f"Shop {n * n % modulus}",
            "bsb": f"001-{n**3 % modulus:03}",
        }
        return stored_transaction(
            str(n),
            merchant_category=["Fuel", None, "Travel"][n % num_categories],
            **overrides,
        )

    history = create_small_dataframe(
        spark, [make_transaction(n, 61, 2) for n in range(200)], TRANSACTIONS.schema
    )
    incoming = create_small_dataframe(
        spark, [make_transaction(n, 83, 3) for n in range(60)], TRANSACTIONS.schema
    )
    incoming = incoming.selectExpr(
        "*", "bigint(transaction_id) AS record_no", "1 AS batch_date"
    )
    model = storage.materialize(oddness.train_anomaly_model(history))
    expected = collect_rows(oddness.rank_by_anomaly_score(incoming, model))
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(oddness, "CONSTANT_BYTES", 300)

    assert {"merchant_name", "bsb"} <= {row["oddest_trait"] for row in expected}
    assert_same_rows(oddness.rank_by_anomaly_score(incoming, model), expected)


def test_every_record_gets_an_anomaly_score(spark, data_dir):
    scores = collect_rows(estimates.unusual_record_scores(spark, data_dir))
    feed = table_rows(data_dir, "transaction_feed")
    assert sorted(row["record_no"] for row in scores) == sorted(
        record["record_no"] for record in feed
    )
    assert all(row["score"] >= 0 for row in scores)
    invalid = {
        record["record_no"]
        for record in feed
        if not brute_force.is_valid(record, TRANSACTIONS)
    }
    assert invalid <= {row["record_no"] for row in scores if row["already_caught"]}
    sorted_scores = sorted(
        scores, key=lambda row: (row["already_caught"], -row["score"], row["record_no"])
    )
    assert [row["rank"] for row in sorted_scores] == list(range(1, len(feed) + 1))


def test_category_predictions_are_unchanged_when_model_is_too_large_to_broadcast(
    spark, awkward_dir, request
):
    expected = collect_rows(estimates.predict_merchant_category(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert_same_rows(estimates.predict_merchant_category(spark, awkward_dir), expected)
