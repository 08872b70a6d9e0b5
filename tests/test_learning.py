"""The models beat naive baselines on held-out data, avoid data leakage, and can be reloaded for inference."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from rentframe import Database
from rentframe.learning import (
    categories,
    demand,
    late_returns,
    recommendations,
    segments,
)
from rentframe.sources.sizes import create_literal_table
from tests.support.awkward import EdgeCaseExport
from tests.support.compare import assert_same_rows, collect_sorted_rows, query_rows
from tests.support.exports import write_export

JOBS = (
    categories.film_category_suggestions,
    demand.store_demand_forecast,
    late_returns.late_return_risk,
    recommendations.film_recommendations,
    segments.customer_segments,
)

RENTED_FILMS_SQL = """
    SELECT DISTINCT customer_id, film_id, rental_date < TIMESTAMP '2024-10-01'
    FROM rental JOIN inventory USING (inventory_id) SEMI JOIN film USING (film_id) SEMI JOIN renter USING (customer_id)
"""


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_export, job):
    assert job(spark, empty_export).isEmpty()


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (demand.store_demand_forecast, datetime(2024, 12, 4), "actual_rentals"),
        (late_returns.late_return_risk, datetime(2024, 7, 1), "late"),
        (recommendations.film_recommendations, datetime(2024, 10, 1), None),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, awkward_export, tmp_path, job, cutoff, outcome
):
    tables = EdgeCaseExport(1).tables()
    overrides = (
        {"return_date": cutoff + timedelta(900)}
        if outcome == "late"
        else {"inventory_id": 2}
    )
    tables["rental"] = [
        row | overrides if row["rental_date"] >= cutoff else row
        for row in tables["rental"]
    ]
    original_df, modified_df = (
        job(spark, folder)
        for folder in (awkward_export, write_export(tmp_path, files=3, **tables))
    )
    prediction_columns = [name for name in original_df.columns if name != outcome]
    assert_same_rows(
        collect_sorted_rows(original_df, *prediction_columns),
        collect_sorted_rows(modified_df, *prediction_columns),
    )


def test_late_rentals_have_higher_risk_scores(spark, sample_export, target):
    predictions = late_returns.late_return_risk(
        spark, sample_export, target=target
    ).collect()
    expected_sql = """SELECT rental_id, return_date::DATE - rental_date::DATE > rental_duration
                  FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
                  WHERE rental_date >= TIMESTAMP '2024-07-01'"""
    assert_same_rows(
        [row[:2] for row in predictions], query_rows(sample_export, expected_sql)
    )
    assert all(0 <= row.risk <= 1 for row in predictions)

    late_scores, on_time_scores = (
        np.array([row.risk for row in predictions if row.late is label])
        for label in (True, False)
    )
    auc = (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2
    db = Database(spark, target)
    assert auc >= 0.7
    assert db[late_returns.QUALITY].first().auc == pytest.approx(auc, abs=0.005)

    cold_start_df = create_literal_table(
        spark,
        [(1, -5, 3), (2, -5, 7)],
        "rental_id int, customer_id bigint, rental_duration int",
    )
    (_, short_rental_risk), (_, long_rental_risk) = collect_sorted_rows(
        late_returns.score_rentals(db, cold_start_df), "rental_id", "risk"
    )
    assert short_rental_risk > long_rental_risk


def test_category_suggestions_beat_majority_class_baseline(
    spark, sample_export, target
):
    suggestions_df = categories.film_category_suggestions(
        spark, sample_export, target=target
    )
    from_clause = "FROM (SELECT film_id, list_distinct(categories) AS labels FROM film)"
    expected_sql = f"SELECT film_id, labels[1] {from_clause} WHERE labels[1] IS NULL OR (len(labels) = 1 AND film_id % 5 = 0)"
    assert_same_rows(
        collect_sorted_rows(suggestions_df, "film_id", "actual_category"),
        query_rows(sample_export, expected_sql),
    )

    majority_class = query_rows(
        sample_export,
        f"SELECT mode(labels[1]) {from_clause} WHERE len(labels) = 1 AND film_id % 5 > 0",
    )
    held_out = collect_sorted_rows(
        suggestions_df.dropna(subset="actual_category"),
        "actual_category",
        "suggested_category",
    )
    accuracy = np.mean([actual == predicted for actual, predicted in held_out])
    db = Database(spark, target)
    assert (
        accuracy
        >= np.mean([[(actual,)] == majority_class for actual, _ in held_out]) + 0.1
    )
    assert db[categories.METRICS_TABLE].first().accuracy == pytest.approx(accuracy)

    uppercase_df = db["film"].selectExpr(
        "film_id", "upper(title) AS title", "upper(description) AS description"
    )
    rescored_df = categories.suggest_categories(
        db, uppercase_df.join(suggestions_df, "film_id", "left_semi")
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        suggestions_df, "film_id", "suggested_category"
    )


def test_suggestion_is_null_without_labelled_films(spark, export):
    assert collect_sorted_rows(
        categories.film_category_suggestions(spark, export(film=[{}]))
    ) == [(1, None, None)]


def test_film_without_tokens_gets_majority_class(spark, export):
    labelled_films = [
        {"film_id": film_id, "categories": [category]}
        for film_id, category in enumerate(["Fable", "Noir", "Noir"], 1)
    ]
    folder = export(film=[*labelled_films, {"film_id": 9, "title": "..."}])
    assert collect_sorted_rows(categories.film_category_suggestions(spark, folder)) == [
        (9, None, "Noir")
    ]


def validate_and_score_recommendations(spark, folder):
    """Validate each customer's recommendations and return the hit count and a random baseline's expected hits."""
    train_films = {}
    test_films = {}
    recs_by_customer = {}
    for customer_id, film_id, is_train in query_rows(folder, RENTED_FILMS_SQL):
        (train_films if is_train else test_films).setdefault(customer_id, set()).add(
            film_id
        )
    for customer_id, *rec in collect_sorted_rows(
        recommendations.film_recommendations(spark, folder)
    ):
        recs_by_customer.setdefault(customer_id, []).append(rec)
    assert recs_by_customer.keys() <= train_films.keys()

    all_films = set().union(*train_films.values())
    hits = 0
    baseline_hits = 0
    for customer_id, seen_films in train_films.items():
        candidates = all_films - seen_films
        relevant_films = test_films.get(customer_id, set())
        ranks, film_ids, scores = (
            [rec[i] for rec in recs_by_customer.get(customer_id, [])] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(film_ids)) == len(film_ids)
        assert scores == sorted(scores, reverse=True)
        hits += len(relevant_films.intersection(film_ids))
        baseline_hits += (
            len(film_ids) * len(relevant_films & candidates) / max(len(candidates), 1)
        )
    return hits, baseline_hits


def test_recommendations_beat_random_baseline(spark, sample_export):
    hits, baseline_hits = validate_and_score_recommendations(spark, sample_export)
    assert hits >= 2 * baseline_hits


def test_recommends_all_unseen_films_when_few_remain(cluster, awkward_export):
    validate_and_score_recommendations(cluster, awkward_export)


def test_segments_have_low_within_cluster_variance(spark, sample_export, target):
    segments_df = segments.customer_segments(spark, sample_export, target=target)
    expected_sql = """SELECT customer_id, count(*), DATE '2025-01-01' - max(rental_date)::DATE,
                         (SELECT coalesce(sum(amount), 0) FROM payment WHERE payment.customer_id = rental.customer_id)
                  FROM rental SEMI JOIN renter USING (customer_id) GROUP BY customer_id"""
    assert_same_rows(
        segments_df.drop("segment").collect(), query_rows(sample_export, expected_sql)
    )

    _, rental_counts, recency, total_paid, labels = np.array(
        segments_df.collect(), dtype=float
    ).T
    features = np.column_stack(
        [np.log1p(rental_counts), recency, np.log1p(total_paid.clip(0))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels.astype(int)]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()

    db = Database(spark, target)
    assert collect_sorted_rows(
        segments.assign_segments(
            db, segments.compute_customer_activity(db, date(2025, 1, 1))
        )
    ) == collect_sorted_rows(segments_df)


def test_customers_with_identical_features_share_one_segment(spark, export):
    customers = [{"customer_id": customer_id} for customer_id in (1, 2)]
    folder = export(
        renter=customers,
        rental=[row | {"rental_id": row["customer_id"]} for row in customers],
    )
    assert collect_sorted_rows(
        segments.customer_segments(spark, folder), "segment"
    ) == [(0,), (0,)]


@pytest.mark.parametrize("data", ["sample_export", "large_export"])
def test_forecasts_beat_store_mean_baseline(request, spark, target, data):
    folder = request.getfixturevalue(data)
    forecasts = demand.store_demand_forecast(spark, folder, target=target).collect()
    daily_counts_sql = "SELECT store_id, rental_date::DATE, count(*) FROM rental JOIN inventory USING (inventory_id) GROUP BY ALL"
    daily_counts = {
        (store_id, day): count
        for store_id, day, count in query_rows(folder, daily_counts_sql)
    }
    train_days, test_days = np.split(
        [date(2023, 1, 1) + timedelta(offset) for offset in range(731)], [-28]
    )
    store_ids = [
        store_id
        for (store_id,) in query_rows(folder, "SELECT DISTINCT store_id FROM inventory")
    ]
    actuals = [
        (store_id, day, daily_counts.get((store_id, day), 0))
        for store_id in store_ids
        for day in test_days
    ]
    assert_same_rows([row[:3] for row in forecasts], actuals)

    store_means = {
        store_id: np.mean([daily_counts.get((store_id, day), 0) for day in train_days])
        for store_id in store_ids
    }
    mse = np.mean([(row.forecast - row.actual_rentals) ** 2 for row in forecasts])
    baseline_mse = np.mean(
        [(store_means[store_id] - count) ** 2 for store_id, _, count in actuals]
    )
    assert min(row.forecast for row in forecasts) >= 0
    assert mse < baseline_mse
    assert tuple(Database(spark, target)[demand.QUALITY].first()) == pytest.approx(
        (mse, baseline_mse)
    )
