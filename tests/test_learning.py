"""Test that the models recover known patterns from small synthetic datasets."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from quayside.datasets import ORDERS
from quayside.learning import amounts, anomalies, departments, forecast, segments
from tests.support import deliveries, create_df, lookup, order

PRODUCT_SCHEMA = "product_id string, department string, product_name string"


@pytest.fixture
def draw():
    return random.Random(5)


def compute_leave_one_out_posterior(product, products):
    """Return the posterior for ``product`` from Naive Bayes trained from scratch on the other labelled products."""
    training_set = [
        (label, set((name or "").split()))
        for key, label, name in products
        if label and key != product[0]
    ]
    weights = {}
    for candidate in {label for label, _ in training_set}:
        class_docs = [tokens for label, tokens in training_set if label == candidate]
        prior = len(class_docs) / len(training_set)
        doc_freqs = [
            sum(token in tokens for tokens in class_docs)
            for token in set((product[2] or "").split())
        ]
        weights[candidate] = prior * math.prod(
            1 + count / (prior * departments.SMOOTHING) for count in doc_freqs
        )
    return {
        candidate: weight / sum(weights.values())
        for candidate, weight in weights.items()
    }


def test_department_predictions_match_leave_one_out_retraining(spark, draw):
    words = ["milk", "rye", "oat", "tea", "soap", "fig", "ham"]
    labels = [None, "dairy", "dairy", "bakery", "home", "deli"]
    products = [
        (str(key), draw.choice(labels), " ".join(draw.choices(words, k=key % 3)))
        for key in range(30)
    ]
    products += [("nameless", "dairy", None), ("alone", "garden", "rake")]
    predictions_df = departments.predict_departments(
        create_df(spark, products, PRODUCT_SCHEMA)
    )
    predictions = lookup(predictions_df, "product_id", "struct(predicted, confidence)")
    for product in products:
        posterior, (label, confidence) = (
            compute_leave_one_out_posterior(product, products),
            predictions[product[0]],
        )
        assert [confidence, posterior[label]] == pytest.approx(
            [max(posterior.values())] * 2
        )


def test_sole_labelled_product_gets_no_prediction(spark):
    products_df = create_df(
        spark, [("a", " Dairy", "milk"), ("b", None, "soap")], PRODUCT_SCHEMA
    )
    assert lookup(
        departments.predict_departments(products_df), "product_id", "predicted"
    ) == {"a": None, "b": "dairy"}


def test_amount_estimates_are_robust_to_outliers(spark, draw):
    prices = {"milk": 2, "cheese": 6, "wine": 12}
    cutoff = datetime(2024, 3, 1, tzinfo=UTC)
    baskets = {
        str(key): draw.choices(list(prices), k=draw.randint(1, 3)) for key in range(300)
    }
    true_totals = {
        key: Decimal(sum(prices[product] for product in basket))
        for key, basket in baskets.items()
    }
    observed_totals = {
        **true_totals,
        "10": Decimal(90_000),
        "11": Decimal(-5),
        **dict.fromkeys("0123456789"),
    }
    orders = [
        (key, total, cutoff - timedelta(days=1))
        for key, total in observed_totals.items()
    ]
    items = [(key, product) for key, basket in baskets.items() for product in basket]
    estimates_df = amounts.estimate_order_amounts(
        create_df(
            spark,
            orders,
            "order_id string, total_amount decimal(10,2), order_timestamp timestamp",
        ),
        create_df(spark, items, "order_id string, product_id string"),
        create_df(spark, [("milk", "dairy", None)], PRODUCT_SCHEMA),
        cutoff,
    )
    expected = {key: float(true_totals[key]) for key in "0123456789"}
    assert lookup(estimates_df, "order_id", "estimate") == pytest.approx(
        expected, abs=1.5
    )


def test_forecast_follows_weekly_seasonality_and_ignores_spike(spark):
    start_date = date(2024, 3, 4)
    weekday_demand = [20, 20, 0, 20, 40, 80, 30]
    daily_sales = {
        start_date + timedelta(days=offset): weekday_demand[offset % 7]
        for offset in range(-28, 0)
    }
    daily_sales[start_date - timedelta(days=7)] = 500
    items_df = create_df(
        spark,
        [("p", day) for day in daily_sales for _ in range(daily_sales[day])],
        "product_id string, order_date date",
    )
    forecast_df = forecast.forecast_demand(
        items_df,
        create_df(spark, [("p", "dairy", None)], PRODUCT_SCHEMA),
        start_date,
        4,
    )
    assert lookup(forecast_df, "weekday(order_date)", "forecast") == pytest.approx(
        dict(enumerate(weekday_demand)), abs=2
    )


def test_well_separated_user_clusters_get_distinct_segments(spark, draw):
    centers = [(1, 10), (1, 10_000), (100, 10), (100, 10_000)]
    users = [
        (cluster, orders, spent + draw.random(), -3)
        for cluster, (orders, spent) in enumerate(centers)
        for _ in range(20)
    ]
    profiles_df = create_df(
        spark,
        users,
        "user_id int, order_count int, total_spent double, recency_days int",
    )
    assignments = lookup(
        segments.user_segments(profiles_df, 4).select("user_id", "segment").distinct(),
        "user_id",
        "segment",
    )
    assert sorted(assignments.values()) == [0, 1, 2, 3]


def test_flags_anomalous_files_that_pass_validation(spark, draw):
    def make_file_rows(name, num_rows=100, factor=1):
        return [
            order(f"{key:04}", amount=str(draw.randint(10, 60) * factor), file=name)
            for key in range(num_rows)
        ]

    baseline_rows = [
        row
        for index in range(12)
        for row in make_file_rows(f"{index}.csv", draw.randint(90, 110))
    ]
    raw_df = deliveries(
        spark,
        *baseline_rows,
        *make_file_rows("in cents.csv", factor=100),
        *make_file_rows("cut short.csv", num_rows=8),
    )
    flagged_df = anomalies.score_file_anomalies(
        anomalies.compute_file_signals(raw_df, ORDERS)
    ).filter("is_unusual")
    signals = lookup(flagged_df, "source_file", "unusual_signals")
    assert signals == {"in cents.csv": "size:total_amount", "cut short.csv": "rows"}
