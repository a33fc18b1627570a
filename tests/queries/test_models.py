"""Test that the models score every row, beat simple baselines on held-out data and have no target leakage."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from quayside.queries import models
from quayside.queries.registry import load_expected_sql
from tests.queries.odd_shop import generate_edge_case_tables, write_data_folder
from tests.support import collect_multiset, lookup

CUTOFF = "TIMESTAMPTZ '2024-01-29 00:00:00+00'"

with_sample_data = pytest.mark.parametrize("folder", ["medium"])
with_sample_and_edge_case_data = pytest.mark.parametrize("folder", ["medium", "odd"])


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["predict_reordered"])
def test_every_non_training_item_has_probability(ask, query, folder):
    sql = ask(query, folder)
    predictions = sql(
        "SELECT order_item_id, reordered, probability BETWEEN 0 AND 1 FROM result ORDER BY ALL"
    )
    assert predictions == sql(f"""
        SELECT order_item_id, reordered, true FROM lake_order_items
        WHERE reordered IS NULL OR order_timestamp >= {CUTOFF} ORDER BY ALL
        """)


@with_sample_data
@pytest.mark.parametrize("query", ["predict_reordered"])
def test_reorder_predictions_meet_auc_threshold(ask, query, folder):
    sql = ask(query, folder)
    scores_by_label = dict(
        sql("SELECT reordered, list(probability) FROM result GROUP BY ALL")
    )
    area_under_curve = (
        1
        + np.sign(
            np.subtract.outer(scores_by_label[True], scores_by_label[False])
        ).mean()
    ) / 2
    assert area_under_curve >= 0.8


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["recommend_products"])
def test_recommends_ten_ranked_known_products_per_training_user(ask, query, folder):
    sql = ask(query, folder)
    training_pairs = sql(f"""
        SELECT user_id, product_id FROM lake_order_items
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_timestamp < {CUTOFF}
        """)
    known_users, known_products = map(set, zip(*training_pairs))
    recommendations = sql(
        "SELECT user_id, list(COLUMNS(* EXCLUDE user_id) ORDER BY place) FROM result GROUP BY user_id"
    )
    assert {user for user, *_ in recommendations} == known_users
    for _, ranks, products, scores in recommendations:
        assert ranks == list(range(1, 11))
        assert len(set(products) & known_products) == 10
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


@with_sample_data
@pytest.mark.parametrize("query", ["recommend_products"])
def test_recommendations_beat_popularity_baseline(ask, query, folder):
    sql = ask(query, folder)
    items = sql(
        f"SELECT user_id, product_id, order_timestamp >= {CUTOFF} FROM lake_order_items"
    )
    holdout_pairs = {
        (user, product) for user, product, is_holdout in items if is_holdout
    }
    sales_counts = Counter(
        product
        for user, product, is_holdout in items
        if user and product and not is_holdout
    )
    recommended_pairs = set(sql("SELECT user_id, product_id FROM result"))
    baseline_pairs = {
        (user, product)
        for product, _ in sales_counts.most_common(10)
        for user, _ in recommended_pairs
    }
    assert len(recommended_pairs & holdout_pairs) > 1.2 * len(
        baseline_pairs & holdout_pairs
    )


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["predict_product_department"])
def test_every_product_is_assigned_known_label(ask, query, folder):
    sql = ask(query, folder)
    is_valid_expr = (
        "predicted IN (SELECT label FROM result) AND confidence BETWEEN 0 AND 1"
    )
    assert sql(
        f"SELECT product_id, label, {is_valid_expr} FROM result ORDER BY ALL"
    ) == sql(
        "SELECT product_id, nullif(lower(trim(department, ' ')), ''), true FROM lake_products ORDER BY ALL"
    )


@with_sample_data
@pytest.mark.parametrize("query", ["predict_product_department"])
def test_department_predictions_meet_accuracy_threshold(ask, query, folder):
    [(accuracy,)] = ask(query, folder)(
        "SELECT avg((predicted = label)::INT) FROM result"
    )
    assert accuracy >= 0.75


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["estimate_missing_amounts"])
def test_every_non_training_order_has_estimate(ask, query, folder):
    sql = ask(query, folder)
    estimates = sql(
        "SELECT * REPLACE (isfinite(estimate) AND estimate >= 0 AS estimate) FROM result ORDER BY ALL"
    )
    assert estimates == sql(f"""
        SELECT order_id, total_amount, count(order_item_id), true
        FROM lake_orders LEFT JOIN lake_order_items USING (order_id)
        WHERE total_amount IS NULL OR lake_orders.order_timestamp >= {CUTOFF}
        GROUP BY order_id, total_amount ORDER BY ALL
        """)


@with_sample_data
@pytest.mark.parametrize("query", ["estimate_missing_amounts"])
def test_amount_estimates_beat_median_baseline(ask, query, folder):
    sql = ask(query, folder)
    [(median_amount,)] = sql(
        f"SELECT median(total_amount) FROM lake_orders WHERE order_timestamp < {CUTOFF}"
    )
    [(error_ratio,)] = sql(
        f"SELECT median(abs(total_amount - estimate)) / median(abs(total_amount - {median_amount})) FROM result"
    )
    assert error_ratio <= 0.85


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["segment_users"])
def test_every_user_has_segment(ask, query, folder):
    sql = ask(query, folder)
    assert sql(
        "SELECT * REPLACE (segment BETWEEN 0 AND 3 AS segment) FROM result ORDER BY ALL"
    ) == sql(
        """
        SELECT user_id, count(*), coalesce(sum(total_amount), 0), DATE '2024-02-05' - max(order_date), true
        FROM lake_orders GROUP BY user_id ORDER BY ALL
        """
    )


@with_sample_data
@pytest.mark.parametrize("query", ["segment_users"])
def test_four_segments_explain_most_variance(ask, query, folder):
    users = np.array(
        ask(query, folder)(
            "SELECT segment, order_count, total_spent, recency_days FROM result"
        ),
        float,
    )
    segments = users[:, 0]
    log_features = np.log1p(users[:, 1:].clip(0))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments) == {0, 1, 2, 3}
    clusters = [scaled_features[segments == segment] for segment in range(4)]
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.4 * (scaled_features**2).sum()
    )


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["forecast_department_demand"])
def test_every_department_with_history_has_one_week_forecast(ask, query, folder):
    sql = ask(query, folder)
    forecasts = sql(
        "SELECT * REPLACE (isfinite(forecast) AND forecast >= 0 AS forecast) FROM result ORDER BY ALL"
    )
    assert forecasts == sql(
        f"SELECT * REPLACE (true AS mean) FROM ({load_expected_sql('mean_demand')}) ORDER BY ALL"
    )


@with_sample_data
@pytest.mark.parametrize("query", ["forecast_department_demand"])
def test_forecasts_beat_mean_baseline(ask, query, folder):
    [(error_ratio,)] = ask(query, folder)(f"""
        SELECT sum(abs(actual - forecast)) / sum(abs(actual - mean))
        FROM result NATURAL JOIN ({load_expected_sql('mean_demand')})
        """)
    assert error_ratio <= 0.85


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["flag_unusual_deliveries"])
def test_every_source_file_has_anomaly_score(ask, query, folder):
    sql = ask(query, folder)
    for dataset in ("orders", "order_items", "products"):
        scored_files = sql(
            f"SELECT source_file, row_count, isfinite(score) FROM result WHERE dataset = '{dataset}'"
        )
        assert sorted(scored_files) == sorted(
            sql(f"SELECT source_file, count(*), true FROM raw_{dataset} GROUP BY 1")
        )


@with_sample_data
@pytest.mark.parametrize("query", ["flag_unusual_deliveries"])
def test_high_reject_rate_files_are_flagged_and_overall_flag_rate_is_low(
    ask, query, folder
):
    sql = ask(query, folder)
    assert sql(
        "SELECT DISTINCT is_unusual FROM result WHERE reject_rate > 0.25 AND row_count >= 50"
    ) == [(True,)]
    assert sql("SELECT avg(is_unusual::INT) < 0.2 FROM result") == [(True,)]


def test_holdout_labels_do_not_leak_into_models(spark, tmp_path, result_of):
    tables = generate_edge_case_tables()
    tables["lake_order_items"] = [
        (*row[:5], not row[5], *row[6:]) if row[6] >= models.CUTOFF else row
        for row in tables["lake_order_items"]
    ]
    tables["lake_orders"] = [
        (*row[:3], Decimal(777), *row[4:]) if row[4] >= models.CUTOFF else row
        for row in tables["lake_orders"]
    ]
    modified_folder = str(write_data_folder(tmp_path, tables))
    for query, key_col, prediction_col in [
        (models.predict_reordered, "order_item_id", "probability"),
        (models.estimate_missing_amounts, "order_id", "estimate"),
    ]:
        expected = {
            row[key_col]: row[prediction_col]
            for row in result_of(query.__name__, "odd").to_pylist()
        }
        assert lookup(
            query(spark, modified_folder), key_col, prediction_col
        ) == pytest.approx(expected, rel=1e-12)


def test_holdout_items_do_not_leak_into_recommendations(spark, tmp_path, result_of):
    training_items = [
        row
        for row in generate_edge_case_tables()["lake_order_items"]
        if row[6] < models.CUTOFF
    ]
    recommendations_df = models.recommend_products(
        spark, str(write_data_folder(tmp_path, {"lake_order_items": training_items}))
    )
    expected = result_of("recommend_products", "odd").to_pylist()
    assert collect_multiset(recommendations_df) == Counter(
        tuple(row.values()) for row in expected
    )
