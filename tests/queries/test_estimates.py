"""Check queries that have no single exact result against brute-force references and error bounds."""

from collections import Counter

import pytest

from quayside.queries.registry import load_expected_sql

with_sample_and_edge_case_data = pytest.mark.parametrize("folder", ["medium", "odd"])


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["approx_active_users"])
def test_active_user_estimates_are_within_five_percent(ask, query, folder):
    sql = ask(query, folder)
    orders = sql("SELECT order_date, user_id FROM lake_orders")
    assert dict(sql("SELECT order_date, order_count FROM result")) == Counter(
        day for day, _ in orders
    )
    for window_end, *estimates in sql(
        "SELECT order_date, users_1d, users_7d, users_28d FROM result"
    ):
        exact_counts = [
            len(
                {
                    user
                    for day, user in orders
                    if 0 <= (window_end - day).days < window_days
                }
            )
            for window_days in (1, 7, 28)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["approx_amount_quantiles"])
def test_quantiles_are_input_values_within_half_percent_rank_error(ask, query, folder):
    sql = ask(query, folder)
    amounts_by_batch = dict(
        sql(
            f"SELECT batch_no, list(total_amount) FROM ({load_expected_sql('valid_amounts')}) GROUP BY ALL"
        )
    )
    quantiles = sql(
        "SELECT batch_no, pct, value_count, amount FROM result ORDER BY ALL"
    )
    assert [row[:2] for row in quantiles] == [
        (batch, pct)
        for batch in sorted(amounts_by_batch)
        for pct in (1, 25, 50, 75, 99)
    ]
    for batch, pct, count, amount in quantiles:
        assert (
            count == len(amounts_by_batch[batch]) and amount in amounts_by_batch[batch]
        )
        assert (
            sum(value < amount for value in amounts_by_batch[batch])
            <= (pct + 0.5) / 100 * count
        )
        assert (
            sum(value <= amount for value in amounts_by_batch[batch])
            >= (pct - 0.5) / 100 * count
        )


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["approx_hot_keys"])
def test_hot_keys_include_frequent_values_and_exclude_rare_values(ask, query, folder):
    sql = ask(query, folder)
    for column in ("id", "order_id", "user_id", "product_id"):
        exact_counts = dict(
            sql(
                f"SELECT coalesce({column}, ''), count(*) FROM raw_order_items GROUP BY ALL"
            )
        )
        estimated_counts = dict(
            sql(
                f"SELECT key_value, estimated_rows FROM result WHERE column_name = '{column}'"
            )
        )
        total_rows = sum(exact_counts.values())
        assert sql("SELECT DISTINCT total_rows FROM result") == [(total_rows,)]
        assert {
            value for value, count in exact_counts.items() if count >= total_rows / 100
        } <= estimated_counts.keys()
        for value, estimate in estimated_counts.items():
            assert (
                exact_counts[value]
                >= total_rows / 200
                >= abs(estimate - exact_counts[value])
            )


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["product_cart_rank"])
def test_cart_rank_matches_pagerank_power_iteration(ask, query, folder):
    sql = ask(query, folder)
    transitions = sql("""
        SELECT lag(product_id) OVER (PARTITION BY order_id ORDER BY add_to_cart_order, order_item_id), product_id
        FROM lake_order_items
        WHERE product_id IS NOT NULL AND add_to_cart_order >= 1
        """)
    products = {target for _, target in transitions}
    edges = [
        (source, target)
        for source, target in transitions
        if source not in (None, target)
    ]
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        dangling_mass = sum(
            score for product, score in scores.items() if not out_degree[product]
        )
        next_scores = dict.fromkeys(
            products, (0.15 + 0.85 * dangling_mass) / len(products)
        )
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores

    assert dict(sql("SELECT product_id, score FROM result")) == pytest.approx(
        scores, rel=1e-9
    )
    assert sorted(sql("SELECT product_id, in_weight FROM result")) == sorted(
        (product, in_degree[product]) for product in products
    )


@with_sample_and_edge_case_data
@pytest.mark.parametrize("query", ["compact_order_items"])
def test_compaction_writes_one_file_per_small_partition_and_preserves_aggregates(
    ask, query, folder
):
    sql = ask(query, folder)
    actual = sql(
        "SELECT order_date, row_count, order_count, source_files, epoch_us(last_loaded) FROM result"
    )
    expected = sql("""
        SELECT order_date, count(*), count(DISTINCT order_id), count(DISTINCT _source_file),
            epoch_us(max(_ingestion_timestamp_utc))
        FROM lake_order_items
        GROUP BY order_date
        """)
    assert Counter(actual) == Counter(expected)
    assert not sql(
        "SELECT order_date FROM result WHERE files_after <> 1 OR files_before < source_files"
    )
