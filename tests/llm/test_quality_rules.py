"""Test text counts against SQL, and learned rules against synthetic and held-out labels."""

from collections import Counter

import duckdb
import numpy as np
from pyspark.sql.functions import avg, col, expr

from quayside.llm.decision_lists import learn_decision_list
from quayside.llm.quality_rules import QualityRules, learn_quality_rules
from quayside.llm.queries import TEXT_COUNTS_SQL, quality_verdicts
from quayside.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.support import (
    create_arrow_table,
    collect_multiset,
    create_df,
    get_physical_plan,
)

SQL_CHECKED_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_text_counts_with_sql(table):
    with duckdb.connect() as conn:
        return Counter(
            conn.register("documents", table).execute(TEXT_COUNTS_SQL).fetchall()
        )


def test_counts_match_sql_on_edge_case_texts(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d a b c",
        "a a a a",
        random_text(3, 49),
        random_text(3, 50),
        half_repeated,
    ]
    rows = list(enumerate([*texts, random_text(4, 200_000)]))
    assert collect_multiset(
        QualityRules().judge(make_documents_df(spark, rows)), *SQL_CHECKED_COLUMNS
    ) == compute_text_counts_with_sql(create_arrow_table(rows, DOCUMENT_SCHEMA))


def test_query_matches_sql_on_sample_data(spark, samples):
    table = read_corpus_table(spark, str(samples / "sf0.001"), "documents").toArrow()
    assert collect_multiset(
        quality_verdicts(spark, str(samples / "sf0.001")), *SQL_CHECKED_COLUMNS
    ) == compute_text_counts_with_sql(table)


def test_sequential_covering_recovers_known_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in ("x", "y", "z", "noise")}
    is_bad = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    decision_list = learn_decision_list(
        features, np.where(is_bad ^ (rng.random(4000) < 0.03), "bad", None)
    )

    test_rows = [
        (0.8, 0.3, 0.5, 0.5),
        (0.1, 0.9, 0.95, 0.5),
        (0.8, 0.5, 0.5, 0.5),
        (0.6, 0.3, 0.85, 0.5),
    ]
    test_df = create_df(spark, test_rows, "x double, y double, z double, noise double")
    matches = test_df.select(
        decision_list.first_match({name: col(name) for name in features})
    )
    assert [rule is not None for (rule,) in matches.collect()] == [
        True,
        True,
        False,
        False,
    ]
    assert len(decision_list.rules) <= 3


def test_rules_are_accurate_on_held_out_labels(spark, samples):
    docs, labels = (
        read_corpus_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs, labels.filter("doc_id % 2 = 0"), max_examples=1900
    )
    predictions = rules.judge(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    ).filter("NOT base_failed")
    is_clean = expr("document.quality = 1 AND document.toxic = 0")
    pass_rate = dict(
        predictions.groupBy(is_clean).agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate[True] > 0.98
    assert pass_rate[False] < 0.2


def test_classifies_each_row_once_in_single_pass_with_edge_case_rows_and_labels(spark):
    # Synthetic low-quality text: ordinary words with symbols appended.
    texts = [
        random_text(seed, 80).replace(" ", "### " if seed % 2 else " ")
        for seed in range(30)
    ]
    rows = with_edge_case_rows(texts)
    label_rows = [(seed, 1 - seed % 2, None) for seed in range(24)]
    edge_case_label_rows = [
        *label_rows[:4],
        (1, 1, 0),
        (None, 0, 1),
        (26, None, None),
        (999, 0, 0),
    ]
    labels = create_df(spark, label_rows + edge_case_label_rows, SCHEMAS["labels"])
    predictions = learn_quality_rules(make_documents_df(spark, rows), labels).judge(
        make_documents_df(spark, rows)
    )
    assert collect_multiset(predictions, "doc_id", "document.text") == Counter(rows)
    assert collect_multiset(predictions.filter("kept"), "doc_id") == Counter(
        zip([*range(0, 30, 2), None, -7, -7, -7])
    )
    assert get_physical_plan(predictions.filter("kept")).count(") ArrowEvalPython") == 1


def test_empty_training_set_produces_no_rules(spark):
    rules = learn_quality_rules(
        make_documents_df(spark, []), create_df(spark, [], SCHEMAS["labels"])
    )
    assert rules == QualityRules()
    assert rules.judge(make_documents_df(spark, [])).isEmpty()
