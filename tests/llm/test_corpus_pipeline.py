"""Test each pipeline stage on synthetic documents with injected test cases."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quayside.llm.tables import SCHEMAS
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.support import create_arrow_table, collect_multiset

PASSAGE = random_text("passage", 60)
ITEM = random_text("item", 30)
CLEAN_DOCS = {doc_id: random_text(doc_id, 80) for doc_id in range(12)}
LOW_QUALITY_DOCS = {
    doc_id: random_text(doc_id, 80).replace(" ", "$$$ ") for doc_id in range(20, 32)
}
INJECTED_DOCS = {
    40: CLEAN_DOCS[3],
    41: f"{random_text(41, 70)}A{PASSAGE}B",
    42: f"{random_text(42, 70)}C{PASSAGE}D",
    43: f"{random_text(43, 70)} {ITEM}",
    44: None,
}


def write_data_folder(folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            create_arrow_table(tables.get(name, []), SCHEMAS[name]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
        ],
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS), 0)
            for doc_id in [*range(9), *range(20, 29)]
        ],
        benchmark=[(1, ITEM), (None, None)],
    )


def test_pipeline_applies_every_stage(spark, folder):
    expected = CLEAN_DOCS | {
        doc_id: INJECTED_DOCS[doc_id].replace(PASSAGE, "") for doc_id in (41, 42)
    }
    assert collect_multiset(
        corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256"
    ) == Counter(
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected.items()
    )


def test_substring_removal_updates_n_chars(spark, folder):
    docs = make_documents_df(
        spark, [(1, f"é{PASSAGE}"), (2, PASSAGE), (3, None)]
    ).selectExpr("*", "-1 AS n_chars")
    result = corpus_pipeline.cut_repeated_substrings(spark, docs, folder)
    assert collect_multiset(result, "doc_id", "text", "n_chars") == Counter(
        [(1, "é", 1), (2, "", 0), (3, None, -1)]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, folder, stage):
    docs = make_documents_df(spark, with_edge_case_rows(CLEAN_DOCS.values()))
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert {
        (*row, *["extra"] * len(CONFLICTING_COLUMNS))
        for row in [*CLEAN_DOCS.items(), (None, random_text("n", 70))]
    } <= set(collect_multiset(result))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path)).isEmpty()
