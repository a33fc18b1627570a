"""Test span removal and the off-heap memory used by batches of text."""

import random
from itertools import groupby

from quayside.llm.documents import ROW_KEY, with_row_key, remove_spans
from quayside.llm.tasks import (
    CHUNK_BYTES,
    map_partitions,
    materialize_with_shuffle_cleanup,
)
from tests.support import create_df, get_physical_plan


def run_remove_spans(spark, texts, spans):
    documents = create_df(spark, enumerate(texts), "doc_id long, text string")
    keyed_spans = create_df(spark, spans, "doc_id long, start int, end int").join(
        with_row_key(documents), "doc_id"
    )
    return remove_spans(documents, keyed_spans.select(*ROW_KEY, "start", "end"))


def test_removes_exact_byte_spans_without_python_worker(spark):
    # Synthetic texts built from UTF-8 characters of one to four bytes.
    rng = random.Random(1)
    contents = [
        "".join(rng.choices("a \0é€😀", k=rng.randint(1, 30))).encode()
        for _ in range(300)
    ]
    spans = [
        (doc_id, start, min(start + rng.randint(1, 9), len(content)))
        for doc_id, content in enumerate(contents)
        for start in rng.choices(range(len(content)), k=rng.randint(0, 6))
    ]
    removed_offsets = {
        (doc_id, offset) for doc_id, start, end in spans for offset in range(start, end)
    }
    cleaned = run_remove_spans(spark, [content.decode() for content in contents], spans)
    assert "Python" not in get_physical_plan(cleaned)
    for row, content in zip(cleaned.orderBy("doc_id").collect(), contents, strict=True):
        runs = [
            (is_removed, list(run))
            for is_removed, run in groupby(
                range(len(content)),
                lambda offset: (row.doc_id, offset) in removed_offsets,
            )
        ]
        retained_segments = [
            content[run[0] : run[-1] + 1] for is_removed, run in runs if not is_removed
        ]
        assert [tuple(span) for span in row.spans] == [
            (run[0], run[-1] + 1) for is_removed, run in runs if is_removed
        ]
        assert (row.kept_bytes, row.n_removed) == (
            b"".join(retained_segments),
            len(content) - sum(map(len, retained_segments)),
        )
        assert row.text == "".join(
            segment.decode(errors="ignore") for segment in retained_segments
        )


def test_removes_many_spans_from_long_text(spark):
    spans = [(0, start, start + 39) for start in range(0, 2_000_000, 40)]
    assert (
        run_remove_spans(spark, [("x" * 39 + "y") * 50_000], spans)
        .select("text")
        .first()
        .text
        == "y" * 50_000
    )


def test_long_texts_are_sent_to_python_in_small_batches(spark):
    texts = spark.range(0, 300, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = materialize_with_shuffle_cleanup(
        map_partitions(
            texts,
            lambda batches: ({"size": [batch.nbytes]} for batch in batches),
            "size long",
        )
    )
    assert max(row.size for row in batch_sizes.collect()) < 5 * CHUNK_BYTES
