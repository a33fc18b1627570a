"""Test block-wise separator scans against a reference that splits each file in one pass."""

from collections import Counter

import numpy as np
import pytest

from quayside.llm.token_files import count_tokens
from tests.support import collect_multiset, create_df

FILES_SCHEMA = "path string, size long"
EOS_TOKEN_ID = 0x0102


def iter_expected_document_spans(path, token_ids):
    ends = [
        offset for offset, token_id in enumerate(token_ids) if token_id == EOS_TOKEN_ID
    ]
    starts = [0, *(end + 1 for end in ends)]
    for position, (start, end) in enumerate(
        zip(starts, [*ends, len(token_ids)], strict=True)
    ):
        if start < len(token_ids):
            yield path, position, start, end - start, end < len(token_ids)


@pytest.mark.parametrize(
    ("token_type", "block_tokens"),
    [("<u2", 1), ("<u2", 7), ("<u4", 16), (">u2", 2**22)],
)
def test_document_spans_are_merged_across_blocks(
    spark, tmp_path, token_type, block_tokens
):
    tokens_by_file = {
        "random": np.random.default_rng(0)
        .choice([EOS_TOKEN_ID, 0x0200, 0x0001, 7], 300)
        .tolist(),
        "one long document": [5] * 200 + [EOS_TOKEN_ID],
        "unterminated": [EOS_TOKEN_ID, *[5] * 60],
        "without separator": [5] * 33,
        "only separators": [EOS_TOKEN_ID] * 14,
        "empty": [],
    }
    rows = [(None, 8), (f"file:{tmp_path}/random", None)]
    expected = Counter()
    for name, token_ids in tokens_by_file.items():
        size = (tmp_path / name).write_bytes(
            np.array(token_ids, token_type).tobytes() + b"\x02" * (name == "random")
        )
        rows += [(f"file:{tmp_path / name}", size)] * 2
        expected.update(
            iter_expected_document_spans(f"file:{tmp_path / name}", token_ids)
        )
    token_files_df = create_df(spark, rows, FILES_SCHEMA).selectExpr(
        "*", "0 AS first", "0 AS position"
    )
    assert (
        collect_multiset(
            count_tokens(token_files_df, EOS_TOKEN_ID, token_type, block_tokens)
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_df(spark, [], FILES_SCHEMA), EOS_TOKEN_ID).isEmpty()
