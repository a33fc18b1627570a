"""Exact full-text counts and derived ratios, used by threshold-based quality rules."""

from collections.abc import Sequence
from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import greatest, lit

from quayside.llm.arrays import expand_counts, flatten_bytes, split_words
from quayside.llm.tasks import chunk_udf

_CHARACTER_SETS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_marks": punctuation,
}

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
    "n_flagged_words",
    *_CHARACTER_SETS,
)


def text_counts(
    spark: SparkSession, text: Column, flagged_words: Sequence[str] = ()
) -> Column:
    """Return a struct column with the ``COUNT_FIELDS`` of each text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words in trigrams that occur more than once in the text, ``n_short_words``
    words of up to three characters and ``n_flagged_words`` words found in ``flagged_words`` after ``normalize_words``.
    """
    return_type = f"struct<{', '.join(f'{name}: long' for name in COUNT_FIELDS)}>"
    return chunk_udf(
        spark, partial(_compute_counts, flagged_words=flagged_words), return_type
    )(text)


def text_ratios(counts: Column) -> dict[str, Column]:
    """Derive named, non-null statistics from ``text_counts``. All except ``flagged_words`` are length-normalized."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "repeated_word_share": safe_ratio("n_repeat_words", "n_words"),
        "repeated_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "short_word_share": safe_ratio("n_short_words", "n_words"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        "punctuation_share": safe_ratio("n_marks", "word_chars"),
        "flagged_word_share": safe_ratio("n_flagged_words", "n_words"),
        "flagged_words": counts["n_flagged_words"].cast("double"),
    }


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.ascii_trim(pc.utf8_lower(words), punctuation)


def _compute_counts(
    texts: pa.Array, flagged_words: Sequence[str]
) -> dict[str, np.ndarray]:
    words, text_idx = split_words(texts)
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    lengths = pc.utf8_length(unique_words).to_numpy()
    is_flagged = pc.is_in(
        normalize_words(unique_words), pa.array(flagged_words, unique_words.type)
    ).to_numpy(zero_copy_only=False)
    word_stats = {
        "word_chars": lengths,
        "n_short_words": lengths <= 3,
        "n_flagged_words": is_flagged,
    }
    data, offsets = flatten_bytes(unique_words)
    byte_word_ids, _ = expand_counts(np.diff(offsets))
    for name, characters in _CHARACTER_SETS.items():
        in_charset = np.isin(np.arange(256), list(characters.encode()))
        word_stats[name] = np.bincount(
            byte_word_ids[in_charset[data]], minlength=len(unique_words)
        )

    line_text_idx, unique_line_text_idx = _get_line_text_indices(texts)
    return {
        **{
            name: count_per_text(text_idx, values[word_ids])
            for name, values in word_stats.items()
        },
        "n_words": count_per_text(text_idx),
        "n_repeat_words": count_per_text(
            text_idx[_in_repeated_window(word_ids, text_idx)]
        ),
        "n_lines": count_per_text(line_text_idx),
        "n_dup_lines": count_per_text(line_text_idx)
        - count_per_text(unique_line_text_idx),
    }


def _get_line_text_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each non-blank line, before and after deduplicating lines within each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_idx = pc.list_parent_indices(lines).to_numpy()[has_word]
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()[has_word]
    return text_idx, np.unique(text_idx << 32 | line_ids) >> 32


def _in_repeated_window(word_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Flag words in trigrams repeated within a text. Builds n-gram ids word by word, pruning unique prefixes."""
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    ngram_ids = text_idx[starts]
    for offset in range(3):
        ngram_keys = ngram_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(text_idx), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
