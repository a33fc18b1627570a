"""Synthetic test documents and helpers for brute-force reference implementations."""

import random
import re
from itertools import combinations

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = "row_id row_hash document spans cut counts kept rule fingerprint leaks token_ids n_removed start".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "a\x00b \x1c \x85 c\xa0d   é É İ ß 漢字 😀",
    "x" * 3000,
    "la " * 700,
    "same line\nsame line\n\n \nsame line\r\nother #*$%&|<> line\n",
]


def random_text(seed, n_words):
    """Generate random words from a vocabulary large enough that texts with different seeds barely overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnorstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_words(text, *positions, mark="edit"):
    """Replace the word at each of ``positions`` with ``mark`` followed by the position."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def with_edge_case_rows(texts):
    """Return (id, text) rows for ``texts``, followed by edge-case texts, null ids, a duplicate row and a duplicate id."""
    id_edge_cases = [
        (None, random_text("n", 70)),
        (None, None),
        *[(-7, random_text("r", 70))] * 2,
        (-7, random_text("s", 70)),
    ]
    return [*enumerate([*texts, *EDGE_CASE_TEXTS]), *id_edge_cases]


def make_documents_df(spark, rows):
    """Build a multi-partition documents DataFrame with extra columns to test for name collisions."""
    extra_columns = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    return (
        create_df(spark, rows, DOCUMENT_SCHEMA)
        .selectExpr("*", *extra_columns)
        .repartition(2)
    )


def reference_components(items, has_edge):
    """Return each item's connected component as a set of indexes, by comparing all pairs."""
    components = [{index} for index in range(len(items))]
    for left, right in combinations(range(len(items)), 2):
        if components[left] is not components[right] and has_edge(
            items[left], items[right]
        ):
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return components
