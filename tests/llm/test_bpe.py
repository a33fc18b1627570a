"""Test BPE token ids against tiktoken, and decoding with exact round trips."""

import random
from collections import Counter
from hashlib import sha256
from itertools import product
from unicodedata import category

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from quayside.llm.bpe import Vocabulary, decode, encode, compute_round_trip_digests
from quayside.llm.queries import token_round_trip
from quayside.llm.tables import read_vocabulary
from tests.llm.corpus import make_documents_df, random_text, with_edge_case_rows
from tests.support import collect_multiset, create_df


def tiktoken_digests(rows, vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded = [
        (doc_id, np.array(encoding.encode_ordinary(text or ""), "<u4"), text or "")
        for doc_id, text in rows
    ]
    return Counter(
        (doc_id, len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, ids, text in encoded
    )


def round_trip_digests(spark, rows, vocabulary):
    return collect_multiset(
        compute_round_trip_digests(make_documents_df(spark, rows), vocabulary).drop(
            "token_ids"
        )
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    rng = random.Random(0)
    mixed_text = "".join(
        rng.choices(
            [*" \n\t\r\x1c\x85\xa0 a'sé漢😀1²٣.!́", "'ll", "<|endoftext|>"], k=20_000
        )
    )
    boundary_length_words = [
        random_text(size, 99).replace(" ", "").replace("é", "")[:size]
        for size in (254, 255, 256, 257)
    ]
    long_words = [
        "a" * 200_001,
        " " * 5000 + "x",
        random_text(2, 20_000).replace(" ", ""),
    ]
    rows = with_edge_case_rows(
        [
            mixed_text,
            *boundary_length_words,
            *long_words,
            f"{random_text(1, 2000)} " * 120,
        ]
    )
    assert round_trip_digests(spark, rows, read_vocabulary()) == tiktoken_digests(
        rows, read_vocabulary()
    )


def test_pretokenization_matches_tiktoken_for_every_assigned_character(spark):
    # With a token for each byte followed by a letter, digit or punctuation mark, the ids reveal the split boundaries.
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *map(bytes, product(range(256), b"a1!")),
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if category(chr(code_point)) not in ("Cs", "Cn")
    ]
    rows = [
        (doc_id, separator.join(characters)) for doc_id, separator in enumerate("a1!")
    ]
    assert round_trip_digests(spark, rows, vocabulary) == tiktoken_digests(
        rows, vocabulary
    )


def test_merges_leftmost_first_with_arbitrary_ranks(spark):
    rng = random.Random(1)
    multibyte_tokens = rng.sample(
        [bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)],
        45,
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    rows = [(length, "".join(rng.choices("ab", k=length))) for length in range(300)]
    assert round_trip_digests(spark, rows, vocabulary) == tiktoken_digests(
        rows, vocabulary
    )


def test_decode_handles_null_unknown_and_truncated_ids(spark):
    token_ids = np.array(
        [read_vocabulary().ranks[b" hello"], 2**32 - 1], "<u4"
    ).tobytes()
    encoded = create_df(
        spark, [(None, 1), (token_ids + b"\x01", 2)], "token_ids binary, decoded int"
    )
    assert collect_multiset(decode(encoded, read_vocabulary()), "decoded") == Counter(
        [(b"",), (" hello�".encode(),)]
    )


def test_empty_input_returns_no_rows(spark):
    assert encode(make_documents_df(spark, []), read_vocabulary()).isEmpty()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_query_matches_tiktoken_on_sample_data(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    ]
    assert collect_multiset(
        token_round_trip(spark, str(samples / "sf0.001"))
    ) == tiktoken_digests(rows, read_vocabulary())
