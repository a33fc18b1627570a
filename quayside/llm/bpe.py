"""Byte-level BPE. Each task encodes distinct words with a recursive DuckDB CTE and decodes by ordered aggregation."""

import base64
import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from quayside.llm.arrays import expand_counts, flatten_bytes
from quayside.llm.documents import with_row_key
from quayside.llm.tasks import chunk_slices, chunk_udf

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_TYPE = np.dtype("<u4")

# The query rescans a word on every merge, so cap the word length to limit the quadratic cost.
_MAX_QUERIED_WORD_BYTES = 255
_ROWS_PER_QUERY = 2**19
# Larger chunks have a lower fraction of distinct words, so they benefit more from deduplication.
_ENCODE_CHUNK_SIZE = 2**24
_DECODE_CHUNK_SIZE = 2**22

# Each row holds one token of a word, its byte range and the next token. Each iteration selects a word's lowest pair
# by rank and position (bit-packed into one integer), drops the left row and assigns the merged token to the right row.
_MERGE_WORDS_SQL = """
WITH RECURSIVE parts(word, start, stop, token, next_token, is_final) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT
        word,
        if(start = pair_middle, pair_start, start),
        stop,
        if(start = pair_middle, merged, token),
        if(stop = pair_start, merged, next_token),
        merged IS NULL
    FROM parts
    LEFT JOIN (
        SELECT word, (pair >> 16)::INT AS merged, (pair >> 8 & 255)::INT AS pair_start, (pair & 255)::INT AS pair_middle
        FROM (
            SELECT word, min((rank << 16) + (start << 8) + stop) AS pair
            FROM parts JOIN merges ON token = left_token AND next_token = right_token
            WHERE NOT is_final
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT is_final AND start IS DISTINCT FROM pair_start
)
SELECT word, token FROM parts WHERE is_final ORDER BY word, start
"""

# DuckDB's string_agg only supports text, so token bytes are hex-encoded.
_JOIN_TOKENS_SQL = """
SELECT text_no, unhex(string_agg(digits, '' ORDER BY position))
FROM ids JOIN tokens USING (token)
GROUP BY text_no
"""


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which are also token ids, and the regex that splits text into independently encoded words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_table(self) -> pa.Table:
        """Return every token pair whose concatenation is also a token, with the merged token's rank."""
        ranks = self.ranks
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, rank = np.array(merges, np.int32).reshape(-1, 3).T
        return pa.table(
            {"left_token": left, "right_token": right, "rank": rank.astype(np.int64)}
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_tokens`` and ``token_ids`` (packed little-endian uint32).

    Special tokens are not recognised. Null and empty texts produce no tokens, and texts and words are never truncated.
    Returns one row per input row, including rows with null or duplicate ids; other columns are ignored.
    The pattern's character classes follow the Unicode version of the installed ``regex`` package.
    """
    spark = documents.sparkSession
    token_ids = chunk_udf(
        spark, _Encoder(spark, vocabulary), "binary", _ENCODE_CHUNK_SIZE
    )("text")
    encoded_df = with_row_key(documents).select("doc_id", token_ids.alias("token_ids"))
    return encoded_df.select("doc_id", _n_tokens(), "token_ids")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    Null decodes to empty bytes and unknown ids decode to U+FFFD. An incomplete trailing id is ignored.
    """
    spark = encoded_df.sparkSession
    decoded = chunk_udf(
        spark, _Decoder(spark, vocabulary), "binary", _DECODE_CHUNK_SIZE
    )("token_ids")
    return encoded_df.withColumn("decoded", decoded)


def compute_round_trip_digests(
    documents: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return ``encode`` output with SHA-256 digests of the ids and decoded bytes, to verify a lossless round trip.

    Encoding and decoding share one Python worker, which uses half the memory of chaining ``encode`` and ``decode``.
    """
    spark = documents.sparkSession
    encoder = _Encoder(spark, vocabulary)
    decoder = _Decoder(spark, vocabulary)

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = pa.array(encoder(texts), pa.binary())
        decoded = (
            content
            for chunk in chunk_slices(ids, _DECODE_CHUNK_SIZE)
            for content in decoder(ids[chunk])
        )
        return {
            "decoded_sha256": [sha256(content).hexdigest() for content in decoded],
            "token_ids": ids,
        }

    udf = chunk_udf(
        spark,
        encode_and_decode,
        "struct<decoded_sha256: string, token_ids: binary>",
        _ENCODE_CHUNK_SIZE,
    )
    result_df = (
        with_row_key(documents)
        .select("doc_id", udf("text").alias("both"))
        .select("doc_id", "both.*")
    )
    return result_df.select(
        "doc_id",
        _n_tokens(),
        sha2("token_ids", 256).alias("ids_sha256"),
        *result_df.columns[1:],
    )


def _n_tokens() -> Column:
    return (
        (octet_length("token_ids") / TOKEN_TYPE.itemsize).cast("long").alias("n_tokens")
    )


class _Encoder:
    """Per-task BPE encoder that deduplicates the words in each chunk before merging."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._ranks = spark.sparkContext.broadcast(vocabulary.ranks)
        self._merges = spark.sparkContext.broadcast(vocabulary.merge_table())
        self._split = regex.compile(vocabulary.pattern)
        self._byte_tokens = np.array(
            [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        return _create_duckdb_with_table("merges", self._merges.value)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        word_lists = [
            pa.array(self._split.findall(text.as_py(), concurrent=False), pa.string())
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, word_lists)]).tolist()
        words = pa.concat_arrays(word_lists).dictionary_encode()
        del word_lists
        pa.default_memory_pool().release_unused()
        tokens = self._tokens_of(words.dictionary.cast(pa.binary()))
        return [
            _pack_token_ids(tokens.take(words.indices[start:stop]).flatten())
            for start, stop in pairwise(offsets)
        ]

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids per word. In-vocabulary words map to one token; others are merged from their bytes."""
        ranks = self._ranks.value
        sizes = pc.binary_length(words).to_numpy()
        vocab_ids = (
            pa.array(ranks.values())
            .take(pc.index_in(words, pa.array(ranks.keys())))
            .fill_null(-1)
            .to_numpy()
        )
        results = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]

        short_indices = np.flatnonzero(
            (vocab_ids < 0) & (sizes <= _MAX_QUERIED_WORD_BYTES)
        )
        for chunk in chunk_slices(words.take(short_indices), _ROWS_PER_QUERY):
            merged = self._merge(words.take(short_indices[chunk]))
            results.append((short_indices[chunk][merged["word"]], merged["token"]))
        for long_idx in np.flatnonzero(
            (vocab_ids < 0) & (sizes > _MAX_QUERIED_WORD_BYTES)
        ):
            tokens = _merge_long_word(words[long_idx].as_py(), ranks)
            results.append((np.full(len(tokens), long_idx), tokens))

        word_indices, token_ids = map(np.concatenate, zip(*results, strict=True))
        offsets = np.append(
            0, np.cumsum(np.bincount(word_indices, minlength=len(words)))
        )
        return pa.ListArray.from_arrays(
            offsets,
            token_ids[np.argsort(word_indices, kind="stable")].astype(TOKEN_TYPE),
        )

    def _merge(self, words: pa.Array) -> dict[str, np.ndarray]:
        data, offsets = flatten_bytes(words)
        word_indices, starts = (
            column.astype(np.int32) for column in expand_counts(np.diff(offsets))
        )
        tokens = self._byte_tokens[data]
        next_tokens = pa.array(np.roll(tokens, -1), mask=np.roll(starts, -1) == 0)
        rows = pa.table(
            {
                "word": word_indices,
                "start": starts,
                "token": tokens,
                "next_token": next_tokens,
            }
        )
        return (
            self._database.register("word_bytes", rows)
            .execute(_MERGE_WORDS_SQL)
            .fetchnumpy()
        )


class _Decoder:
    """Per-task BPE decoder that processes token ids in bounded batches, regardless of text length."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._unknown = max(vocabulary.ranks.values()) + 1
        token_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        ids = np.arange(self._unknown + 1, dtype=np.int32)
        hex_tokens = [
            token_by_id.get(rank, "\N{REPLACEMENT CHARACTER}".encode()).hex()
            for rank in ids.tolist()
        ]
        self._tokens = spark.sparkContext.broadcast(
            pa.table({"token": ids, "digits": hex_tokens})
        )

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        return _create_duckdb_with_table("tokens", self._tokens.value)

    def __call__(self, packed_ids: pa.Array) -> list[bytes]:
        buffers = packed_ids.fill_null(b"").to_pylist()
        id_lists = [
            np.frombuffer(buffer, TOKEN_TYPE, len(buffer) // TOKEN_TYPE.itemsize)
            for buffer in buffers
        ]
        text_indices, positions = (
            column.astype(np.int32)
            for column in expand_counts(np.array([len(ids) for ids in id_lists]))
        )
        ids = np.minimum(np.concatenate(id_lists), self._unknown).astype(np.int32)
        rows = pa.table({"text_no": text_indices, "position": positions, "token": ids})
        chunks_by_text = [[] for _ in buffers]
        for start in range(0, rows.num_rows, _ROWS_PER_QUERY):
            self._database.register("ids", rows.slice(start, _ROWS_PER_QUERY))
            for text_idx, chunk in self._database.execute(_JOIN_TOKENS_SQL).fetchall():
                chunks_by_text[text_idx].append(chunk)
        return [b"".join(chunks) for chunks in chunks_by_text]


def _create_duckdb_with_table(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """Create an in-memory database containing one table. It is single-threaded because each task has one core."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    connection.from_arrow(table).create(name)
    return connection


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return np.asarray(ids).astype(TOKEN_TYPE).tobytes()


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in the same order as ``_MERGE_WORDS_SQL``, using a min-heap of candidate pairs."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if (
            0 < middle < len(word)
            and (merged := word[start_by_stop[middle] : stop_by_start[middle]]) in ranks
        ):
            heapq.heappush(
                heap,
                (ranks[merged], start_by_stop[middle], middle, stop_by_start[middle]),
            )

    for middle in range(len(word)):
        push_candidate(middle)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == middle and stop_by_start.get(middle) == stop:
            stop_by_start[start], start_by_stop[stop] = stop_by_start.pop(
                middle
            ), start_by_stop.pop(middle)
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
