"""An interpretable quality filter: a short list of threshold rules learned from labelled documents."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from quayside.llm.arrays import split_words
from quayside.llm.decision_lists import DecisionList, learn_decision_list
from quayside.llm.documents import with_row_key
from quayside.llm.tasks import map_chunks, materialize_with_shuffle_cleanup
from quayside.llm.text_statistics import normalize_words, text_counts, text_ratios
from quayside.storage.scratch import release

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BASE_REJECT_CONDITION = f"counts.n_words < {MIN_WORDS} OR 100 * counts.n_repeat_words > {MAX_REPEAT_PERCENT} * counts.n_words"

_MAX_FLAGGED_WORDS = 5000
# Flag a word if at least this fraction of the examples containing it are toxic, after adding a non-toxic pseudocount.
_MIN_TOXIC_SHARE, _ASSUMED_HARMLESS = 0.8, 2


@dataclass(frozen=True)
class QualityRules:
    """Document rejection rules, plus the words associated with toxicity that one of their features counts."""

    rules: DecisionList = DecisionList()
    flagged_words: tuple[str, ...] = ()

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text_counts``, ``base_failed``, ``kept``, matched ``rule`` and ``document``.

        A text fails the base check if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or more
        than ``MAX_REPEAT_PERCENT`` of its words are repeats. It is kept if it passes and no rule matches. Each row is
        evaluated independently on its full text, regardless of id or other columns, in one pass without a shuffle.
        """
        with_counts = self._counted(with_row_key(documents))
        with_rule = with_counts.withColumn(
            "rule", self.rules.first_match(text_ratios(col("counts")))
        )
        is_kept = ~col("base_failed") & isnull("rule")
        return with_rule.select(
            "doc_id",
            "counts.*",
            "base_failed",
            is_kept.alias("kept"),
            "rule",
            "document",
        )

    def _counted(self, texts: DataFrame) -> DataFrame:
        counts = text_counts(texts.sparkSession, col("text"), self.flagged_words)
        return texts.withColumn("counts", counts).withColumn(
            "base_failed", expr(_BASE_REJECT_CONDITION)
        )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityRules:
    """Learn rules that reject documents with ``quality`` 0 or ``toxic`` 1 in ``labels``, joined on ``doc_id``.

    Samples up to ``max_examples`` labelled documents by hash and collects only their statistics to the driver. If an id
    or text has multiple labels, the worst is used. Null labels and labels without a matching document are ignored.
    With no examples, no rules are learned and only the base check applies.
    """
    examples = materialize_with_shuffle_cleanup(
        _select_training_examples(documents, labels, max_examples)
    )
    base_filter = QualityRules(flagged_words=_learn_flagged_words(examples))
    features = text_ratios(col("counts"))
    table = (
        base_filter._counted(examples)
        .filter("NOT base_failed")
        .select(
            xxhash64("text").alias("lot"),
            "low",
            "toxic",
            *[feature.alias(name) for name, feature in features.items()],
        )
        .orderBy("lot")
        .limit(max_examples)
        .withColumn(
            "label", when(col("low"), "low_quality").when(col("toxic"), "toxic")
        )
        .toArrow()
    )
    release(examples)
    rules = learn_decision_list(
        {name: table[name].to_numpy() for name in features}, table["label"].to_pylist()
    )
    return QualityRules(rules, base_filter.flagged_words)


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and return their distinct texts with ``low`` (quality) and ``toxic`` flags."""
    label_aggs = [bool_or(name).alias(name) for name in ("low", "toxic")]
    valid_labels = labels.filter(
        "doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic = 1)"
    )
    # Downsample first so the final top-N does not fetch ``max_examples`` rows from every partition.
    sampling_modulus = max(valid_labels.count() // (2 * max_examples), 1)
    sampled_labels = valid_labels.filter(
        pmod(xxhash64("doc_id"), lit(sampling_modulus)) == 0
    )
    label_flags = sampled_labels.selectExpr(
        "doc_id", "quality <=> 0 AS low", "toxic <=> 1 AS toxic"
    )
    selected_labels = (
        label_flags.groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        with_row_key(documents)
        .join(broadcast(selected_labels), "doc_id")
        .groupBy("text")
        .agg(*label_aggs)
    )


def _learn_flagged_words(examples: DataFrame) -> tuple[str, ...]:
    word_counts = map_chunks(
        examples,
        "text",
        _count_examples_per_word,
        "word string, examples long, toxic long",
    )
    totals = word_counts.groupBy("word").agg(
        F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic")
    )
    flagged_words = totals.filter(
        col("toxic") >= _MIN_TOXIC_SHARE * (col("examples") + _ASSUMED_HARMLESS)
    )
    return tuple(
        row.word
        for row in flagged_words.orderBy(desc("toxic"), "word")
        .limit(_MAX_FLAGGED_WORDS)
        .collect()
    )


def _count_examples_per_word(examples: pa.RecordBatch) -> dict[str, pa.Array]:
    words, text_indices = split_words(examples["text"])
    occurrences = pa.table(
        {
            "word": normalize_words(words),
            "example": text_indices,
            "toxic": examples["toxic"].take(text_indices),
        }
    )
    deduplicated = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([])
    totals = deduplicated.group_by("word", use_threads=False).aggregate(
        [("toxic", "count"), ("toxic", "sum")]
    )
    column_mapping = {"word": "word", "examples": "toxic_count", "toxic": "toxic_sum"}
    return {
        name: totals[source_column].combine_chunks()
        for name, source_column in column_mapping.items()
    }
