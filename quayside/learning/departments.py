"""Department classification from product names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    trim,
    when,
)

from quayside.functions.conversions import to_text
from quayside.operators.joins import skew_join, union_all

# Number of labelled products a word must appear in before its evidence outweighs the department prior.
SMOOTHING = 6.0


def predict_departments(products: DataFrame) -> DataFrame:
    """Return each product's ``label`` and the department ``predicted`` from its name by a leave-one-out model.

    The model is naive Bayes over the words in the name. It is count-based, so holding out a product only requires
    subtracting its own counts, and all predictions are computed in a single pass.
    """
    name = lower(coalesce("product_name", lit("")))
    words = array_distinct(regexp_extract_all(name, lit(r"[\p{L}\p{M}]{2,}"), 0))
    tokenized = products.select(
        "product_id",
        to_text(lower(trim("department"))).alias("label"),
        words.alias("words"),
    )
    return tokenized.drop("words").join(
        _select_best_candidates(_score_candidates(tokenized)), "product_id", "left"
    )


def _get_candidate_word_counts(tokenized: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the word ``count`` and department ``size`` for each product, ``word`` and ``candidate`` department.

    Of the departments that share no word with a name, only the largest can score highest, or the second largest once
    the product is held out. Those two are added as candidates for every product, with a null ``word``.
    """
    class_sizes = labelled.groupBy("candidate").agg(count("*").alias("size"))
    word_counts = (
        labelled.withColumn("word", explode("words"))
        .groupBy("word", "candidate")
        .count()
    )
    matches = skew_join(
        tokenized.withColumn("word", explode("words")),
        skew_join(word_counts, class_sizes, "candidate"),
        "word",
    )
    largest_classes = (
        class_sizes.orderBy(desc("size"), "candidate")
        .limit(2)
        .withColumn("count", col("size"))
    )
    fallbacks = tokenized.withColumn(
        "largest", largest_classes.agg(collect_list(struct("*"))).scalar()
    )
    return union_all([matches, fallbacks.select(*tokenized.columns, inline("largest"))])


def _score_candidates(tokenized: DataFrame) -> DataFrame:
    """Compute the ``prior`` and unnormalised log posterior (``score``) per product and ``candidate``."""
    labelled = tokenized.dropna(subset="label").withColumnRenamed("label", "candidate")
    held_out_count = col("label").eqNullSafe(col("candidate")).cast("int")
    prior = (col("size") - held_out_count) / (
        labelled.count() - isnotnull("label").cast("int")
    )
    evidence = when(
        isnotnull("word"), log1p((col("count") - held_out_count) / (prior * SMOOTHING))
    )
    return (
        _get_candidate_word_counts(tokenized, labelled)
        .filter(col("count") > held_out_count)
        .groupBy("product_id", "candidate")
        .agg(
            F.max(prior).alias("prior"),
            F.sum(evidence.otherwise(0.0)).alias("evidence"),
        )
        .withColumn("score", log("prior") + col("evidence"))
    )


def _select_best_candidates(scores: DataFrame) -> DataFrame:
    """Return each product's top candidate and its probability. Unscored departments contribute only their prior."""
    score, max_score = col("score"), col("best")
    unscored_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max(max_score))
    return (
        scores.withColumn("best", F.max(score).over(Window.partitionBy("product_id")))
        .groupBy("product_id")
        .agg(
            F.min(when(score == max_score, col("candidate"))).alias("predicted"),
            (1 / (F.sum(exp(score - max_score)) + unscored_mass)).alias("confidence"),
        )
    )
