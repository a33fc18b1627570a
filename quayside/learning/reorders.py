"""Reorder prediction and next-purchase recommendations."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    concat,
    desc,
    exp,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    struct,
    unix_seconds,
    when,
)

from quayside.functions.calendar import SECONDS_PER_DAY
from quayside.operators.dedup import top_rows
from quayside.operators.joins import skew_join
from quayside.storage.scratch import materialize

# Strength of the global popularity prior, as an equivalent number of the user's own purchases.
POPULARITY_WEIGHT = 15.0
HALF_LIFE_DAYS = 60.0


def _days_between(start: Column, end: Column) -> Column:
    return (unix_seconds(end) - unix_seconds(start)) / SECONDS_PER_DAY


def _build_features() -> dict[str, Column]:
    """Build low-cardinality features from the item and earlier purchases. None uses the ``reordered`` label."""
    order_ts = col("order_timestamp")
    is_anonymous = isnull("first_bought")
    bought_before = ~is_anonymous & (col("first_bought") < order_ts)
    is_first_purchase = ~is_anonymous & ~bought_before
    tenure_days = _days_between(col("first_seen"), order_ts)
    features = {
        "bought_before": bought_before,
        "is_anonymous": is_anonymous,
        "first_order": isnull("days_since_prior_order"),
        "first_order_yet_bought": isnull("days_since_prior_order") & bought_before,
        "cart_depth": floor(log2(greatest("add_to_cart_order", lit(1)))),
        # The longer a user's history without a product, the less likely they bought it before the data begins.
        "seen_without_it": when(
            is_first_purchase, floor(log2(1 + tenure_days))
        ).otherwise(0),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def predict_reorder_probabilities(items: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a logistic regression on labelled items before ``cutoff`` and predict a ``probability`` for all others."""
    first_purchases = (
        items.dropna(subset=["user_id", "product_id"])
        .groupBy("user_id", "product_id")
        .agg(F.min("order_timestamp").alias("first_bought"))
    )
    first_seen = first_purchases.groupBy("user_id").agg(
        F.min("first_bought").alias("first_seen")
    )
    history = skew_join(
        items,
        skew_join(first_purchases, first_seen, "user_id"),
        ["user_id", "product_id"],
        "left",
    )
    features = _build_features()
    is_training = isnotnull("reordered") & (col("order_timestamp") < cutoff)
    examples = materialize(
        history.withColumns(features).select(
            "order_item_id", "reordered", is_training.alias("is_training"), *features
        )
    )
    log_odds = _fit_log_odds(examples.filter("is_training"), list(features))
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return examples.filter("NOT is_training").select(
        "order_item_id", "reordered", probability
    )


def _fit_log_odds(train_df: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression.

    Identical examples are aggregated into one weighted row, which gives the same fit with a single pass over the data.
    The features yield at most a few thousand such rows. Sorting them in one partition makes the fit bit-reproducible.
    """
    example_counts = train_df.groupBy(
        col("reordered").cast("double").alias("label"), *features
    ).count()
    weighted_examples = materialize(
        example_counts.repartition(1).sortWithinPartitions("label", *features)
    )
    if weighted_examples.isEmpty():
        return lit(0.0)
    features_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        weighted_examples
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
        features_df
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (col(name) * weight for name, weight in zip(features, weights)),
        lit(model.intercept),
    )


def recommendations(items: DataFrame, cutoff: datetime, count: int) -> DataFrame:
    """Recommend the top ``count`` products for each user with a purchase before ``cutoff``.

    A product's ``score`` is the user's time-decayed purchase count plus its popularity share of ``POPULARITY_WEIGHT``:
    the posterior of a multinomial preference model with a Dirichlet prior. Only previously purchased products and the
    ``count`` most popular ones can rank in the top ``count``, so no other user-product pairs are scored.
    """
    age_days = _days_between(col("order_timestamp"), lit(cutoff))
    # Decimal sums are order-independent, so near ties rank deterministically.
    decay_weight = F.pow(0.5, age_days / HALF_LIFE_DAYS).cast("decimal(7,6)")
    purchases = materialize(
        items.filter(col("order_timestamp") < cutoff)
        .dropna(subset=["user_id", "product_id"])
        .groupBy("user_id", "product_id")
        .agg(F.sum(decay_weight).cast("double").alias("own"))
    )
    popularity = F.count("*") / max(purchases.count(), 1)
    priors = materialize(
        purchases.groupBy("product_id").agg(
            (popularity * POPULARITY_WEIGHT).alias("score")
        )
    )
    sort_order = [desc("score"), asc("product_id")]
    best_sellers = (
        priors.orderBy(*sort_order)
        .limit(count)
        .agg(collect_list(struct("product_id", "score")))
    )
    scored_purchases = skew_join(purchases, priors, "product_id").withColumn(
        "score", col("score") + col("own")
    )
    top_purchases = top_rows(scored_purchases, ["user_id"], sort_order, count, "place")
    candidates = concat(
        collect_list(struct("product_id", "score")), best_sellers.scalar()
    )
    return (
        top_purchases.groupBy("user_id")
        .agg(candidates.alias("offers"))
        .select("user_id", inline("offers"))
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .transform(top_rows, ["user_id"], sort_order, count, "place")
        .select("user_id", "place", "product_id", "score")
    )
