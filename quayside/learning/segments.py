"""User segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log1p, stddev_pop, struct

from quayside.session import run_concurrently
from quayside.storage.scratch import materialize

FEATURE_COLUMNS = ("order_count", "total_spent", "recency_days")

# k-means can converge to a poor local optimum, so it runs once per seed and the lowest-cost model is kept.
SEEDS = (1, 2, 3)

# A feature with a standard deviation below this is constant up to floating-point error.
_SPREAD_EPSILON = 1e-9


def user_segments(profiles: DataFrame, count: int) -> DataFrame:
    """Assign a ``segment`` from 0 to ``count - 1`` using k-means on log-scaled, standardised ``FEATURE_COLUMNS``."""
    users = materialize(profiles.select("user_id", *FEATURE_COLUMNS))
    log_features = {
        f"scaled_{name}": log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in FEATURE_COLUMNS
    }
    stat_exprs = [
        struct(avg(feature), stddev_pop(feature)) for feature in log_features.values()
    ]
    user_count, *feature_stats = users.agg(F.count("*"), *stat_exprs).first()
    if not user_count:
        return users.withColumn("segment", lit(0))
    scaled = {
        name: (feature - mean) / stddev if stddev > _SPREAD_EPSILON else lit(0.0)
        for (name, feature), (mean, stddev) in zip(log_features.items(), feature_stats)
    }
    features_df = VectorAssembler(
        inputCols=list(scaled), outputCol="features"
    ).transform(users.withColumns(scaled))
    estimators = [
        KMeans(k=count, seed=seed, tol=1e-2, predictionCol="segment") for seed in SEEDS
    ]
    models = run_concurrently(
        users.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*users.columns, "segment")
