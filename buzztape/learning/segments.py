"""Cluster tickers by mention activity and price response to separate hype-driven stocks from unaffected ones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.sources.scratch import materialize

FEATURE_COLUMNS = ("log_mentions", "spike_share", "avg_abs_return_3d_pct")

_MAX_INIT_ATTEMPTS = 10


def compute_ticker_features(signals: DataFrame) -> DataFrame:
    """Aggregate daily signals into ``FEATURE_COLUMNS`` for each ticker with at least one three-day return."""
    features_df = signals.groupBy("ticker").agg(
        F.log(F.sum("mention_count")).alias("log_mentions"),
        (F.count_if("is_mention_spike") / F.count("*")).alias("spike_share"),
        F.avg(F.abs("return_3d_pct")).alias("avg_abs_return_3d_pct"),
    )
    return features_df.where(F.isnotnull("avg_abs_return_3d_pct"))


def _standardise_features(features_df: DataFrame) -> Column:
    """Return a vector of the features scaled to zero mean and unit variance. Constant features become 0."""
    stats = features_df.select(
        [
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name)).alias(
                name
            )
            for name in FEATURE_COLUMNS
        ]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            FEATURE_COLUMNS, stats, strict=True
        )
    ]
    return array_to_vector(F.array(*scaled))


def ticker_segments(signals: DataFrame, max_clusters: int = 4) -> DataFrame:
    """Return each ticker's features and k-means ``segment``, retrying with a new seed if a cluster is empty."""
    features_df = materialize(
        compute_ticker_features(signals).sortWithinPartitions("ticker"), "traits"
    )
    num_clusters = (
        features_df.select(*FEATURE_COLUMNS).distinct().limit(max_clusters).count()
    )
    if num_clusters < 2:
        return features_df.withColumn("segment", F.lit(0))
    scaled_df = features_df.withColumn("features", _standardise_features(features_df))
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=300, tol=1e-9, predictionCol="segment"
        ).fit(scaled_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(scaled_df).drop("features")
    raise RuntimeError(
        f"none of {_MAX_INIT_ATTEMPTS} starts gave {num_clusters} segments"
    )
