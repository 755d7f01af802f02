"""Logistic regression training and scoring shared by all classifiers."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.sources.scratch import materialize

# Train/test split: models are trained on data before this date and evaluated on the rest.
DEFAULT_SPLIT_DATE = date(2022, 1, 1)

# Tokens are hashed into this many features, so a model's size does not depend on the vocabulary.
HASH_BUCKETS = 2**16

# A fit converges when the relative loss improvement drops below TOLERANCE. Reaching MAX_ITERATIONS is an error.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000


def train_text_classifier(
    examples: DataFrame, num_classes: int, path: str, penalty: float = 1.0
) -> None:
    """Train a classifier for ``label`` on binary hashed ``tokens`` features and save it to a new path."""
    featurizer = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    empty_features = {"tokens": F.array().cast("array<string>")}
    _train(
        examples,
        featurizer,
        empty_features,
        LogisticRegression(standardization=False),
        num_classes,
        penalty,
        path,
    )


def train_numeric_classifier(
    examples: DataFrame, feature_cols: Sequence[str], path: str, penalty: float = 1.0
) -> None:
    """Train a classifier for a 0/1 ``label`` on non-null numeric features and save it to a new path."""
    featurizer = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    _train(
        examples,
        featurizer,
        dict.fromkeys(feature_cols, F.lit(0.0)),
        LogisticRegression(),
        2,
        penalty,
        path,
    )


def with_probabilities(df: DataFrame, path: str) -> DataFrame:
    """Score rows with the saved model and add ``probabilities``, an array with one entry per class."""
    predictions = PipelineModel.load(path).transform(df)
    return predictions.select(
        *df.columns, vector_to_array(F.col("probability")).alias("probabilities")
    )


def _train(
    examples: DataFrame,
    featurizer: Transformer,
    empty_features: dict[str, Column],
    estimator: LogisticRegression,
    num_classes: int,
    penalty: float,
    path: str,
) -> None:
    """Fit and save a model with add-one smoothing and regularization inversely proportional to the row count.

    Adding one example with empty features per class ensures every class is represented, even if the
    training data is missing some or all of them.
    """
    smoothing_df = examples.sparkSession.range(num_classes, numPartitions=1).select(
        "id", *empty_features.values()
    )
    labelled_df = examples.select(F.col("label").cast("double"), *empty_features).union(
        smoothing_df
    )
    train_df = materialize(labelled_df.hint("rebalance"), "examples")
    estimator.setMaxIter(MAX_ITERATIONS).setTol(TOLERANCE).setRegParam(
        penalty / train_df.count()
    )
    model = estimator.fit(featurizer.transform(train_df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the fit did not converge in {MAX_ITERATIONS} iterations")
    PipelineModel([featurizer, model]).save(path)
