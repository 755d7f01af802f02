"""Predict at posting time which posts will reach high engagement, before they have any score."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.functions.dates import SECONDS_PER_HOUR, time_bucket, utc_date
from buzztape.functions.text import cashtags, lower_words
from buzztape.learning.classifiers import (
    DEFAULT_SPLIT_DATE,
    train_text_classifier,
    with_probabilities,
)

# High engagement is rare, so regularize strongly to avoid overfitting to individual words and authors.
_REGULARIZATION = 10.0


def _with_tokens(posts: DataFrame) -> DataFrame:
    """Add ``tokens``: the title's words plus a ``name=value`` token for each feature known at posting time."""
    title = F.col("title")
    created_at = F.col("created_utc")
    features = {
        "author": F.col("author"),
        "forum": F.col("subreddit"),
        "hour": F.pmod(time_bucket(created_at, SECONDS_PER_HOUR), F.lit(24)),
        "weekday": F.weekday(utc_date(created_at)),
        "length": F.floor(F.log2(F.length(title) + 1)),
        "cashtags": F.ceil(F.log2(F.array_size(cashtags(title)) + 1)),
        "opening": F.get(lower_words(title), 0),
    }
    feature_tokens = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    return posts.withColumn(
        "tokens", F.concat(lower_words(title), F.array(*feature_tokens))
    )


def train_engagement_model(
    staged_posts: DataFrame, path: str, split_date: date = DEFAULT_SPLIT_DATE
) -> None:
    """Train on posts dated before ``split_date`` that have a non-null score, and save the model."""
    train_df = staged_posts.where(
        F.isnotnull("score") & (F.col("post_date") < split_date)
    )
    train_text_classifier(
        _with_tokens(train_df).withColumn("label", F.col("is_high_engagement")),
        2,
        path,
        _REGULARIZATION,
    )


def with_engagement_probability(posts: DataFrame, path: str) -> DataFrame:
    """Add ``engagement_probability`` using the saved model. Requires only title, author, forum and posting time."""
    predictions = with_probabilities(_with_tokens(posts), path)
    return predictions.select(
        *posts.columns, F.col("probabilities")[1].alias("engagement_probability")
    )
