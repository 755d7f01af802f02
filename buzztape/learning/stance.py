"""Classify titles as bullish, bearish or neutral with a model trained on reader annotations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.functions.text import CASHTAG_PATTERN, lower_words
from buzztape.learning.classifiers import (
    DEFAULT_SPLIT_DATE,
    train_text_classifier,
    with_probabilities,
)
from buzztape.operators.posts import with_post_calendar
from buzztape.operators.titles import NEGATIONS

STANCES = ["bullish", "bearish", "neutral"]


def majority_stances(labels: DataFrame) -> DataFrame:
    """Return each labelled post's ``known_stance``: the strict majority of its valid labels, or null if none."""
    stance = F.col("stance")
    majority = [
        F.when(2 * F.count_if(stance == name) > F.count("*"), name) for name in STANCES
    ]
    return (
        labels.where(stance.isin(STANCES))
        .groupBy("post_id")
        .agg(F.coalesce(*majority).alias("known_stance"))
    )


def with_known_stance(
    posts: DataFrame, labels: DataFrame, split_date: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Add ``known_stance`` and ``data_split``, which is 'train', 'test' or 'unlabelled'."""
    split = (
        F.when(F.isnull("known_stance") | F.isnull("post_date"), "unlabelled")
        .when(F.col("post_date") < split_date, "train")
        .otherwise("test")
    )
    return (
        with_post_calendar(posts)
        .join(majority_stances(labels), "post_id", "left")
        .withColumn("data_split", split)
    )


def _with_tokens(posts: DataFrame) -> DataFrame:
    """Add ``tokens``, the title's unigrams and bigrams.

    Cashtags are removed because they do not indicate stance. A negated word becomes a single ``not_<word>`` token.
    """
    text = F.array_join(
        lower_words(F.regexp_replace("title", CASHTAG_PATTERN, " ")), " "
    )
    unigrams = F.split(
        F.regexp_replace(text, rf"(?<![^ ])({'|'.join(NEGATIONS)}) ", "not_"), " "
    )
    bigrams = F.transform(
        "single", lambda word, index: F.concat_ws(" ", word, F.get("single", index + 1))
    )
    return (
        posts.withColumn("single", unigrams)
        .withColumn("tokens", F.concat("single", bigrams))
        .drop("single")
    )


def train_stance_model(labelled_posts: DataFrame, path: str) -> None:
    """Train on the 'train' split produced by ``with_known_stance``, and save the model."""
    label = F.array_position(F.lit(STANCES), F.col("known_stance")) - 1
    train_df = labelled_posts.where(F.col("data_split") == "train").withColumn(
        "label", label
    )
    train_text_classifier(_with_tokens(train_df), len(STANCES), path)


def with_predicted_stance(posts: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_stance`` and ``confidence`` for each title using the saved model."""
    confidence = F.array_max("probabilities")
    stance = F.element_at(
        F.lit(STANCES), F.array_position("probabilities", confidence).cast("int")
    )
    predictions = with_probabilities(_with_tokens(posts), path)
    return predictions.select(
        *posts.columns, stance.alias("predicted_stance"), confidence.alias("confidence")
    )
