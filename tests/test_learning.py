"""Tests for the ML models: performance on held-out data and handling of insufficient training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from buzztape import Models
from buzztape.learning import moves, stance
from buzztape.learning.classifiers import DEFAULT_SPLIT_DATE
from buzztape.learning.segments import FEATURE_COLUMNS, ticker_segments
from buzztape.queries import predictions
from buzztape.queries.definitions import build_query_sql
from tests.builders import (
    make_bar,
    make_mention_posts,
    day,
    make_df,
    make_post,
    values,
    write_data_folder,
)
from tests.comparison import assert_same_rows, run_sql


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_stance_model_meets_holdout_accuracy_threshold(spark, sample_folder):
    predicted = (
        predictions.title_stance_model(spark, sample_folder).toArrow().to_pandas()
    )
    staged = run_sql(sample_folder, build_query_sql("staged_posts")).to_pandas()
    assert sorted(predicted.post_id) == sorted(staged.post_id)
    held_out = predicted[predicted.data_split == "test"]
    assert (held_out.predicted_stance == held_out.known_stance).mean() >= 0.7
    assert predicted.confidence.between(1 / 3, 1).all()
    assert (
        predicted.merge(staged, on="post_id")
        .groupby("title")
        .confidence.nunique()
        .max()
        == 1
    )


def test_known_stance_requires_majority_of_valid_labels(models_of):
    votes_by_post = {
        "a": ["bullish", "bearish"],
        "b": ["bearish", "unsure", None],
        "c": ["neutral"] * 2 + ["bullish"],
        "d": ["bullish"],
    }
    labels = [
        {"post_id": post_id, "stance": vote}
        for post_id, votes in votes_by_post.items()
        for vote in votes
    ]
    models = models_of(
        [
            make_post("a"),
            make_post("b", on=305),
            make_post("c", on=306),
            make_post("d", created_utc=None),
        ],
        post_labels=labels,
    )
    labelled = stance.with_known_stance(
        models.narrow_posts, models.table("post_labels")
    )
    actual = values(labelled, "known_stance", "data_split", by="post_id")
    assert actual == [
        (None, "unlabelled"),
        ("bearish", "train"),
        ("neutral", "test"),
        ("bullish", "unlabelled"),
    ]


def test_engagement_model_meets_holdout_auc_threshold(spark, sample_folder):
    predicted = predictions.high_engagement_model(spark, sample_folder).toArrow()
    holdout_sql = f"SELECT post_id, is_high_engagement FROM ({build_query_sql('staged_posts')}) WHERE post_date >= '2022-01-01'"
    assert_same_rows(
        predicted.drop_columns("engagement_probability"),
        run_sql(sample_folder, holdout_sql),
    )
    pdf = predicted.to_pandas()
    assert pdf.engagement_probability.between(0, 1).all()
    assert area_under_curve(pdf.engagement_probability, pdf.is_high_engagement) >= 0.6


def test_big_move_model_meets_holdout_auc_threshold(spark, sample_folder):
    predicted = predictions.big_move_model(spark, sample_folder).toArrow()
    holdout_sql = f"""
        SELECT ticker, post_date, abs(return_3d_pct) >= 5 AS big_move_followed
        FROM ({build_query_sql("signal_days")}) WHERE post_date >= '2022-01-01' AND close IS NOT NULL
    """
    assert_same_rows(
        predicted.drop_columns("move_probability"), run_sql(sample_folder, holdout_sql)
    )
    pdf = predicted.to_pandas()
    assert pdf.move_probability.between(0, 1).all()
    labelled = pdf.dropna()
    assert (
        area_under_curve(
            labelled.move_probability, labelled.big_move_followed.astype(bool)
        )
        >= 0.6
    )


@pytest.mark.parametrize("cut", [DEFAULT_SPLIT_DATE, day(100)])
def test_move_examples_have_no_lookahead_bias(spark, sample_folder, cut):
    def build_examples(models):
        return moves.build_move_examples(
            models.signal_days, models.latest_prices, models.table("short_reports")
        )

    full_models = Models.read(spark, sample_folder)
    point_in_time = moves.build_move_examples(
        full_models.replacing(
            raw_prices=full_models.raw_prices.where(F.col("price_date") < cut)
        ).signal_days,
        full_models.latest_prices.where(F.col("price_date") < cut),
        full_models.table("short_reports").where(F.col("published_on") < cut),
    )
    retrospective = build_examples(full_models).where(F.col("post_date") < cut)
    assert_same_rows(
        *(
            df.drop("big_move_followed", "settled_on")
            for df in (point_in_time, retrospective)
        )
    )
    assert_same_rows(
        point_in_time.where(F.isnotnull("big_move_followed")),
        retrospective.where(F.col("settled_on") < cut),
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.title_stance_model,
        predictions.high_engagement_model,
        predictions.big_move_model,
    ],
)
def test_model_scores_every_row_without_training_data(spark, tmp_path, query):
    posts = make_mention_posts(
        "A", {400: 1, 401: 1}, title="", author=None, subreddit=None, score=None
    )
    folder = write_data_folder(
        tmp_path,
        raw_posts=posts,
        raw_prices=[
            make_bar("A", offset, open=None, volume=None) for offset in (400, 401)
        ],
    )
    assert [0.3 < row[-1] < 0.7 for row in query(spark, folder).collect()] == [
        True,
        True,
    ]


def test_ticker_clusters_are_compact_and_converged(spark, sample_folder):
    actual = predictions.ticker_segments(spark, sample_folder).toArrow()
    features_sql = f"""
        SELECT ticker, ln(sum(mention_count)) AS log_mentions, mean(is_mention_spike::INT) AS spike_share,
            mean(abs(return_3d_pct)) AS avg_abs_return_3d_pct
        FROM ({build_query_sql("signal_days")}) GROUP BY ticker HAVING count(return_3d_pct) > 0
    """
    assert_same_rows(
        actual.drop_columns("segment"), run_sql(sample_folder, features_sql)
    )
    features = actual.select(FEATURE_COLUMNS).to_pandas().to_numpy()
    labels = actual["segment"].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.65 * (scaled**2).sum()


@pytest.mark.parametrize(
    ("counts", "segments"),
    [([], 0), ([5, 5], 1), ([1, 1, 9], 2), ([1] * 50 + [2, 3, 900], 4)],
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, counts, segments):
    schema = "ticker string, mention_count bigint, is_mention_spike boolean, return_3d_pct double"
    signal_days = make_df(
        spark, schema, [(str(n), count, False, 0.1) for n, count in enumerate(counts)]
    )
    assert set(values(ticker_segments(signal_days), "segment")) == set(range(segments))
