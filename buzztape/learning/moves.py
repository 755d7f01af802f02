"""Predict which mention days precede a large price move."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.arithmetic import finite, percent
from buzztape.learning.classifiers import (
    DEFAULT_SPLIT_DATE,
    train_numeric_classifier,
    with_probabilities,
)
from buzztape.operators.mentions import TICKER_DAY
from buzztape.operators.prices import ticker_date_window, key_by_post_date
from buzztape.operators.screens import is_shorted_small_cap, join_reports_as_of
from buzztape.operators.signals import has_large_forward_move

_REGULARIZATION = 10.0


def _feature_columns(rules: Rules) -> dict[str, Column]:
    """Return the feature expressions for a ticker-day. Heavy-tailed features are log-transformed."""
    log_mentions = F.log("mention_count")
    is_squeeze_candidate = is_shorted_small_cap(rules).cast("double")
    return {
        "talk": log_mentions,
        "unusual_talk": F.log1p("mention_anomaly_score"),
        "unusual_volume": F.log1p("volume_anomaly_score"),
        "move_today": F.log1p(F.abs("daily_return_pct")),
        "moves_this_week": F.col("week_volatility"),
        "moves_this_quarter": F.col("quarter_volatility"),
        "company_size": F.log(F.col("market_cap") / rules.small_cap_dollars),
        "short_interest": F.log1p(
            percent(F.col("short_shares"), F.col("float_shares"))
        ),
        "has_report": F.isnotnull("report_id").cast("double"),
        "squeezable": is_squeeze_candidate,
        "squeezable_talk": is_squeeze_candidate * log_mentions,
    }


def build_move_examples(
    signals: DataFrame,
    bars: DataFrame,
    reports: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one example per daily signal that has a matching price bar.

    Each has the features available at market close, the label, and the date the label became known (``settled_on``).
    """

    def rolling_volatility(window_size: int) -> Column:
        trailing_window = ticker_date_window().rowsBetween(
            1 - window_size, Window.currentRow
        )
        return F.avg(F.log1p(F.abs("close_return_pct"))).over(trailing_window)

    price_history = key_by_post_date(
        bars,
        rolling_volatility(5).alias("week_volatility"),
        rolling_volatility(60).alias("quarter_volatility"),
        F.lead("price_date", 3).over(ticker_date_window()).alias("settled_on"),
    )
    features = [
        F.coalesce(finite(value), F.lit(0.0)).alias(name)
        for name, value in _feature_columns(rules).items()
    ]
    label = has_large_forward_move(rules).alias("big_move_followed")
    enriched_df = join_reports_as_of(signals.join(price_history, TICKER_DAY), reports)
    return enriched_df.select(*TICKER_DAY, label, "settled_on", *features)


def train_move_model(
    examples: DataFrame, path: str, split_date: date = DEFAULT_SPLIT_DATE
) -> None:
    """Train on examples whose label was known before ``split_date``, and save the model."""
    train_df = examples.where(F.col("settled_on") < split_date).withColumn(
        "label", F.col("big_move_followed")
    )
    train_numeric_classifier(
        train_df, list(_feature_columns(DEFAULT_RULES)), path, _REGULARIZATION
    )


def score_moves(examples: DataFrame, path: str) -> DataFrame:
    """Return each ticker-day's label and the ``move_probability`` predicted by the saved model."""
    probability = F.col("probabilities")[1].alias("move_probability")
    return with_probabilities(examples, path).select(
        *TICKER_DAY, "big_move_followed", probability
    )
