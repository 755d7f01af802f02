"""ML queries. Each classifier is trained on earlier years, saved and reloaded for inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.learning import engagement, moves, segments, stance
from buzztape.learning.classifiers import DEFAULT_SPLIT_DATE
from buzztape.operators.posts import with_engagement_flag, with_post_calendar
from buzztape.plans.models import Models
from buzztape.sources.scratch import materialize, new_scratch_path


def title_stance_model(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each post as bullish, bearish or neutral, returning predictions alongside reader labels."""
    models = Models.read(spark, folder, rules)
    model_path = new_scratch_path(spark, "stance-model")
    titles = models.current_posts(through="created_utc").select(
        "post_id", "title", "created_utc"
    )
    labeled_titles = materialize(
        stance.with_known_stance(titles, models.table("post_labels")), "titles"
    )
    stance.train_stance_model(labeled_titles, model_path)
    predictions = stance.with_predicted_stance(labeled_titles, model_path)
    return predictions.select(
        "post_id", "data_split", "known_stance", "predicted_stance", "confidence"
    )


def big_move_model(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability of a large price move after each mention day in the holdout period."""
    models = Models.read(spark, folder, rules)
    model_path = new_scratch_path(spark, "move-model")
    features = moves.build_move_examples(
        models.signal_days, models.latest_prices, models.table("short_reports"), rules
    )
    examples = materialize(features, "move-examples")
    moves.train_move_model(examples, model_path)
    return moves.score_moves(
        examples.where(F.col("post_date") >= DEFAULT_SPLIT_DATE), model_path
    )


def high_engagement_model(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability of high engagement for each post in the holdout period."""
    models = Models.read(spark, folder, rules)
    model_path = new_scratch_path(spark, "engagement-model")
    current_posts = with_post_calendar(models.current_posts(through="subreddit"))
    posts = materialize(
        with_engagement_flag(current_posts, rules).drop(
            "tickers_mentioned", "ingested_at"
        ),
        "posts",
    )
    engagement.train_engagement_model(posts, model_path)
    scored = engagement.with_engagement_probability(
        posts.where(F.col("post_date") >= DEFAULT_SPLIT_DATE), model_path
    )
    return scored.select("post_id", "is_high_engagement", "engagement_probability")


def ticker_segments(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group tickers into four clusters by mention activity and price response."""
    return segments.ticker_segments(Models.read(spark, folder, rules).signal_days)
