"""Individual ingestion and model steps, each returning its input and derived columns.

Use them to trace an unexpected value back to the rule that produced it. The row-level rules are
applied to every raw row, including records that are later dropped in staging.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.config import HORIZONS
from buzztape.operators import (
    anomalies,
    mentions,
    post_intake,
    posts,
    price_intake,
    prices,
    scorecard,
    signals,
)
from buzztape.operators.mentions import TICKER_DAY
from buzztape.operators.prices import BAR_KEY, MOVE_FLAGS, FORWARD_RETURN_COLUMNS
from buzztape.plans import build
from buzztape.plans.loads import with_ingested_at
from buzztape.plans.models import Models
from buzztape.sources import landing
from buzztape.sources.csv_files import MALFORMED_COLUMN
from buzztape.sources.inputs import read_post_export, read_price_feed, read_table
from buzztape.sources.scratch import new_scratch_path
from buzztape.sources.warehouse import Warehouse


def _read_watchlist_bars(
    spark: SparkSession, folder: str, feed: DataFrame
) -> DataFrame:
    return price_intake.parse_watchlist_bars(
        feed, read_table(spark, folder, "watchlist")
    )


def _read_export(spark: SparkSession, folder: str) -> DataFrame:
    return post_intake.fill_missing(read_table(spark, folder, "post_export"))


def _compute_baselines(spark: SparkSession, folder: str, rules: Rules) -> DataFrame:
    models = Models.read(spark, folder, rules)
    return models.per_ticker(
        anomalies.with_baselines, models.ordered_panel, rules=models.rules
    )


def _build_scorecard_section(
    spark: SparkSession,
    folder: str,
    section: Callable[[], scorecard.Measures],
    rules: Rules,
) -> DataFrame:
    return scorecard.ticker_scorecard(
        Models.read(spark, folder, rules).lag_analysis, [section]
    )


# Reading and writing


def read_posts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the post export through CSV, filling missing values with empty strings."""
    source = landing.land_post_export(
        read_table(spark, folder, "post_export"), new_scratch_path(spark, "landed")
    )
    return post_intake.fill_missing(
        read_post_export(spark, source).drop("source_path", MALFORMED_COLUMN)
    )


def read_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed bars for the watchlist and period, each with its validation error, if any."""
    source = landing.land_price_feed(
        read_table(spark, folder, "price_feed"), new_scratch_path(spark, "landed")
    )
    return _read_watchlist_bars(spark, folder, read_price_feed(spark, source)).drop(
        "numbers"
    )


def append_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw posts after appending the export, keeping duplicate ids."""
    table = Warehouse.scratch(spark, "append").raw_posts.append(
        read_table(spark, folder, "raw_posts")
    )
    return (
        table.append(with_ingested_at(conform_posts(spark, folder)))
        .read()
        .drop("ingested_at")
    )


def append_raw_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw prices after appending the vendor's bars, keeping duplicate ticker-days."""
    table = Warehouse.scratch(spark, "append").raw_prices.append(
        read_table(spark, folder, "raw_prices")
    )
    return (
        table.append(with_ingested_at(conform_price_bars(spark, folder)))
        .read()
        .drop("ingested_at")
    )


def scan_raw(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the row count and date range of each ingestion batch in both raw tables."""
    models = Models.read(spark, folder, rules)
    post_days = posts.with_post_calendar(models.raw_posts).select(
        F.lit("raw_posts"), "ingested_at", "post_date"
    )
    price_days = models.raw_prices.select(
        F.lit("raw_prices"), "ingested_at", "price_date"
    )
    return (
        post_days.union(price_days)
        .toDF("table_name", "ingested_at", "day")
        .groupBy("table_name", "ingested_at")
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def publish_views(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the five non-materialized models as SQL views and return their row counts."""
    views = build.build_warehouse(
        Models.read(spark, folder, rules),
        Warehouse.scratch(spark, "views"),
        build.VIEWS,
    )
    return build.summarize_build(views)


def write_marts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the three marts and return their row counts."""
    return build.summarize_build(
        build.write_marts(
            Models.read(spark, folder, rules), Warehouse.scratch(spark, "marts")
        )
    )


# Source records


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values in the export with empty strings."""
    return _read_export(spark, folder)


def extract_cashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per export row and ticker tagged in its title."""
    return post_intake.with_cashtags(_read_export(spark, folder)).select(
        "id", F.explode("tickers").alias("ticker")
    )


def parse_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw posting time with its parsed timestamp."""
    times_df = _read_export(spark, folder).select(
        "id", F.col("created_utc").alias("delivered"), "created_utc"
    )
    return post_intake.with_posting_time(times_df)


def conform_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the post load and return the rows it would write."""
    return post_intake.conform_posts(read_table(spark, folder, "post_export"))


def encode_tickers_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export title with its JSON-encoded ticker list."""
    tagged_df = post_intake.with_cashtags(_read_export(spark, folder))
    return post_intake.with_ticker_json(tagged_df).select(
        "id", "title", "tickers_mentioned"
    )


def encode_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON provenance record of each export row."""
    return post_intake.with_provenance(_read_export(spark, folder)).select(
        "id", "raw_json"
    )


def conform_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the price load and return the bars it would write."""
    return price_intake.conform_bars(
        _read_watchlist_bars(spark, folder, read_table(spark, folder, "price_feed"))
    )


# Posts and mentions


def filter_valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw posts that have an id and a title."""
    return posts.valid_posts(read_table(spark, folder, "raw_posts"))


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to the latest record per post, with columns ordered by sort precedence."""
    return posts.current_posts(read_table(spark, folder, "raw_posts"))


def clean_author(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each raw post's author before and after removing placeholder accounts."""
    return posts.with_clean_author(
        read_table(spark, folder, "raw_posts").select("post_id", "author"), rules
    )


def post_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the UTC date, month and year of each raw post."""
    return posts.with_post_calendar(
        read_table(spark, folder, "raw_posts").select("post_id", "created_utc")
    )


def has_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Flag raw posts whose stored ticker value is anything other than the empty list."""
    return posts.with_ticker_flag(
        read_table(spark, folder, "raw_posts").select("post_id", "tickers_mentioned")
    )


def title_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the title length of each raw post."""
    return posts.with_title_length(
        read_table(spark, folder, "raw_posts").select("post_id", "title")
    )


def high_engagement(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag raw posts whose score meets the engagement threshold."""
    return posts.with_engagement_flag(
        read_table(spark, folder, "raw_posts").select("post_id", "score"), rules
    )


def explode_tickers(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every mention counted in the daily totals, including undated, null and duplicate ones."""
    post_columns = [
        "post_id",
        "subreddit",
        "post_date",
        "post_month",
        "post_year",
        "score",
        "num_comments",
    ]
    exploded_df = mentions.explode_tickers(
        Models.read(spark, folder, rules).staged_posts
    )
    return exploded_df.select(
        *post_columns, "has_ticker", "is_high_engagement", "ticker"
    )


def daily_mentions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate mentions by ticker and day, without derived metrics."""
    return mentions.daily_totals(
        mentions.explode_mentions(Models.read(spark, folder, rules).narrow_posts, rules)
    )


def mention_velocity(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute mentions per hour for each ticker-day."""
    return mentions.with_velocity(
        daily_mentions(spark, folder, rules).select(*TICKER_DAY, "mention_count")
    )


# Price bars


def filter_valid_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw bars that have a ticker, a date and a positive close."""
    return prices.valid_prices(read_table(spark, folder, "raw_prices"))


def bar_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price change and range of each valid bar."""
    return prices.with_bar_metrics(
        filter_valid_prices(spark, folder).select(*BAR_KEY, *prices.OHLCV_COLUMNS)
    )


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the open-to-close return of each valid bar."""
    return prices.with_daily_return(
        filter_valid_prices(spark, folder).select(*BAR_KEY, "open", "close")
    )


def trade_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the date, month and year of each valid bar."""
    return prices.with_trade_calendar(
        filter_valid_prices(spark, folder).select(BAR_KEY)
    )


def forward_closes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each bar's close with the close at each forward-return horizon."""
    models = Models.read(spark, folder, rules)
    lead_columns = [f"close_{horizon}d_later" for horizon in HORIZONS]
    return models.per_ticker(prices.with_later_closes, models.staged_prices).select(
        *BAR_KEY, "close", *lead_columns
    )


def forward_returns(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each bar's forward returns with the closes used to compute them."""
    return prices.with_forward_returns(forward_closes(spark, folder, rules))


def move_flags(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag bars with a big or huge same-day move."""
    return prices.with_move_flags(daily_return(spark, folder), rules).select(
        *BAR_KEY, "daily_return_pct", *MOVE_FLAGS
    )


# Signals


def join_mentions_prices(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join daily mentions to their price bars, before any signal is derived."""
    models = Models.read(spark, folder, rules)
    joined_df = models.per_ticker(
        signals.join_mentions_prices, models.ticker_mentions, models.ordered_movements
    )
    return joined_df.drop("position")


def mention_spike(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag ticker-days with a mention spike."""
    return signals.with_mention_spike(
        daily_mentions(spark, folder, rules).select(*TICKER_DAY, "mention_count"), rules
    )


def divergence_signal(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each mention day's divergence signal with its mention count and daily return."""
    daily_df = join_mentions_prices(spark, folder, rules).select(
        *TICKER_DAY, "mention_count", "daily_return_pct"
    )
    return signals.with_divergence_signal(daily_df, rules)


def strongest_horizon(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each mention day's forward returns and the horizon of the largest."""
    return signals.with_strongest_horizon(
        join_mentions_prices(spark, folder, rules).select(
            *TICKER_DAY, *FORWARD_RETURN_COLUMNS
        )
    )


def spike_prediction(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each mention day's prediction outcome with its spike flag and 3-day return."""
    panel = Models.read(spark, folder, rules).mention_price_panel
    return signals.with_spike_prediction(
        panel.select(*TICKER_DAY, "is_mention_spike", "return_3d_pct"), rules
    )


def rolling_baselines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each mention day's count, score and volume with their rolling means."""
    daily_df = _compute_baselines(spark, folder, rules)
    return daily_df.select(
        *TICKER_DAY, "mention_count", "total_score", "volume", *anomalies.BASELINES
    )


def anomaly_scores(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each mention day's unrounded baseline ratios and rounded anomaly scores."""
    daily_df = _compute_baselines(spark, folder, rules)
    return anomalies.with_anomaly_scores(
        daily_df.select(*TICKER_DAY, "mention_ratio", "volume_ratio")
    )


def anomaly_level(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each mention day's anomaly level with the unrounded ratios that determine it."""
    daily_df = _compute_baselines(spark, folder, rules)
    return anomalies.with_anomaly_level(
        daily_df.select(*TICKER_DAY, "mention_ratio", "volume_ratio"), rules
    )


def anomaly_predictive(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag anomalous mention days that were followed by a large price move."""
    daily_df = _compute_baselines(spark, folder, rules).select(
        *TICKER_DAY, "mention_ratio", "return_3d_pct"
    )
    return anomalies.with_anomaly_outcome(daily_df, rules)


# Scorecard sections


def scorecard_mentions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return total, mean and peak mentions and the spike count per ticker."""
    return _build_scorecard_section(spark, folder, scorecard.attention, rules)


def scorecard_engagement(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize scores, comments and high-engagement posts per ticker."""
    return _build_scorecard_section(spark, folder, scorecard.engagement, rules)


def scorecard_price(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each ticker's price moves on the days it was mentioned."""
    return _build_scorecard_section(spark, folder, scorecard.same_day_moves, rules)


def scorecard_forward_returns(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each ticker's mean forward returns from the days it was mentioned."""
    return _build_scorecard_section(spark, folder, scorecard.later_moves, rules)


def scorecard_accuracy(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how often each ticker's spikes predicted a price move."""
    return _build_scorecard_section(spark, folder, scorecard.spike_accuracy, rules)


def scorecard_divergence(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize bullish and bearish divergences per ticker."""
    return _build_scorecard_section(spark, folder, scorecard.divergences, rules)
