"""Dashboard queries over the marts. Rankings break ties by ticker."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.arithmetic import percent, round_half_away
from buzztape.operators.anomalies import HIGH_ANOMALY, ticker_date_window
from buzztape.operators.mentions import TICKER_DAY
from buzztape.operators.prices import FORWARD_RETURN_COLUMNS
from buzztape.operators.ranking import get_top_n_per_key, get_top_n
from buzztape.operators.scorecard import count_prediction_result
from buzztape.operators.signals import (
    BEARISH,
    BULLISH,
    NORMAL,
    NOT_PREDICTIVE,
    PREDICTIVE,
    is_spike,
    with_mention_spike,
)

ROLLUP_GRAINS = {
    "ticker_month": ("ticker", "post_year", "post_month"),
    "ticker_year": ("ticker", "post_year"),
    "ticker": ("ticker",),
    "month": ("post_year", "post_month"),
    "year": ("post_year",),
    "all": (),
}


def top_tickers(scorecard: DataFrame, count: int = 10) -> DataFrame:
    """Return the most mentioned tickers with their spike counts and accuracy."""
    measures = [
        "total_mentions",
        "peak_daily_mentions",
        "total_spikes",
        "spike_accuracy_pct",
    ]
    ticker_metrics = scorecard.where(F.isnotnull("ticker")).select("ticker", *measures)
    return get_top_n(ticker_metrics, [F.desc("total_mentions"), "ticker"], count)


def post_spike_returns(lag: DataFrame) -> DataFrame:
    """Compute each ticker's mean forward returns over its spike days only."""
    return (
        lag.where("is_mention_spike")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("spikes"),
            F.count("return_3d_pct").alias("judged_spikes"),
            *[F.avg(name).alias(f"avg_{name}") for name in FORWARD_RETURN_COLUMNS],
        )
    )


def overall_spike_accuracy(lag: DataFrame) -> DataFrame:
    """Compute the share of spikes followed by a large move, overall and among those with a known 3-day return."""
    predictive_count = count_prediction_result(PREDICTIVE)
    return lag.where("is_mention_spike").agg(
        F.count("*").alias("total_spikes"),
        predictive_count.alias("predictive_spikes"),
        count_prediction_result(NOT_PREDICTIVE).alias("non_predictive_spikes"),
        F.count_if(F.isnull("return_3d_pct")).alias("unjudged_spikes"),
        round_half_away(percent(predictive_count, F.count("*")), 2).alias(
            "spike_accuracy_pct"
        ),
        round_half_away(percent(predictive_count, F.count("return_3d_pct")), 2).alias(
            "judged_accuracy_pct"
        ),
    )


def anomaly_ranking(anomalies: DataFrame, count: int = 10) -> DataFrame:
    """Return the top tickers by peak mention anomaly score, which is relative to each ticker's own baseline."""
    scores = anomalies.groupBy("ticker").agg(
        F.max("mention_anomaly_score").alias("peak_anomaly_score"),
        F.avg("mention_anomaly_score").alias("avg_anomaly_score"),
        F.count("*").alias("mention_days"),
    )
    return get_top_n(scores, [F.desc("peak_anomaly_score"), "ticker"], count)


def anomaly_level_counts(anomalies: DataFrame) -> DataFrame:
    """Count the ticker-days at each anomaly level and how many of them predicted a price move."""
    predictive_count = F.count_if("anomaly_was_predictive")
    return anomalies.groupBy("anomaly_level").agg(
        F.count("*").alias("ticker_days"),
        F.count_distinct("ticker").alias("tickers"),
        predictive_count.alias("predictive_days"),
        percent(predictive_count, F.count("*")).alias("predictive_pct"),
    )


def divergence_rate(lag: DataFrame) -> DataFrame:
    """Compute the frequency of each mention/price divergence signal, including signals that never occur."""
    signals = [BULLISH, BEARISH, NORMAL]
    counts = [
        F.count_if(F.col("divergence_signal") == signal).alias(signal)
        for signal in signals
    ]
    return (
        lag.agg(F.count("*").alias("all_days"), *counts)
        .unpivot("all_days", signals, "divergence_signal", "ticker_days")
        .withColumn("share_pct", percent(F.col("ticker_days"), F.col("all_days")))
        .drop("all_days")
    )


def mention_timeline(
    mentions: DataFrame, watchlist: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily and cumulative mention counts for watchlist tickers."""
    cumulative_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        mentions.where(F.isnotnull("post_date"))
        .join(watchlist, "ticker", "left_semi")
        .select(*TICKER_DAY, "mention_count", "total_score", "total_comments")
        .transform(with_mention_spike, rules)
        .withColumn("running_mentions", F.sum("mention_count").over(cumulative_window))
    )


def warehouse_metrics(
    raw_posts: DataFrame,
    raw_prices: DataFrame,
    staged_prices: DataFrame,
    mentions: DataFrame,
    panel: DataFrame,
    anomalies: DataFrame,
) -> DataFrame:
    """Return summary counts for every warehouse layer, one row per metric."""

    def aggregate_metrics(df: DataFrame, **measures: Column) -> DataFrame:
        totals = df.agg(*[measure.alias(name) for name, measure in measures.items()])
        return totals.unpivot([], list(measures), "metric", "metric_value")

    counts_by_id = raw_posts.groupBy(
        F.when(F.isnotnull("title"), F.col("post_id")).alias("valid_id")
    ).count()
    is_valid = F.isnotnull("valid_id")
    row_count = F.col("count")
    layer_metrics = [
        aggregate_metrics(
            counts_by_id,
            posts_loaded=F.sum(row_count),
            invalid_posts=F.sum(F.when(~is_valid, row_count)),
            duplicates_removed=F.sum(F.when(is_valid, row_count - 1)),
        ),
        aggregate_metrics(mentions, total_mentions=F.sum("mention_count")),
        aggregate_metrics(raw_prices, price_rows=F.count("*")),
        aggregate_metrics(staged_prices, tickers_tracked=F.count_distinct("ticker")),
        aggregate_metrics(panel, mention_spikes=F.count_if("is_mention_spike")),
        aggregate_metrics(
            anomalies,
            high_anomaly_days=F.count_if(F.col("anomaly_level") == HIGH_ANOMALY),
        ),
    ]
    return reduce(DataFrame.union, layer_metrics).na.fill(0)


def attention_rollup(lag: DataFrame) -> DataFrame:
    """Roll up the lag analysis at every grain, from ticker and month to the grand total.

    Daily rows are pre-aggregated, so only monthly totals are expanded into the six grouping sets.
    """
    dimensions = ROLLUP_GRAINS["ticker_month"]
    additive_measures = {
        "ticker_days": F.count("*"),
        "mentions": F.sum("mention_count"),
        "spikes": F.count_if("is_mention_spike"),
        "predictive_spikes": count_prediction_result(PREDICTIVE),
        "divergences": F.count_if(F.col("divergence_signal") != NORMAL),
        "return_sum": F.sum("return_3d_pct"),
        "returns": F.count("return_3d_pct"),
    }
    monthly_totals = (
        lag.dropna(subset=TICKER_DAY)
        .groupBy(*dimensions)
        .agg(*[m.alias(n) for n, m in additive_measures.items()])
    )
    totals = (
        monthly_totals.withColumn("member", F.col("ticker"))
        .groupingSets(list(ROLLUP_GRAINS.values()), *dimensions)
        .agg(
            F.count_distinct("member").alias("tickers"),
            *[F.sum(name).alias(name) for name in additive_measures],
        )
    )
    grain_key = F.concat_ws(
        ",", *[F.when(F.isnotnull(name), name) for name in dimensions]
    )
    grain = F.coalesce(
        *[
            F.when(grain_key == ",".join(columns), name)
            for name, columns in ROLLUP_GRAINS.items()
        ]
    )
    return totals.select(
        grain.alias("grain"),
        *dimensions,
        "ticker_days",
        "tickers",
        "mentions",
        "spikes",
        "predictive_spikes",
        "divergences",
        F.try_divide("return_sum", "returns").alias("avg_return_3d_pct"),
    )


def daily_trending_tickers(mentions: DataFrame, count: int = 5) -> DataFrame:
    """Return each day's most mentioned tickers with their share of mentions and previous-day rank.

    To avoid a full sort of each day, the previous rank is computed by counting the tickers that ranked
    ahead. Each ticker-day is compared only with the next day's top ``count`` tickers.
    """
    ticker_days = mentions.dropna(subset=TICKER_DAY).select(
        *TICKER_DAY, "mention_count"
    )
    daily_totals = ticker_days.groupBy("post_date").agg(
        F.sum("mention_count").alias("day_mentions")
    )
    daily_top_n = get_top_n_per_key(
        ticker_days, ["post_date"], [F.desc("mention_count"), "ticker"], count
    )

    sort_key = F.struct((-F.col("mention_count")).alias("deficit"), "ticker")
    previous_day = ticker_days.select(
        "ticker",
        F.date_add("post_date", 1).alias("post_date"),
        sort_key.alias("standing"),
    )
    previous_ranks = (
        previous_day.join(daily_top_n, TICKER_DAY, "left_semi")
        .join(
            previous_day.select("post_date", F.col("standing").alias("rival")),
            "post_date",
        )
        .where(F.col("rival") <= F.col("standing"))
        .groupBy(TICKER_DAY)
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    share = percent(F.col("mention_count"), F.col("day_mentions")).alias("share_pct")
    return (
        daily_top_n.join(daily_totals, "post_date")
        .join(previous_ranks, TICKER_DAY, "left")
        .select(
            "post_date", "place", "ticker", "mention_count", share, "previous_place"
        )
    )


def watchlist_candidates(
    daily_counts: DataFrame,
    listings: DataFrame,
    watchlist: DataFrame,
    count: int = 20,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the most mentioned listed companies that are not yet on the watchlist."""
    mention_stats = daily_counts.groupBy("ticker").agg(
        F.sum("mention_count").alias("total_mentions"),
        F.count_if(is_spike(rules)).alias("spike_days"),
        F.max("post_date").alias("last_mention_date"),
    )
    untracked = listings.join(watchlist, "ticker", "left_anti").select(
        "ticker", "company_name"
    )
    return get_top_n(
        untracked.join(mention_stats, "ticker"),
        [F.desc("total_mentions"), "ticker"],
        count,
    )
