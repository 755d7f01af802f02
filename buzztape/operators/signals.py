"""Join mentions to prices to analyze spikes, divergences and forward returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, RETURN_COLUMNS, Rules
from buzztape.functions.arithmetic import null_to_false
from buzztape.operators.mentions import MENTION_COLUMNS, TICKER_DAY
from buzztape.operators.prices import (
    MOVE_COLUMNS,
    MOVE_FLAGS,
    FORWARD_RETURN_COLUMNS,
    key_by_post_date,
)

# The labels that dashboards filter on.
BULLISH = "BULLISH_DIVERGENCE"
BEARISH = "BEARISH_DIVERGENCE"
NORMAL = "NORMAL"
PREDICTIVE = "PREDICTIVE"
NOT_PREDICTIVE = "NOT_PREDICTIVE"
NO_SPIKE = "NO_SPIKE"
HORIZON_LABELS = {1: "1 day", 3: "3 days", 5: "5 days", 10: "10 days"}

_BARS_PER_CHUNK = 4096


def is_spike(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether ``mention_count`` reaches the fixed spike threshold."""
    return F.col("mention_count") >= rules.spike_mentions


def has_large_forward_move(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the absolute three-bar forward return reaches the threshold, or null if it is unknown."""
    return F.abs("return_3d_pct") >= rules.predictive_move_pct


def classify_prediction(spike: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a spike by its forward return. Spikes with an unknown return are labeled ``NO_SPIKE``."""
    is_large_move = has_large_forward_move(rules)
    return (
        F.when(spike & is_large_move, PREDICTIVE)
        .when(spike & ~is_large_move, NOT_PREDICTIVE)
        .otherwise(NO_SPIKE)
    )


def join_mentions_prices(
    mentions: DataFrame, movements: DataFrame, sliced: bool = False
) -> DataFrame:
    """Left-join daily mentions to price bars on ticker and date.

    In ``sliced`` input, one day may have been reloaded any number of times. Its bars are then joined in
    chunks of bounded size, and only the mention rows for those days are replicated, once per chunk.
    """
    bars = key_by_post_date(movements, *MOVE_COLUMNS, "position")
    if not sliced:
        return mentions.join(bars, TICKER_DAY, "left")
    join_keys = [*TICKER_DAY, "run"]
    bars = bars.withColumn("run", F.floor(F.col("position") / _BARS_PER_CHUNK))
    return (
        mentions.join(bars.select(join_keys).distinct(), TICKER_DAY, "left")
        .join(bars, join_keys, "left")
        .drop("run")
    )


def with_mention_spike(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_mention_spike``."""
    return days.withColumn("is_mention_spike", null_to_false(is_spike(rules)))


def with_divergence_signal(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``divergence_signal``: bullish for a mention spike on a price drop, bearish for few mentions on a rise."""
    daily_return = F.col("daily_return_pct")
    is_bullish = is_spike(rules) & (daily_return < rules.divergence_fall_pct)
    is_bearish = (F.col("mention_count") < rules.quiet_mentions) & (
        daily_return > rules.divergence_rise_pct
    )
    signal = F.when(is_bullish, BULLISH).when(is_bearish, BEARISH).otherwise(NORMAL)
    return days.withColumn("divergence_signal", signal)


def mention_price_panel(
    mentions: DataFrame,
    movements: DataFrame,
    rules: Rules = DEFAULT_RULES,
    sliced: bool = False,
) -> DataFrame:
    """Enrich daily mentions with prices, forward returns, signals and the matching bar's ``position``."""
    return (
        join_mentions_prices(mentions, movements, sliced)
        .transform(with_mention_spike, rules)
        .transform(with_divergence_signal, rules)
    )


def with_strongest_horizon(days: DataFrame) -> DataFrame:
    """Add the horizon with the largest absolute return: the shortest on a tie, the longest if any return is null."""
    abs_returns = F.array(*[F.abs(name) for name in FORWARD_RETURN_COLUMNS])
    all_known = F.get(F.sort_array(abs_returns), 0).isNotNull()
    index = F.when(
        all_known, F.array_position(abs_returns, F.array_max(abs_returns))
    ).otherwise(len(FORWARD_RETURN_COLUMNS))
    labels = F.lit([HORIZON_LABELS[horizon] for horizon in RETURN_COLUMNS])
    return days.withColumn(
        "strongest_return_horizon", F.element_at(labels, index.cast("int"))
    )


def with_spike_prediction(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``spike_prediction_result``."""
    return days.withColumn(
        "spike_prediction_result", classify_prediction(F.col("is_mention_spike"), rules)
    )


def lag_analysis(panel: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each mention day's strongest return horizon and whether a spike predicted a price move."""
    price_columns = [
        "open",
        "close",
        "volume",
        "daily_return_pct",
        *FORWARD_RETURN_COLUMNS,
        *MOVE_FLAGS,
    ]
    return (
        panel.select(
            *MENTION_COLUMNS, "is_mention_spike", *price_columns, "divergence_signal"
        )
        .transform(with_strongest_horizon)
        .transform(with_spike_prediction, rules)
    )
