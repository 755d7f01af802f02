"""Backtests that buy at the close of a signal day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, RETURN_COLUMNS, Rules
from buzztape.functions.arithmetic import percent_change
from buzztape.operators.anomalies import HIGH_ANOMALY
from buzztape.operators.distributions import with_cumulative_weight
from buzztape.operators.prices import ticker_date_window
from buzztape.operators.signals import is_spike


def signal_trades(daily_signals: DataFrame) -> DataFrame:
    """Return one trade per signal day, triggered ``strategy`` and horizon with a non-null ``gain``."""
    strategies = F.array(
        F.when(F.col("is_mention_spike"), "every_spike"),
        F.when(F.col("anomaly_level") == HIGH_ANOMALY, "high_anomaly"),
    )
    exits = [
        F.struct(F.lit(horizon).alias("horizon_days"), F.col(name).alias("gain"))
        for horizon, name in RETURN_COLUMNS.items()
    ]
    return (
        daily_signals.withColumn("strategy", F.explode(strategies))
        .where(F.isnotnull("strategy"))
        .select(
            "strategy",
            F.year("post_date").alias("trade_year"),
            F.inline(F.array(*exits)),
        )
        .where(F.isnotnull("gain"))
    )


def spike_trade_costs(
    daily_signals: DataFrame, costs_bps: Sequence[int] = (0, 10, 25, 50, 100)
) -> DataFrame:
    """Compute each strategy's returns net of fees and slippage, charged in basis points on entry and exit.

    ``break_even_bps`` is the cost at which the mean return is zero; it is negative for a losing strategy.
    """
    growth = 1 + F.col("gain") / 100
    cost = F.col("cost_bps") / 10_000
    net_return = percent_change(growth * (1 - cost), 1 + cost)
    return (
        signal_trades(daily_signals)
        .withColumn("cost_bps", F.explode(F.lit(list(costs_bps))))
        .groupBy("strategy", "horizon_days", "cost_bps")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(net_return > 0).alias("winners"),
            F.avg(net_return).alias("avg_net_return_pct"),
            ((F.avg(growth) - 1) / (F.avg(growth) + 1) * 10_000).alias(
                "break_even_bps"
            ),
        )
    )


def spike_trade_returns(daily_signals: DataFrame) -> DataFrame:
    """Summarize returns before costs from trading every signal, by strategy, horizon and year."""
    keys = ["strategy", "horizon_days", "trade_year"]
    histogram = signal_trades(daily_signals).groupBy(*keys, "gain").count()
    gain = F.col("gain")
    trade_count = F.col("count")
    weight_below = F.col("weight_below")
    is_median_bin = F.col("total_weight").between(
        2 * weight_below, 2 * (weight_below + trade_count)
    )
    return (
        with_cumulative_weight(histogram, keys, "gain", "count")
        .groupBy(keys)
        .agg(
            F.sum(trade_count).alias("trades"),
            F.sum(F.when(gain > 0, trade_count).otherwise(0)).alias("winners"),
            F.sum(F.when(gain < 0, trade_count).otherwise(0)).alias("losers"),
            (F.sum(gain * trade_count) / F.sum(trade_count)).alias("avg_return_pct"),
            F.avg(F.when(is_median_bin, gain)).alias("median_return_pct"),
            F.max(gain).alias("best_return_pct"),
            F.min(gain).alias("worst_return_pct"),
        )
    )


def _select_non_overlapping_trades(candidates: Column) -> Column:
    """Greedily select trades from a date-sorted array, keeping each that enters after the last selected exit."""

    def append_if_no_overlap(selected: Column, trade: Column) -> Column:
        is_after_exit = trade["entry_date"] > F.element_at(selected, -1)["exit_date"]
        return F.when(is_after_exit, F.array_append(selected, trade)).otherwise(
            selected
        )

    return F.aggregate(candidates, F.slice(candidates, 1, 1), append_if_no_overlap)


def compounded_spike_trades(
    mention_counts: DataFrame,
    bars: DataFrame,
    hold_bars: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest spikes with one open position per ticker, compounding returns and tracking drawdown.

    Whether a trade is selected depends only on the unbroken chain of overlapping candidates before it.
    Each chain, which has at most one entry per trading day, is therefore processed independently.
    """
    holdings = bars.select(
        "ticker",
        F.col("price_date").alias("entry_date"),
        F.lead("price_date", hold_bars).over(ticker_date_window()).alias("exit_date"),
        F.col("close").alias("entry_close"),
        F.lead("close", hold_bars).over(ticker_date_window()).alias("exit_close"),
    )
    spikes = mention_counts.where(is_spike(rules)).select(
        "ticker", F.col("post_date").alias("entry_date")
    )
    window = Window.partitionBy("ticker").orderBy("entry_date")
    trade_columns = ["entry_date", "exit_date", "entry_close", "exit_close"]
    trades = (
        holdings.where(F.isnotnull("exit_date"))
        .join(spikes, ["ticker", "entry_date"], "left_semi")
        .withColumn(
            "breaks_chain", F.col("entry_date") > F.lag("exit_date").over(window)
        )
        .withColumn("chain", F.count_if("breaks_chain").over(window))
        .groupBy("ticker", "chain")
        .agg(F.sort_array(F.collect_list(F.struct(*trade_columns))).alias("candidates"))
        .select("ticker", F.inline(_select_non_overlapping_trades(F.col("candidates"))))
    )
    equity = F.product(F.col("exit_close") / F.col("entry_close")).over(window)
    return (
        trades.select(
            "ticker",
            F.row_number().over(window).alias("trade_no"),
            *trade_columns,
            equity.alias("equity"),
        )
        .withColumn("peak_equity", F.greatest(F.max("equity").over(window), F.lit(1.0)))
        .withColumn("share_of_peak", F.col("equity") / F.col("peak_equity"))
    )
