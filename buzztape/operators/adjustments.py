"""Adjust as-traded closes for stock splits and dividends, so that neither appears as a price move."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzztape.config import RETURN_COLUMNS
from buzztape.functions.arithmetic import finite, return_pct
from buzztape.operators.prices import (
    BAR_KEY,
    FORWARD_RETURN_COLUMNS,
    ticker_date_window,
)
from buzztape.operators.ranking import greatest_per_key


def get_latest_actions(notices: DataFrame) -> DataFrame:
    """Return the latest notice for each ticker and ex-date, even if it cancels the corporate action."""
    valid_notices = notices.dropna(subset=["ticker", "ex_date"])
    return greatest_per_key(
        valid_notices, ["ticker", "ex_date"], ["action_id", "split_ratio", "dividend"]
    )


def with_adjustment_factors(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each bar's close and ``adjustment_factor``, the product of all later action factors up to the last bar.

    An action's factor is ``(1 - dividend / previous close) / split_ratio``, ignoring an invalid dividend or split
    ratio. Bars and actions are unioned into one timeline, with at most one of each per day, to avoid a range join.
    """
    dated_actions = actions.select(
        "ticker", F.col("ex_date").alias("price_date"), "split_ratio", "dividend"
    )
    timeline = bars.select(*BAR_KEY, "close").unionByName(
        dated_actions, allowMissingColumns=True
    )
    # An action has a null close, so it sorts before the bar on its ex-date, which already reflects the action.
    asc_window = Window.partitionBy("ticker").orderBy("price_date", "close")
    desc_window = Window.partitionBy("ticker").orderBy(
        F.desc("price_date"), F.desc("close")
    )

    dividend = F.col("dividend")
    ratio = finite(F.col("split_ratio"))
    previous_close = F.last("close", ignorenulls=True).over(asc_window)
    dividend_yield = F.when(
        (dividend > 0) & (dividend < previous_close), dividend / previous_close
    ).otherwise(0.0)
    factors = timeline.withColumn(
        "factor", (1 - dividend_yield) / F.when(ratio > 0, ratio).otherwise(1.0)
    )
    effective_factors = factors.withColumn(
        "factor", F.when(F.count("close").over(desc_window) > 0, F.col("factor"))
    )
    adjusted = effective_factors.withColumn(
        "adjustment_factor", F.product("factor").over(desc_window)
    )
    return adjusted.where(F.isnotnull("close")).select(
        *BAR_KEY, "close", "adjustment_factor"
    )


def split_adjusted_returns(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute adjusted closes and forward returns from corporate action notices and one bar per ticker and day."""
    factor = F.col("adjustment_factor")
    window = ticker_date_window()
    adjusted = with_adjustment_factors(bars, get_latest_actions(notices))
    # Restate later closes on the current bar's share basis, so a return spanning no action equals the raw one exactly.
    restated_closes = {
        f"later_{horizon}": F.lead("close", horizon).over(window)
        * F.try_divide(F.lead(factor, horizon).over(window), factor)
        for horizon in RETURN_COLUMNS
    }
    return (
        adjusted.withColumns({"adj_close": F.col("close") * factor, **restated_closes})
        .withColumns(
            {
                name: return_pct(f"later_{horizon}", "close")
                for horizon, name in RETURN_COLUMNS.items()
            }
        )
        .select(*adjusted.columns, "adj_close", *FORWARD_RETURN_COLUMNS)
    )
