"""Transform raw prices into daily bars with same-day and forward returns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, HORIZONS, RETURN_COLUMNS, Rules
from buzztape.functions.arithmetic import (
    finite,
    null_to_false,
    percent_change,
    return_pct,
)
from buzztape.functions.dates import calendar_columns
from buzztape.operators.ranking import greatest_per_key
from buzztape.operators.series import with_neighbours

BAR_KEY = ["ticker", "price_date"]
OHLCV_COLUMNS = ["open", "high", "low", "close", "volume"]
FORWARD_RETURN_COLUMNS = list(RETURN_COLUMNS.values())
MOVE_FLAGS = ["is_big_move", "is_huge_move"]
MOVE_COLUMNS = [
    "open",
    "close",
    "volume",
    "daily_return_pct",
    "daily_range",
    *FORWARD_RETURN_COLUMNS,
    *MOVE_FLAGS,
]

# Sort order for versions of the same ticker and date. The last version is the current one.
BAR_VERSION_ORDER = ["ingested_at", "close", "open", "high", "low", "volume"]


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date. Assumes one bar per ticker and date."""
    return Window.partitionBy("ticker").orderBy("price_date")


def valid_prices(raw_prices: DataFrame) -> DataFrame:
    """Keep bars with a ticker, a date and a positive close. NaN and infinite prices are treated as null."""
    is_valid = (
        F.col("ticker").isNotNull()
        & F.col("price_date").isNotNull()
        & (F.col("close") > 0)
    )
    finite_prices = {
        name: finite(F.col(name))
        for name in ("open", "high", "low", "close", "adj_close")
    }
    return (
        raw_prices.where(is_valid)
        .withColumns(finite_prices)
        .where(F.col("close").isNotNull())
    )


def with_bar_metrics(bars: DataFrame) -> DataFrame:
    """Add ``daily_change``, ``daily_range`` and ``raw_volume``."""
    return bars.withColumns(
        {
            "daily_change": F.col("close") - F.col("open"),
            "daily_range": F.col("high") - F.col("low"),
            "raw_volume": F.col("volume"),
        }
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return_pct``, the open-to-close return."""
    return bars.withColumn("daily_return_pct", return_pct("close", "open"))


def with_trade_calendar(bars: DataFrame) -> DataFrame:
    """Add the trade date, month and year."""
    return bars.withColumns(calendar_columns("trade", F.col("price_date")))


def staged_prices(raw_prices: DataFrame) -> DataFrame:
    """Return all valid bars with their same-day metrics. Reloaded bars are not deduplicated."""
    metric_columns = ["daily_change", "daily_return_pct", "daily_range", "raw_volume"]
    return (
        valid_prices(raw_prices)
        .transform(with_bar_metrics)
        .transform(with_daily_return)
        .select(
            *BAR_KEY,
            "open",
            "high",
            "low",
            "close",
            "adj_close",
            "volume",
            "ingested_at",
            *metric_columns,
        )
        .transform(with_trade_calendar)
    )


def later_closes(series: WindowSpec) -> dict[str, Column]:
    """Return a lead expression for the close at each horizon. Horizons count bars, skipping weekends and gaps."""
    return {
        f"close_{horizon}d_later": F.lead("close", horizon).over(series)
        for horizon in HORIZONS
    }


def with_later_closes(bars: DataFrame, sliced: bool = False) -> DataFrame:
    """Add the ``later_closes`` columns. Duplicate bars for a date each count toward the horizon."""
    sort_columns = ["price_date", *BAR_VERSION_ORDER]
    return with_neighbours(
        bars, "ticker", sort_columns, later_closes, max(HORIZONS), sliced
    )


def with_forward_returns(bars: DataFrame) -> DataFrame:
    """Add the close-to-close forward return for each of the ``later_closes`` columns."""
    return bars.withColumns(
        {
            name: return_pct(f"close_{horizon}d_later", "close")
            for horizon, name in RETURN_COLUMNS.items()
        }
    )


def with_move_flags(bars: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flag big and huge same-day moves in either direction."""
    abs_return = F.abs("daily_return_pct")
    return bars.withColumns(
        {
            "is_big_move": null_to_false(abs_return >= rules.big_move_pct),
            "is_huge_move": null_to_false(abs_return >= rules.huge_move_pct),
        }
    )


def price_movements(
    staged: DataFrame, rules: Rules = DEFAULT_RULES, sliced: bool = False
) -> DataFrame:
    """Compute forward returns and move flags for every staged bar, along with its ``position`` in the series."""
    return (
        with_later_closes(staged, sliced)
        .transform(with_forward_returns)
        .transform(with_move_flags, rules)
        .select(
            *BAR_KEY,
            "trade_date",
            "trade_month",
            "trade_year",
            *MOVE_COLUMNS,
            "position",
        )
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each ticker and date, with the number of ``versions`` loaded."""
    return greatest_per_key(bars, BAR_KEY, BAR_VERSION_ORDER, versions=F.count("*"))


def latest_prices(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate to one bar per ticker and date, then compute returns so reloads cannot shift the horizons."""
    window = ticker_date_window()
    close_return = percent_change(F.col("close"), F.lag("close").over(window))
    return (
        deduplicate_bars(valid_prices(raw_prices))
        .withColumns({**later_closes(window), "close_return_pct": close_return})
        .transform(with_daily_return)
        .transform(with_forward_returns)
        .select(
            *BAR_KEY,
            *OHLCV_COLUMNS,
            "versions",
            "daily_return_pct",
            "close_return_pct",
            *FORWARD_RETURN_COLUMNS,
        )
    )


def key_by_post_date(bars: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` with the join key (``ticker``, ``post_date``) for a same-day join to daily mentions."""
    return bars.select("ticker", F.col("price_date").alias("post_date"), *columns)
