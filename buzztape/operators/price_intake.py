"""Parse the vendor's string-typed bars into raw prices, and audit each load."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_PRICE_PERIOD
from buzztape.functions.parsing import parse_date, parse_double, parse_long
from buzztape.functions.projection import evaluate_once
from buzztape.sources.csv_files import malformed_reason

PRICE_COLUMNS = [
    "ticker",
    "price_date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
]

# Sentinel strings that the vendor uses for missing values.
MISSING_VALUES = ("", "NaN")

_PARSERS = {
    **dict.fromkeys(("open", "high", "low", "close"), parse_double),
    "volume": parse_long,
}


def parse_watchlist_bars(
    feed: DataFrame,
    watchlist: DataFrame,
    period: tuple[date, date] = DEFAULT_PRICE_PERIOD,
) -> DataFrame:
    """Parse and validate bars for watchlist tickers within ``period`` (start inclusive, end exclusive).

    Adds ``price_date``, the parsed ``numbers`` and a ``reject_reason``, which is null for valid bars. Bars
    with unparseable dates and malformed records are retained, since they may belong to the period.
    """
    start, end = period
    price_date = F.col("price_date")
    numeric_fields = F.struct(
        *[parse(F.col(name)).alias(name) for name, parse in _PARSERS.items()]
    )
    parse_errors = [
        F.when(
            F.isnull(f"numbers.{name}") & ~F.col(name).isin(*MISSING_VALUES),
            f"bad_{name}",
        )
        for name in _PARSERS
    ]
    malformed = malformed_reason(feed)
    watchlist_tickers = watchlist.select(
        "ticker", F.lit(True).alias("listed")
    ).distinct()
    return (
        feed.join(watchlist_tickers, "ticker", "left")
        .where(F.col("listed") | malformed.isNotNull())
        .select(
            *feed.columns,
            evaluate_once(
                price_date=parse_date(F.col("bar_date")), numbers=numeric_fields
            ),
        )
        .where(
            price_date.isNull()
            | ((price_date >= start) & (price_date < end))
            | malformed.isNotNull()
        )
        .withColumn(
            "reject_reason",
            F.coalesce(
                malformed, F.when(price_date.isNull(), "bad_date"), *parse_errors
            ),
        )
    )


def filter_rejected_bars(parsed_bars: DataFrame) -> DataFrame:
    """Return the bars that fail validation, with their source columns and ``reject_reason``."""
    return parsed_bars.where(F.isnotnull("reject_reason")).drop("price_date", "numbers")


def conform_bars(parsed_bars: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Conform the valid bars to the raw prices schema. The vendor's close is already adjusted."""
    return _to_raw_prices(parsed_bars.where(F.isnull("reject_reason")), *carry)


def conform_bars_with_rejects(parsed_bars: DataFrame) -> DataFrame:
    """Conform all bars to the raw prices schema, adding ``rejected``: the ``filter_rejected_bars`` row, or null if valid."""
    rejected = F.when(
        F.isnotnull("reject_reason"),
        F.struct(*filter_rejected_bars(parsed_bars).columns),
    )
    return _to_raw_prices(parsed_bars.withColumn("rejected", rejected), "rejected")


def _to_raw_prices(parsed_bars: DataFrame, *carry: str) -> DataFrame:
    bars = parsed_bars.select("ticker", "price_date", "numbers.*", *carry)
    return bars.withColumn("adj_close", F.col("close")).select(*PRICE_COLUMNS, *carry)


def price_load_audit(parsed_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report row counts, date range and load status for every watchlist ticker, including those with no bars."""
    is_valid = F.col("reject_reason").isNull()
    daily_counts = parsed_bars.groupBy(
        "ticker", F.when(is_valid, F.col("price_date")).alias("loaded_day")
    ).count()
    is_loaded = F.col("loaded_day").isNotNull()
    load_stats = daily_counts.groupBy("ticker").agg(
        F.sum(F.when(is_loaded, F.col("count"))).alias("rows_loaded"),
        F.sum(F.when(~is_loaded, F.col("count"))).alias("rows_rejected"),
        F.count("loaded_day").alias("days_loaded"),
        F.min("loaded_day").alias("first_date"),
        F.max("loaded_day").alias("last_date"),
    )
    status = F.when(F.col("rows_rejected") > 0, "error").when(
        F.col("rows_loaded") > 0, "loaded"
    )
    return (
        watchlist.join(load_stats, "ticker", "left")
        .withColumn("status", status.otherwise("no_data"))
        .withColumn("total_rows", load_stats.agg(F.sum("rows_loaded")).scalar())
        .na.fill(0)
    )
