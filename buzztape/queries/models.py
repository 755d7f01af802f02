"""Queries for the warehouse models and related research tables."""

from pyspark.sql import DataFrame, SparkSession

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators import adjustments, prices
from buzztape.plans.build import write_marts
from buzztape.plans.models import Models
from buzztape.sources.inputs import read_table
from buzztape.sources.warehouse import Warehouse


def _write_and_read_mart(
    spark: SparkSession, folder: str, *names: str, rules: Rules
) -> DataFrame:
    """Write the named marts and read the last one back."""
    return write_marts(
        Models.read(spark, folder, rules), Warehouse.scratch(spark, "marts"), names
    )[names[-1]]


def staged_posts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest valid version of each post, with author, calendar and engagement columns."""
    return Models.read(spark, folder, rules).staged_posts


def staged_prices(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all valid price bars, with change, return, range and calendar columns."""
    return Models.read(spark, folder, rules).staged_prices


def ticker_mentions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate mentions, votes, comments and velocity per ticker and day."""
    return Models.read(spark, folder, rules).ticker_mentions


def price_movements(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute 1-, 3-, 5- and 10-bar forward returns and a same-day big-move flag for each bar."""
    return Models.read(spark, folder, rules).price_movements


def mention_price_panel(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join daily mentions to prices and flag spikes and divergences."""
    return Models.read(spark, folder, rules).mention_price_panel


def lag_analysis(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write and return the mart of price movements following each mention day."""
    return _write_and_read_mart(spark, folder, "lag_analysis", rules=rules)


def anomaly_detection(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write and return the mart comparing mentions and volume with their rolling baselines."""
    return _write_and_read_mart(spark, folder, "anomaly_detection", rules=rules)


def ticker_scorecard(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write and return the mart of mentions, returns, spike accuracy and divergences per ticker."""
    return _write_and_read_mart(
        spark, folder, "lag_analysis", "ticker_scorecard", rules=rules
    )


def mention_events(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a dated mention event for each ticker listed in each post."""
    return Models.read(spark, folder, rules).mention_events


def latest_prices(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the price history deduplicated to one bar per ticker and day."""
    return Models.read(spark, folder, rules).latest_prices


def signal_days(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row of mentions, prices and signals per ticker and day, even if prices were reloaded."""
    return Models.read(spark, folder, rules).signal_days


def split_adjusted_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust as-traded closes for splits and dividends, and compute forward returns from the adjusted prices."""
    bars = prices.deduplicate_bars(
        prices.valid_prices(read_table(spark, folder, "traded_prices"))
    )
    return adjustments.split_adjusted_returns(
        bars, read_table(spark, folder, "corporate_actions")
    )
