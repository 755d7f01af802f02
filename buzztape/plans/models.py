"""The warehouse models and their lineage from the two raw tables::

    raw_posts  -> staged_posts  -> ticker_mentions --+
                                                     +-> mention_price_panel -> anomaly_detection
    raw_prices -> staged_prices -> price_movements --+           |
                                                                 +-> lag_analysis -> ticker_scorecard

Studies use ``mention_events``, ``latest_prices`` and ``signal_days`` instead, which deduplicate both
posts and bars across loads.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators import anomalies, mentions, posts, prices, scorecard, signals
from buzztape.operators.series import (
    MAX_SERIES_ROWS,
    apply_with_skew_split,
    find_skewed_keys,
)
from buzztape.session import temporary_setting
from buzztape.sources.inputs import read_table
from buzztape.sources.scratch import Materializer

_SHUFFLE_BY_ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True, eq=False)
class Models:
    """Expose each warehouse model as a lazy DataFrame.

    ``table`` resolves an input table by name on first use. Set ``posts_are_current`` if the input already
    has one valid row per post. This skips deduplication, the only shuffle of the full posts table.
    """

    table: Callable[[str], DataFrame]
    rules: Rules = DEFAULT_RULES
    max_series_rows: int = MAX_SERIES_ROWS
    posts_are_current: bool = False

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> Self:
        """Create models from the tables in a data folder or warehouse."""
        return cls(partial(read_table, spark, folder), rules)

    @classmethod
    def over(
        cls, raw_posts: DataFrame, raw_prices: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> Self:
        """Create models from two DataFrames that match the raw table schemas."""
        return cls(
            {"raw_posts": raw_posts, "raw_prices": raw_prices}.__getitem__, rules
        )

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given input tables overridden."""
        return replace(
            self,
            table=lambda name: (
                overrides[name] if name in overrides else self.table(name)
            ),
        )

    def current_posts(self, through: str = "body") -> DataFrame:
        """Return the current version of each post, with the version columns up to ``through``."""
        if self.posts_are_current:
            return self.raw_posts.select("post_id", *posts.get_version_columns(through))
        return posts.current_posts(self.raw_posts, through)

    @cached_property
    def raw_posts(self) -> DataFrame:
        """All ingested versions of every post."""
        return self.table("raw_posts")

    @cached_property
    def raw_prices(self) -> DataFrame:
        """All ingested versions of every price bar."""
        return self.table("raw_prices")

    @cached_property
    def long_tickers(self) -> list[str]:
        """Skewed tickers with too many valid bars, including reloads, for one task. Computed once, on first use."""
        return find_skewed_keys(
            prices.valid_prices(self.raw_prices), "ticker", self.max_series_rows
        )

    def per_ticker(
        self, transform: Callable[..., DataFrame], *dfs: DataFrame, **kwargs: object
    ) -> DataFrame:
        """Apply a per-ticker transform, splitting only the skewed ``long_tickers`` into slices."""
        return apply_with_skew_split(
            partial(transform, **kwargs), "ticker", self.long_tickers, *dfs
        )

    @cached_property
    def staged_posts(self) -> DataFrame:
        """The latest valid version of each post."""
        return posts.stage(self.current_posts(), self.rules)

    @cached_property
    def staged_prices(self) -> DataFrame:
        """One row per valid ingested version of a bar."""
        return prices.staged_prices(self.raw_prices)

    @cached_property
    def narrow_posts(self) -> DataFrame:
        """Current posts without the author, forum and body columns, which mention counts do not need."""
        return self.current_posts(through="tickers_mentioned")

    @cached_property
    def ticker_mentions(self) -> DataFrame:
        """One row per ticker and day with mentions."""
        return mentions.ticker_mentions(self.narrow_posts, self.rules)

    def sifted_mentions(self, materialize: Materializer) -> DataFrame:
        """Compute ``ticker_mentions`` using ``deduplicate_reloaded_posts``."""
        if self.posts_are_current:
            return self.ticker_mentions
        return mentions.ticker_mentions(
            posts.deduplicate_reloaded_posts(
                self.raw_posts, materialize, "tickers_mentioned"
            ),
            self.rules,
        )

    @cached_property
    def ordered_movements(self) -> DataFrame:
        """``price_movements`` with each bar's position in its series."""
        return self.per_ticker(
            prices.price_movements, self.staged_prices, rules=self.rules
        )

    @cached_property
    def price_movements(self) -> DataFrame:
        """The staged bars with their forward returns."""
        return self.ordered_movements.drop("position")

    def panel_of(self, ticker_mentions: DataFrame) -> DataFrame:
        """Build the panel for the given mentions, with ``position`` to order rows that share a ticker and day."""
        return self.per_ticker(
            signals.mention_price_panel,
            ticker_mentions,
            self.ordered_movements,
            rules=self.rules,
        )

    def stored_panel(
        self, ticker_mentions: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Materialize ``panel_of``, co-partitioning mentions and bars by ticker so the bars are shuffled once."""
        if self.long_tickers:
            # Partitioning the join by ticker alone would put a skewed ticker's slices back into one task.
            return materialize(self.panel_of(ticker_mentions))
        with temporary_setting(
            ticker_mentions.sparkSession, _SHUFFLE_BY_ALL_JOIN_KEYS, "false"
        ):
            return materialize(self.panel_of(ticker_mentions.repartition("ticker")))

    @cached_property
    def ordered_panel(self) -> DataFrame:
        """``mention_price_panel`` with the position of each row's bar."""
        return self.panel_of(self.ticker_mentions)

    @cached_property
    def mention_price_panel(self) -> DataFrame:
        """Daily mentions left joined to same-day bars: one row per match, or one with null prices if none match."""
        return self.ordered_panel.drop("position")

    @cached_property
    def lag_analysis(self) -> DataFrame:
        """The panel with the outcome of each row."""
        return signals.lag_analysis(self.ordered_panel, self.rules)

    @cached_property
    def anomaly_detection(self) -> DataFrame:
        """Panel rows with a non-null ticker, scored against their baseline."""
        return self.per_ticker(
            anomalies.anomaly_detection, self.ordered_panel, rules=self.rules
        )

    @cached_property
    def ticker_scorecard(self) -> DataFrame:
        """One row per mentioned ticker."""
        return scorecard.ticker_scorecard(self.lag_analysis)

    @cached_property
    def mention_events(self) -> DataFrame:
        """One row per dated post and distinct ticker."""
        return mentions.mention_events(self.current_posts(through="author"), self.rules)

    @cached_property
    def narrow_events(self) -> DataFrame:
        """``mention_events`` without the author."""
        return mentions.explode_ticker_set(self.narrow_posts)

    @cached_property
    def daily_counts(self) -> DataFrame:
        """Mention event counts per ticker and day."""
        return mentions.daily_counts(self.narrow_events)

    @cached_property
    def latest_prices(self) -> DataFrame:
        """One bar per ticker and day."""
        return prices.latest_prices(self.raw_prices)

    @cached_property
    def signal_days(self) -> DataFrame:
        """The daily counts with their prices and signals."""
        return anomalies.signal_days(self.daily_counts, self.latest_prices, self.rules)
