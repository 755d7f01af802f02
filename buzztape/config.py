"""Business rule thresholds for all flags and labels, and default load settings."""

import tomllib
from dataclasses import dataclass, field
from datetime import date
from hashlib import sha256
from typing import Self

# Forward return horizons, in bars. Not configurable because column names depend on them.
HORIZONS = (1, 3, 5, 10)
RETURN_COLUMNS = {horizon: f"return_{horizon}d_pct" for horizon in HORIZONS}

# Load defaults: the forum, the tracked tickers and the price
# date range (end date exclusive).
DEFAULT_FORUM = "wallstreetbets"
DEFAULT_WATCHLIST = tuple(
    "AAPL AMC AMD AMTX AMZN BB CLNE CLOV GME MSFT NOK NVDA PLTR QQQ RKT SPCE SPY TLRY TSLA WISH".split()
)
DEFAULT_PRICE_PERIOD = (date(2020, 1, 1), date(2022, 12, 31))


@dataclass(frozen=True)
class Check:
    """A declarative data quality check on a model.

    Only ``unique`` supports multiple columns, and only ``accepted_values`` takes ``values``.
    """

    model: str
    kind: str
    columns: tuple[str, ...]
    values: tuple = ()

    def __post_init__(self) -> None:
        if self.kind not in ("not_null", "unique", "accepted_values"):
            raise ValueError(f"unknown kind of check {self.kind!r}")
        too_many_columns = len(self.columns) > 1 and self.kind != "unique"
        if (
            not self.columns
            or too_many_columns
            or bool(self.values) != (self.kind == "accepted_values")
        ):
            raise ValueError(f"the columns or values of {self} do not fit its kind")

    @property
    def name(self) -> str:
        """Unique identifier of the check."""
        hash_suffix = (
            [sha256(repr(self.values).encode()).hexdigest()[:8]] if self.values else []
        )
        return "-".join([self.model, self.kind, *self.columns, *hash_suffix])


@dataclass(frozen=True)
class Rules:
    """Thresholds shared by the batch, incremental and streaming jobs. Returns are in percent."""

    # Posts
    accepted_forums: tuple[str, ...] = (
        "wallstreetbets",
        "investing",
        "stocks",
        "options",
    )
    placeholder_authors: tuple[str, ...] = ("[deleted]", "AutoModerator")
    high_engagement_score: int = 1000

    # Mentions per ticker per day
    spike_mentions: int = 10
    quiet_mentions: int = 5

    # Price moves
    big_move_pct: float = 5.0
    huge_move_pct: float = 10.0
    predictive_move_pct: float = 5.0
    divergence_fall_pct: float = -2.0
    divergence_rise_pct: float = 5.0

    # Anomalies, as multiples of the rolling baseline
    baseline_rows: int = 7
    medium_mention_ratio: float = 2.0
    high_mention_ratio: float = 3.0
    high_volume_ratio: float = 2.0

    # Stock screen for heavily shorted small caps
    small_cap_dollars: int = 5_000_000_000
    small_float_shares: int = 50_000_000
    heavy_short_pct: int = 15

    # Extra data quality checks. They affect no model, so they are excluded from the repr used to compare rules.
    checks: tuple[Check, ...] = field(default=(), repr=False)

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load rules from a TOML file whose entries, such as ``spike_mentions = 20``, override the defaults."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        checks = tuple(
            Check(**_lists_to_tuples(check_config))
            for check_config in overrides.pop("checks", ())
        )
        return cls(**_lists_to_tuples(overrides), checks=checks)


def _lists_to_tuples(settings: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }


DEFAULT_RULES = Rules()
