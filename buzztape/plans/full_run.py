"""Resumable end-to-end pipeline: load source files into the raw tables, run the checks and build the marts."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_FORUM, DEFAULT_PRICE_PERIOD, DEFAULT_RULES, Rules
from buzztape.plans.build import CheckedBuildResult, run_checked_build
from buzztape.plans.loads import load_posts, load_prices
from buzztape.plans.models import Models
from buzztape.sources.warehouse import Warehouse


def run_from_files(
    post_source: str,
    price_source: str,
    watchlist: DataFrame,
    target: Warehouse,
    run_id: str,
    *,
    forum: str = DEFAULT_FORUM,
    period: tuple[date, date] = DEFAULT_PRICE_PERIOD,
    price_format: str = "parquet",
    rules: Rules = DEFAULT_RULES,
    loads_only: bool = False,
) -> CheckedBuildResult | None:
    """Load both sources, run the checks and write the marts. With ``loads_only``, return ``None`` after loading.

    Every write is labelled with ``run_id``, so rerunning with the same ID after an interruption at any
    point skips the writes that already completed.
    """
    started_at = _get_run_start_time(run_id, target)
    raw_posts = load_posts(
        post_source, target, forum, loaded_at=started_at, label=run_id
    )
    raw_prices = load_prices(
        price_source,
        target,
        watchlist,
        period,
        file_format=price_format,
        loaded_at=started_at,
        label=run_id,
    )
    if loads_only:
        return None
    return run_checked_build(
        Models.over(raw_posts.read(), raw_prices.read(), rules), target, run_id
    )


def _get_run_start_time(run_id: str, target: Warehouse) -> datetime:
    """Record and return the first attempt's start time, so both loads share a timestamp even across restarts."""
    run_df = target.spark.range(1, numPartitions=1).select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("started_at")
    )
    stored_run_df = target.table("runs").append(run_df, run_id).written(run_id)
    epoch_micros = stored_run_df.select(F.unix_micros("started_at")).first()[0]
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros)
