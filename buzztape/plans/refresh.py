"""Refresh the stored marts incrementally.

A refresh reads the raw rows ingested since the previous one. It applies deltas from changed posts to
the stored daily mention totals, then rewrites the mart dates that those totals or new bars can affect.
Posts that were not reloaded are never deduplicated or parsed again. A ticker's earlier dates are
rejoined to prices only if they fall in the baseline window of a rewritten date.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.config import HORIZONS
from buzztape.functions.arithmetic import null_to_false
from buzztape.operators import changes
from buzztape.operators.anomalies import anomaly_detection
from buzztape.operators.lookups import find_existing_rows, null_safe_semi_join
from buzztape.operators.mentions import TICKER_DAY, with_derived_daily_columns
from buzztape.operators.posts import deduplicate_reloaded_posts
from buzztape.operators.prices import BAR_KEY, valid_prices
from buzztape.operators.ranking import get_top_n_per_key
from buzztape.operators.scorecard import ticker_scorecard
from buzztape.operators.signals import lag_analysis
from buzztape.plans.build import MARTS
from buzztape.plans.catalog import update_catalog
from buzztape.plans.models import Models
from buzztape.sources.partitions import by_month
from buzztape.sources.scratch import temporary_tables
from buzztape.sources.table import Table
from buzztape.sources.warehouse import Warehouse


class HighWaterMark(NamedTuple):
    """A refresh's cutoff for each raw table: the latest ingestion time in microseconds and the row count up to it."""

    posts_until: int | None = None
    post_rows: int = 0
    prices_until: int | None = None
    price_rows: int = 0
    rules: str = ""
    from_scratch: bool = True


_HIGH_WATER_MARK_SCHEMA = "posts_until bigint, post_rows bigint, prices_until bigint, price_rows bigint, rules string, from_scratch boolean"
_LABEL_PREFIX = "refresh-"


def get_totals_table(warehouse: Warehouse) -> Table:
    """Return the table of running totals for each ticker and day with mentions."""
    return warehouse.table(
        "mention_totals",
        changes.RUNNING_TOTALS_SCHEMA,
        TICKER_DAY,
        by_month("post_date"),
    )


def refresh_marts(models: Models, target: Warehouse) -> bool:
    """Resume any interrupted refresh, then process newer rows. Return whether a new refresh ran.

    The high-water mark is committed before any data changes, so a restart processes the same rows even if
    more have arrived. A full refresh runs if rows were added or removed at or before the previous mark,
    if the rules have changed, or if another job has written to a mart in the meantime.
    """

    def has_external_writes() -> bool:
        tables = get_totals_table(target), *map(target.mart, MARTS)
        return not all(table.last_label().startswith(_LABEL_PREFIX) for table in tables)

    marks = target.table("refresh_marks", _HIGH_WATER_MARK_SCHEMA)
    last_id = len(marks.commits())
    last_mark = _read_high_water_mark(marks, last_id)
    if (
        last_id
        and not target.mart("ticker_scorecard").has(_refresh_label(last_id))
        and (last_mark.from_scratch or not has_external_writes())
    ):
        _refresh(
            models,
            target,
            _read_high_water_mark(marks, last_id - 1),
            last_mark,
            _refresh_label(last_id),
        )

    mark = _next_high_water_mark(models, last_mark)
    if has_external_writes():
        mark = mark._replace(from_scratch=True)
    if not mark.from_scratch and (mark.post_rows, mark.price_rows) == (
        last_mark.post_rows,
        last_mark.price_rows,
    ):
        update_catalog(target, models.rules)
        return False
    mark_columns = [
        F.lit(getattr(mark, field.name)).cast(field.dataType).alias(field.name)
        for field in marks.schema
    ]
    marks.append(
        target.spark.range(1, numPartitions=1).select(mark_columns),
        _refresh_label(last_id + 1),
    )
    _refresh(models, target, last_mark, mark, _refresh_label(last_id + 1))
    return True


def apply_increment(
    history: Models,
    new_posts: DataFrame,
    new_bars: DataFrame,
    target: Warehouse,
    label: str,
) -> None:
    """Apply new raw rows to the totals and marts built from ``history``. The scorecard is written last."""
    rules = history.rules
    totals = get_totals_table(target)
    with temporary_tables(target.spark, "refresh") as materialize:
        existing_posts = find_existing_rows(
            history.raw_posts, new_posts.select("post_id"), materialize
        )
        deltas = materialize(
            changes.aggregate_deltas(
                changes.compute_version_deltas(existing_posts, new_posts), rules
            )
        )
        updated_totals = changes.apply_deltas(
            totals.read(before=label, near=deltas), deltas
        )
        totals.upsert(updated_totals, label, delete_where=F.col("mention_count") == 0)

        changed_days = deltas.select(TICKER_DAY)
        affected_days = changed_days.union(
            _find_first_affected_days(history.raw_prices, new_bars)
        )
        rewrite_starts = materialize(
            affected_days.groupBy("ticker").agg(
                F.min("post_date").alias("changed_from")
            )
        )
        input_totals = materialize(
            _with_baseline_days(totals.read(), rewrite_starts, rules.baseline_rows - 1)
        )
        # Returns are forward-looking, so bars before a ticker's first required date can be skipped.
        read_starts = materialize(
            input_totals.groupBy("ticker").agg(F.min("post_date"))
        )
        bars = _filter_affected_rows(
            history.raw_prices.unionByName(new_bars), "price_date", read_starts
        )
        models = history.replacing(raw_prices=bars)
        panel = models.stored_panel(
            with_derived_daily_columns(changes.finalise_totals(input_totals)),
            materialize,
        )

        for name, df in _build_daily_marts(models, panel).items():
            target.mart(name).replace_keys(
                changed_days,
                _filter_affected_rows(df, "post_date", rewrite_starts),
                label,
            )
        tickers = rewrite_starts.select("ticker")
        scores = ticker_scorecard(
            null_safe_semi_join(target.mart("lag_analysis").read(), tickers)
        )
        target.mart("ticker_scorecard").replace_keys(tickers, scores, label)
    update_catalog(target, rules)


def _refresh(
    models: Models,
    target: Warehouse,
    last_mark: HighWaterMark,
    mark: HighWaterMark,
    label: str,
) -> None:
    """Run an incremental or full refresh up to ``mark``. The scorecard is written last and signals completion."""
    snapshot = _as_of(models, mark)
    if not mark.from_scratch:
        new_posts = snapshot.raw_posts.where(~_is_ingested_by(last_mark.posts_until))
        new_bars = snapshot.raw_prices.where(~_is_ingested_by(last_mark.prices_until))
        apply_increment(_as_of(models, last_mark), new_posts, new_bars, target, label)
        return
    with temporary_tables(target.spark, "refresh") as materialize:
        versions = deduplicate_reloaded_posts(
            snapshot.raw_posts, materialize, "tickers_mentioned"
        ).withColumn("weight", F.lit(1))
        totals = get_totals_table(target).replace(
            changes.aggregate_deltas(versions, models.rules), label
        )
        panel = snapshot.stored_panel(
            with_derived_daily_columns(changes.finalise_totals(totals.read())),
            materialize,
        )
        marts = _build_daily_marts(snapshot, panel)
        marts["ticker_scorecard"] = ticker_scorecard(marts["lag_analysis"])
        for name, df in marts.items():
            target.mart(name).replace(df, label)
    update_catalog(target, models.rules)


def _build_daily_marts(models: Models, panel: DataFrame) -> dict[str, DataFrame]:
    anomalies = models.per_ticker(anomaly_detection, panel, rules=models.rules)
    return {
        "lag_analysis": lag_analysis(panel, models.rules),
        "anomaly_detection": anomalies,
    }


def _flag_affected_rows(
    df: DataFrame, date_col: str, start_dates: DataFrame
) -> DataFrame:
    """Inner join ``start_dates`` on ticker and set ``_reached`` for rows on or after the start date, or undated."""
    joined = df.join(
        start_dates.toDF("_ticker", "_start"),
        F.col("ticker").eqNullSafe(F.col("_ticker")),
    )
    return joined.withColumn(
        "_reached",
        null_to_false(F.isnull(date_col) | (F.col(date_col) >= F.col("_start"))),
    )


def _filter_affected_rows(
    df: DataFrame, date_col: str, start_dates: DataFrame
) -> DataFrame:
    return (
        _flag_affected_rows(df, date_col, start_dates)
        .where("_reached")
        .select(df.columns)
    )


def _with_baseline_days(
    daily_totals: DataFrame, start_dates: DataFrame, lookback_rows: int
) -> DataFrame:
    """Return each ticker's days from its start date onward (tied at rank 1), plus at least ``lookback_rows`` before."""
    latest_first = F.when(~F.col("_reached"), F.col("post_date")).desc_nulls_first()
    rank = F.dense_rank().over(Window.partitionBy("ticker").orderBy(latest_first))
    ranked = _flag_affected_rows(daily_totals, "post_date", start_dates).withColumn(
        "_rank", rank
    )
    return ranked.where(F.col("_rank") <= lookback_rows + 1).select(
        daily_totals.columns
    )


def _find_first_affected_days(old_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return the dates of each ticker's earliest new bar and of the prior bars whose forward returns it can affect."""
    earliest = (
        valid_prices(new_bars)
        .groupBy("ticker")
        .agg(F.min("price_date").alias("earliest"))
    )
    prior_bars = (
        valid_prices(old_bars)
        .select(BAR_KEY)
        .join(earliest, "ticker")
        .where("price_date < earliest")
    )
    return (
        get_top_n_per_key(prior_bars, ["ticker"], [F.desc("price_date")], max(HORIZONS))
        .select(BAR_KEY)
        .union(earliest)
    )


def _as_of(models: Models, mark: HighWaterMark) -> Models:
    posts = models.raw_posts.where(_is_ingested_by(mark.posts_until))
    return models.replacing(
        raw_posts=posts,
        raw_prices=models.raw_prices.where(_is_ingested_by(mark.prices_until)),
    )


def _next_high_water_mark(models: Models, last_mark: HighWaterMark) -> HighWaterMark:
    posts_until, post_rows, old_post_rows = _get_ingestion_stats(
        models.raw_posts, last_mark.posts_until
    )
    prices_until, price_rows, old_price_rows = _get_ingestion_stats(
        models.raw_prices, last_mark.prices_until
    )
    rules = repr(models.rules)
    full_refresh = (old_post_rows, old_price_rows, rules) != (
        last_mark.post_rows,
        last_mark.price_rows,
        last_mark.rules,
    )
    return HighWaterMark(
        posts_until, post_rows, prices_until, price_rows, rules, full_refresh
    )


def _get_ingestion_stats(
    df: DataFrame, cutoff: int | None
) -> tuple[int | None, int, int]:
    """Return a raw table's next ingestion cutoff, total row count and number of rows ingested by ``cutoff``.

    Files from earlier loads are counted and skipped using their Parquet footers, so their rows are never read.
    """
    latest, new_count = (
        df.where(~_is_ingested_by(cutoff))
        .agg(F.unix_micros(F.max("ingested_at")), F.count("*"))
        .first()
    )
    total_count = df.count()
    return latest if new_count else cutoff, total_count, total_count - new_count


def _refresh_label(refresh_id: int) -> str:
    return f"{_LABEL_PREFIX}{refresh_id}"


def _read_high_water_mark(marks: Table, refresh_id: int) -> HighWaterMark:
    return (
        HighWaterMark(*marks.written(_refresh_label(refresh_id)).first())
        if refresh_id
        else HighWaterMark()
    )


def _is_ingested_by(cutoff: int | None) -> Column:
    return (
        F.lit(False)
        if cutoff is None
        else F.col("ingested_at") <= F.timestamp_micros(F.lit(cutoff))
    )
