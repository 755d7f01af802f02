"""Update daily mention totals incrementally by adding new post versions and retracting superseded ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators.lookups import null_safe_semi_join
from buzztape.operators.mentions import TICKER_DAY, explode_mentions
from buzztape.operators.posts import valid_posts, get_version_columns

# Additive aggregates that support retraction. Non-null counts distinguish a zero sum from an all-null one.
RUNNING_TOTALS_SCHEMA = (
    "ticker string, post_date date, mention_count bigint, score_sum decimal(38, 0), scores bigint, "
    "comment_sum decimal(38, 0), comment_counts bigint, high_engagement_posts bigint"
)
COUNTED_COLUMNS = get_version_columns("tickers_mentioned")


def compute_version_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the post versions that incoming loads add (``weight`` 1) and those they supersede (-1).

    ``existing`` only needs the earlier loads of the incoming posts. Stale or duplicate loads produce no
    deltas, so arrival order does not matter.
    """
    version = F.struct(*COUNTED_COLUMNS).alias("version")
    incoming_versions = valid_posts(incoming).select(
        "post_id", version, F.lit(False).alias("is_known")
    )
    old, new = F.col("old"), F.col("new")
    deltas = F.array(
        F.struct(new.alias("version"), F.lit(1).alias("weight")),
        F.struct(old.alias("version"), F.lit(-1).alias("weight")),
    )
    return (
        incoming_versions.union(
            valid_posts(existing).select("post_id", version, F.lit(True))
        )
        .groupBy("post_id")
        .agg(
            F.max(F.when(F.col("is_known"), F.col("version"))).alias("old"),
            F.max("version").alias("new"),
        )
        .where(~old.eqNullSafe(new))
        .select("post_id", F.inline(deltas))
        .where(F.isnotnull("version"))
        .select("post_id", "version.*", "weight")
    )


def aggregate_deltas(versions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate weighted versions into the net change to each ticker-day's running totals."""
    weight = F.col("weight")
    measures = {
        "mention_count": F.lit(1),
        "score_sum": F.coalesce("score", F.lit(0)).cast("decimal(20, 0)"),
        "scores": F.isnotnull("score").cast("int"),
        "comment_sum": F.coalesce("num_comments", F.lit(0)).cast("decimal(20, 0)"),
        "comment_counts": F.isnotnull("num_comments").cast("int"),
        "high_engagement_posts": F.col("is_high_engagement").cast("int"),
    }
    sums = [F.sum(weight * measure).alias(name) for name, measure in measures.items()]
    return explode_mentions(versions, rules).groupBy(TICKER_DAY).agg(*sums)


def apply_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated running totals for the affected ticker-days, including those that dropped to zero."""
    sums = [F.sum(name).alias(name) for name in deltas.drop(*TICKER_DAY).columns]
    return (
        null_safe_semi_join(totals, deltas.select(TICKER_DAY))
        .unionByName(deltas)
        .groupBy(TICKER_DAY)
        .agg(*sums)
    )


def finalise_totals(totals: DataFrame) -> DataFrame:
    """Convert running totals into the measures of the daily mention table."""
    return totals.select(
        *TICKER_DAY,
        "mention_count",
        F.when(F.col("scores") > 0, F.col("score_sum").try_cast("long")).alias(
            "total_score"
        ),
        F.try_divide(F.col("score_sum").cast("double"), "scores").alias("avg_score"),
        F.when(
            F.col("comment_counts") > 0, F.col("comment_sum").try_cast("long")
        ).alias("total_comments"),
        "high_engagement_posts",
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows 'removed' and 'added' between two table snapshots, preserving duplicates."""
    removed = before.exceptAll(after).select(F.lit("removed").alias("change_kind"), "*")
    return removed.union(after.exceptAll(before).select(F.lit("added"), "*"))
