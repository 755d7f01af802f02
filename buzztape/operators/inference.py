"""Statistical inference from aggregates: bootstrap intervals and per-ticker regressions."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum number of spikes for a reliable bootstrap interval.
MIN_BOOTSTRAP_ROWS = 30

# Predictors are treated as collinear when one leaves less than this fraction of the other's variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12

# Poisson(1) CDF, truncated at the resolution of a 32-bit random number.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def _poisson_draws(uniform: Column) -> Column:
    """Convert a uniform value between 0 and 1 into a Poisson(1) count by inverse transform sampling."""
    draws = F.when(uniform < _POISSON_CDF[0], 0)
    for count, bound in enumerate(_POISSON_CDF[1:], start=1):
        draws = draws.when(uniform < bound, count)
    return draws.otherwise(len(_POISSON_CDF))


def spike_return_intervals(
    ticker_days: DataFrame, num_resamples: int = 2000, confidence: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for the mean three-day return after spikes, per year and overall (null year).

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row gets an independent weight in each
    resample, so only sums are shuffled. Weights are derived from a hash of the row's key, which makes the
    result deterministic regardless of partitioning and retries. Resample 0 is the original sample.
    """
    resample = F.col("resample")
    forward_return = F.col("return_3d_pct")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("ticker", "post_date", "resample"), 32)
        / 2.0**32
    )
    yearly_totals = (
        ticker_days.where(F.col("is_mention_spike") & forward_return.isNotNull())
        .withColumn("post_year", F.year("post_date"))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("uniform", uniform)
        .withColumn(
            "draws",
            F.when(resample == 0, 1).otherwise(_poisson_draws(F.col("uniform"))),
        )
        .groupBy("post_year", "resample")
        .agg(
            F.sum("draws").alias("rows"),
            F.sum(F.col("draws") * F.rint(forward_return * 10_000)).alias("total"),
        )
    )
    # Returns have four decimal places. Scaling them to whole numbers makes the sum independent of row order.
    means = yearly_totals.groupingSets(
        [("post_year", "resample"), ("resample",)], "post_year", "resample"
    ).agg(
        F.sum("rows").alias("rows"),
        F.try_divide(F.sum("total") / 10_000, F.sum("rows")).alias("mean"),
    )
    spikes = F.max(F.when(resample == 0, F.col("rows")))
    tail = (1 - confidence) / 2
    bounds = F.when(
        spikes >= MIN_BOOTSTRAP_ROWS,
        F.percentile(F.when(resample > 0, F.col("mean")), [tail, 1 - tail]),
    )
    return means.groupBy("post_year").agg(
        spikes.alias("spikes"),
        F.max(F.when(resample == 0, F.col("mean"))).alias("avg_return_3d_pct"),
        bounds[0].alias("lower_pct"),
        bounds[1].alias("upper_pct"),
    )


def mention_return_regression(ticker_days: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a per-ticker OLS regression of absolute three-day forward return on log mentions and absolute daily return.

    The two-predictor normal equations are solved from a single aggregation of means and covariances.
    """
    variables = {
        "talk": F.log("mention_count"),
        "move": F.abs("daily_return_pct"),
        "size": F.abs("return_3d_pct"),
    }
    observations = ticker_days.withColumns(variables).dropna(subset=list(variables))

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    mention_var = F.var_pop("talk")
    move_var = F.var_pop("move")
    predictor_cov = F.covar_pop("talk", "move")
    mention_y_cov = F.covar_pop("talk", "size")
    move_y_cov = F.covar_pop("move", "size")
    det = mention_var * move_var - predictor_cov * predictor_cov
    is_full_rank = (
        has_variance("talk")
        & has_variance("move")
        & (det > _COLLINEARITY_TOLERANCE * mention_var * move_var)
    )
    mention_coef = F.when(
        is_full_rank,
        F.try_divide(mention_y_cov * move_var - move_y_cov * predictor_cov, det),
    )
    move_coef = F.when(
        is_full_rank,
        F.try_divide(move_y_cov * mention_var - mention_y_cov * predictor_cov, det),
    )
    explained_var = mention_coef * mention_y_cov + move_coef * move_y_cov
    fits = observations.groupBy("ticker").agg(
        F.count("*").alias("fitted_days"),
        (
            F.avg("size") - mention_coef * F.avg("talk") - move_coef * F.avg("move")
        ).alias("intercept"),
        mention_coef.alias("mention_coef"),
        move_coef.alias("move_coef"),
        F.when(
            has_variance("size"), F.try_divide(explained_var, F.var_pop("size"))
        ).alias("r_squared"),
    )
    return fits.where(F.col("fitted_days") >= min_days)
