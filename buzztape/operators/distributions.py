"""Exact order statistics of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are bucketed into log-scale bands, each spanning about 3% of its magnitude. The full 64-bit integer
# range fits in fewer than 3,000 bands.
_BANDS_PER_E_FOLD = 32


def with_cumulative_weight(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each group's cumulative weight of smaller values (``weight_below``) and its ``total_weight``.

    Expects one row per group and value. The cumulative sum is computed within each band of values and,
    separately, across band totals. Keys and values must not be null.
    """
    log_magnitude = F.log1p(F.abs(F.col(value_col).cast("double")))
    banded = histogram.withColumn(
        "band", F.floor(F.signum(value_col) * log_magnitude * _BANDS_PER_E_FOLD)
    )
    group_window = Window.partitionBy(*keys)
    band_offsets = (
        banded.groupBy(*keys, "band")
        .agg(F.sum(weight_col).alias("band_weight"))
        .select(
            *keys,
            "band",
            (
                F.sum("band_weight").over(group_window.orderBy("band"))
                - F.col("band_weight")
            ).alias("below_band"),
            F.sum("band_weight").over(group_window).alias("total_weight"),
        )
    )
    in_band_sum = F.sum(weight_col).over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    ) - F.col(weight_col)
    return banded.join(band_offsets, [*keys, "band"]).select(
        *histogram.columns,
        (F.col("below_band") + in_band_sum).alias("weight_below"),
        "total_weight",
    )
