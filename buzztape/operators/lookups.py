"""Key lookups against large tables using semi joins and Bloom filters."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.sources.scratch import Materializer, materialize

_MIN_SIEVE_WORDS, _MAX_SIEVE_WORDS = 2**14, 2**19
_materialize_keys = partial(materialize, purpose="keys")


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys`` on all columns of ``keys``, using null-safe equality."""
    renamed_keys = keys.toDF(*[f"wanted_{name}" for name in keys.columns])
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"wanted_{name}")) for name in keys.columns
    ]
    return df.join(renamed_keys, join_conditions, "left_semi")


def find_existing_rows(
    history: DataFrame, keys: DataFrame, checkpoint: Materializer = _materialize_keys
) -> DataFrame:
    """Run a ``null_safe_semi_join`` optimised for a wide history table and keys that are mostly new.

    A first pass reads only the key columns to find which keys exist. Both key sets are materialised so that
    Spark has accurate size statistics when it plans the joins: it broadcasts a small set instead of shuffling
    the history, and can split a skewed key if the set is large. Each scan is filtered to the range of the
    leading key column, which enables file skipping for older ids.
    """

    def filter_by_keys(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        leading_key = F.col(keys.columns[0])
        min_key, max_key = lookup_keys.agg(
            F.min(leading_key), F.max(leading_key)
        ).first()
        return null_safe_semi_join(
            df.where(leading_key.isNull() | leading_key.between(min_key, max_key)),
            lookup_keys,
        )

    return filter_by_keys(
        history,
        checkpoint(
            filter_by_keys(
                history.select(keys.columns), checkpoint(keys.distinct())
            ).distinct()
        ),
    )


def build_bloom_predicate(
    values: DataFrame, expected_rows: int = 0
) -> Callable[..., Column]:
    """Build a single-hash Bloom filter predicate over ``values``, with no false negatives and few false positives.

    The bitset has 16 bits for each of the ``expected_rows``, clamped to between 2^20 and 2^25 bits in total.
    """
    num_words = min(max(expected_rows // 4, _MIN_SIEVE_WORDS), _MAX_SIEVE_WORDS)

    def locate_bit(*columns: Column | str) -> tuple[Column, Column]:
        hashed = F.hash(*columns)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63)
        )
        return F.pmod(F.shiftright(hashed, 6), num_words), mask

    zeros = values.sparkSession.range(num_words, numPartitions=1).select(
        "id", F.lit(0).alias("bits")
    )
    words = (
        zeros.union(values.select(*locate_bit(*values.columns)))
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    ).scalar()

    def might_contain(*columns: Column | str) -> Column:
        word_index, mask = locate_bit(*columns)
        return bitset[word_index].bitwiseAND(mask) != 0

    return might_contain
