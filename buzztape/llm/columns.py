"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOTALS_PER_BLOCK = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), func)[0]


def document_key() -> Column:
    """Build a non-null key from ``doc_id`` and a hash of ``text``. Duplicate rows get the same key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def hash_to_uniform(*cols: Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of an integer array, with a leading 0.

    Appending to an array copies it, so the sums are accumulated in blocks.
    """

    def append_total(totals: Column, number: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + number))

    def compute_prefix_sums(values: Column) -> Column:
        def append_block(totals: Column, offset: Column) -> Column:
            block = F.aggregate(
                F.slice(values, offset + 1, _TOTALS_PER_BLOCK),
                F.slice(totals, -1, 1),
                append_total,
            )
            return F.concat(totals, F.slice(block, 2, _TOTALS_PER_BLOCK))

        offsets = F.sequence(F.lit(0), F.size(values), F.lit(_TOTALS_PER_BLOCK))
        return F.aggregate(offsets, F.array(F.lit(0)).cast("array<int>"), append_block)

    return bind(numbers, compute_prefix_sums)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``[start, end)`` spans into a sorted array of disjoint spans."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )
