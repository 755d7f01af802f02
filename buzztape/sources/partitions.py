"""SQL expressions for partitioning tables. Each produces a bounded number of short, non-null values."""

NUM_BUCKETS = 16
SINGLE_PARTITION = "'all'"


def by_month(date_column: str) -> str:
    """Return an expression that partitions by the month of a date column."""
    return f"coalesce(left(string({date_column}), 7), 'undated')"


def by_utc_month(timestamp_column: str) -> str:
    """Return an expression that partitions by the UTC month of a timestamp column."""
    return by_month(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_column}) / 86400d)))"
    )


def by_hash(column: str) -> str:
    """Return an expression that hashes a column's values evenly into ``NUM_BUCKETS`` buckets."""
    return f"string(pmod(xxhash64({column}), {NUM_BUCKETS}))"


def by_id_range(column: str) -> str:
    """Like ``by_hash``, but on the id prefix, so sequential ids are co-located and new posts touch few buckets."""
    return by_hash(f"left({column}, length({column}) - 4)")
