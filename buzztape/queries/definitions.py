"""Reference queries in DuckDB SQL, used by the tests to validate the Spark jobs.

Each file in ``sql/<module>/`` is one statement over the input tables. Its ``-- uses:`` line lists the
definitions it depends on, which are prepended as common table expressions (CTEs).
"""

from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for module in (files(__package__) / "sql").iterdir()
    for file in module.iterdir()
}
_USES_PREFIX = "-- uses:"

DEFINED_NAMES = frozenset(_SQL_FILES)


def build_query_sql(name: str, **tables: str) -> str:
    """Build self-contained SQL for the named query. ``tables`` maps input table names to SQL overrides."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})"
        for alias, sql in (tables | _resolve_dependencies(name)).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements = {}
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split():
                statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}


# These builds reuse other definitions, overriding the raw input tables.

FILES_TO_SCORECARD_SQL = build_query_sql(
    "ticker_scorecard",
    raw_posts=f"SELECT *, to_timestamp(0) AS ingested_at FROM ({build_query_sql('load_posts')})",
    raw_prices=f"SELECT *, to_timestamp(0) AS ingested_at FROM ({build_query_sql('load_prices')})",
)

_ACCEPTED_POSTS_SQL = "SELECT * FROM raw_posts WHERE subreddit IN ('wallstreetbets', 'investing', 'stocks', 'options')"
GATED_BUILD_SQL = f"""
SELECT 1 AS attempt, * FROM ({build_query_sql("model_statuses")})
UNION ALL
SELECT 2, * FROM ({build_query_sql("model_statuses", raw_posts=_ACCEPTED_POSTS_SQL)})
"""

_EARLY_LOADS_SQL = {
    table: f"SELECT * FROM {table} WHERE ingested_at < TIMESTAMPTZ '2022-06-01 00:00:00+00'"
    for table in ("raw_posts", "raw_prices")
}
_OUTPUT_COLUMNS = "ticker, post_date, mention_count, total_score, volume, return_3d_pct, mention_anomaly_score, anomaly_level"
INCREMENTAL_MART_REFRESH_SQL = f"""
WITH earlier AS (SELECT {_OUTPUT_COLUMNS} FROM ({build_query_sql("anomaly_detection", **_EARLY_LOADS_SQL)})),
later AS (SELECT {_OUTPUT_COLUMNS} FROM ({build_query_sql("anomaly_detection")}))
SELECT 'removed' AS change_kind, * FROM (FROM earlier EXCEPT ALL FROM later)
UNION ALL
SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
"""

_MODEL_TOTALS_SQL = build_query_sql("model_totals")
LIVE_CATALOG_SQL = f"""
SELECT 1 AS stage, model, row_count, mention_total, spike_total FROM ({build_query_sql("model_totals", **_EARLY_LOADS_SQL)})
UNION ALL SELECT 2, model, row_count, mention_total, spike_total FROM ({_MODEL_TOTALS_SQL})
UNION ALL SELECT 3, model, row_count, mention_total, days_from_five FROM ({_MODEL_TOTALS_SQL})
"""

STREAM_FEED_TO_MARTS_SQL = build_query_sql(
    "anomaly_detection",
    raw_posts=f"""
        SELECT * FROM raw_posts
        UNION ALL BY NAME
        SELECT
            post_id, title, author, created_utc, tickers_mentioned, received_at AS ingested_at,
            'wallstreetbets' AS subreddit, '' AS body, 0 AS score, 0 AS num_comments
        FROM ({build_query_sql("stream_feed_ingest")})
    """,
)
