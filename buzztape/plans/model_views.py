"""Spark SQL for the five non-materialized models, since a permanent view cannot be created from a DataFrame.

Each query returns the same rows as the ``Models`` property of the same name.
"""

from buzztape.config import RETURN_COLUMNS, Rules
from buzztape.functions.arithmetic import exact_sum_sql, return_pct_sql
from buzztape.functions.parsing import parse_json_sql
from buzztape.operators.posts import VERSION_ORDER
from buzztape.operators.prices import BAR_VERSION_ORDER, MOVE_COLUMNS
from buzztape.operators.signals import BEARISH, BULLISH, NORMAL


def build_model_view_sql(database: str, rules: Rules) -> dict[str, str]:
    """Return the view queries over the database's two raw tables, keyed by model name in dependency order."""
    placeholders = ", ".join(
        f"string(X'{name.encode().hex()}')" for name in rules.placeholder_authors
    )
    price_columns = ("open", "high", "low", "close", "adj_close")
    finite_prices = ", ".join(
        f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
        for name in price_columns
    )
    lead_closes = ", ".join(
        f"lead(close, {horizon}) OVER series AS later_{horizon}"
        for horizon in RETURN_COLUMNS
    )
    returns = ", ".join(
        f"{return_pct_sql(f'later_{n}', 'close')} AS {name}"
        for n, name in RETURN_COLUMNS.items()
    )
    return {
        "staged_posts": f"""
            WITH winners AS (
                SELECT post_id, max(struct({", ".join(VERSION_ORDER)})) AS version
                FROM `{database}`.raw_posts WHERE isnotnull(post_id) AND isnotnull(title) GROUP BY post_id
            )
            SELECT
                post_id, subreddit, title, body, author, score, num_comments, created_utc, tickers_mentioned,
                ingested_at, if(array_contains(array({placeholders}), author), NULL, author) AS clean_author,
                date_from_unix_date(int(floor(unix_seconds(created_utc) / 86400d))) AS post_date, {_calendar_columns_sql("post")},
                NOT tickers_mentioned <=> '[]' AS has_ticker, length(title) AS title_length,
                (score >= {rules.high_engagement_score}) IS TRUE AS is_high_engagement
            FROM (SELECT post_id, version.* FROM winners)
        """,
        "staged_prices": f"""
            SELECT
                *, close - open AS daily_change, {return_pct_sql("close", "open")} AS daily_return_pct,
                high - low AS daily_range, volume AS raw_volume, price_date AS trade_date, {_calendar_columns_sql("trade")}
            FROM (SELECT ticker, price_date, {finite_prices}, volume, ingested_at FROM `{database}`.raw_prices)
            WHERE isnotnull(ticker) AND isnotnull(price_date) AND close > 0
        """,
        "ticker_mentions": f"""
            SELECT
                ticker, post_date, {_calendar_columns_sql("post")}, count(*) AS mention_count,
                {exact_sum_sql("score")} AS total_score, mean(score) AS avg_score,
                {exact_sum_sql("num_comments")} AS total_comments,
                count_if(is_high_engagement) AS high_engagement_posts, count(*) / 24 AS mentions_per_hour
            FROM `{database}`.staged_posts
            LATERAL VIEW explode({parse_json_sql("tickers_mentioned", "array<string>")}) listed AS ticker
            GROUP BY ticker, post_date
        """,
        "price_movements": f"""
            SELECT
                ticker, price_date, trade_date, trade_month, trade_year, open, close, volume, daily_return_pct,
                daily_range, {returns},
                (abs(daily_return_pct) >= {rules.big_move_pct}d) IS TRUE AS is_big_move,
                (abs(daily_return_pct) >= {rules.huge_move_pct}d) IS TRUE AS is_huge_move
            FROM (
                SELECT *, {lead_closes} FROM `{database}`.staged_prices
                WINDOW series AS (PARTITION BY ticker ORDER BY price_date, {", ".join(BAR_VERSION_ORDER)})
            )
        """,
        "mention_price_panel": f"""
            SELECT
                talk.*, {", ".join(MOVE_COLUMNS)}, mention_count >= {rules.spike_mentions} AS is_mention_spike,
                coalesce(
                    if(is_mention_spike AND daily_return_pct < {rules.divergence_fall_pct}d, '{BULLISH}', NULL),
                    if(
                        mention_count < {rules.quiet_mentions} AND daily_return_pct > {rules.divergence_rise_pct}d,
                        '{BEARISH}', '{NORMAL}'
                    )
                ) AS divergence_signal
            FROM `{database}`.ticker_mentions talk
            LEFT JOIN `{database}`.price_movements bars ON talk.ticker = bars.ticker AND post_date = price_date
        """,
    }


def _calendar_columns_sql(prefix: str) -> str:
    return f"trunc({prefix}_date, 'month') AS {prefix}_month, year({prefix}_date) AS {prefix}_year"
