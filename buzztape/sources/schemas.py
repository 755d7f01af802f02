"""Explicit schemas for the input tables. Schema inference is not used."""

EXPORT_COLUMNS = (
    "id",
    "title",
    "author",
    "score",
    "num_comments",
    "created_utc",
    "full_link",
)
VENDOR_COLUMNS = ("ticker", "bar_date", "open", "high", "low", "close", "volume")

RAW_POSTS_SCHEMA = (
    "post_id string, subreddit string, title string, body string, author string, score bigint, "
    "num_comments bigint, created_utc timestamp, tickers_mentioned string, raw_json string, "
    "ingested_at timestamp"
)
RAW_PRICES_SCHEMA = (
    "ticker string, price_date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint, ingested_at timestamp"
)
PRICE_FEED_SCHEMA = ", ".join(
    [*(f"{name} string" for name in VENDOR_COLUMNS), "fetched_at timestamp"]
)
LIVE_FEED_SCHEMA = "delivery_id bigint, received_at timestamp, payload string"
LIVE_POSTS_SCHEMA = (
    "delivery_id bigint, post_id string, title string, author string, created_utc timestamp, "
    "received_at timestamp, tickers_mentioned string"
)

INPUT_SCHEMAS = {
    "raw_posts": RAW_POSTS_SCHEMA,
    "raw_prices": RAW_PRICES_SCHEMA,
    "post_export": ", ".join(
        f"{name} string" for name in (*EXPORT_COLUMNS, "export_file")
    ),
    "price_feed": PRICE_FEED_SCHEMA,
    "live_feed": LIVE_FEED_SCHEMA,
    "watchlist": "ticker string",
    "listings": "ticker string, company_name string, sector string",
    "short_reports": (
        "report_id bigint, ticker string, settled_on date, published_on date, market_cap bigint, "
        "float_shares bigint, short_shares bigint"
    ),
    "post_labels": "label_id bigint, post_id string, stance string",
    "tone_words": "word string, weight int",
    "trading_days": "session_date date, closes_at timestamp",
    "traded_prices": RAW_PRICES_SCHEMA,
    "corporate_actions": "action_id bigint, ticker string, ex_date date, split_ratio double, dividend double",
}
