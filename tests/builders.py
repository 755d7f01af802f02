"""Builders for small test input tables. All posts, names and prices are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from buzztape.sources.schemas import INPUT_SCHEMAS

MONDAY = date(2021, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    """Return the date ``number`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=number)


def at(number: int, hours: float = 12, seconds: float = 0) -> datetime:
    """Return the UTC timestamp at the given offset from the start of ``day(number)``."""
    return datetime.combine(day(number), time(), UTC) + timedelta(
        hours=hours, seconds=seconds
    )


def make_post(post_id: str | None, *tickers: str, on: int = 0, **overrides) -> dict:
    """Build a raw post that mentions the given tickers."""
    return {
        "post_id": post_id,
        "subreddit": "stocks",
        "title": " ".join(["about", *(f"${ticker}" for ticker in tickers)]),
        "body": "",
        "author": f"writer_{post_id}",
        "score": 1,
        "num_comments": 0,
        "created_utc": at(on),
        "tickers_mentioned": json.dumps(tickers),
        "ingested_at": at(on + 1, 2),
    } | overrides


def make_mention_posts(
    ticker: str, counts: Sequence[int] | dict[int, int], **overrides
) -> list[dict]:
    """Build posts from a ticker's daily mention counts, given for consecutive days or keyed by day offset."""
    by_day = counts if isinstance(counts, dict) else dict(enumerate(counts))
    return [
        make_post(f"{ticker}-{on}-{n}", ticker, on=on, **overrides)
        for on, count in by_day.items()
        for n in range(count)
    ]


def make_bar(
    ticker: str | None, on: int, close: float | None = 100.0, **overrides
) -> dict:
    """Build a raw price bar with all prices equal to ``close`` unless overridden."""
    prices = dict.fromkeys(("open", "high", "low", "close", "adj_close"), close)
    return {
        "ticker": ticker,
        "price_date": day(on),
        **prices,
        "volume": 100,
        "ingested_at": at(on, 23),
    } | overrides


def bars(ticker: str, closes: Iterable[float]) -> list[dict]:
    """Build flat price bars for consecutive days."""
    return [
        make_bar(ticker, day_offset, close) for day_offset, close in enumerate(closes)
    ]


def make_export_row(row_id: str | None, **overrides) -> dict:
    """Build a forum export row."""
    return {
        "id": row_id,
        "title": "about $AAA",
        "author": "writer",
        "score": "1",
        "num_comments": "0",
        "created_utc": str(int(at(0).timestamp())),
        "full_link": "https://forum.example/p",
        "export_file": "week.csv",
    } | overrides


def make_vendor_bar(ticker: str | None, bar_date: str | None, **overrides) -> dict:
    """Build a price bar in the vendor's raw format."""
    ohlcv = dict.fromkeys(("open", "high", "low", "close", "volume"), "10")
    return {
        "ticker": ticker,
        "bar_date": bar_date,
        **ohlcv,
        "fetched_at": at(30),
    } | overrides


def make_delivery(
    number: int, posted_at: datetime, title: str = "$AAA", delay: float = 1, **overrides
) -> dict:
    """Build a streaming delivery record received ``delay`` seconds after ``posted_at``."""
    message = {
        "id": f"p{number}",
        "title": title,
        "author": "writer",
        "created_utc": int(posted_at.timestamp()),
    }
    received_at = posted_at + timedelta(seconds=delay)
    return {
        "delivery_id": number,
        "received_at": received_at,
        "payload": json.dumps(message | overrides),
    }


def make_trading_days(day_offsets: Iterable[int]) -> list[dict]:
    """Build trading calendar rows with a 21:00 UTC close."""
    return [
        {"session_date": day(offset), "closes_at": at(offset, 21)}
        for offset in day_offsets
    ]


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or DDL such as 'ticker string, close double'."""
    fields = [field.split() for field in INPUT_SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str, by: str | Sequence[str] = ()) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), sorted by ``by`` or, by default, ``columns``."""
    sort_columns = [by] if isinstance(by, str) else list(by or columns)
    rows = [
        tuple(row.values())
        for row in df.orderBy(sort_columns).select(*columns).toArrow().to_pylist()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
