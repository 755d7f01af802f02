"""Generate a small synthetic test dataset with ties, nulls, boundary values and malformed text.

Values are sampled from small pools so that key collisions and exact threshold matches occur far more
often than they do in realistic data.
"""

import math
from pathlib import Path
from random import Random

from tests.builders import (
    at,
    make_bar,
    day,
    make_delivery,
    make_export_row,
    make_post,
    make_vendor_bar,
    write_data_folder,
)

# Forty days around the start of June 2022, plus a few around the 2021/2022 year boundary.
DAYS = [*range(302, 310), *range(437, 477)]
TICKERS = ["AAA"] * 8 + ["BB"] * 4 + ["C", "C", "DDDDD", "NO", "UNPX"]

MALFORMED_TICKER_LISTS = [
    None,
    "",
    "[",
    '["AAA"',
    '["AAA"] x',
    '["AAA"]]',
    '["AAA"],["BB"]',
    "['AAA']",
    '"AAA"',
    "{}",
    "null",
    "[ ]",
    "[null]",
    ' [ "BB" , "AAA" ] ',
    '["AAA","AAA",null]',
    '["aaa"," AAA","", "é", "😀", "\\uff21"]',
    '[7,true,{"a":1},["AAA"]]',
    '["\\u0041AA"]',
]
TITLE_PHRASES = [
    "",
    "is strong",
    "NOT strong, never... weak",
    "no no weak weak",
    'says "strong", twice\nweak',
    "line\r\nbreak and lone\rreturn",
    'back\\slash \\" and ,comma,',
    "  padded strong  ",
    "Alpha & Omega",
    "alpha-omega café",
    "CAFÉ Nine BB",
    "café nine",
    "Alpha alpha OMEGA AAA_BB",
    "NO 株価 🚀",
    "$TOOLONG $Mixed $low US$C",
    "NA",
]
RAW_COUNT_VALUES = [
    *[
        "0",
        "3",
        "1000",
        "999",
        "12.0",
        " 7 ",
        "-3.7",
        "+4",
        ".5",
        "5.",
        "1e3",
        "15E-1",
        "9007199254740993",
    ]
    * 3,
    *[
        None,
        "",
        " ",
        "1,204",
        "1.2k",
        "NaN",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "1e30",
        "9223372036854775808",
        "١",
    ],
]
RAW_TIMESTAMP_VALUES = [
    None,
    "",
    "soon",
    "NaN",
    "1e30",
    "1654041600000",
    "-1.5",
    "253402300799",
    "253402300800",
    "1.6540416e9",
]
RAW_PRICE_VALUES = [
    *["10", "10.5", " 11 ", "9.5", "1.2e1"] * 12,
    *[None, "", "NaN", "0", "-1", "nan", "1,5", "halted", "1e999", "Infinity"],
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    '{"heartbeat":true}',
    '{"id":"x","title":"$AAA"',
    '[{"id":"x","title":"$AAA","created_utc":%d}]',
    '{"id":"x","title":"$AAA","created_utc":%d} trailing',
    "{'id':'x','title':'$AAA','created_utc':%d}",
    '{"id":"x","title":"$AAA","created_utc":%d.0}',
    '{"id":"x","title":"$AAA","created_utc":"%d"}',
    '{"id":"x","title":"$AAA","created_utc":%d000}',
    '{"id":"x","title":"$AAA","created_utc":-9223372036854775808}',
    '{"id":7,"title":"$AAA","created_utc":%d}',
    '{"id":"","title":"$AAA","created_utc":%d}',
    '{"ID":"x","title":"$AAA","created_utc":%d}',
    '{"id":"x","title":["$AAA"],"created_utc":%d}',
    '{"post":{"id":"x","title":"$AAA","created_utc":%d}}',
]


def _generate_title(rng: Random, tickers: list[str]) -> str:
    return " ".join([*(f"${ticker}" for ticker in tickers), rng.choice(TITLE_PHRASES)])


def _generate_raw_posts(rng: Random) -> list[dict]:
    weighted_days = DAYS + rng.sample(DAYS, 16) * 6
    rows = []
    for post_index in range(900):
        day_offset = rng.choice(weighted_days)
        post_id = rng.choice([f"p{post_index}"] * 30 + [None, "", " p1", "P1", "hot"])
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            tickers = sorted(
                set(rng.choices(TICKERS, k=rng.choice([0, 1, 1, 1, 2, 3])))
            )
            row = make_post(
                post_id,
                *tickers,
                subreddit=rng.choice(["stocks"] * 20 + ["options", "Stocks", "", None]),
                title=rng.choice(
                    [_generate_title(rng, tickers)] * 12 + ["same", "same", "", None]
                ),
                body=rng.choice(["", "", None, "text"]),
                author=rng.choice(
                    [f"u{rng.randrange(40)}"] * 6
                    + ["[deleted]", "AutoModerator", "", None, "U1"]
                ),
                score=rng.choice([1, 1, 1, 999, 1000, -4, 0, None]),
                num_comments=rng.choice([0, 0, 0, 5, None]),
                created_utc=rng.choice(
                    [
                        at(
                            day_offset,
                            rng.choice([0, 3, 9, 15, 21]),
                            rng.choice([0, 0, -1]),
                        )
                    ]
                    * 30
                    + [None]
                ),
                ingested_at=at(
                    day_offset + rng.choice([1, 1, 1, 2, 20]), rng.choice([0, 0, 2])
                ),
            )
            if rng.random() < 0.12:
                row["tickers_mentioned"] = rng.choice(MALFORMED_TICKER_LISTS)
            rows += [row] * rng.choice([1] * 9 + [2])
    extra_tickers = [f"W{chr(65 + n // 26)}{chr(65 + n % 26)}" for n in range(70)]
    chained_posts = [
        make_post(f"chain{n}-{i}", *extra_tickers[n : n + 2], on=440)
        for n in range(12)
        for i in range(3)
    ]
    return [*rows, *chained_posts, make_post("wide", *extra_tickers, on=441)]


def _generate_raw_prices(rng: Random) -> list[dict]:
    def sample_price() -> float | None:
        return rng.choice(
            [100.0, 105.0, 98.0, 90.0, 110.0, 128.0, 100.01] * 9
            + [0.0, -1.0, None, math.nan, math.inf]
        )

    rows = []
    for ticker in ["AAA", "BB", "C", "DDDDD", "aaa", "SILENT", None]:
        for day_offset in DAYS[rng.randrange(4) : -rng.randrange(1, 4)]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                row = make_bar(
                    ticker,
                    day_offset,
                    sample_price(),
                    open=sample_price(),
                    high=sample_price(),
                    low=sample_price(),
                    price_date=rng.choice([day(day_offset)] * 40 + [None]),
                    volume=rng.choice([100, 100, 100, 2300, 900, 0, 0, None, -5]),
                    ingested_at=at(day_offset + rng.choice([0, 0, 25]), 23),
                )
                rows += [row] * rng.choice([1] * 9 + [2])
    return [
        *rows,
        *[make_bar("AAA", 450)] * 14,
        make_bar("ONCE", 900),
        make_bar("ONCE", 5),
    ]


def _generate_post_export(rng: Random) -> list[dict]:
    return [
        make_export_row(
            rng.choice(
                [f"p{rng.randrange(800, 1000)}"] * 12 + [None, "", "null", "#1"]
            ),
            title=rng.choice(
                [_generate_title(rng, rng.choices(TICKERS, k=rng.randrange(3)))] * 12
                + [None, '"']
            ),
            author=rng.choice(["u1", "None", " u2 ", "", None]),
            score=rng.choice(RAW_COUNT_VALUES),
            num_comments=rng.choice(RAW_COUNT_VALUES),
            created_utc=rng.choice(
                [f"{at(rng.choice(DAYS[8:14])).timestamp() + 0.9}"] * 40
                + RAW_TIMESTAMP_VALUES
            ),
            full_link=rng.choice(["https://forum.example/p?a=1,2", None]),
            export_file=rng.choice(
                ["a.csv", "A.csv", "a.csv ", "", "../b=[1]*.csv", "週.csv"]
            ),
        )
        for _ in range(300)
    ]


def _generate_price_feed(rng: Random) -> list[dict]:
    edge_case_dates = [
        None,
        "",
        "2022-02-30",
        "2022-6-1",
        "06/01/2022",
        "2022-06-01 ",
        "2019-12-31",
        "2020-01-01",
        "2022-12-31",
    ]
    return [
        make_vendor_bar(
            rng.choice(["AAA"] * 5 + ["BB", "NEW", "aaa", "AAA ", "C", None]),
            rng.choice([str(day(day_offset)) for day_offset in DAYS] + edge_case_dates),
            **{
                column: rng.choice(RAW_PRICE_VALUES)
                for column in ("open", "high", "low", "close", "volume")
            },
            fetched_at=at(rng.choice([480, 481])),
        )
        for _ in range(400)
    ]


def _generate_live_feed(rng: Random) -> list[dict]:
    delivery_ids = iter(rng.sample(range(10_000), 3000))
    weighted_days = DAYS[8:] + rng.sample(DAYS[8:], 8) * 9
    rows = []
    for post_index in range(700):
        posted_at = at(
            rng.choice(weighted_days),
            rng.choice([22, 22.5, 23, 23.5, 24]),
            rng.choice([0, 0, 0, 1]),
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            row = make_delivery(
                next(delivery_ids),
                posted_at,
                _generate_title(rng, rng.choices(TICKERS, k=rng.choice([0, 1, 1, 2]))),
                rng.choice([0, 0, 5, 5, 5, 7200, 86_400, 86_400.5, -0.5]),
                id=f"live{post_index % 650}",
                author=rng.choice(["u1", "u2", "", None, 7]),
            )
            if rng.random() < 0.1:
                malformed_payload = rng.choice(MALFORMED_PAYLOADS)
                row["payload"] = malformed_payload and malformed_payload.replace(
                    "%d", str(int(posted_at.timestamp()))
                )
            rows.append(row)
    return rows


def _generate_short_reports(rng: Random) -> list[tuple]:
    return [
        (
            report_id,
            rng.choice(["AAA", "AAA", "BB", "aaa"]),
            day(settlement_day := rng.choice(DAYS[::3])),
            day(settlement_day + rng.choice([0, 1, 1, 9])),
            rng.choice([10**9, 10**9, 10**9, 5 * 10**9, None]),
            rng.choice([2000] * 6 + [0, 50_000_000, None]),
            rng.choice([300, 301, 301, 2**62, None]),
        )
        for report_id in range(60)
    ]


def _generate_corporate_actions(rng: Random) -> list[tuple]:
    return [
        (
            action_id,
            rng.choice(["AAA", "AAA", "BB", "C", "aaa", "NOBARS", None]),
            rng.choice([*map(day, DAYS[::2]), day(0), day(999), None]),
            rng.choice([None, None, 2.0, 0.1, 3.0, 1.0, 0.0, -2.0, math.nan, math.inf]),
            rng.choice([None, None, 1.0, 2.5, 100.0, 0.0, -1.0, math.nan]),
        )
        for action_id in range(120)
    ]


def write_fuzzed_inputs(data_dir: Path, seed: int = 0) -> str:
    """Write all fuzzed input tables and return the data directory path."""
    rng = Random(seed)
    trading_days = [
        day_offset
        for day_offset in DAYS[2:-3]
        if day_offset % 7 < 5 and day_offset != 455
    ]
    return write_data_folder(
        data_dir,
        raw_posts=_generate_raw_posts(rng),
        raw_prices=_generate_raw_prices(rng),
        post_export=_generate_post_export(rng),
        price_feed=_generate_price_feed(rng),
        live_feed=_generate_live_feed(rng),
        short_reports=_generate_short_reports(rng),
        watchlist=[("AAA",), ("BB",), ("NEW",), ("NODATA",)],
        listings=[
            ("AAA", "Alpha & Omega", "retail"),
            ("BB", " CAFÉ nine ", None),
            ("C", "alpha omega", "energy"),
            ("DDDDD", "Alpha", "energy"),
            ("NO", None, "retail"),
            ("NA", "...", "retail"),
        ],
        post_labels=[
            (
                label_id,
                f"p{rng.randrange(950)}",
                rng.choice(["bullish", "bearish", "neutral", "unsure", None]),
            )
            for label_id in range(900)
        ],
        tone_words=[("strong", 3), ("weak", -2), ("no", -1), ("café", 1), ("Alpha", 2)],
        trading_days=[
            (day(day_offset), at(day_offset - (day_offset == 449), 21))
            for day_offset in trading_days
        ],
        traded_prices=_generate_raw_prices(rng),
        corporate_actions=_generate_corporate_actions(rng),
    )
