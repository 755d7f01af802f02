"""Tests for rounding, parsing and text expressions. The malformed inputs are synthetic."""

import json
import math
from contextlib import suppress
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buzztape.functions.arithmetic import finite, return_pct, round_half_away
from buzztape.functions.dates import utc_date
from buzztape.functions.parsing import parse_date, parse_double, parse_epoch, parse_long
from buzztape.functions.text import cashtags, decode_tickers, lower_words
from tests.builders import make_df, values


def apply_column_function(spark, function, inputs, data_type="string") -> list:
    df = make_df(spark, f"n int, cell {data_type}", list(enumerate(inputs)))
    return values(df.withColumn("result", function(F.col("cell"))), "result", by="n")


def assert_maps(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def round_exact(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


def test_ratio_rounding_matches_exact_arithmetic(spark):
    pairs = spark.range(120_000).select(
        (F.col("id") % 600 - 300).alias("a"),
        (F.floor(F.col("id") / 600) + 1).alias("b"),
    )
    for a, b, actual in values(
        pairs.withColumn("r", round_half_away(F.col("a") / F.col("b"), 2)),
        "a",
        "b",
        "r",
    ):
        assert actual == round_exact(Fraction(a, b), 2), (a, b)


def test_return_pct_rounding_matches_exact_arithmetic(spark):
    # Base prices that divide a power of ten produce many exact rounding ties.
    bases = [128, 640, 3200, 16_000, 2_000_000, 10_000_000, 99_999_999, 1001]
    cents = [
        (max(1, start + step), base)
        for base in bases
        for start in (base, base * 40)
        for step in range(-1500, 1500)
    ]
    prices = make_df(
        spark,
        "n int, later double, base double",
        [(n, a / 100, b / 100) for n, (a, b) in enumerate(cents)],
    )
    actual = values(prices.withColumn("r", return_pct("later", "base")), "r", by="n")
    assert actual == [
        round_exact(Fraction(later - base, base) * 100, 4) for later, base in cents
    ]


def test_return_pct_avoids_negative_zero(spark):
    prices = make_df(spark, "later double, base double", [(99.9999999, 100.0)])
    assert math.copysign(1, prices.select(return_pct("later", "base")).first()[0]) == 1


def test_return_pct_handles_extreme_prices(spark):
    prices = make_df(
        spark,
        "later double, base double",
        [(1e20, 1.0), (2.0, 1e-30), (1.28e30 + 1e28, 1.28e30), (3.0, -1.28)],
    )
    actual = values(prices.withColumn("r", return_pct("later", "base")), "r")
    assert actual == pytest.approx([-334.375, 0.7813, 1e22, 2e32])


def test_non_finite_values_become_null(spark):
    assert apply_column_function(
        spark, finite, [1.5, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.5, *[None] * 4]


def test_parse_long_preserves_64_bit_precision(spark):
    valid = {
        "12": 12,
        " 7 ": 7,
        "+4": 4,
        "12.9": 12,
        "-3.7": -3,
        ".5": 0,
        "-.5": 0,
        "5.": 5,
        "1e3": 1000,
        "15E-1": 1,
    }
    edge_cases = {
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9.223372036854775807e18": 2**63 - 1,
        "0." + "9" * 50: 0,
        "1e-999999999": 0,
        "0e50": 0,
    }
    invalid = [
        "",
        " ",
        None,
        "1,204",
        "1.2k",
        "NaN",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "9223372036854775808",
        "1e19",
        "1e999999999",
    ]
    assert_maps(spark, parse_long, valid | edge_cases | dict.fromkeys(invalid))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,20}(\.[0-9]{0,6})?([eE][+-]?[0-9])?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_long_truncates_toward_zero(spark, inputs):
    truncated = [int(Decimal(text)) for text in inputs]
    assert apply_column_function(spark, parse_long, inputs) == [
        n if -(2**63) <= n < 2**63 else None for n in truncated
    ]


def test_parse_double_accepts_only_finite_decimals(spark):
    invalid = dict.fromkeys(["Infinity", "1e999", "nan", "1,5", "1f", "", "1 2"])
    assert_maps(spark, parse_double, {" 10.25 ": 10.25, "-1e-2": -0.01} | invalid)


def test_parse_epoch_floors_seconds_and_rejects_invalid_values(spark):
    cases = {
        "1611792000": datetime(2021, 1, 28, tzinfo=UTC),
        "1611791999.9": datetime(2021, 1, 27, 23, 59, 59, tzinfo=UTC),
        "-0.5": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        "253402300799": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    invalid = dict.fromkeys(
        ["", "abc", "NaN", "1e30", "1611792000000", "253402300800", "-62135596801"]
    )
    assert_maps(spark, parse_epoch, cases | invalid)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = dict.fromkeys(
        [
            "2021-02-29",
            "2021-2-3",
            "2021-02",
            "2021-02-03 ",
            "2021-02-03T00",
            "02/03/2021",
            None,
        ]
    )
    assert_maps(spark, parse_date, {"2020-02-29": date(2020, 2, 29)} | invalid)


def test_dates_are_extracted_in_utc(spark):
    timestamps = [
        datetime(2021, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert_maps(spark, utc_date, {ts: ts.date() for ts in timestamps}, "timestamp")


def test_cashtags_ignore_word_boundaries(spark):
    cases = {
        "$GME and $AMC, $GME again": ["AMC", "GME"],
        "$GOOGLE": ["GOOGL"],
        "$Gme": ["G"],
        "US$TSLA": ["TSLA"],
        "$BRK.B": ["BRK"],
        "$gme GME $100 ＄AMC": [],
        "x" * 100_000 + "$END": ["END"],
        "": [],
        None: [],
    }
    assert_maps(spark, cashtags, cases)


def test_decode_tickers_requires_single_json_array(spark):
    cases = {
        '["A", "B","A"]': ["A", "B", "A"],
        "[]": [],
        " [ ] ": [],
        '["a", null, 7, {"k": true}]': ["a", None, "7", '{"k":true}'],
        "[" + ",".join(['"AB"'] * 20_000) + "]": ["AB"] * 20_000,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "oops",
            "{}",
            '"A"',
            '["A"',
            '["A"] x',
            '["A"]]',
            '["A"],["B"]',
            "['A']",
            '["A",]',
        ]
    )
    assert_maps(spark, decode_tickers, cases | invalid)


def test_lower_words_extracts_alphanumeric_tokens(spark):
    cases = {
        "CAFÉ-9, isn't_it 株価🚀x": ["café", "9", "isn", "t", "it", "株価", "x"],
        "...": [],
        None: None,
    }
    assert_maps(spark, lower_words, cases)


def test_parsers_avoid_intermediate_rounding(spark):
    assert_maps(
        spark,
        parse_long,
        {"9.9999999999999999999e0": 9, "-0.99999999999999999999999e1": -9},
    )
    epoch_cases = {
        "1609459199.9999999": datetime(2020, 12, 31, 23, 59, 59, tzinfo=UTC),
        "1.6094591999999999999e9": datetime(2020, 12, 31, 23, 59, 59, tzinfo=UTC),
        "-1.0000000000000000001": datetime(1969, 12, 31, 23, 59, 58, tzinfo=UTC),
        "-1e-999999999999": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        "-1.50e1": datetime(1969, 12, 31, 23, 59, 45, tzinfo=UTC),
    }
    assert_maps(spark, parse_epoch, epoch_cases)


def test_decode_tickers_accepts_same_arrays_as_stdlib_json(spark):
    def is_json_array(text: str) -> bool:
        with suppress(ValueError):
            return isinstance(json.loads(text), list)
        return False

    fragments = [
        '["A"]',
        '"A"',
        "[",
        "]",
        "{",
        "}",
        ",",
        " ",
        "1",
        '"x":',
        '"items":',
        '"item":',
        '"complete":true',
    ]
    rng = Random(0)
    texts = [
        '["A"]' + "".join(rng.choices(fragments, k=rng.randrange(6)))
        for _ in range(20_000)
    ]
    texts += [
        '["A"]],"x":[1',
        '["A"],"x":1',
        '["A"],"complete":true}',
        '["A"]],"complete":true}',
        '1],"items":[["A"]',
    ]
    actual = apply_column_function(spark, decode_tickers, texts)
    assert [
        text
        for text, tickers in zip(texts, actual, strict=True)
        if (tickers is not None) != is_json_array(text)
    ] == []
