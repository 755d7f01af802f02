"""Cashtag extraction, ticker list serialization and word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from buzztape.functions.parsing import parse_json

# A cashtag is a dollar sign followed by one to five uppercase letters. Word boundaries are not required.
CASHTAG_PATTERN = r"\$([A-Z]{1,5})"
WORD_PATTERN = r"[\p{L}\p{N}]+"

_TICKER_ARRAY_PATTERN = r'\A\[(?:"[A-Z]++"(?:, ?"[A-Z]++")*+)?\]\z'


def cashtags(title: Column) -> Column:
    """Extract the sorted, distinct tickers from a title's cashtags. Return an empty array for a null title."""
    tickers = F.regexp_extract_all(
        F.coalesce(title, F.lit("")), F.lit(CASHTAG_PATTERN), 1
    )
    return F.sort_array(F.array_distinct(tickers))


def encode_tickers(tickers: Column) -> Column:
    """Serialize a ticker array to the JSON string stored in the post tables."""
    return F.to_json(tickers)


def decode_tickers(stored: Column) -> Column:
    """Deserialize a stored ticker list. Return null unless it is a well-formed JSON array.

    Nearly all lists contain only uppercase tickers, so a regex fast path handles those at twice the speed
    of the JSON parser.
    """
    regex_matches = F.regexp_extract_all(stored, F.lit("[A-Z]+"), 0)
    return F.when(stored.rlike(_TICKER_ARRAY_PATTERN), regex_matches).otherwise(
        parse_json(stored, "array<string>")
    )


def words(text: Column) -> Column:
    """Tokenize text into maximal runs of Unicode letters and numbers, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_words(text: Column) -> Column:
    """Return lowercase word tokens. Tokenization comes first because lowercasing can add a combining mark."""
    return F.regexp_extract_all(
        F.lower(F.array_join(words(text), " ")), F.lit("[^ ]+"), 0
    )
