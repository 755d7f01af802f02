"""Strict parsers for string columns. Each returns null for invalid input instead of raising an error.

Spark's casts alone are too permissive for ingestion: they accept ``1d``, ``Infinity`` and ``2022-7``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from buzztape.functions.arithmetic import finite

_DIGITS = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = rf"\A *+{_DIGITS}(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Epoch seconds at the start of the year 1 and the end of the year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_AS_ELEMENT = ('{"items":[', '],"complete":true}')
_AS_MEMBER = ('{"item":', ',"complete":true}')


def parse_double(text: Column) -> Column:
    """Parse a finite double, allowing an optional sign, fraction, exponent and surrounding spaces."""
    return F.when(text.rlike(_NUMBER), finite(text.try_cast("double")))


def parse_long(text: Column) -> Column:
    """Parse a number as a long with full 64-bit precision, truncating toward zero. Return null on overflow."""
    digits, point_pos = _parse_digits_and_point(text)
    integer_part = F.concat(
        F.regexp_extract(text, r"\A *+(-?)", 1),
        F.lit("0"),
        F.rpad(digits, point_pos, "0"),
    )
    # Check the magnitude first so that extreme exponents are never expanded into digit strings.
    magnitude = F.abs(text.try_cast("double"))
    truncated = F.when(magnitude < 0.5, 0).when(
        magnitude < 1e19, integer_part.try_cast("long")
    )
    return F.when(text.rlike(_INTEGER), text.try_cast("long")).when(
        text.rlike(_NUMBER), truncated
    )


def parse_epoch(text: Column) -> Column:
    """Parse epoch seconds as a timestamp, floored to the second. Return null outside the years 1 to 9999."""
    digits, point_pos = _parse_digits_and_point(text)
    has_negative_fraction = text.rlike(r"\A *+-") & digits.substr(
        point_pos + 1, F.length(text)
    ).rlike("[1-9]")
    seconds = F.try_subtract(parse_long(text), has_negative_fraction.cast("long"))
    return F.when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds)
    )


def _parse_digits_and_point(text: Column) -> tuple[Column, Column]:
    """Return a number's digits and its decimal point position after applying the exponent, without rounding."""
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE]([+-]?[0-9]++)", 1).try_cast("double"), F.lit(0.0)
    )
    point_pos = F.length(F.regexp_extract(text, r"\A *+[+-]?([0-9]*+)", 1)) + exponent
    return F.regexp_replace(text, r"[eE].*|[^0-9]", ""), F.least(
        F.greatest(point_pos, F.lit(0)), F.lit(1e9)
    ).cast("int")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_json(text: Column, data_type: str) -> Column:
    """Parse text containing exactly one well-formed JSON value of ``data_type``.

    ``from_json`` ignores anything after the first value. Wrapping the input in an envelope makes trailing
    text fail the parse before the end marker. Two envelopes are used because malformed input could close
    one of them, but not both.
    """

    def parse_wrapped(envelope: tuple[str, str], schema: str) -> Column:
        return F.from_json(
            F.concat(F.lit(envelope[0]), text, F.lit(envelope[1])), schema, _STRICT_JSON
        )

    parsed = parse_wrapped(_AS_MEMBER, f"item {data_type}, complete boolean")
    return F.when(
        parse_wrapped(_AS_ELEMENT, "complete boolean")["complete"] & parsed["complete"],
        parsed["item"],
    )


def parse_json_sql(text: str, data_type: str) -> str:
    """Return the SQL expression for ``parse_json``."""
    options = ", ".join(f"'{name}', '{value}'" for name, value in _STRICT_JSON.items())

    def parse_wrapped(envelope: tuple[str, str], schema: str) -> str:
        return f"from_json(concat('{envelope[0]}', {text}, '{envelope[1]}'), '{schema}', map({options}))"

    parsed = parse_wrapped(_AS_MEMBER, f"item {data_type}, complete boolean")
    return f"if({parse_wrapped(_AS_ELEMENT, 'complete boolean')}.complete AND {parsed}.complete, {parsed}.item, NULL)"
