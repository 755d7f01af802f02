"""Read CSV files as string columns, matched by header name, without dropping any records.

Fields may contain line breaks, so Spark reads each file in a single task. Split large inputs into many files.
"""

import csv
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Standard CSV: a header row, quotes escaped by doubling, and whitespace and line breaks preserved in fields.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Holds the raw text of a record that does not match its header; null for well-formed records.
MALFORMED_COLUMN = "malformed_text"

# A quote opens a quoted field only as its first character; anywhere else it is a literal.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'


def read_csv(
    spark: SparkSession,
    source: str | list[str],
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the requested columns by header name, adding ``malformed_text`` and ``source_path``.

    A record is malformed if it has the wrong number of fields or an improperly terminated quoted field.
    An unclosed quote consumes the following lines, which are all included in ``malformed_text``.
    A requested column is null only if it is optional and absent from the file. A missing required one fails the read.
    """
    columns = [*required, *optional]
    groups = _group_files_by_header(spark, source, required) or [
        (list(required), source)
    ]
    return reduce(
        DataFrame.union,
        [
            _read_files_with_header(spark, files, header, columns)
            for header, files in groups
        ],
    )


def find_unreadable_files(
    spark: SparkSession, files: list[str], required: Sequence[str]
) -> dict[str, str]:
    """Bisect the list to find the files that make ``read_csv`` fail, and map each to its failure reason."""
    try:
        _group_files_by_header(spark, files, required)
        return {}
    except ValueError:
        reason = "missing_columns"
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        reason = "damaged_file"
    if len(files) == 1:
        return {files[0]: reason}
    mid = len(files) // 2
    return find_unreadable_files(spark, files[:mid], required) | find_unreadable_files(
        spark, files[mid:], required
    )


def malformed_reason(df: DataFrame) -> Column:
    """Return 'malformed_row' for records ``read_csv`` could not parse. Always null for rows from other readers."""
    return F.when(
        (
            F.isnotnull(MALFORMED_COLUMN)
            if MALFORMED_COLUMN in df.columns
            else F.lit(False)
        ),
        "malformed_row",
    )


def decode_path(source_path: Column) -> Column:
    """Decode a percent-encoded ``source_path``."""
    return F.url_decode(F.replace(source_path, F.lit("+"), F.lit("%2B")))


def to_reader_path(source_path: Column) -> Column:
    """Decode a ``source_path`` and escape its glob characters for Spark readers."""
    return F.regexp_replace(decode_path(source_path), r"[\\*?\[\]{}]", r"\\$0")


def _group_files_by_header(
    spark: SparkSession, source: str | list[str], required: Sequence[str]
) -> list[tuple[list[str], str | list[str]]]:
    """Return each distinct header with the files that share it."""

    def read_first_block(paths: str | list[str]) -> DataFrame:
        lines_df = spark.read.text(paths, lineSep="\n")
        return lines_df.where(
            (F.col("_metadata.file_block_start") == 0) & ~F.col("value").isin("", "\r")
        )

    # One task reads a file's first block in order, so its first row is the header.
    headers_df = (
        read_first_block(source)
        .groupBy("_metadata.file_path")
        .agg(F.first(F.xxhash64("value")).alias("header"))
    )
    files_df = headers_df.select(
        "header", to_reader_path(F.col("file_path")).alias("location")
    )
    samples = files_df.groupBy("header").agg(F.min("location")).collect()
    groups = []
    for header_hash, sample_path in samples:
        header = next(
            csv.reader(read_first_block(sample_path).first().value.splitlines())
        )
        if missing := [name for name in required if name not in header]:
            raise ValueError(
                f"the files headed like {sample_path} lack the columns {missing}"
            )
        matching_df = files_df.where(F.col("header") == header_hash)
        groups.append(
            (
                header,
                (
                    source
                    if len(samples) == 1
                    else [file.location for file in matching_df.collect()]
                ),
            )
        )
    return groups


def _read_files_with_header(
    spark: SparkSession,
    files: str | list[str],
    header: list[str],
    columns: Sequence[str],
) -> DataFrame:
    # The parser silently repairs bad quoting and only exposes a record's raw text on a field count mismatch.
    # Declaring one extra field exposes the text of every well-formed record, so its quoting can be validated.
    fields = [f"cell_{index}" for index in range(len(header) + 1)]
    schema = ", ".join(f"{name} string" for name in [*fields, "record"])
    records_df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, columnNameOfCorruptRecord="record")
        .csv(files)
    )
    is_valid = F.col("record").rlike(
        rf"\A[\r\n]*+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(header) - 1}}}[\r\n]*+\z"
    )
    malformed = F.when(
        F.isnull("record"), F.to_csv(F.struct(fields), CSV_OPTIONS)
    ).when(~is_valid, F.col("record"))
    present = {
        name: F.coalesce(f"cell_{header.index(name)}", F.lit(""))
        for name in columns
        if name in header
    }
    projection = [present.get(name, F.lit(None).cast("string")) for name in columns]
    return records_df.select(*projection, malformed, "_metadata.file_path").toDF(
        *columns, MALFORMED_COLUMN, "source_path"
    )
