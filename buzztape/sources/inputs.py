"""Readers for input tables, forum exports, vendor prices and the live feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape.sources import folders, schemas
from buzztape.sources.csv_files import decode_path, to_reader_path, read_csv
from buzztape.sources.table import Table

_CSV_GLOB = "*.{csv,csv.bz2,csv.deflate,csv.gz,csv.lz4,csv.snappy,csv.zst}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from ``<name>.parquet`` in ``folder``, falling back to the warehouse table ``<name>``."""
    schema = schemas.INPUT_SCHEMAS[name]
    path = f"{folder}/{name}"
    if folders.exists(spark, f"{path}.parquet"):
        return spark.read.schema(schema).parquet(f"{path}.parquet")
    table = Table(spark, path, schema)
    if not table.commits():
        raise FileNotFoundError(f"{folder} has no table named {name}")
    return table.read()


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list completed CSV files, plain or compressed, without reading their contents.

    ``source_path`` identifies a file, ``location`` is its path for readers, and ``modified_at`` its modification time.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=_CSV_GLOB
    )
    path = F.col("_metadata.file_path")
    return files_df.select(path, to_reader_path(path), "modificationTime").toDF(
        "source_path", "location", "modified_at"
    )


def read_post_export(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Read the forum's CSV export, with each row's export name, source path and, if malformed, raw text.

    The export name defaults to the file name when there is no ``export_file`` column.
    """
    df = read_csv(spark, source, schemas.EXPORT_COLUMNS, ["export_file"])
    file_name = decode_path(F.substring_index("source_path", "/", -1))
    return df.withColumn("export_file", F.coalesce("export_file", file_name))


def read_price_feed(
    spark: SparkSession, source: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed vendor bars from Parquet, ORC, JSON or CSV. Numbers and dates remain strings."""
    if file_format != "csv":
        return (
            spark.read.schema(schemas.PRICE_FEED_SCHEMA)
            .format(file_format)
            .load(source)
        )
    df = read_csv(spark, source, schemas.VENDOR_COLUMNS, ["fetched_at"])
    return df.withColumn("fetched_at", F.col("fetched_at").try_cast("timestamp")).drop(
        "source_path"
    )


def read_live_feed_stream(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the deliveries that a feed client writes to a directory, in arrival order."""
    return (
        spark.readStream.schema(schemas.LIVE_FEED_SCHEMA)
        .format(file_format)
        .load(folder)
    )


def create_watchlist(spark: SparkSession, tickers: Sequence[str]) -> DataFrame:
    """Create a watchlist DataFrame of distinct ticker symbols."""
    ticker_array = F.lit(sorted(set(tickers))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(ticker_array).alias("ticker")
    )
