"""Helpers for small test corpora. All texts, credentials and chat turns in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_FUNCTION_WORDS = "the of and to a in is that for it".split()


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame via Arrow so that reading it does not start Python workers."""
    struct = StructType.fromDDL(schema)
    data = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(data, struct).coalesce(num_partitions)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    return rows.withColumns(
        {
            name: F.lit("mine")
            for name in ("row", "key", "count", "n", "odd.name", *names)
        }
    )


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=2))
        )
        for _ in range(n_words)
    )


def perturb_text(text: str, seed: int, n_replacements: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def spaced_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
