"""Build a training mix from raw documents: quality filter, deduplicate, decontaminate, redact and mix.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables.
Its output is materialized as Parquet in shared storage, so losing an executor never forces a completed
stage to be recomputed. Stages preserve all input columns, regardless of name, and return an empty
DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape.llm.decontamination import drop_contaminated
from buzztape.llm.mixing import apply_mix, plan_mix
from buzztape.llm.near_duplicates import drop_near_duplicates
from buzztape.llm.quality import drop_low_quality
from buzztape.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from buzztape.llm.secret_scan import redact_secrets
from buzztape.session import build_session
from buzztape.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and near-duplicates, keeping the lowest id in each cluster.

    Near-duplicates are clustered at 80% similarity on five-word shingles. Documents with no words or a
    null id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Null text stays null and has a null length."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per copy with its ``copy_number``.

    The null source is ordered last when assigning weights. Documents with no words are excluded.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", select_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the training mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
