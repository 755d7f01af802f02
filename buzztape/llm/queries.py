"""Queries that run the text operators with production settings, given a SparkSession and a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape.llm.decontamination import find_contamination
from buzztape.llm.html_extraction import extract_main_text
from buzztape.llm.language_model import score_texts, train_language_model
from buzztape.llm.license_scan import scan_licenses
from buzztape.llm.license_templates import BASIC_TEMPLATES
from buzztape.llm.minhash import SimilarityConfig
from buzztape.llm.mixing import cyclic_weights, plan_mix
from buzztape.llm.near_duplicates import find_near_duplicates
from buzztape.llm.quality import classify_quality
from buzztape.llm.secret_scan import BASIC_RULES, scan_secrets
from buzztape.llm.vector_search import build_index, quantise, top_k

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations`` from Parquet."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the basic-rule matches."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    basic_kinds = [rule.kind for rule in BASIC_RULES]
    return scan_secrets(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose two-word shingle sets are at least 80% similar."""
    groups = find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels, best score, and the count and positions of basic-template matches."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    basic_notices = F.filter(
        "notices", lambda notice: notice.template < len(BASIC_TEMPLATES)
    )
    return scan_licenses(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size(basic_notices).cast("long").alias("n_base"),
        F.array_min(basic_notices["start"]).cast("long").alias("first_word"),
        F.array_max(basic_notices["start"]).cast("long").alias("last_word"),
        format_labels(basic_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of every web page and its length."""
    extracted = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether resampling keeps it."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels).select(
        "doc_id", "log_weight", "gumbel_key", "kept"
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for each embedding whose id is a multiple of 50."""
    vectors = quantise(read_corpus_table(spark, folder, "embeddings"))
    return top_k(build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document, splitting the corpus size across sources by cyclic weights 1, 2, 3."""
    plan = plan_mix(read_corpus_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
