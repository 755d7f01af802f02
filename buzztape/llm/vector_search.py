"""Exact top-k inner product search over sharded M-trees, built and queried with Spark."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.llm.mtree import NO_SCORE, Page, BestFirstSearch, build_pages
from buzztape.sources.scratch import materialize

_PAGES_SCHEMA = (
    "shard long, page long, is_leaf boolean, targets array<long>, vectors array<long>, "
    "lifts array<double>, radii array<double>, parent_distances array<double>"
)


class VectorIndex(NamedTuple):
    """A materialised index with one row per page of each shard's M-tree."""

    pages: DataFrame
    shards: int


def quantise(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component x of ``embedding``.

    Drops rows with a null id or vector, a null or non-finite component, or a scaled L2 norm above 2^31,
    which could overflow the scores. Other columns are ignored.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    # A null or non-finite component makes the sum null, infinite or NaN, all of which fail the filter below.
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    valid_rows = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm <= float(2**62))
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(
    vectors: DataFrame, rows_per_shard: int = 8192, page_size: int = 128
) -> VectorIndex:
    """Build a sharded M-tree index from the output of ``quantise``.

    The shard key includes the id, so identical vectors are distributed evenly. Duplicate rows are indexed once.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")

    def build_shard(shard: pa.Table) -> pa.Table:
        pages = build_pages(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_size
        )
        key_columns = {
            "shard": pa.repeat(shard["shard"][0], len(pages)),
            "page": range(len(pages)),
        }
        array_columns = {
            name: [getattr(page, name).ravel() for page in pages]
            for name in Page._fields[1:]
        }
        return pa.table(
            key_columns | {"is_leaf": [page.is_leaf for page in pages]} | array_columns
        )

    deduped = materialize(vectors.select("vec_id", "vector").distinct(), "vectors")
    n_shards = max(math.ceil(deduped.count() / rows_per_shard), 1)
    pages = (
        deduped.withColumn("shard", _hash_partition_id(n_shards))
        .groupBy("shard")
        .applyInArrow(build_shard, _PAGES_SCHEMA)
    )
    return VectorIndex(materialize(pages, "vector-index"), n_shards)


def top_k(
    index: VectorIndex, queries: DataFrame, k: int, queries_per_block: int = 4096
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries must come from ``quantise``. Each query block is searched against every shard. Results exclude the
    query's own id, and ties are broken by the smaller id. Shorter vectors are zero-padded. Rows with the same
    id count as one query and their results are ranked together. An empty index or query set returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(pages: pa.Table, block: pa.Table) -> pa.Table:
        if not len(pages) or not len(block):
            return pa.table(
                {
                    name: np.empty(0, np.int64)
                    for name in ("query_id", "vec_id", "score")
                }
            )
        tree = _read_pages(pages)
        search = BestFirstSearch(
            tree,
            block["vec_id"].to_numpy(),
            _to_matrix(block["vector"], tree[0].vectors.shape[1]),
            k,
        )
        search.run()
        has_score = search.scores != NO_SCORE
        query_ids = search.query_ids[np.nonzero(has_score)[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": search.ids[has_score],
                "score": search.scores[has_score],
            }
        )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("long")))

    queries = materialize(queries.select("vec_id", "vector").distinct(), "queries")
    n_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    grouped_pages = index.pages.withColumn("block", explode_range(n_blocks)).groupBy(
        "shard", "block"
    )
    shard_queries = queries.withColumn(
        "block", _hash_partition_id(n_blocks)
    ).withColumn("shard", explode_range(index.shards))
    cogrouped = grouped_pages.cogroup(shard_queries.groupBy("shard", "block"))
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), n_partitions)


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _read_pages(table: pa.Table) -> list[Page]:
    table = table.sort_by("page")
    columns = [
        [cell.values.to_numpy() for cell in table[name]] for name in Page._fields[1:]
    ]
    pages = map(Page, table["is_leaf"].to_pylist(), *columns)
    return [
        page._replace(vectors=page.vectors.reshape(len(page.targets), -1))
        for page in pages
    ]
