"""Group near-duplicate documents by MinHash, with sequential Bayesian pruning and exact verification.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that share an LSH bucket in any band are candidates. The minimum node of a bucket is its pivot, and
   all buckets of one pivot form a canopy, so a shingle set is shuffled once per canopy rather than per band.
3. Canopies are partitioned into tiles of bounded size. A task prunes a tile's candidate pairs using batches of
   hashes, verifies the rest on their full shingle sets, and returns only a spanning forest of the edges.
4. In a canopy with multiple tiles, a second pass compares the nodes outside its largest component with all
   other nodes. The cost of a large duplicate cluster is thus roughly linear in its size, and a candidate
   pair is skipped only if it is already connected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.llm import minhash
from buzztape.llm.columns import document_key
from buzztape.llm.frames import filter_by_key, working_tables
from buzztape.llm.minhash import SimilarityConfig
from buzztape.llm.tokens import Sequences, pieces
from buzztape.operators.graphs import connected_components
from buzztape.operators.skew import prepare_join_side, look_up
from buzztape.sources.scratch import Materializer, materialize

_SHINGLES_PER_BLOCK = 2**19


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Cluster documents by full-text similarity, labeling each connected component with its minimum ``doc_id``.

    Text is tokenized on whitespace, with ASCII letters lowercased. Returns each row's integer ``doc_id`` and
    ``key``, ``n_shingles``, ``component_id`` and a ``kept`` flag marking the component's representative.
    ``block_size`` is about half the number of documents a task compares at once; it does not affect the result.

    A null or empty text has no shingles and never matches. A row with a null id never matches either: its
    component is null and it is kept. Rows with duplicate ids each produce an output row based on their own
    text; those whose shingle set is not shared with a smaller id belong to the same component. Empty input
    produces no rows. Other columns are ignored.
    """
    with working_tables(docs.sparkSession, "near-duplicates") as checkpoint:
        texts = docs.select(
            document_key().alias("key"), F.col("doc_id").cast("long"), "text"
        )
        key_type = texts.schema["key"].dataType.simpleString()
        schema = f"key {key_type}, doc_id long, n_shingles long, digest binary, buckets array<long>"
        sketches = checkpoint(
            texts.mapInArrow(partial(_compute_lsh_buckets, similarity), schema)
        )

        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        representative_id = F.min(F.when(is_eligible, F.col("doc_id")))
        digest_groups = sketches.groupBy("digest").agg(
            representative_id.alias("node"), F.count("*").alias("n")
        )
        doc_nodes = look_up(sketches, digest_groups, ["digest"], "n").drop(
            "digest", "n"
        )
        doc_nodes = checkpoint(
            doc_nodes.withColumn("node", F.when(is_eligible, F.col("node")))
        )

        # Duplicate rows are compared once, and all inherit the component of their shared node.
        representatives = checkpoint(
            doc_nodes.where(F.col("node") == F.col("doc_id"))
            .select("node", "buckets")
            .distinct()
        )
        members = checkpoint(_build_canopies(representatives, checkpoint))
        candidate_ids = prepare_join_side(
            members.select(F.col("node").alias("doc_id")).distinct(), "candidates"
        )
        shingle_sets = texts.join(candidate_ids, "doc_id", "left_semi").select(
            "doc_id", "text"
        )
        shingle_sets = shingle_sets.mapInArrow(
            partial(_compute_signatures, similarity),
            "node long, shingles binary, signature binary",
        )
        shingle_sets = checkpoint(
            shingle_sets.distinct().withColumn("version", F.xxhash64("shingles"))
        )

        clustered_docs = doc_nodes.drop("buckets")
        for components in _link_components(
            members, shingle_sets, similarity, block_size, checkpoint
        ):
            clustered_docs = checkpoint(_contract_nodes(clustered_docs, components))
        component_id = F.coalesce("node", "doc_id")
        is_representative = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
        result = clustered_docs.select(
            "doc_id",
            "key",
            "n_shingles",
            component_id.alias("component_id"),
            is_representative,
        )
        return materialize(result, "groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicating repeated rows."""
    key_counts = find_near_duplicates(docs, similarity).groupBy("key", "kept").count()
    unique_docs = filter_by_key(
        docs,
        key_counts.where(~F.col("kept") | (F.col("count") > 1)).select("key"),
        "left_anti",
    )
    duplicate_keys = key_counts.where(F.col("kept") & (F.col("count") > 1)).select(
        "key"
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_key(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _build_canopies(nodes: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return the ``pivot`` and ``node`` pairs that share a bucket, with a ``bands`` bitmask of the matching bands."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    members = look_up(node_buckets, checkpoint(shared_buckets), ["bucket"], "n").where(
        F.col("pivot").isNotNull()
    )
    return members.groupBy("pivot", "node").agg(
        F.expr("bit_or(shiftleft(1L, int(bucket & 63))) AS bands")
    )


def _contract_nodes(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with its component id."""
    node_lookup = rows.groupBy("node").count().join(components, "node", "left")
    relabeled = look_up(rows, node_lookup, ["node"], "count").withColumn(
        "node", F.coalesce("component", "node")
    )
    return relabeled.select(rows.columns)


def _link_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    checkpoint: Materializer,
) -> list[DataFrame]:
    """Return a ``node`` to ``component`` mapping per canopy pass, covering the nodes merged with a smaller node.

    The nodes of the second pass are the components of the first. When different texts share an id, a node
    has multiple shingle sets, distinguished by ``version``.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity)

    def find_edges(tiles: DataFrame) -> DataFrame:
        columns = (
            "pivot",
            "row",
            "column",
            "block",
            "label",
            "bands",
            "shingles",
            "signature",
        )
        edges = (
            tiles.select(*columns)
            .groupBy(*columns[:3])
            .applyInArrow(compare_tile, "source long, target long")
        )
        return checkpoint(edges.distinct())

    def count_blocks(node_count: Column, shingle_count: Column) -> Column:
        return F.ceil(
            F.greatest(node_count / block_size, shingle_count / _SHINGLES_PER_BLOCK)
        )

    join_keys = ["node", "version"]
    partition_hash = F.xxhash64("pivot", *join_keys)
    sized_members = members.join(
        shingle_sets.select(
            *join_keys, (F.octet_length("shingles") / 8).alias("length")
        ),
        "node",
    )
    total_length = F.sum("length").alias("length")
    size_aggs = F.count("*").alias("n"), total_length
    block_counts = (
        sized_members.groupBy("pivot")
        .agg(*size_aggs)
        .select("pivot", count_blocks(F.col("n"), F.col("length")).alias("blocks"))
    )
    sized_members = checkpoint(
        look_up(sized_members, block_counts, ["pivot"], "blocks")
    )

    diagonal_tile_columns = {
        name: F.pmod(partition_hash, "blocks") for name in ("row", "column", "block")
    } | {"label": F.col("node")}
    components = connected_components(
        find_edges(
            sized_members.join(shingle_sets, join_keys).withColumns(
                diagonal_tile_columns
            )
        )
    )

    multi_block_members = sized_members.where(F.col("blocks") > 1).join(
        components, "node", "left"
    )
    label = F.coalesce("component", "node").alias("label")
    multi_block_members = checkpoint(
        multi_block_members.select("pivot", *join_keys, "bands", "length", label)
    )
    canopies = (
        multi_block_members.groupBy("pivot", "label").agg(*size_aggs).groupBy("pivot")
    )
    canopies = canopies.agg(
        F.max(F.struct("n", "label", "length")).alias("main"),
        F.sum("n").alias("n"),
        total_length,
    )
    layouts = canopies.select(
        "pivot",
        "n",
        F.col("main.label").alias("main_label"),
        count_blocks(F.col("main.n"), F.col("main.length")).alias("main_blocks"),
        count_blocks(
            F.col("n") - F.col("main.n"), F.col("length") - F.col("main.length")
        ).alias("loose_blocks"),
    )
    second_pass_members = look_up(multi_block_members, layouts, ["pivot"], "n").where(
        F.col("loose_blocks") > 0
    )
    second_pass_edges = find_edges(
        _replicate_to_tiles(
            second_pass_members.join(shingle_sets, join_keys), partition_hash
        )
    )
    return (
        [components]
        if second_pass_edges.isEmpty()
        else [components, connected_components(second_pass_edges)]
    )


def _replicate_to_tiles(members: DataFrame, partition_hash: Column) -> DataFrame:
    """Replicate members to tiles pairing each block outside the largest component with itself and every other block."""
    loose_blocks = F.col("loose_blocks")
    main_blocks = F.col("main_blocks")
    block = F.col("block")
    is_main = F.col("label") == F.col("main_label")
    assigned_block = F.when(
        is_main, loose_blocks + F.pmod(partition_hash, main_blocks)
    ).otherwise(F.pmod(partition_hash, loose_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, loose_blocks).otherwise(loose_blocks + main_blocks) - 1,
    )
    replicated = members.withColumn("block", assigned_block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    return replicated.withColumns(
        {"row": F.least(block, "partner"), "column": F.greatest(block, "partner")}
    )


def _compute_lsh_buckets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        shingle_sets = minhash.shingle_sets(batch["text"], similarity.shingle_words)
        band_keys = minhash.band_keys(shingle_sets, similarity)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(band_keys) + 1) * band_keys.shape[1], band_keys.ravel()
        )
        sketch = {
            "n_shingles": shingle_sets.sizes,
            "digest": minhash.set_digests(shingle_sets),
            "buckets": buckets,
        }
        yield pa.record_batch({"key": batch["key"], "doc_id": batch["doc_id"]} | sketch)


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        shingle_sets = minhash.shingle_sets(batch["text"], similarity.shingle_words)
        shingles = [
            values.tobytes()
            for values in np.split(shingle_sets.values, shingle_sets.bounds[1:-1])
        ]
        signatures = [
            signature.tobytes()
            for signature in minhash.pruning_signatures(shingle_sets)
        ]
        signature_batch = pa.record_batch(
            {"node": batch["doc_id"], "shingles": shingles, "signature": signatures}
        )
        yield signature_batch.filter(pa.array(shingle_sets.sizes > 0))


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return spanning forest edges between labels for the matches within a tile's block, or across its two blocks."""
    blocks, labels, bands = (
        tile[name].to_numpy() for name in ("block", "label", "bands")
    )
    candidate_mask = ((bands[:, None] & bands) != 0) & (labels[:, None] < labels)
    if tile["row"][0] != tile["column"][0]:
        candidate_mask &= blocks[:, None] != blocks
    left, right = np.nonzero(candidate_mask)

    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    pairs_to_verify = minhash.prune_candidates(left, right, signatures, similarity)

    shingles = tile["shingles"].to_pylist()
    shingle_sets = Sequences(
        np.frombuffer(b"".join(shingles), np.uint64),
        np.cumsum([0, *map(len, shingles)]) // 8,
    )
    merged_labels = minhash.merge_linked(
        left[pairs_to_verify], right[pairs_to_verify], shingle_sets, labels, similarity
    )
    return pa.table(
        {
            "source": labels[merged_labels != labels],
            "target": merged_labels[merged_labels != labels],
        }
    )
