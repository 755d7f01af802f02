"""Iterative algorithms on undirected graphs. An edge table has the columns ``source`` and ``target``.

Neighbours are aggregated rather than collected into lists, so memory use does not grow with node degree.
Intermediate state is checkpointed to scratch tables to truncate lineage and limit recomputation after
executor loss. Only the result table persists after a call.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzztape.operators.skew import look_up
from buzztape.sources.scratch import Materializer, materialize, temporary_tables

_STEPS_PER_CHECK = 5
_GROUPS_PER_PIECE = 10_000


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("source", "target").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting the minimum nodes themselves.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which collapse a path of any length in logarithmically many iterations.
    Edges are kept oriented from the larger node to the smaller.
    """
    oriented_cols = [
        F.greatest("source", "target").alias("source"),
        F.least("source", "target").alias("target"),
    ]
    edges = edges.select(oriented_cols).where(F.col("source") != F.col("target"))
    with temporary_tables(edges.sparkSession, "stars") as checkpoint:
        while True:
            edges = checkpoint(_small_star(_large_star(edges, checkpoint), checkpoint))
            if _is_star_forest(edges):
                return materialize(edges.toDF("node", "component"), "components")


def _with_min_neighbour(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    minima = edges.groupBy("source").agg(
        F.least("source", F.min("target")).alias("least"), F.count("*").alias("degree")
    )
    return look_up(edges, checkpoint(minima), ["source"], "degree")


def _large_star(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    ascending_edges = _with_min_neighbour(symmetrise_edges(edges), checkpoint).where(
        F.col("target") > F.col("source")
    )
    return checkpoint(
        ascending_edges.select("target", "least").toDF("source", "target").distinct()
    )


def _small_star(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_source = F.when(F.col("target") == F.col("least"), F.col("source")).otherwise(
        F.col("target")
    )
    return (
        _with_min_neighbour(edges, checkpoint)
        .select(new_source, "least")
        .toDF("source", "target")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        symmetrise_edges(edges)
        .groupBy("source")
        .agg(F.count("*").alias("edges"), F.min("target").alias("least"))
    )
    return nodes.where(
        (F.col("least") < F.col("source")) & (F.col("edges") > 1)
    ).isEmpty()


def page_rank(
    members: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    max_steps: int = 300,
) -> DataFrame:
    """Compute weighted PageRank, treating each ``group`` as a clique of ``node`` values with edge ``weight``.

    Returns every non-isolated ``node`` with its ``strength`` (weighted degree) and ``rank``. Edges are never
    enumerated: from each of its groups, a node receives the sum of all members' contributions minus its own.

    On an undirected graph the iteration has real eigenvalues, so Chebyshev acceleration (Golub and
    Varga, 1961) applies and cuts the worst case to a third of the steps. Iteration stops once the residual
    guarantees that every rank is within the relative ``tolerance``.
    """
    linked = members.withColumn(
        "others", F.count("*").over(Window.partitionBy("group")) - 1
    ).where("others > 0")
    strength = F.sum(F.col("weight") * F.col("others"))
    num_salts = F.ceil(F.count("*") / _GROUPS_PER_PIECE)
    with temporary_tables(members.sparkSession, "page-rank") as checkpoint:
        nodes = checkpoint(
            linked.groupBy("node").agg(
                strength.alias("strength"), num_salts.alias("pieces")
            )
        )
        # Salt the join key to avoid skew on nodes in many groups. The node's rank is replicated for each salt.
        salt = F.pmod(F.xxhash64("group"), "pieces").alias("piece")
        memberships = checkpoint(
            look_up(linked, nodes, ["node"], "pieces").select(
                "group", "node", "weight", salt
            )
        )

        num_nodes, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
        teleport = (1 - damping) / max(num_nodes, 1)
        # Without teleportation the stationary distribution is proportional to strength, so use it as a warm start.
        initial_rank = teleport + damping * F.col("strength") / F.lit(total_strength)
        state = nodes.select(
            "*", initial_rank.alias("rank"), initial_rank.alias("previous")
        )
        accelerations = _chebyshev_weights(damping)
        for _ in range(0, max_steps, _STEPS_PER_CHECK):
            for acceleration in islice(accelerations, _STEPS_PER_CHECK):
                state = _propagate_rank(
                    state, memberships, damping, teleport, acceleration
                )
            state = checkpoint(state)
            # A residual of at most tolerance * teleport bounds the relative error by tolerance.
            if state.where(
                F.abs(F.col("received") - F.col("previous")) > tolerance * teleport
            ).isEmpty():
                return materialize(
                    state.select("node", "strength", F.col("received").alias("rank")),
                    "ranks",
                )
    raise RuntimeError(f"ranks did not come within {tolerance} in {max_steps} steps")


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _propagate_rank(
    state: DataFrame,
    memberships: DataFrame,
    damping: float,
    teleport: float,
    acceleration: float,
) -> DataFrame:
    """Run one PageRank iteration: sum the neighbours' contributions, then apply Chebyshev acceleration."""
    replicated_state = state.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    contribution = F.col("weight") * F.col("rank") / F.col("strength")
    propagated_rank = teleport + damping * F.sum("inflow")
    previous_rank = F.max("previous")
    return (
        memberships.join(replicated_state, ["node", "piece"])
        .withColumn(
            "inflow",
            F.sum(contribution).over(Window.partitionBy("group")) - contribution,
        )
        .groupBy("node", "strength", "pieces")
        .agg(
            (previous_rank + acceleration * (propagated_rank - previous_rank)).alias(
                "rank"
            ),
            F.max("rank").alias("previous"),
            propagated_rank.alias("received"),
        )
    )
