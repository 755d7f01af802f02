"""Mix sources to target weights by pivotal sampling (Deville and Tillé, 1998), with built-in functions only.

A source whose target is 1.4 times its size includes each document once, and once more with probability 0.4.
Independent draws would miss the target by many documents. Instead, two undecided documents randomly exchange
mass (expected word count), preserving their expectations and their sum, until one is selected or rejected.
The other is paired with the next document. Small groups run in parallel and pass their one undecided document
up an aggregation tree, so only the last document of each source needs an independent draw, and the source
misses its target by less than the size of that document.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.llm.columns import bind, hash_to_uniform
from buzztape.llm.frames import with_whole_row, working_tables
from buzztape.operators.skew import prepare_join_side, look_up, with_global_row_number
from buzztape.sources.scratch import Materializer, materialize

# Adds the column ``weight`` to a table with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. ``None`` matches the null source, and a weight of 0 excludes a source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, [F.asc_nulls_last("source")], "weight")
        weight_index = ((F.col("weight") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix of ``share`` times the corpus word count.

    The word budget is split across sources by weight. Each ``target`` is capped at ``max_copies`` times the
    ``source_size``, and the excess is redistributed to the other sources. Returns one row per input row with
    ``doc_id``, ``source``, ``size`` (in whitespace-separated words), ``source_size``, ``target``, ``copies``
    and ``unit``, the join key for ``apply_mix``. The result depends on the rows and the seed, not on partitioning.

    A null source is treated like any other. Null or empty text has size 0 and no copies. Duplicate rows each
    count towards the source size but are sampled as one document. Ids may be null or non-unique. Empty input
    returns no rows. Other columns are ignored.
    """
    if fan_in < 2 or share < 0 or max_copies < 1:
        raise ValueError(
            "fan_in must be at least 2, share at least 0 and max_copies at least 1"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    with working_tables(docs.sparkSession, "mixing") as store:
        doc_sizes = store(
            docs.select(
                "doc_id",
                "source",
                _sampling_key().alias("unit"),
                word_count.alias("size"),
            )
        )
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        targets = _with_targets(store(weight_fn(sources)), share, max_copies)
        rate = F.least(
            F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(max_copies)
        )
        doc_rates = look_up(doc_sizes, targets.drop("weight"), ["source"], "documents")
        doc_rates = store(
            doc_rates.withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0))
        )

        sampled = _sample_fractional_copies(doc_rates, seed, fan_in, store).select(
            _source_sampling_key(), F.lit(1).alias("drawn")
        )
        copies = (
            (F.floor("rate") + F.coalesce("drawn", F.lit(0)))
            .cast("int")
            .alias("copies")
        )
        plan = doc_rates.withColumn("unit", _source_sampling_key()).join(
            sampled, "unit", "left"
        )
        return materialize(
            plan.select(
                "doc_id", "source", "size", "source_size", "target", copies, "unit"
            ),
            "mix",
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to the plan, adding or replacing a 1-based ``copy_number`` column."""
    copy_counts = (
        plan.where(F.col("copies") > 0)
        .select(F.col("unit").alias("planned"), "copies")
        .distinct()
    )
    rows = with_whole_row(docs, "doc_id", "source", "text").select(
        "row", "source", _sampling_key().alias("unit")
    )
    rows = rows.join(
        prepare_join_side(copy_counts, "taken"),
        _source_sampling_key() == F.col("planned"),
    )
    exploded = rows.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("number")
    )
    return exploded.select(
        F.col("row").withField("copy_number", F.col("number")).alias("row")
    ).select("row.*")


def _sampling_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _source_sampling_key() -> Column:
    return F.struct("unit", F.xxhash64("source").alias("source_hash")).alias("unit")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the budget is allocated. Each pass caps at least one more source.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (total_words * share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-14):
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _sample_fractional_copies(
    doc_rates: DataFrame, seed: int, fan_in: int, store: Materializer
) -> DataFrame:
    """Return the ``source`` and ``unit`` of each document whose fractional copy is rounded up.

    A ``ticket`` struct describes one candidate: ``words`` is its word count if selected, and ``mass`` is its
    expected word count.
    """
    leaf = F.pmod(
        F.xxhash64("unit", F.lit(seed)), F.ceil(F.col("documents") / fan_in)
    ).alias("node")
    fraction = F.col("rate") % 1
    units = doc_rates.where(fraction > 0).groupBy(
        "source", "unit", "documents", fraction.alias("fraction")
    )
    units = units.agg(F.sum("size").cast("double").alias("words"))
    candidate = F.struct(
        "unit", "words", (F.col("words") * F.col("fraction")).alias("mass")
    )
    candidates = units.select("source", leaf, candidate.alias("ticket"))

    selected_by_level = []
    for height in count():
        grouped = candidates.groupBy("source", "node").agg(
            F.sort_array(F.collect_list("ticket")).alias("tickets")
        )
        initial_state = F.struct(
            F.col("tickets")[0].alias("ticket"),
            F.array().cast("array<long>").alias("won"),
        )
        sampling_step = partial(_pivotal_sampling_step, F.lit(f"{seed}/{height}"))
        final_state = F.aggregate(
            F.slice("tickets", 2, F.size("tickets")), initial_state, sampling_step
        )
        nodes = store(grouped.select("source", "node", F.inline(F.array(final_state))))
        selected_by_level.append(nodes.select("source", F.explode("won").alias("unit")))
        candidates = nodes.select(
            "source", F.floor(F.col("node") / fan_in).alias("node"), "ticket"
        )
        if nodes.where(F.col("node") > 0).isEmpty():
            break
    undecided = candidates.select("source", "ticket.*")
    selected_at_root = undecided.where(
        hash_to_uniform(F.lit(seed), F.col("unit")) * F.col("words") < F.col("mass")
    )
    return reduce(
        DataFrame.union, selected_by_level, selected_at_root.select("source", "unit")
    )


def _pivotal_sampling_step(salt: Column, state: Column, rival: Column) -> Column:
    """Transfer mass between the undecided candidate and ``rival`` until one has inclusion probability 0 or 1."""
    current = state.ticket
    gain = F.least(current.words - current.mass, rival.mass)
    loss = F.least(rival.words - rival.mass, current.mass)
    current_receives = hash_to_uniform(salt, rival.unit) * (gain + loss) < loss

    def transfer_mass(pair: Column) -> Column:
        receiver, donor = pair[0], pair[1]
        mass = receiver.mass + donor.mass
        selected = state.withField(
            "ticket", donor.withField("mass", mass - receiver.words)
        )
        selected = selected.withField("won", F.array_append(state.won, receiver.unit))
        return F.when(mass >= receiver.words, selected).otherwise(
            state.withField("ticket", receiver.withField("mass", mass))
        )

    return bind(
        F.when(current_receives, F.array(current, rival)).otherwise(
            F.array(rival, current)
        ),
        transfer_mass,
    )
