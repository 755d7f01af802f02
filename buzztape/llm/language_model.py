"""An n-gram language model trained on a full corpus and served from sharded Elias-Fano tries.

Texts are split on whitespace, ASCII-lowercased and terminated with an end token. Given N training
tokens and a vocabulary of size V, a word seen c times has probability (c + 1) / (N + V + 1). Higher
orders are smoothed by interpolated absolute discounting::

    P(w | h) = max(c(h w) - D, 0) / c(h) + backoff(h) * P(w | h without its first word)

The trie stores each n-gram's gain: its log probability minus that of the next lower order. The gain of
a missing n-gram is the log of its context's backoff weight. Looking up the window of tokens starting at
one position therefore yields one term per order, and summing over all positions gives the text's log
probability. Each window is routed to the one shard that can resolve it; no task holds the whole model.

Training routes its windows to the same shards. Their prefixes are the n-grams of every order, so each
n-gram is co-located with its context. For smoothing, a shard only needs to request suffix probabilities
from the other shards, so the n-grams themselves are shuffled just once.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from io import BytesIO
from itertools import islice, pairwise, product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape.llm import packets
from buzztape.llm.frames import share, working_tables
from buzztape.llm.ngram_counts import NgramCounts, load_arrays, save_arrays
from buzztape.llm.ngram_trie import Trie
from buzztape.llm.tokens import (
    NON_SPACE,
    Sequences,
    distinct,
    hash_rows,
    hash_words,
    pieces,
    run_bounds,
    slice_by_bytes,
)
from buzztape.session import temporary_setting
from buzztape.sources import folders
from buzztape.sources.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    temporary_folder,
)

# Log10 probabilities are stored as integer multiples of this step.
QUANTISATION_STEP = 1 / 256

# A word needs a relative frequency of at least 1 / this value to get a small id, which caps the number of such words.
_MAX_COMMON_WORDS = 2**22
# Caps the number of hot n-grams per order in the same way.
_MAX_HOT_NGRAMS = 2**18
_END_TOKEN = 1
_METADATA_FILE = "model.npz"
_RETRY_IF_OUTPUT_DIFFERS = (
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch"
)
_TEXT_PER_BATCH = 2**21
_PACKETS_PER_STEP = 2**21
_SHARDS_PER_TASK = 8
# Number of passes for smoothing shards and scoring texts. Only one pass has its requests on disk at a time.
_PORTIONS = 3


@dataclass(frozen=True)
class Codebook:
    """Word-to-id mapping. Common words, listed by sorted hash, get small ids; other words use their hash as the id."""

    hashes: np.ndarray
    ids: np.ndarray

    def tokens(self, texts: pa.Array) -> Sequences:
        """Encode each text as word ids followed by the end token."""
        words = hash_words(texts, NON_SPACE)
        ids = (words.values >> np.uint64(1)).view(np.int64)
        if len(self.hashes):
            hashes, inverse = distinct(ids)
            indices = np.minimum(
                np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
            )
            ids = np.where(self.hashes[indices] == hashes, self.ids[indices], hashes)[
                inverse
            ]
        return Sequences(
            np.insert(ids, words.bounds[1:], _END_TOKEN),
            words.bounds + np.arange(len(words.bounds)),
        )


@dataclass(frozen=True)
class Sharding:
    """N-gram partitioning. ``crown`` holds the hashes of each order's hot n-grams, which are replicated to every shard.

    Other n-grams are partitioned by their shortest non-hot prefix, which avoids skew from hot words and phrases.
    """

    shards: int
    crown: Sequence[np.ndarray]

    def route(self, windows: Sequence[np.ndarray], anywhere: int) -> np.ndarray:
        """Return the shard for each zero-padded window of word ids, or ``anywhere`` if all its prefixes are hot."""
        shards, pending = np.full(len(windows[0]), anywhere), np.arange(len(windows[0]))
        for length, hot_hashes in enumerate(self.crown, 1):
            pending = pending[windows[length - 1][pending] != 0]
            prefixes = hash_rows([column[pending] for column in windows[:length]])
            is_hot = pc.is_in(prefixes, pa.array(hot_hashes)).to_numpy(
                zero_copy_only=False
            )
            shards[pending] = np.where(
                is_hot, anywhere, (prefixes % np.uint64(self.shards)).view(np.int64)
            )
            pending = pending[is_hot]
        return shards


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the folder holding its tries, plus the bounded-size metadata every task needs to route lookups."""

    folder: str
    train_tokens: int
    vocabulary_size: int
    codebook: Codebook
    sharding: Sharding

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.sharding.crown)

    def save(self) -> None:
        """Write the metadata next to the tries, completing the model folder."""
        sizes = [self.train_tokens, self.vocabulary_size, self.sharding.shards]
        np.savez(
            buffer := BytesIO(),
            sizes,
            self.codebook.hashes,
            self.codebook.ids,
            *self.sharding.crown,
        )
        file_system, path = FileSystem.from_uri(f"{self.folder}/{_METADATA_FILE}")
        with file_system.open_output_stream(path) as file:
            file.write(buffer.getvalue())

    @classmethod
    def load(cls, folder: str) -> Self:
        """Load a model from a folder URI. It may have been trained by another application."""
        file_system, path = FileSystem.from_uri(f"{folder}/{_METADATA_FILE}")
        with file_system.open_input_stream(path) as file:
            sizes, hashes, ids, *hot_hashes = np.load(BytesIO(file.read())).values()
        n_tokens, vocab_size, n_shards = sizes.tolist()
        return cls(
            folder,
            n_tokens,
            vocab_size,
            Codebook(hashes, ids),
            Sharding(n_shards, hot_hashes),
        )


@dataclass(frozen=True)
class _TrainingState:
    """The folder holding per-shard counts, plus the bounded-size corpus statistics needed for smoothing.

    ``crown`` has one array per length, with a column per hot n-gram: its word ids followed by its count.
    ``successors`` holds the number of distinct words following each hot n-gram, across all shards.
    """

    folder: str
    denominator: int
    discount: float
    sharding: Sharding
    crown: Sequence[np.ndarray]
    successors: Sequence[np.ndarray] = ()

    def file(self, shard: int, extension: str) -> str:
        """Return the path of one of a shard's intermediate files."""
        return f"{self.folder}/{shard:08d}.{extension}"

    def tree(self, shard: int, length: int) -> NgramCounts:
        """Load a shard's n-gram counts up to the given length."""
        return NgramCounts.load(self.file(shard, "counts"), length)

    def homes(self, ngrams: np.ndarray, requesting_shard: int) -> np.ndarray:
        """Return the shard to query for each n-gram."""
        return self.sharding.route(
            _pad_ngrams(ngrams, len(self.crown)), anywhere=requesting_shard
        )

    def backoffs(self, tree: NgramCounts, length: int) -> np.ndarray:
        """Return each n-gram's backoff weight: the probability mass it reserves for lower orders as a context."""
        totals = tree.counts[length - 1]
        successor_counts = np.bincount(tree.contexts(length + 1), minlength=len(totals))
        successor_counts[tree.find(self.crown[length - 1][:-1])] = self.successors[
            length - 1
        ]
        discounted_totals = np.where(
            successor_counts > 0, totals - self.discount * successor_counts, 0
        )
        return 1 - discounted_totals / totals

    def probabilities(self, tree: NgramCounts, shard: int, length: int) -> np.ndarray:
        """Return P(last word | context) for a shard's n-grams of the given length, which must already be smoothed."""
        if length == 1:
            return (tree.counts[0] + 1) / self.denominator
        return load_arrays(self.file(shard, f"probabilities-{length}"))[0]


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.75,
    folder: str | None = None,
    tokens_per_shard: int = 2**20,
) -> LanguageModel:
    """Count all n-grams in each full ``text`` and write the tries to a new ``folder`` (default: shared scratch space).

    A ``discount`` below 1 stores every n-gram, so training documents score higher than similar unseen
    ones. With a discount of exactly 1, singleton n-grams have no probability mass of their own and are pruned.

    Null text is treated as empty and contributes only the end token. Duplicate rows are all counted.
    With empty input, every token gets probability 1. Other columns are ignored.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount above 0 and at most 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = folder or new_scratch_path(spark, "language-model")
    folders.create(spark, folder)
    with working_tables(spark, "n-grams") as store, temporary_folder(
        spark, "n-gram-counts"
    ) as counts_folder:
        word_counts = store(_build_ngram_counts(texts, 1, _tokenise_batches))
        n_tokens, vocab_size = word_counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        n_shards = max(math.ceil(n_tokens / tokens_per_shard), 1)
        codebook, word_counts = _build_codebook(word_counts, n_tokens)
        shared_codebook = share(spark, codebook)

        hot_ngrams = _find_hot_ngrams(
            texts,
            word_counts,
            shared_codebook,
            order,
            max(tokens_per_shard / 8, n_tokens / _MAX_HOT_NGRAMS),
        )
        sharding = Sharding(n_shards, [hash_rows(ngrams[:-1]) for ngrams in hot_ngrams])
        state = _TrainingState(
            folders.qualify_path(spark, counts_folder),
            n_tokens + vocab_size + 1,
            discount,
            sharding,
            hot_ngrams,
        )
        shared = share(
            spark,
            replace(
                state, successors=_count_ngrams(texts, shared_codebook, state, store)
            ),
        )
        for length, pass_index in product(
            range(2, order + 1), range(min(n_shards, _PORTIONS))
        ):
            store(
                _interpolate(
                    _shard_rows(spark, range(pass_index, n_shards, _PORTIONS)),
                    shared,
                    length,
                )
            )

        model = LanguageModel(
            folders.qualify_path(spark, folder),
            n_tokens,
            vocab_size,
            codebook,
            sharding,
        )
        store(_write_tries(_shard_rows(spark, range(n_shards)), shared, model.folder))
    model.save()
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full ``text`` of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10 probability
    under the model, accurate to half a quantisation step per token and order) and ``base_score``
    (unigram log10 probability, not quantised).

    Null text is scored as empty text, with a single token. Each input row produces one output row, even
    with a null or duplicate id, and empty input produces none. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    id_type = texts.schema[0].dataType.simpleString()
    shared = share(spark, model)
    header_schema = f"batch long, doc_ids array<{id_type}>"
    output_schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"

    def run_scoring_pass(pass_index: int) -> DataFrame:
        pass_texts = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(_PORTIONS)) == pass_index
        )
        requests = pass_texts.mapInArrow(
            partial(_build_lookup_requests, shared),
            f"{header_schema}, shard long, packet binary",
        )
        # Any task can open any trie, so Spark is free to split a skewed shard's requests across partitions.
        requests = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
        answers = requests.mapInArrow(
            partial(_process_lookup_requests, shared),
            f"{header_schema}, packet binary, base_scores array<double>",
        )
        return materialize(
            answers.groupBy("batch").applyInArrow(_aggregate_scores, output_schema),
            "scores",
        )

    # A retried task may read rows in another order and batch them differently, so Spark must rerun downstream stages.
    with working_tables(spark, "scoring"), temporary_setting(
        spark, _RETRY_IF_OUTPUT_DIFFERS, "true"
    ):
        return reduce(DataFrame.union, map(run_scoring_pass, range(_PORTIONS)))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{shard:08d}.trie"


def _ngram_columns(length: int) -> list[str]:
    return [f"w{position}" for position in range(1, length + 1)]


def _quantise(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(ratios) / QUANTISATION_STEP).astype(np.int64)


def _pad_ngrams(ngrams: np.ndarray, length: int) -> np.ndarray:
    return np.pad(ngrams, [(0, length - len(ngrams)), (0, 0)])


def _tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    empty_codebook = Codebook(np.empty(0, np.int64), np.empty(0, np.int64))
    return ([empty_codebook.tokens(batch["text"]).values] for batch in batches)


def _preaggregate_ngrams(ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Merge duplicate n-grams and return the word columns followed by the counts. Some duplicates may remain."""
    hashes = hash_rows(ngrams).view(np.int64)
    index_mask = 2 ** len(ngrams[0]).bit_length() - 1
    # Sorting hashes with their index packed into the low bits is several times faster than argsort.
    sort_order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    bounds = run_bounds(hashes[sort_order])
    first_indices = sort_order[bounds[:-1]]
    return [*(words[first_indices] for words in ngrams), np.diff(bounds)]


def _build_ngram_counts(
    texts: DataFrame,
    length: int,
    extract_ngrams: Callable[..., Iterator[list[np.ndarray]]],
) -> DataFrame:
    """Return one row, with count ``n``, per distinct n-gram that ``extract_ngrams`` yields from batches of texts."""
    word_columns = _ngram_columns(length)

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        summed = (
            pa.concat_tables(tables)
            .group_by(word_columns, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return summed.rename_columns({"n_sum": "n"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            pa.table(_preaggregate_ngrams(ngrams), [*word_columns, "n"])
            for ngrams in extract_ngrams(pieces(batches, _TEXT_PER_BATCH))
        )
        while chunk := list(islice(partial_counts, 16)):
            yield from merge_counts(chunk).to_batches()

    schema = ", ".join(f"{name} long" for name in [*word_columns, "n"])
    return (
        texts.mapInArrow(count_partition, schema)
        .groupBy(word_columns)
        .agg(F.sum("n").alias("n"))
    )


def _build_codebook(
    word_counts: DataFrame, n_tokens: int
) -> tuple[Codebook, DataFrame]:
    """Assign ids to common words by frequency. This only reduces record size; rare words are still counted."""
    common_words = word_counts.where(
        (F.col("n") >= max(n_tokens / _MAX_COMMON_WORDS, 8))
        & (F.col("w1") != _END_TOKEN)
    ).toArrow()
    common_words = common_words.sort_by([("n", "descending"), ("w1", "ascending")])
    common_words = pa.table(
        {"w1": common_words["w1"], "id": np.arange(len(common_words)) + _END_TOKEN + 1}
    ).sort_by("w1")
    codebook = Codebook(common_words["w1"].to_numpy(), common_words["id"].to_numpy())
    counts_with_ids = word_counts.join(
        F.broadcast(word_counts.sparkSession.createDataFrame(common_words)),
        "w1",
        "left",
    )
    return codebook, counts_with_ids.select(F.coalesce("id", "w1").alias("w1"), "n")


def _find_hot_ngrams(
    texts: DataFrame,
    word_counts: DataFrame,
    shared: Callable[[], Codebook],
    order: int,
    hot_threshold: float,
) -> list[np.ndarray]:
    """Return the hot n-grams and their counts per length. The highest order is left empty: it has no successors to split."""

    def collect_hot_ngrams(counts: DataFrame) -> np.ndarray:
        return np.stack(
            [
                column.to_numpy()
                for column in counts.where(F.col("n") > hot_threshold).toArrow().columns
            ]
        )

    def extract_candidates(
        shorter_hot_ngrams: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list[np.ndarray]]:
        """Yield n-grams whose prefix and suffix are both hot, since no others can be hot."""
        codebook = shared()
        hot_hashes = pa.array(hash_rows(shorter_hot_ngrams))
        for batch in batches:
            windows = codebook.tokens(batch["text"]).ahead(len(shorter_hot_ngrams) + 1)
            is_hot = pc.is_in(hash_rows(windows[:-1]), hot_hashes).to_numpy(
                zero_copy_only=False
            )
            starts = np.flatnonzero(is_hot & np.roll(is_hot, -1) & (windows[-1] != 0))
            yield [column[starts] for column in windows]

    hot_ngrams = [np.empty((length + 1, 0), np.int64) for length in range(1, order + 1)]
    for length in range(1, order):
        counts = (
            word_counts
            if length == 1
            else _build_ngram_counts(
                texts, length, partial(extract_candidates, hot_ngrams[length - 2][:-1])
            )
        )
        hot_ngrams[length - 1] = collect_hot_ngrams(counts)
        if not hot_ngrams[length - 1].size:
            break
    return hot_ngrams


def _count_ngrams(
    texts: DataFrame,
    shared_codebook: Callable[[], Codebook],
    state: _TrainingState,
    store: Materializer,
) -> list[np.ndarray]:
    """Write each shard's counts and return the hot n-grams' ``successors``. Batches are pre-aggregated before the shuffle."""
    sharding = state.sharding
    hot_ngrams = state.crown
    order = len(state.crown)
    bounds = np.cumsum([0, *(ngrams.shape[1] for ngrams in hot_ngrams)])

    def route_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook = shared_codebook()
        for batch in pieces(batches, _TEXT_PER_BATCH):
            window_counts = _preaggregate_ngrams(
                codebook.tokens(batch["text"]).ahead(order)
            )
            yield pa.record_batch(
                packets.pack_by_shard(
                    window_counts,
                    sharding.route(window_counts[:-1], anywhere=sharding.shards),
                )
            )

    def write_shard_counts(key: tuple, shard_packets: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        payloads = shard_packets["packet"]
        chunks = [
            packets.unpack(payloads[rows], order + 1)[0]
            for rows in slice_by_bytes(payloads, _PACKETS_PER_STEP)
        ]
        window_counts = np.concatenate(
            [*chunks, *(_pad_ngrams(ngrams[:-1], order + 1) for ngrams in hot_ngrams)],
            axis=1,
        )
        tree = NgramCounts.of(window_counts[:-1], window_counts[-1])
        hot_successor_counts = np.zeros(bounds[-1], np.int64)
        hot_nodes = [tree.find(ngrams[:-1]) for ngrams in hot_ngrams]
        for length in range(1, order):
            tree.counts[length - 1][hot_nodes[length - 1]] = hot_ngrams[length - 1][-1]
            # Hot successors are replicated to every shard, so only the first shard counts them.
            contexts = np.delete(
                tree.contexts(length + 1), hot_nodes[length] if shard else []
            )
            successor_counts = np.bincount(
                contexts, minlength=len(tree.counts[length - 1])
            )
            hot_successor_counts[bounds[length - 1] : bounds[length]] = (
                successor_counts[hot_nodes[length - 1]]
            )
        tree.save(state.file(shard, "counts"))
        return pa.table(
            {
                "place": np.flatnonzero(hot_successor_counts),
                "n": hot_successor_counts[hot_successor_counts > 0],
            }
        )

    # Windows with only hot prefixes were already counted as hot n-grams. Empty packets ensure every shard is written.
    routed_packets = texts.mapInArrow(route_windows, "shard long, packet binary").where(
        F.col("shard") < sharding.shards
    )
    routed_packets = routed_packets.union(
        texts.sparkSession.range(sharding.shards).select("id", F.lit(b""))
    )
    partial_counts = routed_packets.groupBy("shard").applyInArrow(
        write_shard_counts, "place long, n long"
    )
    summed = store(partial_counts.groupBy("place").agg(F.sum("n").alias("n"))).toArrow()
    totals = np.zeros(bounds[-1], np.int64)
    totals[summed["place"].to_numpy()] = summed["n"].to_numpy()
    return np.split(totals, bounds[1:-1])


def _shard_rows(spark: SparkSession, shards: range) -> DataFrame:
    n_partitions = min(
        len(shards),
        max(spark.sparkContext.defaultParallelism, len(shards) // _SHARDS_PER_TASK),
    )
    return spark.range(shards.start, shards.stop, shards.step, n_partitions)


def _interpolate(
    shards: DataFrame, shared: Callable[[], _TrainingState], length: int
) -> DataFrame:
    """Build a lazy job that writes these shards' gains for one n-gram length, plus the probabilities the next length needs."""

    def request_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared()
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            suffixes, _ = state.tree(shard, length).suffixes(length)
            routed_packets = packets.pack_by_shard(
                suffixes, state.homes(suffixes, shard)
            )
            yield pa.record_batch(
                {"asker": np.full(len(routed_packets["shard"]), shard)} | routed_packets
            )
            # Each shard sends itself an empty request to ensure it gets smoothed.
            yield pa.record_batch({"asker": [shard], "shard": [shard], "packet": [b""]})

    def look_up_probabilities(key: tuple, requests: pa.Table) -> pa.Table:
        state, shard = shared(), key[0].as_py()
        tree = state.tree(shard, length - 1)
        suffixes, bounds = packets.unpack(requests["packet"], length - 1)
        probabilities = state.probabilities(tree, shard, length - 1)[
            tree.find(suffixes)
        ]
        return requests.drop_columns("packet").append_column(
            "p", pa.ListArray.from_arrays(bounds, probabilities)
        )

    def smooth_shard(key: tuple, answers: pa.Table) -> pa.Table:
        state, shard = shared(), key[0].as_py()
        tree = state.tree(shard, length)
        suffixes, suffix_indices = tree.suffixes(length)
        request_order = packets.shard_sort_order(state.homes(suffixes, shard))
        suffix_probs = np.empty(suffixes.shape[1])
        suffix_probs[request_order] = (
            answers.sort_by("shard")["p"].combine_chunks().flatten().to_numpy()
        )
        lower_order_probs = suffix_probs[suffix_indices]
        contexts = tree.contexts(length)
        discounted_probs = (tree.counts[-1] - state.discount) / tree.counts[-2][
            contexts
        ]
        probabilities = (
            discounted_probs
            + state.backoffs(tree, length - 1)[contexts] * lower_order_probs
        )
        save_arrays(
            state.file(shard, f"gains-{length}"),
            [_quantise(probabilities / lower_order_probs).astype(np.int16)],
        )
        if length < len(state.crown):
            save_arrays(state.file(shard, f"probabilities-{length}"), [probabilities])
        return pa.table({"ngrams": [len(probabilities)]})

    suffix_requests = shards.mapInArrow(
        request_suffixes, "asker long, shard long, packet binary"
    )
    responses = suffix_requests.groupBy("shard").applyInArrow(
        look_up_probabilities, "asker long, shard long, p array<double>"
    )
    return responses.groupBy("asker").applyInArrow(smooth_shard, "ngrams long")


def _write_tries(
    shards: DataFrame, shared: Callable[[], _TrainingState], folder: str
) -> DataFrame:
    """Build a lazy job that writes each shard's trie: its unigrams and the n-grams whose count exceeds the discount."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared()
        higher_orders = range(2, len(state.crown) + 1)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            tree = state.tree(shard, len(state.crown))
            gains = [_quantise(state.probabilities(tree, shard, 1))]
            gains += [
                load_arrays(state.file(shard, f"gains-{length}"))[0].astype(np.int64)
                for length in higher_orders
            ]
            backoffs = [
                _quantise(state.backoffs(tree, length - 1)) for length in higher_orders
            ]
            trie = tree.as_trie(gains, backoffs, above=state.discount)
            yield pa.record_batch({"bytes": [trie.save(_shard_path(folder, shard))]})

    return shards.mapInArrow(write_partition, "bytes long")


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    return (values << 1) ^ (values >> 63)


def _zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values >> 1) ^ -(values & 1)


def _build_lookup_requests(
    shared: Callable[[], LanguageModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route the window starting at each token to its shard. Only a batch's first packet carries its document ids."""
    model = shared()
    for batch_id, batch in enumerate(
        pieces(batches, _TEXT_PER_BATCH), TaskContext.get().partitionId() << 32
    ):
        tokens = model.codebook.tokens(batch["text"])
        windows = tokens.ahead(model.order)
        fallback_shard = int(
            hash_rows([np.array([batch_id])])[0] % model.sharding.shards
        )
        routed_packets = packets.pack_by_shard(
            [*windows, tokens.owners()],
            model.sharding.route(windows, anywhere=fallback_shard),
        )
        n_packets = len(routed_packets["shard"])
        doc_ids = pa.ListArray.from_arrays(
            [0, *[len(batch)] * n_packets], batch["doc_id"]
        )
        yield pa.record_batch(
            {"batch": np.full(n_packets, batch_id), "doc_ids": doc_ids} | routed_packets
        )


def _process_lookup_requests(
    shared: Callable[[], LanguageModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared()
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(run_bounds(shards).tolist()):
            trie = Trie.open(_shard_path(model.folder, shards[start]))
            requests = batch[start:end]
            for rows in slice_by_bytes(requests["packet"], _PACKETS_PER_STEP):
                yield _score_packets(requests[rows], trie, model)


def _score_packets(
    requests: pa.RecordBatch, trie: Trie, model: LanguageModel
) -> pa.RecordBatch:
    """Look up each packet's windows in the trie and return partial sums per document."""
    (*windows, doc_indices), bounds = packets.unpack(
        requests["packet"], model.order + 1
    )
    denominator = model.train_tokens + model.vocabulary_size + 1
    counts, gains = trie.walk(
        windows, round(-math.log10(denominator) / QUANTISATION_STEP)
    )
    doc_bounds = run_bounds(Sequences(doc_indices, bounds).owners(), doc_indices)
    starts = doc_bounds[:-1]
    run_bounds_by_packet = np.searchsorted(doc_bounds, bounds)
    n_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
    gain_sums = np.add.reduceat(gains, starts)
    packet = packets.pack(
        [doc_indices[starts], np.diff(doc_bounds), n_known, _zigzag_encode(gain_sums)],
        run_bounds_by_packet,
    )
    base_scores = pa.ListArray.from_arrays(
        run_bounds_by_packet,
        np.add.reduceat(np.log10((counts + 1) / denominator), starts),
    )
    return (
        requests.select(["batch", "doc_ids"])
        .append_column("packet", packet)
        .append_column("base_scores", base_scores)
    )


def _aggregate_scores(answers: pa.Table) -> pa.Table:
    doc_ids = answers["doc_ids"].combine_chunks().flatten()
    (doc_indices, n_tokens, n_known, gains), _ = packets.unpack(answers["packet"], 4)

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(doc_ids))

    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": sum_by_doc(n_tokens).astype(np.int64),
            "n_known": sum_by_doc(n_known).astype(np.int64),
            "base_score": sum_by_doc(
                answers["base_scores"].combine_chunks().flatten().to_numpy()
            ),
            "score": sum_by_doc(_zigzag_decode(gains)) * QUANTISATION_STEP,
        }
    )
