import math
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buzztape.llm import packets
from buzztape.llm.language_model import (
    QUANTISATION_STEP,
    LanguageModel,
    Sharding,
    score_texts,
    train_language_model,
)
from buzztape.llm.ngram_trie import Trie
from buzztape.llm.succinct import EliasFano, PackedInts
from buzztape.llm.tokens import hash_rows
from buzztape.sources import folders
from tests.llm.samples import (
    make_documents,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)

NUMBERS = st.integers(0, 200) | st.integers(0, 2**40)


class ReferenceModel:
    """Dictionary-based n-gram model with the same smoothing as ``LanguageModel`` but no quantisation."""

    def __init__(self, texts, order, discount):
        self.order, self.discount = order, discount
        sequences = [(*spaced_words(text), None) for text in texts]
        orders = range(1, order + 1)
        self.counts = Counter(
            seq[i : i + n]
            for seq in sequences
            for n in orders
            for i in range(len(seq) - n + 1)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens, self.successors = sum(map(len, sequences)), Counter(
            ngram[:-1] for ngram in self.counts
        )

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        context_count = self.counts[ngram[:-1]]
        discounted_count = max(self.counts[ngram] - self.discount, 0)
        return (
            (
                discounted_count
                + self.discount * self.successors[ngram[:-1]] * backoff_prob
            )
            / context_count
            if context_count
            else backoff_prob
        )

    def score(self, text, order):
        tokens = (*spaced_words(text), None)
        return sum(
            math.log10(self.probability(tokens[max(end - order, 0) : end]))
            for end in range(1, len(tokens) + 1)
        )


def phrases(seed, n_phrases):
    """Generate text from a fixed pool of phrases so that it has learnable word order."""
    rng = random.Random(seed)
    return " ".join(generate_text(rng.randrange(40), 4) for _ in range(n_phrases))


@settings(deadline=None)
@given(values=st.lists(NUMBERS, max_size=200), targets=st.lists(NUMBERS, max_size=30))
def test_elias_fano_matches_sorted_array(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano.of(values)
    indices, is_match = sequence.successors(targets)
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    sequence = EliasFano.of(
        np.sort(np.random.default_rng(0).integers(0, 64 * 10**5, 10**5))
    )
    assert (
        8
        * (
            sequence.high.nbytes
            + sequence.ones.words.nbytes
            + sequence.low.words.nbytes
        )
        < 9 * 10**5
    )


@settings(deadline=None)
@given(st.lists(st.integers(-(2**61), 2**61) | st.integers(-3, 3), max_size=50))
def test_packed_integers_round_trip(values):
    assert (
        PackedInts.of(np.array(values, np.int64)).at(np.arange(len(values))).tolist()
        == values
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 300), st.integers(0, 2**63 - 1), st.integers(0, 2**15)
        ),
        max_size=50,
    )
)
def test_packets_route_each_record_to_its_shard(records):
    shards, *columns = np.array(records, np.int64).reshape(-1, 3).T
    packed = packets.pack_by_shard(columns, shards)
    unpacked, offsets = packets.unpack(packed["packet"], 2)
    actual = zip(
        np.repeat(packed["shard"], np.diff(offsets)).tolist(),
        *unpacked.tolist(),
        strict=True,
    )
    assert list(actual) == sorted(records, key=lambda record: record[0])


def test_memory_mapped_trie_sums_gains_and_backoff_weights(tmp_path):
    ngrams = np.array([[5, 0], [9, 0], [5, 9], [5, 7], [5, 0]]).T
    trie = Trie.of(
        ngrams,
        np.array([3, 4, 2, 2, 0]),
        np.array([-10, -20, 6, 1, 0]),
        np.array([0, 0, 0, 0, -2]),
    )
    trie.save(str(tmp_path / "shard"))
    counts, totals = Trie.open(str(tmp_path / "shard")).walk(
        np.array([[5, 5, 5, 9, 7, 3], [9, 5, 0, 5, 9, 9]]), -99
    )
    assert counts.tolist() == [3, 3, 3, 4, 0, 0]
    assert totals.tolist() == [-4, -12, -10, -20, -99, -99]


def test_hot_key_is_spread_across_shards():
    paths = [np.full(1000, 7), np.arange(1, 1001)]
    no_hot_keys = np.empty(0, np.uint64)
    assert len(set(Sharding(8, [no_hot_keys, no_hot_keys]).route(paths, 0))) == 1
    assert (
        np.bincount(
            Sharding(8, [hash_rows([np.array([7])]), no_hot_keys]).route(paths, 0)
        ).max()
        < 200
    )


@pytest.mark.parametrize(
    ("order", "discount", "tokens_per_shard"), [(3, 1.0, 1000), (2, 0.75, 10**6)]
)
def test_scores_match_reference_model(spark, order, discount, tokens_per_shard):
    texts = [
        *(phrases(seed, 20) for seed in range(60)),
        None,
        "",
        "The THE É é",
        "the " * 3000,
        *[phrases(0, 20)] * 2,
    ]
    reference = ReferenceModel(texts, order, discount)
    for context in [
        (b"the",) * (order - 1),
        tuple(spaced_words(texts[0])[: order - 1]),
    ]:
        assert sum(
            reference.probability((*context, word)) for word in [*reference.words, b"?"]
        ) == pytest.approx(1)

    train_df = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "w1", "shard"
    )
    trained_model = train_language_model(
        train_df, order, discount, tokens_per_shard=tokens_per_shard
    )
    model = LanguageModel.load(trained_model.folder)
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.tokens,
        len(reference.words),
    )

    texts_by_id = {
        **dict(enumerate(texts)),
        None: "unseen words the",
        -1: phrases(99, 100),
        -2: generate_text(1, 30_000),
    }
    scores = score_texts(
        with_conflicting_columns(
            make_documents(spark, [*texts_by_id.items(), (0, texts[0])]), "score"
        ),
        model,
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter([*texts_by_id, 0])
    for row in scores:
        text = texts_by_id[row.doc_id]
        assert row.n_tokens == len(spaced_words(text)) + 1
        assert row.n_known == 1 + sum(
            (word,) in reference.counts for word in spaced_words(text)
        )
        assert row.base_score == pytest.approx(reference.score(text, 1))
        assert row.score == pytest.approx(
            reference.score(text, order),
            abs=row.n_tokens * order * QUANTISATION_STEP / 2,
        )
    held_out = next(row for row in scores if row.doc_id == -1)
    assert held_out.score > 0.6 * held_out.base_score


def test_singleton_ngram_scores_above_unseen_ngram_by_default(spark):
    model = train_language_model(
        make_documents(spark, enumerate(["a b c", "d b e", "f g h"]))
    )
    scores = score_texts(
        make_documents(spark, enumerate(["a b c", "a b e", "a g e"])), model
    )
    seen_score, unseen_trigram_score, unseen_bigrams_score = (
        row.score for row in sorted(scores.collect())
    )
    assert seen_score > unseen_trigram_score > unseen_bigrams_score


def test_intermediate_training_files_use_few_bytes_per_token(spark, monkeypatch):
    file_sizes = []
    original_remove = folders.remove_own

    def measure_and_remove(session, folder):
        file_sizes.extend(
            file.stat().st_size
            for file in Path(urlparse(folder).path).rglob("*")
            if file.is_file()
        )
        original_remove(session, folder)

    monkeypatch.setattr(folders, "remove_own", measure_and_remove)
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(5000)}" for _ in range(1000)) for _ in range(200)
    ]
    model = train_language_model(make_documents(spark, enumerate(texts)))
    assert 0 < sum(file_sizes) < 12 * model.train_tokens


@pytest.mark.parametrize("order", [1, 4])
def test_scores_are_independent_of_shard_count(spark, order):
    texts = ["a b a b a c " * 20, "a b a d", "e", None, phrases(0, 3)]
    docs = make_documents(spark, enumerate(texts))
    reference = ReferenceModel(texts, order, 0.75)
    models = [
        train_language_model(docs, order, tokens_per_shard=size) for size in (10**6, 12)
    ]
    unsharded_scores, sharded_scores = (
        [row.score for row in sorted(score_texts(docs, model).collect())]
        for model in models
    )
    assert sharded_scores == unsharded_scores
    for text, score in zip(texts, sharded_scores, strict=True):
        assert score == pytest.approx(
            reference.score(text, order),
            abs=(len(spaced_words(text)) + 1) * order * QUANTISATION_STEP / 2,
        )


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_language_model(make_documents(spark, []))
    assert score_texts(make_documents(spark, []), model).collect() == []
    assert score_texts(make_documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
