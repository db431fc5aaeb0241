"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal (McMahan et al. 2013) uses per-feature learning rates, so a rare insult is learned from a few examples,
and its L1 regularization leaves most weights at exactly zero, so the model is small enough to broadcast.

Training is distributed by iterative parameter mixing (McDonald et al. 2010): in each round, every shard runs online
FTRL from the same global state, and Spark averages the deltas. When a feature is present, its value is its naive Bayes
log-count ratio (Wang and Manning 2012). This prevents the many neutral words in a long text from inflating its score.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.llm.batches import (
    Ragged,
    apply_sliced,
    find_sorted_keys,
    broadcast_cached,
    run_starts,
    align_batches_to_groups,
)
from helprank.llm.frames import Stage, scratch_tables
from helprank.operators.joins import create_literal_df

# Relative word offsets for each feature type: unigrams, bigrams, and skip-grams with a gap of one or two words.
PATTERNS = ((0,), (0, 1), (0, 2), (0, 3))
# Each word's prefix is also a feature, so that inflections of an insult share a weight in any language.
STEM_LETTERS = 4
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# 2^64 divided by the golden ratio, the usual multiplier for mixing hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. `max_examples` caps the number of labelled rows used for training.

    Features that occur in at least `min_support` distinct toxic texts are included; `l1` controls weight sparsity.
    """

    max_examples: int = 50_000
    min_support: int = 2
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    rounds: int = 4
    passes_per_round: int = 2
    shard_examples: int = 4096


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every feature occurrence. Words are lowercased alphanumeric runs."""
    data = Ragged.of_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " "))
    )
    in_word = _IS_WORD_BYTE[data.values]
    prev_in_word = np.append(False, in_word)
    prev_in_word[data.offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    word_bytes = data.values[in_word]
    words = pc.dictionary_encode(
        Ragged(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        ).to_bytes()
    )
    forms = words.dictionary, pc.utf8_slice_codeunits(
        words.dictionary.view(pa.string()), 0, STEM_LETTERS
    )
    word_hashes, stem_hashes = (
        _hash_words(form)[words.indices.to_numpy()] for form in forms
    )
    word_rows = Ragged(
        word_hashes, np.searchsorted(np.flatnonzero(is_start), data.offsets)
    ).owners

    rows, hashes = [word_rows], [stem_hashes]
    for pattern_id, pattern in enumerate(PATTERNS):
        ngram_count = max(len(word_hashes) - pattern[-1], 0)
        ngram_hashes = np.full(ngram_count, pattern_id, np.uint64)
        for offset in pattern:
            ngram_hashes = (
                ngram_hashes ^ word_hashes[offset : offset + ngram_count]
            ) * _HASH_MULTIPLIER
        in_same_text = word_rows[:ngram_count] == word_rows[pattern[-1] :]
        rows.append(word_rows[:ngram_count][in_same_text])
        hashes.append(ngram_hashes[in_same_text])
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            words.view(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )


@dataclass
class Vocabulary:
    """Sorted feature hashes. Storing full hashes avoids bucket collisions that would give benign features a weight."""

    hashes: np.ndarray

    def present_in(self, texts: pa.Array) -> Ragged:
        """Return the features present in each text, as sorted indices into `hashes`."""
        rows, hashes = hashed_features(texts)
        candidates = np.flatnonzero(self._filter[hashes >> (64 - _FILTER_BITS)])
        matched, feature_indices = find_sorted_keys(self.hashes, hashes[candidates])
        pair_keys = np.sort(
            rows[candidates][matched].astype(np.int64) << 32 | feature_indices
        )
        pair_keys = pair_keys[run_starts(pair_keys)]
        return Ragged.of_lengths(
            pair_keys.astype(np.int32),
            np.bincount(pair_keys >> 32, minlength=len(texts)),
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        has_prefix = np.zeros(1 << _FILTER_BITS, bool)
        has_prefix[self.hashes >> (64 - _FILTER_BITS)] = True
        return has_prefix


@dataclass
class FtrlState:
    """Per-coordinate accumulators: `z` is the adjusted sum of gradients and `n` is the sum of squared gradients."""

    settings: ToxicitySettings
    z: np.ndarray
    n: np.ndarray

    def weights(self, coordinates: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, settings = self.z[coordinates], self.settings
        inverse_rate = (settings.beta + np.sqrt(self.n[coordinates])) / settings.alpha
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - settings.l1, 0)
            / (inverse_rate + settings.l2)
        )

    def learn(
        self, coordinates: np.ndarray, values: np.ndarray, label: bool, offset: float
    ) -> None:
        """Apply an online update for one example. `coordinates` must be distinct; `offset` is added to the logit."""
        weights = self.weights(coordinates)
        n = self.n[coordinates]
        gradient = (_sigmoid(offset + weights @ values) - label) * values
        self.z[coordinates] += (
            gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.settings.alpha * weights
        )
        self.n[coordinates] = n + gradient**2


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model with a bias and one non-zero weight per hash in `vocabulary`."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings | None = None,
    ) -> "ToxicityModel":
        """Train on `docs` (doc_id, text) and `labels` (doc_id, toxic); other columns are ignored.

        Rows with a null id or label, or with no match on doc_id, are dropped. Null texts are treated as empty. Texts
        are deduplicated and count as toxic if any duplicate is labelled toxic. With no examples, every text scores 0.1.
        """
        settings = settings or ToxicitySettings()
        with scratch_tables(docs.sparkSession) as stage:
            return cls._fit_texts(
                stage(_sample_labelled_texts(docs, labels, settings.max_examples)),
                settings,
                stage,
            )

    @classmethod
    def _fit_texts(
        cls, texts: DataFrame, settings: ToxicitySettings, stage: Stage
    ) -> "ToxicityModel":
        vocabulary = _build_toxic_vocabulary(texts, settings, stage)
        num_examples, num_toxic = texts.agg(F.count("*"), F.count_if("toxic")).first()
        prior = math.log((num_toxic + 1) / (num_examples - num_toxic + 9))

        num_shards = max(1, math.ceil(num_examples / settings.shard_examples))
        features = apply_sliced(
            vocabulary,
            lambda vocab, batch: vocab.present_in(batch).to_bytes(),
            "text",
            "binary",
        )
        shard = F.pmod("draw", F.lit(num_shards)).cast("int")
        examples = texts.select(
            "toxic", "draw", shard.alias("shard"), features.alias("features")
        )
        examples = stage(
            examples.repartitionById(num_shards, "shard").sortWithinPartitions("draw")
        )

        size = len(vocabulary.hashes) + 1
        toxic_counts, clean_counts = _sum_over_shards(
            examples, _document_counts, size, size, stage
        )
        values = _log_count_ratios(toxic_counts, clean_counts, prior)
        state = FtrlState(settings, np.zeros(size), np.zeros(size))
        for _ in range(settings.rounds):
            z_delta, n_delta = _sum_over_shards(
                examples,
                _compute_ftrl_deltas,
                (state, values, prior, num_examples),
                size,
                stage,
            )
            state = FtrlState(settings, state.z + z_delta, state.n + n_delta)

        weights = state.weights() * values
        nonzero = np.flatnonzero(weights[:-1])
        return cls(
            Vocabulary(vocabulary.hashes[nonzero]),
            weights[nonzero],
            prior + weights[-1],
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "ToxicityModel":
        """Load a model from a DataFrame produced by `to_table`."""
        features, weights = (
            table.select("feature", "weight").toArrow().sort_by("feature").columns
        )
        return cls(
            Vocabulary(features[:-1].to_numpy()),
            weights[:-1].to_numpy(),
            weights[-1].as_py(),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as (feature, weight) rows. The row with a null feature holds the bias."""
        features = pa.array([*self.vocabulary.hashes, None], pa.int64())
        return create_literal_df(
            spark, feature=features, weight=np.append(self.weights, self.bias)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that each whole text is toxic. Null and empty texts are scored on the bias alone."""
        return apply_sliced(self, ToxicityModel._scores, text, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = self.vocabulary.present_in(texts)
        return pa.array(
            _sigmoid(
                self.bias
                + Ragged(self.weights[features.values], features.offsets).sums()
            )
        )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the `max_examples` labelled ids with the lowest hashes; return (draw, text, toxic) per distinct text."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return (
        joined.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("text"))
    )


def _build_toxic_vocabulary(
    texts: DataFrame, settings: ToxicitySettings, stage: Stage
) -> Vocabulary:
    def extract_features(_, batch: pa.Array) -> pa.Array:
        rows, hashes = hashed_features(batch)
        by_row = Ragged.of_lengths(
            hashes[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(batch)),
        )
        return by_row.to_lists()

    features = F.array_distinct(
        apply_sliced(None, extract_features, "text", "array<long>")
    )
    support = (
        texts.filter("toxic")
        .select(F.explode(features).alias("feature"))
        .groupBy("feature")
        .count()
    )
    frequent_features = support.filter(F.col("count") >= settings.min_support).select(
        "feature"
    )
    return Vocabulary(np.sort(stage(frequent_features).toArrow()["feature"].to_numpy()))


def _sum_over_shards(
    examples: DataFrame, shard_fn: Callable, context: object, size: int, stage: Stage
) -> np.ndarray:
    """Sum each of the two length-`size` vectors from `shard_fn(shard, context)` across shards, on the executors."""
    get_context = broadcast_cached(context)

    def compute_sparse_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "shard"):
            starts = run_starts(batch["shard"].to_numpy())
            for start, num_rows in zip(starts, np.diff(starts, append=len(batch))):
                first, second = shard_fn(batch.slice(start, num_rows), get_context())
                nonzero = np.flatnonzero((first != 0) | (second != 0))
                yield pa.record_batch(
                    {
                        "coordinate": nonzero,
                        "first": first[nonzero],
                        "second": second[nonzero],
                    }
                )

    partials = examples.mapInArrow(
        compute_sparse_vectors, "coordinate long, first double, second double"
    )
    # Staging releases this pass's shuffle files before the next pass writes its own.
    aggregated = stage(
        partials.groupBy("coordinate").sum("first", "second").toDF(*partials.columns)
    )
    coordinates, *sums = aggregated.toArrow().columns
    totals = np.zeros((2, size))
    totals[:, coordinates.to_numpy()] = [column.to_numpy() for column in sums]
    return totals


def _document_counts(shard: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's document frequency in the toxic examples and in the clean examples."""
    features = Ragged.of_bytes(shard["features"], "<i4")
    is_toxic = shard["toxic"].to_numpy(zero_copy_only=False)[features.owners]
    return tuple(
        np.bincount(features.values[mask], minlength=size).astype(float)
        for mask in (is_toxic, ~is_toxic)
    )


def _log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return each feature's smoothed toxicity log-odds minus `prior`, floored at 0. The last coordinate is the bias."""
    ratios = np.maximum(
        np.log((toxic_counts + 1) / (clean_counts + math.exp(-prior))) - prior, 0
    )
    ratios[-1] = 1
    return ratios


def _compute_ftrl_deltas(
    shard: pa.RecordBatch, context: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Run online FTRL on one shard and return the `z` and `n` deltas, weighted by its fraction of all examples."""
    global_state, values, prior, num_examples = context
    state = FtrlState(
        global_state.settings, global_state.z.copy(), global_state.n.copy()
    )
    features = [
        np.append(row[values[row] > 0], len(values) - 1)
        for row in Ragged.of_bytes(shard["features"], "<i4")
    ]
    for _ in range(global_state.settings.passes_per_round):
        for coordinates, label in zip(features, shard["toxic"].to_pylist()):
            state.learn(coordinates, values[coordinates], label, prior)
    shard_weight = len(shard) / num_examples
    return (state.z - global_state.z) * shard_weight, (
        state.n - global_state.n
    ) * shard_weight


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
