"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984; Teahan 2000).

Each language has a tree of byte contexts up to `order` bytes long. A byte is encoded in the longest context in which
it was observed, after an escape from each longer one (method C). Bytes observed in an escaped context are excluded
from the shorter ones. The empty context falls back to a uniform distribution over the remaining bytes. The model is
static after training, and the predicted language is the one that encodes the text in the fewest bits.

Trees that are too large to broadcast are stored in a table. In that case only the code lengths of the most frequent
n-grams are broadcast, and the rest are looked up with a join. Both paths use all counts and give the same results.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helprank.llm.batches import (
    SLICE_SIZE,
    Ragged,
    apply_sliced,
    find_sorted_keys,
    broadcast_cached,
    run_starts,
    sizes_of,
    slice_batches,
)
from helprank.llm.frames import (
    Stage,
    scratch_tables,
    repartition_by_keys,
    staged,
    task_count,
    unique_column_name,
)
from helprank.operators.joins import lookup_join

UNDETERMINED = "und"
# This byte never occurs in UTF-8, so it can pad the context at the start of a text.
START_BYTE = 0xFF
_COUNTS_PER_FLUSH = 1 << 21
_LEAVES_PER_SHARD = 1 << 18
_PACKS_PER_TASK = 4
_PREDICTION_SCHEMA = "struct<lang: string, score: double, bits_per_byte: double>"
_PARTIAL_SCORE_SCHEMA = "struct<bits: array<double>, rare: array<struct<gram: long, times: long>>, size: long, letter: boolean>"


def byte_grams(texts: Ragged, order: int) -> Iterator[Ragged]:
    """Encode each byte as an integer n-gram, with the byte in the low 8 bits and its `order` predecessors above it.

    N-grams are yielded in bounded-size windows, each with one row per text, so texts can be arbitrarily long.
    """
    for start in range(0, len(texts.values), SLICE_SIZE):
        context_start = max(start - order, 0)
        window = texts.values[context_start : start + SLICE_SIZE]
        grams = window.astype(np.int64)
        byte_view = grams.view(np.uint8).reshape(-1, 8)
        for lag in range(1, order + 1):
            byte_view[lag:, lag] = window[:-lag]
        for position in range(order):
            pad_indices = (
                texts.offsets[:-1][texts.lengths > position] + position - context_start
            )
            byte_view[
                pad_indices[(pad_indices >= 0) & (pad_indices < len(window))],
                position + 1 : order + 1,
            ] = START_BYTE
        yield Ragged(
            grams[start - context_start :],
            np.clip(texts.offsets - start, 0, context_start + len(window) - start),
        )


def context_counts(docs: DataFrame, order: int) -> DataFrame:
    """Return n-gram counts (lang, gram, count) over the full text of each (text, lang) row, ignoring other columns.

    Rows with a null or empty text or a null language are skipped, and duplicate rows are counted each time. An
    identifier can be rebuilt from this table alone, so store it to save a model. Counts can be summed across corpora.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    labelled = docs.select("text", F.col("lang").cast("string")).dropna()
    count_partition = partial(
        _count_grams,
        order=order,
        shards=_PACKS_PER_TASK * task_count(docs.sparkSession),
    )
    # Most common n-grams appear in every task's output, so shuffle the counts as compressed blobs instead of rows.
    packed = repartition_by_keys(
        labelled.mapInArrow(count_partition, "lang string, shard long, pack binary"),
        "lang",
        "shard",
    )
    unpacked = apply_sliced(
        None,
        lambda _, blobs: _unpack_counts(blobs),
        "pack",
        "array<struct<gram: long, count: long>>",
    )
    partial_counts = packed.select("lang", F.inline_outer(unpacked))
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts, len(unique_keys)).astype(np.int64)


class ContextTree:
    """PPM statistics for one context length in one language. `shorter` is the next lower-order level.

    If `trunk` supplies the complete low-order levels, `grams` may cover only a subset of its branches.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        trunk: "ContextTree | None" = None,
    ):
        self.order = order
        self.mask = (1 << 8 * (order + 1)) - 1
        self.grams, self.counts = _sum_by_key(grams & self.mask, counts)
        starts = run_starts(self.grams >> 8)
        self.contexts = self.grams[starts] >> 8
        distinct_bytes = np.diff(starts, append=len(self.grams))
        self.totals = np.add.reduceat(self.counts, starts) + distinct_bytes
        self.gram_bits = np.log2(np.repeat(self.totals, distinct_bytes) / self.counts)
        if trunk and trunk.order == order - 1:
            self.shorter = trunk
        else:
            self.shorter = (
                ContextTree(self.grams, self.counts, order - 1, trunk)
                if order
                else None
            )

        # The bytes observed in a context are a subset of those observed in its suffix. Excluding them from the suffix
        # scales all remaining probabilities by the same factor, which is folded into the escape cost.
        if self.shorter:
            parent = self.shorter
            excluded_counts = np.add.reduceat(
                parent.counts[np.searchsorted(parent.grams, self.grams & parent.mask)],
                starts,
            )
            remaining_mass = (
                1
                - excluded_counts
                / parent.totals[
                    np.searchsorted(parent.contexts, self.contexts & parent.mask >> 8)
                ]
            )
        else:
            remaining_mass = 1 - distinct_bytes / 256
        self.escape_bits = np.log2(self.totals / distinct_bytes * remaining_mass)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        grams = grams & self.mask
        bits = np.full(len(grams), 8.0)
        is_seen, positions = find_sorted_keys(self.grams, grams)
        bits[is_seen] = self.gram_bits[positions]
        unseen_indices = np.flatnonzero(~is_seen)
        if self.shorter and len(unseen_indices):
            bits[unseen_indices] = self.shorter.code_lengths(grams[unseen_indices])
        is_escaped, positions = find_sorted_keys(
            self.contexts, grams[unseen_indices] >> 8
        )
        bits[unseen_indices[is_escaped]] += self.escape_bits[positions]
        return bits


def _build_trees(
    leaf_counts: pa.Table, order: int, trunks: dict[str, ContextTree]
) -> dict[str, ContextTree]:
    trees = {}
    for lang in sorted(leaf_counts["lang"].unique().to_pylist()):
        lang_counts = leaf_counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(),
            lang_counts["count"].to_numpy(),
            order,
            trunks.get(lang),
        )
    return trees


class DistributedContextTrees:
    """Context trees for a counts table of `size` rows, sharded by branch and built on the executors.

    A branch is the subtree of contexts that end in the same two bytes. Outside itself, it escapes only to the trunk,
    the contexts of at most one byte. A trunk has at most 65,536 leaves regardless of corpus size and is broadcast.
    """

    def __init__(self, counts: DataFrame, order: int, size: int):
        self.counts, self.order = counts, order
        self._shards = max(
            task_count(counts.sparkSession), math.ceil(size / _LEAVES_PER_SHARD)
        )
        branch_bytes = min(order, 2)
        self._mask = (1 << 8 * branch_bytes) - 1
        by_suffix = counts.groupBy(
            "lang", F.col("gram").bitwiseAND(self._mask).alias("gram")
        )
        leaf_counts = by_suffix.agg(F.sum("count").alias("count")).toArrow()
        self.languages = sorted(leaf_counts["lang"].unique().to_pylist())
        self._trunks = broadcast_cached(
            _build_trees(leaf_counts, branch_bytes - 1, {}) if order else {}
        )

    def code_lengths(self, grams: DataFrame) -> DataFrame:
        """Return (gram, bits) for each (gram) row, including unseen n-grams, with one code length per language."""
        order = self.order
        languages = self.languages
        trunks = self._trunks

        def score_shard(leaf_counts: pa.Table, queries: pa.Table) -> pa.Table:
            trees = trunks() | _build_trees(leaf_counts, order, trunks())
            query_grams = queries["wanted"].to_numpy()
            bits = np.column_stack(
                [trees[lang].code_lengths(query_grams) for lang in languages]
            )
            return pa.table({"gram": query_grams, "bits": _to_list_array(bits)})

        shard = F.pmod(
            F.xxhash64(F.shiftright("gram", 8).bitwiseAND(self._mask)),
            F.lit(self._shards),
        )
        leaf_counts, queries = (
            repartition_by_keys(df.withColumn("shard", shard), "shard")
            for df in (self.counts, grams)
        )
        by_shard = leaf_counts.groupBy("shard").cogroup(
            queries.withColumnRenamed("gram", "wanted").groupBy("shard")
        )
        return by_shard.applyInArrow(score_shard, "gram long, bits array<double>")


@dataclass(frozen=True)
class FrequentGramCosts:
    """One language's precomputed code lengths for the most frequent n-grams. All languages use the same n-grams."""

    grams: np.ndarray
    gram_bits: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """A PPM language classifier. `trees` is broadcast and holds full trees, or frequent n-gram costs if `stored` is set."""

    order: int
    trees: dict[str, ContextTree] | dict[str, FrequentGramCosts]
    stored: DistributedContextTrees | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, max_grams: int = 1_000_000
    ) -> "LanguageIdentifier":
        """Train an identifier on the `context_counts` of a (text, lang) DataFrame."""
        with scratch_tables(docs.sparkSession) as stage:
            return cls.from_counts(stage(context_counts(docs, order)), order, max_grams)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, order: int, max_grams: int = 1_000_000
    ) -> "LanguageIdentifier":
        """Build an identifier that broadcasts at most `max_grams` leaves. The limit does not affect code lengths."""
        if (size := counts.count()) <= max_grams:
            return cls(order, _build_trees(counts.toArrow(), order, {}))
        stored = DistributedContextTrees(
            staged(counts.select("lang", "gram", "count")), order, size
        )
        with scratch_tables(counts.sparkSession) as stage:
            frequent_grams = _select_frequent_grams(
                stored.counts, max_grams // len(stored.languages), stage
            )
            grams, bits = (
                stored.code_lengths(frequent_grams).toArrow().sort_by("gram").columns
            )
        grams, bits = grams.to_numpy(), pc.list_flatten(bits).to_numpy().reshape(
            -1, len(stored.languages)
        )
        return cls(
            order,
            {
                lang: FrequentGramCosts(grams, lang_bits)
                for lang, lang_bits in zip(stored.languages, bits.T)
            },
            stored,
        )

    def with_guess(self, docs: DataFrame, output_col: str = "guess") -> DataFrame:
        """Add the prediction for `text` (see `identify`) to each row as `output_col`. Supports trees of any size.

        With stored trees, `docs` is evaluated twice and must produce the same texts both times.
        """
        if not self.stored:
            return docs.withColumn(output_col, self.identify("text"))
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
        with scratch_tables(docs.sparkSession) as stage:
            predictions = staged(
                self._joined_guesses(docs.select(digest, "text"), stage)
            )
        join_key = unique_column_name(docs, "digest")
        temp_col = unique_column_name(docs, "guess")
        joined = lookup_join(
            docs.withColumn(join_key, digest),
            predictions.toDF(join_key, temp_col),
            join_key,
        ).withColumn(output_col, F.col(temp_col))
        return joined.drop(*{join_key, temp_col} - {output_col})

    def identify(self, text: Column | str) -> Column:
        """Predict a (lang, score, bits_per_byte) struct from each full text. Stored trees need a join; use `with_guess`.

        `score` is the language's posterior probability under a uniform prior, and ties are broken by language name.
        Null texts and texts without letters return `und` with score 0, as do all texts if the model is empty.
        """
        self._require_whole_trees()
        return apply_sliced(
            self, LanguageIdentifier._identify, text, _PREDICTION_SCHEMA
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        self._require_whole_trees()
        bits = np.zeros((len(texts), len(self.trees)))
        for unique_grams, inverse in _distinct_grams(texts, self.order):
            for lang_index, tree in enumerate(self.trees.values()):
                bits[:, lang_index] += Ragged(
                    tree.code_lengths(unique_grams)[inverse.values], inverse.offsets
                ).sums()
        return bits

    def _require_whole_trees(self) -> None:
        if self.stored:
            raise ValueError("these trees are too large to broadcast; use with_guess")

    def _identify(self, texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        return _build_predictions(
            list(self.trees), bits, sizes_of(texts), _has_letter(texts)
        )

    def _joined_guesses(self, texts: DataFrame, stage: Stage) -> DataFrame:
        """Return (digest, guess) for each distinct (digest, text) row, scoring rare n-grams with a join."""
        languages = self.stored.languages

        def predict(bits: pa.Array, sizes: pa.Array, has_letter: pa.Array) -> pa.Array:
            bits_by_language = bits.flatten().to_numpy().reshape(-1, len(languages))
            return _build_predictions(
                languages, bits_by_language, sizes.to_numpy(), has_letter
            )

        partial_score = apply_sliced(
            list(self.trees.values()),
            partial(_score_frequent_grams, order=self.order),
            "text",
            _PARTIAL_SCORE_SCHEMA,
        )
        scored = texts.select("digest", partial_score.alias("partly")).dropDuplicates(
            ["digest"]
        )
        scored = stage(
            scored.select(
                "digest", "partly.*", F.monotonically_increasing_id().alias("row")
            )
        )
        rare_grams = scored.select("row", F.inline("rare"))
        rare_costs = lookup_join(
            rare_grams,
            stage(self.stored.code_lengths(rare_grams.select("gram").distinct())),
            "gram",
        )
        sum_exprs = (
            F.sum(F.col("bits")[lang_index] * F.col("times"))
            for lang_index in range(len(languages))
        )
        joined = scored.join(
            rare_costs.groupBy("row").agg(F.array(*sum_exprs).alias("rare_bits")),
            "row",
            "left",
        )
        bits = F.coalesce(
            F.zip_with(
                "bits",
                "rare_bits",
                lambda frequent_bits, rare_bits: frequent_bits + rare_bits,
            ),
            "bits",
        )
        return joined.select(
            "digest",
            F.arrow_udf(predict, _PREDICTION_SCHEMA)(bits, "size", "letter").alias(
                "guess"
            ),
        )


def _distinct_grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield the sorted unique n-grams and their inverse indices for each `byte_grams` window."""
    for grams in byte_grams(Ragged.of_bytes(texts), order):
        encoded = pc.dictionary_encode(pa.array(grams.values))
        unique_grams, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        yield unique_grams, Ragged(ranks[encoded.indices.to_numpy()], grams.offsets)


def _score_frequent_grams(
    trees: list[FrequentGramCosts], texts: pa.Array, order: int
) -> pa.Array:
    """Sum each text's frequent n-gram code lengths per language, and collect its rare n-grams with their counts."""
    bits = np.zeros((len(texts), len(trees)))
    rare_chunks = [np.zeros((3, 0), np.int64)]
    for unique_grams, inverse in _distinct_grams(texts, order):
        is_frequent, positions = find_sorted_keys(trees[0].grams, unique_grams)
        gram_bits = np.zeros(len(unique_grams))
        for lang_index, tree in enumerate(trees):
            gram_bits[is_frequent] = tree.gram_bits[positions]
            bits[:, lang_index] += Ragged(
                gram_bits[inverse.values], inverse.offsets
            ).sums()
        rare_indices = np.flatnonzero(~is_frequent[inverse.values])
        row_indices = np.searchsorted(inverse.offsets, rare_indices, "right") - 1
        row_gram_keys, counts = np.unique(
            row_indices << 32 | inverse.values[rare_indices], return_counts=True
        )
        rare_chunks.append(
            np.stack(
                [row_gram_keys >> 32, unique_grams[row_gram_keys & 0xFFFFFFFF], counts]
            )
        )
    row_indices, grams, counts = np.concatenate(rare_chunks, axis=1)
    offsets = pa.array(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), pa.int32()
    )
    rare_grams = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([grams, counts], ["gram", "times"])
    )
    fields = [
        _to_list_array(bits),
        rare_grams,
        pa.array(sizes_of(texts), pa.int64()),
        _has_letter(texts),
    ]
    return pa.StructArray.from_arrays(fields, ["bits", "rare", "size", "letter"])


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _build_predictions(
    languages: list[str], bits: np.ndarray, sizes: np.ndarray, has_letter: pa.Array
) -> pa.Array:
    has_prediction = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
    min_bits = bits.min(axis=1)
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_prediction, bits.argmin(axis=1), len(languages))
    )
    scores = np.where(
        has_prediction, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0
    )
    bits_per_byte = pa.array(min_bits / np.maximum(sizes, 1), mask=~has_prediction)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores), bits_per_byte], ["lang", "score", "bits_per_byte"]
    )


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language and shard, flushing periodically to bound memory use."""
    buffered_counts = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered_counts:
            lang, chunks = buffered_counts.popitem()
            grams, counts = _sum_by_key(*map(np.concatenate, zip(*chunks)))
            # Hash the context by multiplying it by a large odd constant.
            shard_ids = ((grams >> 8) * 0x5851F42D4C957F2D >> 32) % shards
            sort_indices = np.argsort(shard_ids, kind="stable")
            starts = run_starts(shard_ids[sort_indices])
            blobs = [
                _pack_counts(grams[indices], counts[indices])
                for indices in np.split(sort_indices, starts[1:])
            ]
            yield pa.record_batch(
                {
                    "lang": [lang] * len(blobs),
                    "shard": shard_ids[sort_indices[starts]],
                    "pack": blobs,
                }
            )

    for docs in slice_batches(batches, "text"):
        for lang in docs["lang"].unique():
            for grams in byte_grams(
                Ragged.of_bytes(docs["text"].filter(pc.equal(docs["lang"], lang))),
                order,
            ):
                buffered_counts[lang.as_py()].append(
                    [
                        field.to_numpy()
                        for field in pc.value_counts(grams.values).flatten()
                    ]
                )
        if (
            sum(
                len(grams) for chunks in buffered_counts.values() for grams, _ in chunks
            )
            > _COUNTS_PER_FLUSH
        ):
            yield from flush()
    yield from flush()


def _pack_counts(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted n-grams and compress them with their counts, byte-shuffling to group the zero high bytes."""
    values = np.concatenate([np.diff(grams, prepend=0), counts]).astype("<i8")
    return zlib.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_counts(blobs: pa.Array) -> pa.Array:
    byte_planes = (
        np.frombuffer(zlib.decompress(blob), np.uint8).reshape(8, -1)
        for blob in blobs.to_pylist()
    )
    deltas, counts = zip(
        *(planes.T.copy().view("<i8").reshape(2, -1) for planes in byte_planes)
    )
    fields = np.concatenate([chunk.cumsum() for chunk in deltas]), np.concatenate(
        counts
    )
    offsets = pa.array(np.cumsum([0, *map(len, deltas)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["gram", "count"])
    )


def _select_frequent_grams(counts: DataFrame, limit: int, stage: Stage) -> DataFrame:
    """Select all n-grams whose total count across languages reaches a threshold, set to return at most `limit`."""
    binned = stage(
        counts.groupBy("gram").agg(F.floor(16 * F.log2(F.sum("count"))).alias("level"))
    )
    levels, sizes = (
        binned.groupBy("level")
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
        .columns
    )
    excluded_levels = levels.to_numpy()[np.cumsum(sizes.to_numpy()) > limit]
    return binned.filter(F.col("level") > int(excluded_levels.max(initial=-1))).select(
        "gram"
    )
