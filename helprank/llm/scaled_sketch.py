"""Scaled (FracMinHash) document sketches, implemented with built-in DataFrame functions only.

A sketch is the sorted set of all shingle hashes in the lowest `fraction` of the hash range. Unlike a fixed-size
sketch, it grows with the text, and each shingle is sampled consistently across texts. The sketch of a union is
therefore the union of the sketches, and the fraction of a short text's sketch found in a long text's sketch
estimates the containment of the short text in the long one (Broder 1997; Irber et al. 2022).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helprank.llm.frames import let
from helprank.operators.joins import lookup_join

HASH_BITS = 60


@dataclass(frozen=True)
class ScaledSketch:
    """Builds sketches from lowercased shingles of `shingle_words` words, retaining about `fraction` of them."""

    fraction: float = 0.125
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError("fraction must be in (0, 1] and shingle_words at least 1")

    def of(self, text: Column | str) -> Column:
        """Compute the sketch of a full text as a sorted array of longs.

        A text with fewer than `shingle_words` words is treated as one shingle. A null or blank text yields an empty
        sketch, and a short text may too.
        """

        def hash_shingles(word_hashes: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            )

            def hash_shingle(start: Column) -> Column:
                shingle = (
                    F.get(word_hashes, start + offset)
                    for offset in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle), 64 - HASH_BITS)

            return F.when(
                F.size(word_hashes) > 0, F.transform(starts, hash_shingle)
            ).otherwise(F.array())

        words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
        hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
        return F.sort_array(F.array_distinct(self.downsample(hashes)))

    def downsample(self, sketch: Column | str) -> Column:
        """Downsample a sketch built with a larger fraction to this fraction, without needing the original text."""
        return F.filter(sketch, lambda value: value < int(self.fraction * 2**HASH_BITS))

    def distinct_shingles(self, sketch: Column | str) -> Column:
        """Return an unbiased estimate of the number of distinct shingles in the text."""
        return F.size(sketch) / self.fraction

    def merged(self, docs: DataFrame, *group_cols: str) -> DataFrame:
        """Return each group's union sketch as (*group_cols, shingle_hash) rows, since its size is unbounded."""
        return docs.select(
            *group_cols, F.explode(self.of("text")).alias("shingle_hash")
        ).distinct()

    def contained_in(self, docs: DataFrame, corpus: DataFrame) -> DataFrame:
        """Estimate each document's containment in `corpus` as a whole, returning (doc_id, n_hashes, containment).

        Rows with the same id are treated as one document. Containment is null for a document with an empty sketch.
        """
        hashes = docs.select(
            "doc_id", F.explode_outer(self.of("text")).alias("shingle_hash")
        ).distinct()
        joined = lookup_join(
            hashes, self.merged(corpus).withColumn("found", F.lit(True)), "shingle_hash"
        )
        num_hashes = F.count("shingle_hash")
        return joined.groupBy("doc_id").agg(
            num_hashes.alias("n_hashes"),
            F.try_divide(F.count("found"), num_hashes).alias("containment"),
        )


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the shingles in `query` that are also in `reference`; null if `query` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity from two sketches. Identical sketches score 1, even if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.coalesce(
        let(
            overlap,
            lambda size: F.try_divide(size, F.size(left) + F.size(right) - size),
        ),
        F.lit(1.0),
    )


def to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch by concatenating its hashes in order, each as 15 lowercase hex digits."""
    return F.lower(
        F.array_join(
            F.transform(
                sketch, lambda value: F.lpad(F.hex(value), HASH_BITS // 4, "0")
            ),
            "",
        )
    )
