"""SimHash near-duplicate detection using a segment-popcount embedding.

Each 64-bit fingerprint is split into segments, and each segment's popcount becomes one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points never exceeds the Hamming
distance between their fingerprints. A range join on the points therefore finds every matching pair, and an exact
Hamming distance check removes the false positives.

The range join divides the coordinates among `max_distance // 2 + 1` unit grids. Points within `max_distance` fall in
the same or adjacent cells of at least one grid, so they share a bucket if each point is replicated to its own cell
and the cells one step below it. On very large inputs, these buckets would fill with unrelated points, so the join
uses more grids with more coordinates each, which find the same matches.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helprank.llm.batches import apply_sliced
from helprank.llm.buckets import assign_tiles, map_tiles, iter_candidate_pairs
from helprank.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from helprank.llm.frames import staged
from helprank.operators.joins import lookup_join

HASH_SEED = 42
_HASHES_PER_BLOCK = 1 << 15
_MAX_EXTRA_BLOCKS = 6
# Assumed cost of shuffling and sorting one replicated row, measured in pairwise comparisons.
_VISIT_COST = 30


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than half
    of the XXH64 hashes of the space-joined shingles, including duplicates. A text with fewer than `shingle_words`
    words is treated as one shingle. A null or blank text has fingerprint 0.
    """
    return apply_sliced(shingle_words, _compute_fingerprints, text, "long")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BLOCK):
            block = np.unpackbits(
                hashes[start : start + _HASHES_PER_BLOCK].view(np.uint8)
            )
            bit_counts += block.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits).view(np.int64))


def segment_counts(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Embed each fingerprint as a row of per-segment popcounts."""
    shifts = np.arange(0, 64, segment_bits, dtype=np.uint64)
    segments = (fingerprints.view(np.uint64)[:, None] >> shifts) & np.uint64(
        (1 << segment_bits) - 1
    )
    return np.bitwise_count(segments).astype(np.int8)


def grid_axes(
    segment_bits: int, max_distance: int, extra_blocks: int = 0
) -> list[np.ndarray]:
    """Return each grid's axes, chosen so that points within `max_distance` are at most one step apart in some grid.

    Such points differ by at most one step in at least one of `max_distance // 2 + 1` groups of axes. The remaining
    axes are split into blocks. Each grid omits `max_distance - 1` of them and adds the other `extra_blocks` to the
    group, so some combination retains at most one step.
    """
    axes = np.arange(math.ceil(64 / segment_bits))
    groups = np.array_split(axes, max_distance // 2 + 1)
    if len(groups) == 1:
        return groups
    num_blocks = max_distance - 1 + extra_blocks
    return [
        np.concatenate([group, *selected_blocks])
        for group in groups
        for selected_blocks in combinations(
            np.array_split(np.setdiff1d(axes, group), num_blocks), extra_blocks
        )
    ]


def select_cheapest_grids(
    num_points: int, segment_bits: int, max_distance: int
) -> list[np.ndarray]:
    """Return the `grid_axes` with the lowest estimated per-point cost of replication and random bucket collisions."""
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(grids: list[np.ndarray]) -> float:
        dimensions = np.array([len(axes) for axes in grids])
        fanout = 1 + dimensions * (1 - 0.5**segment_bits)
        return (
            _VISIT_COST * fanout
            + num_points / 2 * fanout**2 * collision_prob**dimensions
        ).sum()

    return min(
        (
            grid_axes(segment_bits, max_distance, n)
            for n in range(_MAX_EXTRA_BLOCKS + 1)
        ),
        key=estimate_cost,
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segment_bits: int = 2,
    part_rows: int = 2048,
    grids: list[np.ndarray] | None = None,
) -> DataFrame:
    """Add `component_id`, the minimum id in its connected component, to each (doc_id, fingerprint) row.

    Fingerprints within Hamming distance `max_distance` are connected, and identical ones are deduplicated to one
    point. Skewed buckets are compared in tiles of about `2 * part_rows` points, and each tile emits a spanning forest
    instead of all matching pairs. `fingerprints` is read twice and must not contain nulls. `grids` must come from
    `grid_axes` with the same distance and segment size, and defaults to the cheapest for the number of points.
    """
    points = staged(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    grids = grids or select_cheapest_grids(points.count(), segment_bits, max_distance)
    explode_cells = partial(
        _explode_to_cells,
        grids=grids,
        segment_bits=segment_bits,
        max_distance=max_distance,
    )
    bucketed = points.mapInArrow(
        explode_cells, "fingerprint long, node long, bucket long"
    )
    find_edges = partial(
        _find_similarity_edges, segment_bits=segment_bits, max_distance=max_distance
    )
    roots = connected_components(
        map_tiles(
            assign_tiles(bucketed, "fingerprint", part_rows), find_edges, EDGE_SCHEMA
        )
    )
    labels = points.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return lookup_join(
        fingerprints.select("doc_id", "fingerprint"), labels, "fingerprint"
    )


def _explode_to_cells(
    batches: Iterator[pa.RecordBatch],
    grids: list[np.ndarray],
    segment_bits: int,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Emit a row per point and candidate cell, keyed by a fixed random linear combination of the cell's coordinates."""
    strides = np.array(
        [xxhash.xxh64_intdigest(bytes([axis])) for axis in range(64)], np.uint64
    ).view(np.int64)
    for batch in batches:
        popcounts = segment_counts(batch["fingerprint"].to_numpy(), segment_bits)
        for grid_id, axes in enumerate(grids):
            cell_keys = popcounts[:, axes].astype(np.int64) @ strides[axes] + grid_id
            yield batch.append_column("bucket", pa.array(cell_keys))
            if max_distance:
                rows, axis_indices = np.nonzero(popcounts[:, axes])
                yield batch.take(rows).append_column(
                    "bucket", pa.array(cell_keys[rows] - strides[axes][axis_indices])
                )


def _find_similarity_edges(
    tiles: pa.RecordBatch, segment_bits: int, max_distance: int
) -> pa.RecordBatch:
    fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
    popcounts = segment_counts(fingerprints, segment_bits)
    union_find = UnionFind(tiles["node"].to_numpy())
    for left, right in iter_candidate_pairs(tiles, block=1 << 17):
        in_range = (
            np.abs(popcounts[left] - popcounts[right]).sum(axis=1, dtype=np.int8)
            <= max_distance
        )
        left, right = left[in_range], right[in_range]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_find.link(left[is_match], right[is_match])
    return union_find.edges()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each (doc_id, text) row; other columns are ignored.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a
    null id are excluded from matching and get a null component. Empty input returns an empty result.
    """
    hashed = staged(
        docs.select(
            F.col("doc_id").cast("long"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    components = fingerprint_components(
        hashed.filter("doc_id IS NOT NULL"), max_distance
    )
    return components.unionByName(
        hashed.filter("doc_id IS NULL"), allowMissingColumns=True
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the minimum id per component, preserving all columns. Rows with a null id are all kept."""
    canonical_ids = (
        near_duplicates(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    deduplicated = docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)
