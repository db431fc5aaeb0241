"""Pairwise comparison of rows within a bucket, using tiles of bounded size to handle skewed buckets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helprank.llm.batches import bounded_spans, run_starts, align_batches_to_groups
from helprank.llm.frames import repartition_by_keys
from helprank.operators.joins import broadcast_if_small, lookup_join

BOTH_SIDES, FIRST_SIDE, SECOND_SIDE = 0, 1, 2


def assign_tiles(df: DataFrame, id_col: str, part_rows: int) -> DataFrame:
    """Replace `bucket` with `tile` and `side` columns, so each pair of rows in a bucket is compared in exactly one tile.

    A bucket of up to `part_rows` rows is one tile. A larger bucket is hash-partitioned on `id_col` into parts of about
    that size, with one tile per part (`BOTH_SIDES`) and one per pair of parts. In the latter, only rows on opposite
    sides are compared.
    """
    sizes_df = df.groupBy("bucket").count().filter(F.col("count") > part_rows)
    skewed_df = broadcast_if_small(
        sizes_df.select("bucket", F.ceil(F.col("count") / part_rows).alias("parts"))
    )
    num_parts = F.coalesce("parts", F.lit(1))
    own_part = F.col("own_part")
    other_part = F.col("other_part")
    salted_df = lookup_join(df, skewed_df, "bucket").withColumn(
        "own_part", F.pmod(F.xxhash64(id_col), num_parts)
    )
    replicated_df = salted_df.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    )
    tile = F.xxhash64(
        "bucket", F.least(own_part, other_part), F.greatest(own_part, other_part)
    )
    side = (
        F.when(own_part == other_part, BOTH_SIDES)
        .when(own_part < other_part, FIRST_SIDE)
        .otherwise(SECOND_SIDE)
    )
    return replicated_df.withColumns({"tile": tile, "side": side}).drop(
        "bucket", "parts", "own_part", "other_part"
    )


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `compare` to batches of whole tiles, sorted by tile and side."""

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(compare, align_batches_to_groups(batches, "tile"))

    return (
        repartition_by_keys(tiled_df, "tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(compare_all, schema)
    )


def iter_candidate_pairs(
    batch: pa.RecordBatch, block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in a `map_tiles` batch, about `block` pairs at a time."""
    sides = batch["side"].to_numpy()
    starts = run_starts(batch["tile"].to_numpy())
    sizes = np.diff(starts, append=len(batch))
    rows = np.arange(len(batch))
    ends = np.repeat(starts + sizes, sizes)
    second_side_starts = np.repeat(
        starts + np.add.reduceat(sides == FIRST_SIDE, starts), sizes
    )
    right_starts = np.select(
        [sides == BOTH_SIDES, sides == FIRST_SIDE], [rows + 1, second_side_starts], ends
    )
    pair_counts = ends - right_starts
    for start, stop in bounded_spans(pair_counts, block):
        counts = pair_counts[start:stop]
        left = np.repeat(rows[start:stop], counts)
        yield left, np.arange(len(left)) + np.repeat(
            right_starts[start:stop] - np.cumsum(counts) + counts, counts
        )
