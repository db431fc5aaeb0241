import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from helprank.llm.batches import Ragged, bounded_spans, align_batches_to_groups
from helprank.llm.buckets import assign_tiles, map_tiles, iter_candidate_pairs
from helprank.llm.components import EDGE_SCHEMA, connected_components
from helprank.llm.frames import scratch_tables, staged
from helprank.sources.folders import Folder
from tests.compare import collect_sorted_rows
from tests.llm.made_up import reference_connected_components


def test_ragged_array_handles_slices_and_nulls():
    ragged = Ragged.of_bytes(pa.array(["skipped", "ab", None, "", "c"])[1:])
    assert ragged.to_bytes().to_pylist() == [b"ab", b"", b"", b"c"]
    assert Ragged(ragged.values.astype(float), ragged.offsets).sums().tolist() == [
        195,
        0,
        0,
        99,
    ]


def test_bounded_spans_isolates_oversized_rows():
    assert list(bounded_spans(np.array([2, 2, 9, 0, 1, 4]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_aligned_batches_do_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [3])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ] == [[1, 1, 1], [2, 2], [3]]


def test_skewed_bucket_yields_each_pair_once_with_bounded_tile_size(spark):
    def generate_pairs(tiles: pa.RecordBatch) -> pa.RecordBatch:
        left, right = (
            tiles["id"].to_numpy()[np.concatenate(side)]
            for side in zip(*iter_candidate_pairs(tiles, block=50))
        )
        return pa.record_batch(
            {"low": np.minimum(left, right), "high": np.maximum(left, right)}
        )

    tiled_df = assign_tiles(
        spark.range(300).withColumn("bucket", F.expr("if(id % 3 = 0, -1, id % 100)")),
        "id",
        part_rows=10,
    )
    bucket_by_id = {
        row_id: -1 if row_id % 3 == 0 else row_id % 100 for row_id in range(300)
    }
    expected = [
        pair
        for pair in itertools.combinations(bucket_by_id, 2)
        if bucket_by_id[pair[0]] == bucket_by_id[pair[1]]
    ]
    assert (
        collect_sorted_rows(map_tiles(tiled_df, generate_pairs, "low long, high long"))
        == expected
    )
    assert tiled_df.toPandas().tile.value_counts().max() < 40


def test_connected_components_handles_chain_and_star_graphs_across_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-200, 200), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in range(1000, 1100)),
        (500, 501),
        (500, 501),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    components_df = connected_components(edges_df, edges_per_task=60)
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as stage:
        scratch_df = stage(spark.range(3))
        staged_df = staged(scratch_df)
    assert not any(Folder(spark, file).exists() for file in scratch_df.inputFiles())
    assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]
