import math

import numpy as np
import pyarrow as pa
import pytest

from helprank.llm.embedding_dedup import Hyperplanes, find_near_duplicates
from tests.compare import collect_sorted_rows
from tests.llm.made_up import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_neighbor_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((40, 24))[
        np.minimum(rng.integers(60, size=400), 39)
    ]
    vectors = centroids + rng.choice(
        [0, 0.1, 0.27], size=(400, 1)
    ) * rng.standard_normal(centroids.shape)
    labels = rng.integers(2, size=400)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    roots = reference_connected_components(
        list(range(400)), np.argwhere(adjacency).tolist()
    )

    input_df = spark.createDataFrame(
        zip(range(400), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual_df = find_near_duplicates(input_df, recall=1 - 1e-6, part_rows=16)
    assert collect_sorted_rows(actual_df) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("vectors", [1000, 10**8])
def test_lsh_meets_target_recall_at_similarity_threshold(vectors):
    bases = np.linalg.qr(np.random.default_rng(0).standard_normal((2000, 64, 2)))[0]
    left = bases[:, :, 0]
    right = bases @ [0.93, math.sqrt(1 - 0.93**2)]
    planes = Hyperplanes.sized_for(vectors, threshold=0.93, recall=0.99)
    left_keys, right_keys = (
        np.array(planes.signatures(pa.array(list(side))).to_pylist())
        for side in (left, right)
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.98


def test_handles_invalid_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e300, 2e300], 1),
        (22, [1e-300, 2e-300], 1),
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(
            with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        )
    )
    assert actual[:16] == [(vec_id, 0, vec_id, True) for vec_id in [None, *range(15)]]
    assert actual[16:] == [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
    ]


def test_empty_input_produces_no_components(spark):
    assert find_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
