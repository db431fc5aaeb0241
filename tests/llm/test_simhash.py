import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from helprank.llm import queries, simhash
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents,
    random_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    return reference_connected_components(
        list(fingerprints),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def test_report_matches_brute_force_comparison(spark, small, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in sorted(reference_components(fingerprints).items())
    ]
    assert collect_sorted_rows(queries.simhash_components(spark, small)) == expected


def test_embedding_distance_never_exceeds_hamming_distance():
    left, right = np.random.default_rng(0).integers(
        2**64, size=(2, 1000), dtype=np.uint64
    )
    for bits in (2, 5, 16):
        manhattan = np.abs(
            simhash.segment_counts(left, bits) - simhash.segment_counts(right, bits)
        ).sum(axis=1)
        assert (manhattan <= np.bitwise_count(left ^ right)).all()


@pytest.mark.parametrize("extra_blocks", [0, 1, 3, 6])
@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(0, 2), (1, 2), (2, 3), (3, 2), (4, 5), (5, 8)]
)
def test_some_grid_always_contains_at_most_one_bit_flip(
    max_distance, segment_bits, extra_blocks
):
    grids = [
        set(axes.tolist())
        for axes in simhash.grid_axes(segment_bits, max_distance, extra_blocks)
    ]
    for changed_segments in itertools.combinations_with_replacement(
        range(-(-64 // segment_bits)), max_distance
    ):
        assert any(
            sum(segment in axes for segment in changed_segments) <= 1 for axes in grids
        ), changed_segments


def test_grid_dimensions_increase_with_point_count():
    dimensions = [
        len(simhash.select_cheapest_grids(points, 2, 3)[0])
        for points in (0, 10**6, 10**9, 10**11)
    ]
    assert (
        dimensions[0] == dimensions[1] == 16
        and dimensions[1] < dimensions[2] < dimensions[3]
    )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "points"), [(3, 2, 0), (4, 8, 0), (3, 2, 10**10)]
)
def test_components_match_reference_with_skewed_cells(
    spark, max_distance, segment_bits, points
):
    rng, fingerprints = random.Random(max_distance), []
    for _ in range(150):
        fingerprints += [base := rng.getrandbits(64)]
        fingerprints += [
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.randint(-1, 1))
            )
        ]
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in rng.sample(range(32), 5))
        for _ in range(150)
    ]
    rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in enumerate(fingerprints)
    ]
    fingerprints_df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    grids = simhash.select_cheapest_grids(points, segment_bits, max_distance)
    components_df = simhash.fingerprint_components(
        fingerprints_df, max_distance, segment_bits, part_rows=40, grids=grids
    )
    assert dict(components_df.drop("fingerprint").collect()) == reference_components(
        dict(enumerate(fingerprints)), max_distance
    )


def test_deduplication_handles_edge_case_rows(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, random_text(random.Random(0), 70_000), "ONE\x0btwo"]
        )
    )
    docs_df = make_documents(spark, [*texts.items(), (5, texts[5]), (None, "a")])
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = reference_components(fingerprints)
    actual = [
        (doc_id, value % 2**64, root)
        for doc_id, value, root in collect_sorted_rows(simhash.near_duplicates(docs_df))
    ]
    assert actual == [
        (None, fingerprints[5], None),
        *(
            (doc_id, fingerprints[doc_id], roots[doc_id])
            for doc_id in sorted([*texts, 5])
        ),
    ]

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        *((root,) for root in sorted(set(roots.values()))),
    ]


def test_empty_input_has_no_components(spark):
    assert simhash.near_duplicates(make_documents(spark, [])).count() == 0
