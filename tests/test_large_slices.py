import itertools

import pytest

from helprank.model.pairwise import select_top_k
from helprank.operators.calls import answer_calls, prepare_stored_user_calls
from helprank.operators.ranking import Ranker
from helprank.operators.tiles import TileSize
from tests.compare import collect_sorted_rows
from tests.large_sides import forbid_exhaustive_scoring, make_large_dataset

EDGE_SLICES = [(300, 320), (-5, -1), (-10, 2**40), (-200, -190)]
MIDDLE_SLICES = [(0, -1), (-3000, 2000), (500, 2**40), (-(2**40), 5), (8000, 8020)]


@pytest.mark.parametrize("items_per_tile", [5000, 10_000])
@pytest.mark.parametrize("bounds", [EDGE_SLICES, EDGE_SLICES + MIDDLE_SLICES])
def test_deep_pagination_is_exact_and_edge_slices_avoid_exhaustive_scoring(
    spark, model, monkeypatch, items_per_tile, bounds
):
    users, requests, scores = make_large_dataset(spark, model, 61, 9000)
    if bounds == EDGE_SLICES:
        forbid_exhaustive_scoring(monkeypatch)
    calls = [
        (call_id, call_id % 61, *page_bounds)
        for call_id, page_bounds in zip(range(100), itertools.cycle(bounds))
    ]
    calls_df = spark.createDataFrame(
        calls, "call_id long, user_id long, page_start long, page_end long"
    )
    ranker = Ranker(model, tile_size=TileSize(queries=1000, items=items_per_tile))
    responses = collect_sorted_rows(
        answer_calls(
            prepare_stored_user_calls(calls_df, users, model.spec), requests, ranker
        )
    )
    for (*_, page), (_, user_id, start, end) in zip(responses, calls, strict=True):
        assert page == list(
            map(str, select_top_k(scores[user_id], 9000, 2.0)[0][start:end])
        )
