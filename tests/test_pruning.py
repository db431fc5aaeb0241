import itertools

import numpy as np
import pandas as pd
import pytest

from helprank.model import pruning
from helprank.model.network import Network, fold_weights
from helprank.model.pairwise import PairScores, select_top_k
from helprank.model.weights import initial_tensors
from helprank.operators.calls import answer_calls, prepare_stored_user_calls
from helprank.operators.ranking import Ranker
from helprank.operators.tiles import TileSize
from helprank.schemas import REQUEST_ID, USER_ID
from tests.compare import collect_sorted_rows


def make_similar_users(count: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "age": rng.integers(30, 40, count),
        "user_district_code": rng.integers(-1, 2, count),
        "gender_code": np.zeros(count, int),
        "user_interest_code": rng.integers(-1, 200, count),
        "age_code": np.full(count, 3),
        "user_district_blank": np.zeros(count, bool),
    }


def random_requests(spec, count: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(2)
    codes = {
        feature.column: rng.integers(-1, feature.size, count)
        for feature in spec.categoricals_of(REQUEST_ID)
    }
    return {
        "price": rng.uniform(0, 900, count),
        **codes,
        "help_request_district_blank": np.zeros(count, bool),
    }


def assert_exact(tile: PairScores, min_score: float = 2.0) -> None:
    k_values = np.resize([20, 20, 1, 60], tile.query_count)
    expected = [
        select_top_k(row, k, min_score) for row, k in zip(tile.rows(), k_values)
    ]
    np.testing.assert_equal(
        pruning.select_top_items(tile, k_values, min_score), expected
    )


@pytest.mark.parametrize("hidden_units", [(16, 8, 4), (5,), (9, 9, 9, 9), ()])
@pytest.mark.parametrize("spread", [0, 0.1, 10, 1e12])
def test_deep_upper_bound_is_never_below_exact_score(model, hidden_units, spread):
    rng = np.random.default_rng(0)
    tensors = initial_tensors(model.spec, hidden_units, seed=0)
    tensors |= {
        name: rng.standard_normal(tensors[name].shape)
        for name in tensors
        if name.startswith("bias_")
    }
    network = fold_weights(model.spec, tensors)
    queries, items = (
        rng.standard_normal((len(network.bias), count)) for count in (30, 200)
    )
    queries *= spread
    scores = np.array(
        [network.activations(items + query[:, None])[-1][0] for query in queries.T]
    )
    slack = pruning.deep_upper_bound(network, queries, items) - scores
    assert slack.min() >= 0
    assert (
        spread > 0 or slack.max() < 1e-5
    ), "for equal queries the ceiling is the score itself"


def test_pruning_skips_scoring_most_pairs(model, monkeypatch):
    tile = PairScores(
        model.network,
        model.spec,
        make_similar_users(2000),
        random_requests(model.spec, 30_000),
    )
    batch_sizes = []
    original_activations = Network.activations

    def activations_spy(network, first_layer):
        batch_sizes.append(first_layer.shape[1])
        return original_activations(network, first_layer)

    monkeypatch.setattr(Network, "activations", activations_spy)
    pruning.select_top_items(tile, np.full(tile.query_count, 20), 2.0)
    assert sum(batch_sizes) < 0.15 * tile.query_count * tile.item_count


def test_items_pruned_for_group_are_not_rechecked_for_subgroups(model, monkeypatch):
    tile = PairScores(
        model.network,
        model.spec,
        make_similar_users(2000),
        random_requests(model.spec, 30_000),
    )
    candidate_counts = []
    original_evenly_spaced = pruning._evenly_spaced

    def evenly_spaced_spy(count, sample_size):
        candidate_counts.append(count)
        return original_evenly_spaced(count, sample_size)

    lower_bounds = pruning._score_lower_bounds(tile, np.full(tile.query_count, 20), 2.0)
    monkeypatch.setattr(pruning, "_evenly_spaced", evenly_spaced_spy)
    groups = [group for group, _ in pruning._iter_pruned_groups(tile, lower_bounds)]
    assert sorted(np.concatenate(groups)) == list(range(tile.query_count))
    assert np.median(candidate_counts) < tile.item_count / 2


@pytest.mark.parametrize("min_score", [-np.inf, 2.0, 7.0, 100.0])
def test_pruning_matches_brute_force(model, min_score):
    requests = random_requests(model.spec, pruning.MIN_ITEMS)
    assert_exact(
        PairScores(model.network, model.spec, make_similar_users(600), requests),
        min_score,
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_pruning_handles_ties_and_extreme_values(model):
    users = make_similar_users(300)
    users["age"][::50] = 2**62
    requests = {
        name: np.tile(values, 7)
        for name, values in random_requests(model.spec, 2000).items()
    }
    requests["price"][:5] = 1e308, -1e308, 1e150, -1e20, 1e20
    assert_exact(PairScores(model.network, model.spec, users, requests))


def test_dissimilar_queries_fall_back_to_full_scoring(model):
    users = make_similar_users(pruning.MIN_ITEMS)
    assert_exact(
        PairScores(model.network, model.spec, random_requests(model.spec, 200), users)
    )


def test_pruned_tiles_merge_into_exact_pages_and_responses(spark, model):
    features_by_key = {
        USER_ID: make_similar_users(700),
        REQUEST_ID: random_requests(model.spec, 26_000),
    }
    tile = PairScores(model.network, model.spec, *features_by_key.values())
    rankings = [select_top_k(row, tile.item_count, 2.0)[0] for row in tile.rows()]
    users, requests = (
        spark.createDataFrame(pd.DataFrame(features_by_key[key]).reset_index(names=key))
        for key in features_by_key
    )
    ranker = Ranker(model, tile_size=TileSize(queries=400, items=14_000))

    pages = ranker.first_pages(users, requests).drop("score")
    assert collect_sorted_rows(pages) == [
        (user_id, *entry)
        for user_id, ids in enumerate(rankings)
        for entry in enumerate(ids[:20])
    ]

    page_bounds = itertools.cycle([(0, 20), (0, 5), (20, 40), (0, 10), (-5, -1)])
    call_rows = [
        (user_id, user_id, start, end)
        for user_id, (start, end) in zip(range(700), page_bounds)
    ]
    calls_df = spark.createDataFrame(
        call_rows, "call_id long, user_id long, page_start long, page_end long"
    )
    responses = collect_sorted_rows(
        answer_calls(
            prepare_stored_user_calls(calls_df, users, model.spec), requests, ranker
        )
    )
    for (*_, page), (_, user_id, start, end) in zip(responses, call_rows, strict=True):
        assert page == list(map(str, rankings[user_id][start:end]))
