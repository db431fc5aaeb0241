import numpy as np

from helprank.model.pairwise import PairScores, best
from helprank.model.pruning import best_items
from helprank.model.screening import estimates
from helprank.operators.tiles import TileSize
from tests.test_pruning import assert_exact, random_requests, similar_users
from tests.test_screening import exactly_scored


def test_pages_of_few_and_unlike_users_need_few_true_scores(model, monkeypatch):
    users = similar_users(100) | {"user_district_code": np.arange(100) % 18}
    tile = PairScores(
        model.network, model.spec, users, random_requests(model.spec, 20_000)
    )
    expected = [best(row, 20, 2.0) for row in tile.rows()]
    scored = exactly_scored(monkeypatch)
    np.testing.assert_equal(best_items(tile, np.full(100, 20), 2.0), expected)
    assert sum(scored) < 0.02 * 100 * 20_000


def test_pages_stay_exact_where_single_precision_is_too_coarse(model):
    requests = random_requests(model.spec, 12_000)
    requests["price"] += 1e8
    tile = PairScores(model.network, model.spec, similar_users(300), requests)
    assert estimates(tile) is None
    assert_exact(tile, -np.inf)


def test_ceilings_alone_give_exact_pages(model, monkeypatch):
    monkeypatch.setattr("helprank.model.rough._COARSEST_ERROR", 0)
    tile = PairScores(
        model.network,
        model.spec,
        similar_users(600),
        random_requests(model.spec, 12_000),
    )
    for min_score in (2.0, 7.0):
        assert_exact(tile, min_score)


def test_a_narrow_network_takes_half_a_million_requests_into_one_tile(model):
    assert TileSize.for_network(model.network) == TileSize(
        queries=65_536, items=524_288
    )
