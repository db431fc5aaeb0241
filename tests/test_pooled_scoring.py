import numpy as np

from helprank.model.pairwise import PairScores, best
from helprank.model.pruning import best_items
from helprank.model.rough import Families
from tests.faults import fail
from tests.test_pruning import random_requests, similar_users


def test_families_with_few_contenders_are_scored_together(model, monkeypatch):
    tile = PairScores(
        model.network, model.spec, similar_users(300), random_requests(model.spec, 5000)
    )
    expected = [best(row, 20, 2.0) for row in tile.rows()]
    batches = fail(monkeypatch, PairScores, "rows", on_calls=[])
    np.testing.assert_equal(best_items(tile, np.full(300, 20), 2.0), expected)
    assert len(batches) < len(Families(model.network, tile.queries).leaders) / 3
