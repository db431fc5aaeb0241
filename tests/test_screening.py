import numpy as np
import pytest

from helprank.model.network import Network, fold_weights
from helprank.model.pairwise import PairScores
from helprank.model.rough import RowClusters, ApproximateScores
from helprank.model.screening import iter_screened_scores
from helprank.model.weights import initial_tensors
from tests.test_pruning import random_requests, make_similar_users


def track_exact_scoring(monkeypatch) -> list[int]:
    """Return a list that records the size of each subsequent batch of pairs scored in double precision."""
    batch_sizes = []
    original_activations = Network.activations

    def activations_spy(network, first_layer):
        batch_sizes.append(first_layer.shape[1])
        return original_activations(network, first_layer)

    monkeypatch.setattr(Network, "activations", activations_spy)
    return batch_sizes


@pytest.mark.parametrize("hidden_units", [(16, 8, 4), (16, 16, 8), (5,), (), None])
def test_approximate_scores_and_clusters_stay_within_error_bounds(model, hidden_units):
    rng = np.random.default_rng(0)
    tensors = initial_tensors(model.spec, hidden_units, seed=0)
    network = fold_weights(
        model.spec,
        {
            name: tensor + rng.uniform(-0.3, 0.3, tensor.shape)
            for name, tensor in tensors.items()
        },
    )
    tile = PairScores(
        network, model.spec, make_similar_users(403), random_requests(model.spec, 1300)
    )
    approx_scores = ApproximateScores(tile)
    exact_scores = np.array(list(tile.rows()))
    for approx_row, exact_row, max_error in zip(
        approx_scores.rows(np.arange(403), np.arange(1300)),
        exact_scores,
        approx_scores.errors,
        strict=True,
    ):
        assert np.abs(approx_row - exact_row).max() <= max_error
    clusters = RowClusters(network, tile.queries)
    assert sorted(np.concatenate(list(clusters))) == list(range(403))
    for cluster, representative, radius in zip(
        clusters, clusters.leaders, clusters.reach, strict=True
    ):
        assert (
            np.abs(exact_scores[cluster] - exact_scores[representative]).max()
            <= radius + 1e-9
        )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(
    "low, high", [(2, 2), (1, 1.1), (-np.inf, -np.inf), (6, np.inf)]
)
def test_screening_retains_all_required_items(model, low, high):
    users = make_similar_users(300)
    users["age"][::50] = 2**62
    requests = {
        name: np.tile(values, 2)
        for name, values in random_requests(model.spec, 2500).items()
    }
    requests["price"][:6] = 1e308, -1e308, 1e150, -1e20, 1e20, 1e6
    tile = PairScores(model.network, model.spec, users, requests)
    weights = np.resize([1, 1, 4], 5000)
    exact_rows = list(tile.rows())
    results = list(iter_screened_scores(tile, weights, low, high, head=30, tail=7))
    assert sorted(result.query for result in results) == list(range(300))
    for query, weight_above, items, scores in results:
        row = exact_rows[query]
        excluded_items = np.setdiff1d(np.arange(5000), items)
        np.testing.assert_array_equal(scores, row[items])
        assert weight_above == weights[excluded_items] @ (row[excluded_items] > high)
        required_scores = [
            *np.sort(row)[-30:],
            *np.sort(row[row > high])[:7],
            *row[(row >= low) & (row <= high)],
        ]
        assert not np.isin(row[excluded_items], required_scores).any()


def test_counting_scores_few_pairs_in_double_precision(model, monkeypatch):
    tile = PairScores(
        model.network,
        model.spec,
        make_similar_users(300),
        random_requests(model.spec, 30_000),
    )
    batch_sizes = track_exact_scoring(monkeypatch)
    list(iter_screened_scores(tile, np.ones(30_000, int), 2.0, 2.0, head=1))
    assert sum(batch_sizes) < 0.02 * 300 * 30_000
