from collections.abc import Callable

import numpy as np
import pytest

from helprank.model.neighbours import UpperBoundFilter
from helprank.model.network import Network, fold_weights
from helprank.model.pairwise import PairScores
from helprank.model.pruning import select_top_items
from helprank.model.rough import RowClusters, ApproximateScores
from helprank.model.weights import initial_tensors
from tests.faults import inject_failure
from tests.test_neighbours import make_neighbour_users
from tests.test_pruning import assert_exact, random_requests


def random_network(spec, hidden_units) -> Network:
    rng = np.random.default_rng(0)
    tensors = initial_tensors(spec, hidden_units, seed=0)
    return fold_weights(
        spec,
        {
            name: tensor + rng.uniform(-0.3, 0.3, tensor.shape)
            for name, tensor in tensors.items()
        },
    )


def count_estimates(monkeypatch) -> Callable[[], int]:
    """Spy on all approximate scoring methods and return a function that counts the pairs they have scored since."""
    calls_by_method = [
        inject_failure(monkeypatch, ApproximateScores, name, on_calls=[])
        for name in ("rows", "table", "row")
    ]
    return lambda: sum(
        np.size(queries) * len(items)
        for calls in calls_by_method
        for _, queries, items, *_ in calls
    )


def test_probe_queries_prune_most_requests_without_computing_upper_bounds(
    model, monkeypatch
):
    tile = PairScores(
        model.network,
        model.spec,
        make_neighbour_users(500),
        random_requests(model.spec, 60_000),
    )
    upper_bound_calls = inject_failure(
        monkeypatch, UpperBoundFilter, "reach", on_calls=[]
    )
    assert_exact(tile)
    assert (
        sum(len(wide_scores) for *_, wide_scores in upper_bound_calls) < 0.25 * 60_000
    )


def test_probe_queries_estimate_small_fraction_of_pairs(model, monkeypatch):
    tile = PairScores(
        model.network,
        model.spec,
        make_neighbour_users(2000),
        random_requests(model.spec, 60_000),
    )
    get_estimate_count = count_estimates(monkeypatch)
    select_top_items(tile, np.full(2000, 20), 2.0)
    assert (
        get_estimate_count()
        < 0.25 * len(RowClusters(model.network, tile.queries).leaders) * 60_000
    )


def test_estimate_count_grows_sublinearly_with_user_count(model, monkeypatch):
    requests = random_requests(model.spec, 30_000)
    get_estimate_count = count_estimates(monkeypatch)
    running_totals = []
    for user_count in (60, 480):
        assert_exact(
            PairScores(
                model.network, model.spec, make_neighbour_users(user_count), requests
            )
        )
        running_totals.append(get_estimate_count())
    assert running_totals[1] - running_totals[0] < 6 * running_totals[0]


@pytest.mark.parametrize(
    "hidden_units", [(16, 8, 4), (16, 16, 8), (9, 9, 9, 9), (5,), (3, 1), (), None]
)
def test_user_scores_exceed_probe_scores_by_at_most_the_bound(model, hidden_units):
    network = random_network(model.spec, hidden_units)
    tile = PairScores(
        network,
        model.spec,
        make_neighbour_users(600),
        random_requests(model.spec, 5000),
    )
    approx_scores = ApproximateScores(tile)
    exact_scores = np.array(list(tile.rows()))
    items = np.arange(5000)
    for probe in (0, 7, 599):
        probe_scores = approx_scores.row(
            probe, items, approx_scores.wide(tile.kinds_of(probe), items)
        )
        gap_bounds = approx_scores.leads(np.arange(600), probe)
        assert (
            np.abs(probe_scores - exact_scores[probe]).max()
            <= approx_scores.errors[probe]
        )
        assert ((exact_scores - probe_scores).max(axis=1) <= gap_bounds).all()
        assert gap_bounds[probe] <= 4 * approx_scores.errors[probe]


@pytest.mark.parametrize("hidden_units", [(16, 16, 8), (9, 9, 9, 9), (5,), (), None])
def test_probe_pruning_is_exact_across_network_architectures(model, hidden_units):
    network = random_network(model.spec, hidden_units)
    assert_exact(
        PairScores(
            network,
            model.spec,
            make_neighbour_users(300),
            random_requests(model.spec, 14_000),
        ),
        -np.inf,
    )


def test_falls_back_to_upper_bounds_when_probes_prune_nothing(model, monkeypatch):
    monkeypatch.setattr(
        ApproximateScores,
        "leads",
        lambda _, queries, probe: np.full(len(queries), np.inf),
    )
    upper_bound_calls = inject_failure(
        monkeypatch, UpperBoundFilter, "reach", on_calls=[]
    )
    assert_exact(
        PairScores(
            model.network,
            model.spec,
            make_neighbour_users(300),
            random_requests(model.spec, 20_000),
        )
    )
    assert max(len(wide_scores) for *_, wide_scores in upper_bound_calls) > 10_000


def test_identical_users_and_users_without_estimates_get_exact_pages(model):
    requests = random_requests(model.spec, 14_000)
    users = {
        name: np.repeat(values, 600) for name, values in make_neighbour_users(1).items()
    }
    assert_exact(PairScores(model.network, model.spec, users, requests))
    users["age"][:200] = 2**62
    assert_exact(PairScores(model.network, model.spec, users, requests))
