import numpy as np
import pytest

from helprank.model.neighbours import UpperBoundFilter
from helprank.model.network import fold_weights
from helprank.model.pairwise import PairScores
from helprank.model.pruning import select_top_items
from helprank.model.rough import RowClusters, ApproximateScores
from helprank.model.weights import initial_tensors
from tests.faults import inject_failure
from tests.test_pruning import assert_exact, random_requests, make_similar_users


def make_neighbour_users(count: int) -> dict[str, np.ndarray]:
    return make_similar_users(count) | {"user_district_code": np.zeros(count, int)}


@pytest.mark.parametrize(
    "hidden_units", [(16, 8, 4), (16, 16, 8), (9, 9, 9, 9), (5,), (3, 1)]
)
@pytest.mark.parametrize("user_count", [1, 2, 40, 300])
def test_filter_keeps_item_exactly_at_one_user_threshold(
    model, hidden_units, user_count
):
    rng = np.random.default_rng(0)
    base_tensors = initial_tensors(model.spec, hidden_units, seed=0)
    network = fold_weights(
        model.spec,
        {
            name: tensor + rng.uniform(-0.3, 0.3, tensor.shape)
            for name, tensor in base_tensors.items()
        },
    )
    tile = PairScores(
        network,
        model.spec,
        make_neighbour_users(user_count),
        random_requests(model.spec, 150),
    )
    approx_scores = ApproximateScores(tile)
    exact_scores = np.array(list(tile.rows()))
    users = np.arange(user_count)
    for item in np.arange(150)[:, None]:
        thresholds = exact_scores[:, item[0]] + (
            users != item % user_count
        ) * rng.uniform(0, 3, user_count)
        partial_sums = approx_scores.item_first(item), approx_scores.wide(
            tile.kinds_of(0), item
        )
        assert (
            UpperBoundFilter(approx_scores, users, thresholds)
            .reach(*partial_sums)
            .all()
        )
        assert (
            user_count > 1
            or not UpperBoundFilter(
                approx_scores, users, thresholds + 20 * approx_scores.errors
            )
            .reach(*partial_sums)
            .any()
        )


def test_most_requests_are_pruned_at_neighbourhood_level(model, monkeypatch):
    tile = PairScores(
        model.network,
        model.spec,
        make_neighbour_users(2000),
        random_requests(model.spec, 60_000),
    )
    forward_passes = inject_failure(
        monkeypatch, ApproximateScores, "_deep", on_calls=[]
    )
    select_top_items(tile, np.full(2000, 20), 2.0)
    cluster_count = len(RowClusters(model.network, tile.queries).leaders)
    assert (
        sum(scores.size for *_, scores in forward_passes)
        < 0.25 * cluster_count * 60_000
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("min_score", [-np.inf, 9.0, 1e300])
def test_neighbourhood_pruning_is_exact_with_ties_and_extreme_values(model, min_score):
    users = make_neighbour_users(400) | {"gender_code": np.arange(400) % 2}
    users["age"][::90] = 2**62, 10**9, 10**5, -(10**5), 1000
    requests = {
        name: np.resize(values, 16_000)
        for name, values in random_requests(model.spec, 14_000).items()
    }
    requests["price"][:6] = 1e308, -1e308, 1e150, -1e20, 1e20, 1e6
    assert_exact(PairScores(model.network, model.spec, users, requests), min_score)
