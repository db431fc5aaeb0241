import numpy as np

from helprank.operators.ranking import Ranker
from helprank.operators.tiles import Tiling
from tests.compare import collect_sorted_rows
from tests.faults import inject_failure
from tests.large_sides import make_large_dataset


def test_profiles_sharing_upper_bounds_are_sorted_into_same_tile(
    spark, model, monkeypatch
):
    users, requests, scores = make_large_dataset(spark, model, 60, 4000)
    tiling_calls = inject_failure(monkeypatch, Tiling, "apply", on_calls=[])
    pages = (
        Ranker(model, min_score=-np.inf)
        .first_pages(users, requests, size=1)
        .drop("score")
    )
    assert collect_sorted_rows(pages) == [
        (user_id, 0, row.argmax()) for user_id, row in enumerate(scores)
    ]
    *_, query_order, _ = tiling_calls[0]
    assert (
        query_order[0] == "user_district_code"
        and query_order[-1] == "user_interest_code"
    )
