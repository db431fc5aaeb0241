from helprank.operators.page_metrics import count_eligible_requests
from helprank.operators.ranking import Ranker
from tests.compare import collect_sorted_rows
from tests.large_sides import forbid_exhaustive_scoring, make_large_dataset


def test_eligible_counts_are_exact_without_exhaustive_scoring(
    spark, model, monkeypatch
):
    users, requests, scores = make_large_dataset(spark, model, 600, 5000)
    forbid_exhaustive_scoring(monkeypatch)
    counts_df = count_eligible_requests(users, requests, Ranker(model)).drop(
        "page_count"
    )
    assert collect_sorted_rows(counts_df) == [
        (user_id, (row >= 2).sum(), row.max()) for user_id, row in enumerate(scores)
    ]
