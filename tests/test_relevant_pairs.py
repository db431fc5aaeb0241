from helprank.operators.page_metrics import compute_retrieval_metrics
from helprank.operators.ranking import Ranker
from tests.compare import collect_sorted_rows
from tests.large_sides import make_large_dataset


def test_retrieval_metrics_deduplicate_relevant_pairs(spark, model):
    users, requests, scores = make_large_dataset(spark, model, 2, 33)
    pairs = [(0, int(scores[0].argmax())), (0, 999), (1, 999), (None, 0), (1, None)]
    relevant_df = spark.createDataFrame(3 * pairs, "user_id long, help_request_id long")
    assert collect_sorted_rows(
        compute_retrieval_metrics(
            relevant_df, users, requests, Ranker(model, min_score=-1e9)
        )
    ) == [(0, 1, 1, 1.0, 1.0)]
