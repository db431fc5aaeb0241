"""Synthetic user and request features at a scale that makes ranking use approximate scores."""

import numpy as np
import pandas as pd

from helprank.model.pairwise import PairScores
from helprank.schemas import REQUEST_ID, USER_ID
from tests.test_pruning import random_requests, make_similar_users


def make_large_dataset(spark, model, user_count: int, request_count: int) -> tuple:
    """Return users and requests with IDs from 0, and all pairwise scores. One in ten requests is duplicated."""
    unique_requests = random_requests(model.spec, request_count * 10 // 11)
    requests = {
        name: np.resize(values, request_count)
        for name, values in unique_requests.items()
    }
    features = {USER_ID: make_similar_users(user_count), REQUEST_ID: requests}
    scores = np.array(
        list(PairScores(model.network, model.spec, *features.values()).rows())
    )
    return (
        *(
            spark.createDataFrame(pd.DataFrame(features[key]).reset_index(names=key))
            for key in features
        ),
        scores,
    )


def forbid_exhaustive_scoring(monkeypatch) -> None:
    """Make a task fail if it scores more than a third of its items for one query in double precision."""

    class GuardedPairScores(PairScores):
        def rows(self, queries=None, items=None):
            if items is None or len(items) > self.item_count / 3:
                raise AssertionError("scored in full")
            return super().rows(queries, items)

    monkeypatch.setattr("helprank.operators.ranking.PairScores", GuardedPairScores)
