import numpy as np
import pytest

from helprank.plans import diagnostics, sql
from tests.compare import run_sql


@pytest.fixture(scope="module", params=["medium", "awkward", "empty"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def pairs(source_dir):
    return run_sql(sql.load_statement("training_set"), source_dir).to_pandas()


def test_approx_cardinality_is_within_tolerance(spark, source_dir, pairs):
    estimates = diagnostics.approx_input_cardinality(spark, source_dir).collect()
    bucket_counts = {
        "title": 300,
        "user_interest": 200,
        "category": 200,
        "description": 400,
    }
    assert dict(row[:2] for row in estimates) == bucket_counts
    for name, _, pair_count, distinct_estimate in estimates:
        texts = [text for text in pairs[name].dropna() if text]
        assert pair_count == len(texts)
        assert distinct_estimate == pytest.approx(len(set(texts)), rel=0.03)


def test_approx_deciles_are_observed_values_within_rank_tolerance(
    spark, source_dir, pairs
):
    boundaries = diagnostics.approx_bucket_boundaries(spark, source_dir).collect()
    assert len(boundaries) == (18 if len(pairs) else 0)
    for name, decile, value_count, boundary in boundaries:
        values = pairs[name][np.isfinite(pairs[name])]
        assert value_count == len(values) and (values == boundary).any()
        assert (
            (values < boundary).mean() - 0.005
            <= decile / 10
            <= (values <= boundary).mean() + 0.005
        )
