import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helprank.defaults import FULL_SIZE_MODEL
from helprank.model.pairwise import PairScores
from helprank.model.spec import AGE_CATEGORY, GENDER_DISTRICT, Cross
from helprank.model.weights import initial_tensors
from helprank.model.wide_deep import WideDeepModel
from helprank.operators import calls, page_metrics, shortlists
from helprank.operators.features import with_crosses
from helprank.operators.ranking import Ranker
from helprank.operators.tiles import TileSize
from helprank.plans import serving, sql
from helprank.plans.datasets import Datasets
from helprank.plans.live_pages import LivePages
from helprank.plans.releases import deploy_model
from helprank.schemas import PAIR_KEYS, REQUEST_ID, USER_ID
from helprank.session import pin
from tests.compare import collect_sorted_rows, run_sql
from tests.faults import inject_failure

TINY_TILES = TileSize(queries=15, items=20)
CALLS_SCHEMA = "call_id long, user_id long, page_start long, page_end long"


@pytest.fixture(scope="module")
def candidates(spark, awkward, model):
    return [pin(df) for df in Datasets(spark, awkward).candidates(model.spec)]


@pytest.fixture(scope="module", params=["medium", "awkward"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def all_scores(source_dir):
    return run_sql(sql.load_statement("scored_candidates"), source_dir).to_pandas()


def brute_force_pages(users, requests, model, min_score=2.0) -> pd.DataFrame:
    scores_pdf = (
        model.score(with_crosses(users.crossJoin(requests), model.spec))
        .select(*PAIR_KEYS, "score")
        .toPandas()
    )
    return first_pages(scores_pdf[scores_pdf.score >= min_score])


def first_pages(scores_pdf: pd.DataFrame) -> pd.DataFrame:
    pages = (
        scores_pdf.sort_values(
            [USER_ID, "score", REQUEST_ID], ascending=[True, False, True]
        )
        .groupby(USER_ID)
        .head(20)
    )
    return pages.assign(position=pages.groupby(USER_ID).cumcount())[
        [USER_ID, "position", REQUEST_ID, "score"]
    ]


def assert_same_pages(actual_df, expected_pdf: pd.DataFrame) -> None:
    assert len(expected_pdf) > 0
    actual_pdf = (
        actual_df.select(*expected_pdf.columns)
        .toPandas()
        .sort_values([USER_ID, "position"], ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        actual_pdf, expected_pdf.reset_index(drop=True), check_dtype=False, rtol=1e-9
    )


@pytest.mark.parametrize(
    "tile_size", [TINY_TILES, None], ids=["many tiles", "one tile"]
)
def test_pagination_follows_python_slice_semantics(
    spark, awkward, candidates, model, tile_size
):
    users, requests = candidates
    rankings_pdf = (
        run_sql(sql.load_statement("user_rankings"), awkward)
        .to_pandas()
        .sort_values("position")
    )
    ranking_lengths = rankings_pdf[USER_ID].value_counts()
    for user_id in map(int, (ranking_lengths.idxmax(), ranking_lengths.idxmin())):
        ranking = (
            rankings_pdf[rankings_pdf[USER_ID] == user_id][REQUEST_ID]
            .astype(str)
            .tolist()
        )
        edge_offsets = [
            0,
            1,
            5,
            len(ranking) - 1,
            len(ranking),
            len(ranking) + 1,
            2**63 - 1,
        ]
        edge_bounds = list(
            itertools.product(
                edge_offsets + [-offset for offset in edge_offsets], repeat=2
            )
        )
        for page_bounds in (edge_bounds, [(2, 9), (-7, -2), (-3, len(ranking) - 1)]):
            call_log = [
                (call_id, user_id, *bounds)
                for call_id, bounds in enumerate(page_bounds)
            ]
            call_log = spark.createDataFrame(call_log, CALLS_SCHEMA)
            prepared_calls = calls.prepare_stored_user_calls(
                call_log, users, model.spec
            )
            responses = calls.answer_calls(
                prepared_calls, requests, Ranker(model, tile_size=tile_size)
            )
            assert [page for *_, page in collect_sorted_rows(responses)] == [
                ranking[start:end] for start, end in page_bounds
            ]


def test_score_threshold_is_inclusive_and_ties_break_by_lowest_id(candidates, model):
    users, requests = candidates
    zero_tensors = {
        name: np.zeros_like(model.tensors[name])
        for name in ("wide", "kernel_4", "bias_4")
    }
    constant_model = WideDeepModel(
        model.spec, model.tensors | zero_tensors | {"wide_bias": np.array([[2.0]])}
    )
    ranker = Ranker(constant_model, tile_size=TINY_TILES)
    request_ids = [
        request_id for (request_id,) in collect_sorted_rows(requests.select(REQUEST_ID))
    ]
    pages = (
        ranker.first_pages(users, requests).select("position", REQUEST_ID).distinct()
    )
    assert collect_sorted_rows(pages) == list(enumerate(request_ids[:20]))
    counts = (
        page_metrics.count_eligible_requests(users, requests, ranker)
        .select("eligible_count", "best_score")
        .distinct()
    )
    assert collect_sorted_rows(counts) == [(len(request_ids), 2.0)]


def test_nearly_equal_scores_are_ordered_exactly(spark, candidates, model):
    users, requests = candidates
    similar_requests = (
        spark.range(300)
        .withColumnRenamed("id", REQUEST_ID)
        .crossJoin(requests.drop(REQUEST_ID).limit(1))
    )
    similar_requests = pin(
        similar_requests.withColumn(
            "price", F.expr(f"100 + pmod(hash({REQUEST_ID}), 1000) * 1e-6")
        )
    )
    assert_same_pages(
        Ranker(model).first_pages(users, similar_requests),
        brute_force_pages(users, similar_requests, model),
    )


def test_ranking_with_extreme_values_matches_brute_force(candidates, model):
    users = candidates[0].withColumn(
        "age", F.expr(f"if({USER_ID} % 4 = 1, 9000000000000000000, age)")
    )
    requests = candidates[1].withColumn(
        "price", F.expr(f"if({REQUEST_ID} % 9 = 1, price * -1e200, price)")
    )
    assert_same_pages(
        Ranker(model).first_pages(users, requests),
        brute_force_pages(users, requests, model),
    )


def test_ranking_with_full_size_model_matches_brute_force(spark, small):
    datasets = Datasets(spark, small)
    model = datasets.model(FULL_SIZE_MODEL)
    users, requests = map(pin, datasets.candidates(model.spec))
    assert_same_pages(
        Ranker(model).first_pages(users, requests),
        brute_force_pages(users, requests, model),
    )


def test_ranking_with_arbitrary_feature_crosses_matches_brute_force(
    spark, awkward, model
):
    one_sided_crosses = Cross("of_users", ("gender", "age"), 9), Cross(
        "of_requests", ("title", "category"), 9
    )
    spec = model.spec.with_crosses(AGE_CATEGORY, GENDER_DISTRICT, *one_sided_crosses)
    wide_weights = np.random.default_rng(0).integers(-8, 16, (1, spec.slot_count)) / 16
    crossed_model = WideDeepModel(
        spec, initial_tensors(spec, (6, 5), seed=0) | {"wide": wide_weights}
    )
    users, requests = map(pin, Datasets(spark, awkward).candidates(spec))
    assert_same_pages(
        Ranker(crossed_model).first_pages(users, requests),
        brute_force_pages(users, requests, crossed_model),
    )
    wide_pages = shortlists.compute_wide_pages(users, requests, crossed_model)
    assert_same_pages(
        wide_pages, brute_force_pages(users, requests, crossed_model.wide_only())
    )


def test_approximate_pages_have_exact_scores_and_high_recall(
    spark, source_dir, model, all_scores, root, release_of
):
    release_of(source_dir)
    exact_pages = first_pages(all_scores[all_scores.score >= 2.0])
    score_cutoffs = exact_pages.groupby(USER_ID).score.min() - 1e-9
    coarse_pages = shortlists.approximate_pages(
        *Datasets(spark, source_dir).candidates(model.spec), model, scouts=4
    )
    for pages, min_recall in (
        (serving.approx_recommend_all_users(spark, root), 0.99),
        (coarse_pages, 0.9),
    ):
        retrieved_pdf = (
            pages.select(*PAIR_KEYS)
            .toPandas()
            .merge(all_scores, on=PAIR_KEYS, validate="1:1")
        )
        assert_same_pages(pages, first_pages(retrieved_pdf[retrieved_pdf.score >= 2.0]))
        assert (
            retrieved_pdf.score >= retrieved_pdf[USER_ID].map(score_cutoffs)
        ).sum() >= min_recall * len(exact_pages)


@pytest.mark.parametrize(("reserve", "ranks_again"), [(3, True), (40, False)])
def test_taken_requests_are_permanently_removed_from_pages(
    spark, awkward, release_of, monkeypatch, reserve, ranks_again
):
    rankings_pdf = run_sql(sql.load_statement("user_rankings"), awkward).to_pandas()
    initial_pages = first_pages(rankings_pdf)
    ids_by_exposure = initial_pages[REQUEST_ID].value_counts().index.tolist()
    page_table = LivePages(release_of(awkward), reserve)
    page_table.load()
    ranking_calls = inject_failure(monkeypatch, Ranker, "top", on_calls=[])

    def mark_taken(ids):
        page_table.remove_taken(
            spark.createDataFrame(
                [(request_id,) for request_id in [*ids, *ids, None]],
                f"{REQUEST_ID} long",
            )
        )

    rare_ids = ids_by_exposure[-3:]
    common_ids = ids_by_exposure[:10]
    expected = first_pages(rankings_pdf[~rankings_pdf[REQUEST_ID].isin(rare_ids)])
    expected = expected.merge(
        initial_pages[[*PAIR_KEYS, "position"]].rename(
            columns={"position": "previous_position"}
        ),
        "left",
        PAIR_KEYS,
    )
    for _ in range(2):
        mark_taken(rare_ids)
        assert_same_pages(page_table.read(), expected)
    assert page_table.stored.commits() == [0, 1]
    rewritten_pdf = spark.read.parquet(
        f"{page_table.stored.folder.uri}/commits/commit=1"
    ).toPandas()
    assert set(rewritten_pdf[USER_ID]) == set(
        initial_pages[initial_pages[REQUEST_ID].isin(rare_ids)][USER_ID]
    )

    mark_taken(common_ids)
    assert_same_pages(
        page_table.read(),
        first_pages(
            rankings_pdf[~rankings_pdf[REQUEST_ID].isin(rare_ids + common_ids)]
        ),
    )
    assert len(ranking_calls) == ranks_again


def test_identical_requests_are_ordered_by_id_despite_per_tile_rounding_errors(
    spark, candidates, model, monkeypatch
):
    class NoisyPairScores(PairScores):
        def rows(self, *args):
            return (
                row + np.random.default_rng().normal(0, 1e-12, len(row))
                for row in super().rows(*args)
            )

    monkeypatch.setattr("helprank.operators.ranking.PairScores", NoisyPairScores)
    users, requests = candidates
    request_copies = requests.limit(1).withColumn(
        REQUEST_ID, F.expr("explode(sequence(0L, 199L))")
    )
    request_copies = pin(
        request_copies.withColumn("price", F.expr(f"double({REQUEST_ID} % 50)"))
    )
    calls_df = spark.createDataFrame([(0, 1, 0, 20), (1, 1, 0, 999)], CALLS_SCHEMA)
    ranker = Ranker(model, min_score=-1e9, tile_size=TINY_TILES)
    for *_, page in collect_sorted_rows(
        calls.answer_calls(
            calls.prepare_stored_user_calls(calls_df, users, model.spec),
            request_copies,
            ranker,
        )
    ):
        assert (
            len(page) in (20, 200)
            and (np.diff(np.array(page, int).reshape(-1, 4)) == 50).all()
        )
