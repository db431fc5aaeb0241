from dataclasses import replace

import pytest
from helprank.operators.release_log import ReleaseNames
from helprank.plans import releases, retrain, serving, sql
from helprank.plans.datasets import Datasets
from helprank.sources.snapshots import NameConflictError
from helprank.sources.warehouse import NothingPublished
from tests.compare import collect_sorted_rows
from tests.test_ranking import first_pages

NO_RETRIES = retrain.RetryPolicy(limit=0)
FIRST = ReleaseNames("m1", "u1", "r1")
SECOND = ReleaseNames("m2", "u2", "r2")


@pytest.fixture
def stocked(spark, small, warehouse, model):
    datasets = Datasets(spark, small)
    for user_count, names in enumerate((FIRST, SECOND), start=1):
        warehouse.models.save(names.model_version, model)
        warehouse.users.write(
            names.user_snapshot, datasets.user_profiles.limit(user_count)
        )
        warehouse.requests.write(
            names.request_snapshot, datasets.request_profiles.limit(0)
        )
    return warehouse


@pytest.mark.parametrize(
    "job", [serving.recommend_stored_users, serving.recommend_new_users]
)
def test_serving_calls_requires_published_release(spark, small, root, job):
    with pytest.raises(NothingPublished, match="no model is published"):
        job(spark, small, root)


@pytest.mark.parametrize(
    "job",
    [
        serving.recommend_all_users,
        serving.approx_recommend_all_users,
        serving.cold_start_pages,
    ],
)
def test_storing_pages_requires_published_release(spark, root, job):
    with pytest.raises(NothingPublished, match="no model is published"):
        job(spark, root)


def test_different_call_log_with_same_timestamp_raises_name_conflict(
    spark, small, awkward, root
):
    first_run, second_run = (
        collect_sorted_rows(serving.validate_new_user_calls(spark, small, root))
        for _ in range(2)
    )
    assert first_run == second_run
    with pytest.raises(NameConflictError):
        serving.validate_new_user_calls(spark, awkward, root)


def test_release_must_change_all_artifact_names_but_allows_rollback(stocked):
    attempts = [FIRST, SECOND, SECOND, FIRST._replace(request_snapshot="r2"), FIRST]
    report = releases.submit_releases(stocked, attempts).select(
        "attempt", "accepted", "model_version", "user_count"
    )
    assert collect_sorted_rows(report) == [
        (1, True, "m1", 1),
        (2, True, "m2", 2),
        (3, False, "m2", 2),
        (4, False, "m2", 2),
        (5, True, "m1", 1),
    ]
    assert collect_sorted_rows(stocked.releases()) == [
        (1, *FIRST),
        (2, *SECOND),
        (3, *FIRST),
    ]
    stocked.publish_once(SECOND)
    assert (
        stocked.current_release().names == FIRST
    ), "rerunning an old job must not undo a rollback"


def test_publish_rejects_missing_artifacts(stocked):
    stocked.publish(FIRST)
    for field in ReleaseNames._fields:
        with pytest.raises(FileNotFoundError, match="absent"):
            stocked.publish(SECOND._replace(**{field: "absent"}))
    assert stocked.current_release().names == FIRST


@pytest.mark.parametrize(("failures", "succeeds"), [(5, True), (6, False)])
def test_stage_is_retried_up_to_five_times(failures, succeeds):
    attempts = []

    def run_flaky_stage():
        attempts.append(None)
        if len(attempts) <= failures:
            raise InterruptedError
        return True

    try:
        outcome = retrain.RetryPolicy(delay_seconds=0).run("flaky", run_flaky_stage)
    except InterruptedError:
        outcome = False
    assert (outcome, len(attempts)) == (succeeds, 6)
