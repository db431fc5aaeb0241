"""Jobs that store models, publish releases and audit the release history."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.defaults import CURRENT_MODEL, RUN_TIME
from helprank.functions.stamps import format_timestamp
from helprank.operators.calls import deduplicate_calls
from helprank.operators.joins import create_empty_df, union_all
from helprank.operators.release_log import (
    ReleaseNames,
    get_accepted_releases,
    replay_release_log,
    with_current_release,
)
from helprank.plans.datasets import Datasets
from helprank.plans.extract import SnapshotNames
from helprank.schemas import USER_PROFILE_SCHEMA
from helprank.session import run_concurrently
from helprank.sources.tables import read_table
from helprank.sources.warehouse import Release, ReleaseRefused, Warehouse

CALL_LOGS = {"stored": "page_calls", "new": "new_user_calls"}


def deploy_model(
    data: Datasets,
    warehouse: Warehouse,
    version: str = CURRENT_MODEL,
    *,
    with_users: bool = True,
) -> Release:
    """Publish a model from the `model_weights` table with fresh profile snapshots.

    For a release that only serves visitors, pass `with_users=False` to write an empty user snapshot.
    """
    names = SnapshotNames.at(data.run_time, "parquet")

    def write_user_snapshot() -> None:
        users = (
            data.user_profiles
            if with_users
            else create_empty_df(data.spark, USER_PROFILE_SCHEMA)
        )
        warehouse.users.ensure(names.users, users)

    run_concurrently(
        data.spark,
        partial(import_model, data, warehouse, version),
        write_user_snapshot,
        lambda: warehouse.requests.ensure(names.requests, data.request_profiles),
    )
    return warehouse.publish_once(ReleaseNames(version, names.users, names.requests))


def import_model(data: Datasets, warehouse: Warehouse, version: str) -> None:
    """Copy a model from the `model_weights` table to the warehouse, unless an identical copy already exists."""
    if version not in warehouse.models:
        warehouse.models.save_table(version, data.weights(version))
    else:
        warehouse.models.ensure(version, data.model(version))


def submit_releases(
    warehouse: Warehouse, candidates: Iterable[ReleaseNames]
) -> DataFrame:
    """Try to publish each release in order, reporting the current release a new reader sees after each attempt."""
    reports = []
    for attempt, names in enumerate(candidates, start=1):
        try:
            warehouse.publish(names)
            accepted = True
        except ReleaseRefused:
            accepted = False
        summary = describe_release(
            Warehouse(warehouse.spark, warehouse.root.uri).current_release()
        )
        reports.append(
            summary.select(
                F.lit(attempt).alias("attempt"), F.lit(accepted).alias("accepted"), "*"
            )
        )
    return union_all(reports)


def describe_release(release: Release) -> DataFrame:
    """Return one row with a release's model version, snapshot names and snapshot control totals."""
    users = release.user_profiles.selectExpr("true AS is_user", "age")
    return users.unionByName(
        release.request_profiles.select("is_taken"), allowMissingColumns=True
    ).select(
        *(F.lit(name).alias(field) for field, name in release.names._asdict().items()),
        F.expr("count(is_user) AS user_count"),
        F.expr("coalesce(sum(age), 0) AS age_sum"),
        F.expr("count_if(NOT is_taken) AS open_requests"),
    )


def model_save_load(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Save and reload every model in the `model_weights` table, then checksum each restored tensor."""
    data = Datasets(spark, source_dir)
    warehouse = Warehouse(spark, root)
    weights = data.table("model_weights")

    def save_and_reload(version: str) -> DataFrame:
        import_model(data, warehouse, version)
        return warehouse.models.load_table(version).withColumn(
            "model_version", F.lit(version)
        )

    versions = [
        row.model_version
        for row in weights.select("model_version").distinct().collect()
    ]
    tensors = union_all(
        [
            weights.limit(0),
            *run_concurrently(
                spark, *(partial(save_and_reload, version) for version in versions)
            ),
        ]
    )
    weighted_sum = "aggregate(transform(weights, (weight, at) -> (at + 1) * weight), 0d, (total, term) -> total + term)"
    return tensors.groupBy("model_version", "tensor").agg(
        F.expr("int(count(*)) AS row_count"),
        F.expr("max(size(weights)) AS width"),
        F.expr("sum(size(filter(weights, weight -> weight != 0))) AS nonzero_count"),
        F.expr(f"sum((row_no + 1) * {weighted_sum}) AS checksum"),
    )


def release_decisions(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replay the release log, store the accepted releases, and return the outcome of each call."""
    decisions = replay_release_log(read_table(spark, source_dir, "release_calls"))
    Warehouse(spark, root).save(
        "accepted-releases",
        format_timestamp(run_time),
        get_accepted_releases(decisions),
    )
    return decisions.select("call_id", "decision", "model_version", "release_no")


def model_version_per_call(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag each stored-user or visitor call with the release that was current at call time."""
    calls = union_all(
        read_table(spark, source_dir, table).select(
            F.lit(kind).alias("call_kind"), "call_id", "called_at"
        )
        for kind, table in CALL_LOGS.items()
    )
    releases = get_accepted_releases(
        replay_release_log(read_table(spark, source_dir, "release_calls"))
    )
    return with_current_release(deduplicate_calls(calls), releases).drop("called_at")
