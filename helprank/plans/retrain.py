"""The hourly retraining pipeline: extract, train, publish.

Each run reads the full action history, so a missed run needs no backfill and is rejected once a later
run has been published. Every stage skips work completed by a previous attempt, and publishing runs last, so
a failure leaves the previous release in place.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.defaults import RUN_TIME
from helprank.functions.stamps import instant_of, format_timestamp, stamp_time
from helprank.model.settings import FULL_SIZE, TrainingSettings
from helprank.operators.release_log import ReleaseNames
from helprank.plans.datasets import Datasets
from helprank.plans.extract import SnapshotNames, write_snapshots
from helprank.plans.serving import store_first_pages
from helprank.plans.training import train_snapshot
from helprank.sources.snapshots import NameConflictError
from helprank.sources.warehouse import Release, ReleaseRefused, Warehouse

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and delay for failed stages.

    Rejected releases, name conflicts and model divergence are not retried because they would fail again.
    """

    limit: int = 5
    delay_seconds: float = 10.0

    def run(self, stage: str, action: Callable[[], Result]) -> Result:
        for attempt in range(1, self.limit + 1):
            try:
                return action()
            except (ReleaseRefused, NameConflictError, FloatingPointError):
                raise
            except Exception:
                logger.exception(
                    "Stage %s failed; retry %d of %d follows",
                    stage,
                    attempt,
                    self.limit,
                )
                time.sleep(self.delay_seconds)
        return action()


def retrain(
    data: Datasets,
    warehouse: Warehouse,
    settings: TrainingSettings,
    retries: RetryPolicy,
) -> Release:
    """Run the pipeline for `data.run_time` and return its release, which is published exactly once."""
    version = format_timestamp(data.run_time)
    snapshot_names = SnapshotNames.at(data.run_time, "csv")
    release_names = ReleaseNames(version, snapshot_names.users, snapshot_names.requests)
    later_runs = warehouse.releases().filter(
        stamp_time(F.col("model_version")) > instant_of(version)
    )
    if not later_runs.isEmpty() and not warehouse.was_published(release_names):
        raise ReleaseRefused(f"a later run than {version} is already published")

    retries.run(
        "extract",
        lambda: write_snapshots(warehouse, snapshot_names, data, data.ratings),
    )
    retries.run(
        "train",
        lambda: train_snapshot(
            warehouse, snapshot_names.training_set, version, settings
        ),
    )
    return retries.run("publish", lambda: warehouse.publish_once(release_names))


def hourly_retrain(
    spark: SparkSession,
    source_dir: str,
    root: str,
    run_time: datetime = RUN_TIME,
    settings: TrainingSettings = FULL_SIZE,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Retrain from the source tables, publish a release, and report its row counts and test error."""
    release = retrain(
        Datasets(spark, source_dir, run_time), Warehouse(spark, root), settings, retries
    )
    details = release.model.details
    return spark.range(1).select(
        F.lit(release.names.user_snapshot).alias("user_snapshot"),
        F.lit(release.names.request_snapshot).alias("request_snapshot"),
        F.lit(release.model_version).alias("model_version"),
        F.lit(details["train_count"] + details["test_count"])
        .cast("bigint")
        .alias("pair_count"),
        release.user_profiles.agg(F.count("*")).scalar().alias("user_count"),
        release.request_profiles.agg(F.count("*")).scalar().alias("request_count"),
        F.lit(details["test_count"]).cast("bigint").alias("test_count"),
        F.lit(details["test_mae"]).cast("double").alias("test_mae"),
        F.lit(details["baseline_mae"]).cast("double").alias("baseline_mae"),
    )


def retrain_and_recommend(
    spark: SparkSession,
    source_dir: str,
    root: str,
    run_time: datetime = RUN_TIME,
    settings: TrainingSettings = FULL_SIZE,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Retrain from the source tables, publish a release, and store each user's first page for that release."""
    return store_first_pages(
        retrain(
            Datasets(spark, source_dir, run_time),
            Warehouse(spark, root),
            settings,
            retries,
        )
    )
