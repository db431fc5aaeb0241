"""Jobs that score the training pairs with a saved model and compute evaluation metrics."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.defaults import (
    ACTION_RATINGS,
    CURRENT_MODEL,
    FULL_SIZE_MODEL,
    MIN_SCORE,
    PREVIOUS_MODEL,
    RUN_TIME,
)
from helprank.functions.stamps import format_timestamp
from helprank.model.settings import FULL_SIZE, EarlyStopping
from helprank.model.spec import shared_spec
from helprank.operators import metrics, training_logs
from helprank.operators.features import ablate_input
from helprank.operators.joins import create_literal_df, union_all
from helprank.plans.datasets import Datasets
from helprank.schemas import PAIR_KEYS
from helprank.session import run_concurrently
from helprank.sources.tables import read_table
from helprank.sources.warehouse import Warehouse


def score_pairs(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Return the wide score, the deep score and their sum for every training pair."""
    scored_df = Datasets(spark, source_dir, run_time).scored_pairs(version)
    return scored_df.select(*PAIR_KEYS, "label", "wide_score", "deep_score", "score")


def score_pairs_full_size(
    spark: SparkSession, source_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score every training pair with the full-size network of 1024, 512 and 256 units."""
    return score_pairs(spark, source_dir, run_time, FULL_SIZE_MODEL).select(
        *PAIR_KEYS, "score"
    )


def evaluate_models(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    versions: Sequence[str] = (PREVIOUS_MODEL, CURRENT_MODEL),
) -> DataFrame:
    """Compute MAE, MSE and AUC of several models over all training pairs.

    Models with the same feature encoding are scored in a single pass.
    """
    datasets = Datasets(spark, source_dir, run_time)
    models_by_encoding = defaultdict(dict)
    for version, model in zip(
        versions,
        run_concurrently(
            spark, *(partial(datasets.model, version) for version in versions)
        ),
    ):
        models_by_encoding[model.spec.encoding][version] = model
    scored_df = union_all(
        datasets.encoded_pairs(shared_spec([model.spec for model in models.values()]))
        .select(
            "label",
            *(model.score_column().alias(version) for version, model in models.items()),
        )
        .unpivot("label", None, "model_version", "score")
        for models in models_by_encoding.values()
    )
    error_metrics = metrics.compute_error_metrics(scored_df, "model_version")
    return (
        create_literal_df(spark, model_version=versions)
        .join(error_metrics, "model_version", "left")
        .fillna({"pair_count": 0})
    )


def threshold_sweep(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    version: str = CURRENT_MODEL,
    positive_from: float = ACTION_RATINGS["like"],
) -> DataFrame:
    """Compute precision and ROC points at thresholds across the rating scale to validate the serving threshold."""
    return metrics.sweep_thresholds(
        Datasets(spark, source_dir, run_time).scored_pairs(version), positive_from
    )


def evaluate_by_segment(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    version: str = CURRENT_MODEL,
    features: Sequence[str] = (
        "user_district",
        "gender",
        "age",
        "help_request_district",
    ),
) -> DataFrame:
    """Compute model error by district, gender and age range to identify underperforming segments."""
    return metrics.compute_segment_errors(
        Datasets(spark, source_dir, run_time).scored_pairs(version), list(features)
    )


def score_calibration(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Compare predicted and observed ratings for each bin of the rating scale."""
    return metrics.compute_calibration(
        Datasets(spark, source_dir, run_time).scored_pairs(version)
    )


def input_ablation(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Measure each input's importance by rescoring all pairs with that input treated as missing."""
    datasets = Datasets(spark, source_dir, run_time)
    model = datasets.model(version)
    ablated_scores = [
        model.score_column(ablate_input(field, model.spec)).alias(field.name)
        for field in model.spec.inputs
    ]
    return (
        datasets.encoded_pairs(model.spec)
        .select("label", model.score_column().alias("ordinary"), *ablated_scores)
        .unpivot(["label", "ordinary"], None, "input_name", "score")
        .groupBy("input_name")
        .agg(
            metrics.mae().alias("mae"),
            F.expr("avg(abs(score - ordinary)) AS mean_shift"),
            F.expr(
                f"count_if((score >= {MIN_SCORE}) != (ordinary >= {MIN_SCORE})) AS flipped_count"
            ),
        )
        .join(
            create_literal_df(
                spark, input_name=[field.name for field in model.spec.inputs]
            ),
            "input_name",
            "right",
        )
        .fillna({"flipped_count": 0})
    )


def early_stop_epochs(
    spark: SparkSession, source_dir: str, rule: EarlyStopping = FULL_SIZE.stopping
) -> DataFrame:
    """Apply the early stopping rule to find the stopping epoch and best epoch of each logged run."""
    return training_logs.find_early_stops(
        read_table(spark, source_dir, "training_history"), rule
    )


def loss_curves(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Save the training and validation loss of each logged run, downsampled to every tenth epoch."""
    curves = training_logs.downsample_loss_curves(
        read_table(spark, source_dir, "training_history")
    )
    return Warehouse(spark, root).save(
        "loss-curves", format_timestamp(run_time), curves
    )
