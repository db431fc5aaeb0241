"""Evaluation metrics for pairs with a `label` and a `score`.

Each metric first aggregates the pairs into a fixed number of groups, so window functions run only over those groups.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helprank.defaults import ACTION_RATINGS
from helprank.functions.values import count_thresholds_below

# AUC is computed from 200 fixed thresholds between 0 and 1, which divide the scores into 199 bins.
AUC_LEVELS = 199


def mae(score_col: str = "score") -> Column:
    return F.expr(f"avg(abs({score_col} - label))")


def mse(score_col: str = "score") -> Column:
    return F.expr(f"avg(({score_col} - label) * ({score_col} - label))")


def compute_error_metrics(
    scored: DataFrame, by: str, max_score: float = 1.0, is_positive: str = "label != 0"
) -> DataFrame:
    """Compute `pair_count`, `mae`, `mse` and `auc` for each value of the `by` column.

    AUC is the probability that a positive pair falls in a higher score bin than a negative one; ties count as half.
    Its thresholds range from 0 to `max_score`, and all higher scores tie. It is null unless both classes are present.
    """
    score_bin = count_thresholds_below(
        F.col("score") / max_score, AUC_LEVELS, AUC_LEVELS - 1, inclusive=False
    )
    bin_stats = scored.groupBy(by, F.greatest(score_bin, F.lit(1)).alias("level")).agg(
        F.count("*").alias("pairs"),
        mae().alias("mae"),
        mse().alias("mse"),
        F.expr(f"double(count_if({is_positive})) AS positives"),
        F.expr(f"double(count_if(NOT ({is_positive}))) AS negatives"),
    )
    return (
        bin_stats.withColumn(
            "negatives_so_far",
            F.sum("negatives").over(Window.partitionBy(by).orderBy("level")),
        )
        .withColumn("wins", F.expr("positives * (negatives_so_far - negatives / 2)"))
        .groupBy(by)
        .agg(
            F.expr("sum(pairs) AS pair_count"),
            F.expr("sum(mae * pairs) / sum(pairs) AS mae"),
            F.expr("sum(mse * pairs) / sum(pairs) AS mse"),
            F.expr("try_divide(sum(wins), sum(positives) * sum(negatives)) AS auc"),
        )
    )


def sweep_thresholds(
    scored: DataFrame,
    min_positive_label: float,
    steps_per_unit: int = 20,
    steps: int = 200,
) -> DataFrame:
    """Compute precision, recall and false positive rate per threshold, predicting positive when score >= threshold."""
    # Index of the highest threshold that the score meets, or -1 if it meets none.
    threshold_idx = (
        count_thresholds_below(
            F.col("score"), steps_per_unit, steps - 1, inclusive=True
        )
        - 1
    )
    pairs = scored.select(
        threshold_idx.alias("threshold_no"),
        (F.col("label") >= min_positive_label).alias("is_positive"),
    )
    thresholds = scored.sparkSession.range(0, steps, 1, 1).selectExpr(
        "int(id) AS threshold_no"
    )
    counts = (
        pairs.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_no")
        .agg(
            F.expr("count_if(is_positive) AS positives"),
            F.expr("count_if(NOT is_positive) AS negatives"),
        )
    )
    descending_window = Window.orderBy(F.desc("threshold_no"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = counts.select(
        "threshold_no",
        F.sum("positives").over(descending_window).alias("true_positives"),
        F.sum("negatives").over(descending_window).alias("false_positives"),
        F.sum("positives").over(unbounded_window).alias("positives"),
        F.sum("negatives").over(unbounded_window).alias("negatives"),
    )
    return totals.filter("threshold_no >= 0").selectExpr(
        "threshold_no",
        f"threshold_no / {steps_per_unit} AS threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, positives) AS recall",
        "try_divide(false_positives, negatives) AS false_positive_rate",
    )


def compute_segment_errors(scored: DataFrame, features: list[str]) -> DataFrame:
    """Compute the mean label, mean score, MAE and MSE for each code of each feature."""
    codes = [F.col(f"{name}_code").alias(name) for name in features]
    return (
        scored.unpivot(["label", "score"], codes, "feature", "code")
        .groupBy("feature", "code")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("label").alias("mean_label"),
            F.avg("score").alias("mean_score"),
            mae().alias("mae"),
            mse().alias("mse"),
        )
    )


def compute_calibration(
    scored: DataFrame, max_rating: int = ACTION_RATINGS["commit"]
) -> DataFrame:
    """Compare predicted and observed ratings per integer score band. All negative scores fall in band -1."""
    band = F.expr(f"int(floor(greatest(-1, least(score, {max_rating})))) AS band")
    return scored.groupBy(band).agg(
        F.count("*").alias("pair_count"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("mean_label"),
        F.count_if(F.col("label") == max_rating).alias("commit_count"),
    )


@dataclass(frozen=True)
class LabelSummary:
    """Train and test split sizes, with the baseline MAE of always predicting the median training label."""

    train_count: int
    test_count: int
    train_median: float | None
    baseline_mae: float | None

    @classmethod
    def of(cls, examples: DataFrame) -> "LabelSummary":
        """Build the summary from a label histogram, collecting one row per distinct label (one per action type)."""
        counts = [F.count_if(F.col("split") == split) for split in ("train", "test")]
        histogram = sorted(examples.groupBy("label").agg(*counts).collect())
        labels, train_freq, test_freq = np.array(histogram, float).reshape(-1, 3).T
        train_count = int(train_freq.sum())
        test_count = int(test_freq.sum())
        if train_count == 0:
            return cls(train_count, test_count, None, None)
        median_indices = np.searchsorted(
            train_freq.cumsum(),
            [(train_count - 1) // 2, train_count // 2],
            side="right",
        )
        median = float(labels[median_indices].mean())
        baseline_mae = (
            float(np.average(np.abs(labels - median), weights=test_freq))
            if test_count
            else None
        )
        return cls(train_count, test_count, median, baseline_mae)
