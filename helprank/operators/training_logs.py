"""Analysis of the losses logged by training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helprank.model.settings import EarlyStopping
from helprank.operators.ordered import top_n_per_group, with_running_aggregates

_EPOCHS_PER_BLOCK = 65_536


def downsample_loss_curves(history: DataFrame, interval: int = 10) -> DataFrame:
    """Return the distinct rows whose epoch is a multiple of `interval`."""
    return history.filter(F.col("epoch") % interval == 0).distinct()


def find_early_stops(
    history: DataFrame, rule: EarlyStopping, epochs_per_block: int = _EPOCHS_PER_BLOCK
) -> DataFrame:
    """Find the epoch at which `rule` would have stopped each run, and the best epoch up to that point.

    Epochs with the same running minimum loss form a plateau, which begins at the epoch that improved the loss.
    A run stops on the first plateau that exhausts the patience.
    """
    if rule.min_gain:
        raise ValueError(
            "logged runs can be replayed only under a rule that counts every gain"
        )
    infinity = F.lit(float("inf"))
    val_losses = (
        history.filter(f"epoch >= {rule.start} AND val_loss IS NOT NULL")
        .select("run_id", "epoch", F.nanvl("val_loss", infinity).alias("loss"))
        .distinct()
        .withColumn("block", F.floor(F.col("epoch") / epochs_per_block))
    )
    running_min = with_running_aggregates(
        val_losses, ["epoch"], ["run_id"], best=(F.min, F.col("loss"))
    )
    # There is no improvement before the first finite loss, so that plateau's first epoch counts toward the patience.
    has_improved = F.col("best") < infinity
    wait_count = F.col("position") + F.when(has_improved, 0).otherwise(1)
    plateaus = (
        top_n_per_group(running_min, ["run_id", "best"], ["epoch"], rule.patience + 1)
        .groupBy("run_id", "best")
        .agg(
            F.max(F.when(wait_count == rule.patience, F.col("epoch"))).alias(
                "stop_epoch"
            ),
            F.when(has_improved, F.min("epoch")).alias("best_epoch"),
            F.when(has_improved, F.col("best")).alias("best_val_loss"),
        )
    )
    outcome = F.struct("stop_epoch", "best_epoch", "best_val_loss")
    first_stop_or_last_plateau = F.coalesce(
        F.min(F.when(F.isnotnull("stop_epoch"), outcome)), F.max(outcome)
    )
    outcomes = plateaus.groupBy("run_id").agg(
        first_stop_or_last_plateau.alias("outcome")
    )
    runs = history.groupBy("run_id").agg(F.max("epoch").alias("last_epoch"))
    return runs.join(outcomes, "run_id", "left").select(
        "run_id", "outcome.*", "last_epoch"
    )
