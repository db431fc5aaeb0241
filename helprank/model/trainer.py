"""Full-batch training: each epoch is one Spark job and one update of the wide and deep components.

Summing the per-partition gradients gives the gradient over all rows, so the result matches
single-machine training regardless of cluster size.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from helprank.model.examples import Examples
from helprank.model.gradients import errors_of, tensor_gradients
from helprank.model.optimizers import State
from helprank.model.settings import FULL_SIZE, TrainingSettings
from helprank.model.weights import WIDE_TENSORS, Tensors, initial_tensors, layer_count
from helprank.model.wide_deep import WideDeepModel
from helprank.operators.features import encode_rows
from helprank.operators.labels import random_split, with_label
from helprank.schemas import PAIR_KEYS
from helprank.session import pin


class EpochMetrics(NamedTuple):
    """MAE (the loss), MSE and AUC, measured on the train split before the update and the test split after it."""

    epoch: int
    loss: float | None
    mse: float | None
    auc: float | None
    val_loss: float | None
    val_mse: float | None
    val_auc: float | None


@dataclass(frozen=True)
class TrainingState:
    """State needed to resume training: weights, per-tensor optimizer state and epoch history.

    `gradients` come from the most recent epoch and are not saved.
    """

    tensors: Tensors
    optimizer_state: dict[str, State] = field(default_factory=dict)
    history: tuple[EpochMetrics, ...] = ()
    gradients: Tensors = field(default_factory=dict)


def prepare_examples(training_set: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Impute, encode and split a training set, selecting only the IDs and the columns needed for training."""
    encoded = with_label(encode_rows(training_set, settings.spec))
    split = random_split(seed=settings.seed).alias("split")
    return encoded.select(*PAIR_KEYS, "label", split, *settings.spec.model_columns)


def fit(
    examples: Examples,
    settings: TrainingSettings,
    initial_state: TrainingState | None = None,
    on_epoch_end: Callable[[TrainingState], None] = lambda state: None,
) -> TrainingState:
    """Train from `initial_state` or from scratch until `max_epochs` or early stopping; keep the final weights."""
    state = initial_state or TrainingState(
        _initialize_training_tensors(examples, settings)
    )
    totals, deep_only = None, settings.wide is None
    while not _should_stop(state.history, settings):
        totals = totals or examples.measure(
            settings.spec, state.tensors, False, deep_only
        )
        train_metrics = errors_of(totals, "train")
        if not math.isfinite(train_metrics[0] or 0):
            raise FloatingPointError(
                f"training diverged in epoch {len(state.history)}; lower the rates"
            )
        gradients = tensor_gradients(
            settings.spec, state.tensors, examples.distribution, totals
        )
        tensors, optimizer_state = _apply_gradients(
            state, gradients, examples, settings
        )
        # One pass computes both this epoch's test metrics and, unless it is the last, the next epoch's gradients.
        is_last_epoch = len(state.history) + 1 >= settings.max_epochs
        totals = examples.measure(settings.spec, tensors, is_last_epoch, deep_only)
        epoch_metrics = EpochMetrics(
            len(state.history), *train_metrics, *errors_of(totals, "test")
        )
        state = TrainingState(
            tensors, optimizer_state, (*state.history, epoch_metrics), gradients
        )
        on_epoch_end(state)
        if settings.stopping and not examples.labels.train_count:
            # With no training rows, all remaining epochs would be identical.
            break
    return state


def finalize_model(
    state: TrainingState, examples: Examples, settings: TrainingSettings
) -> WideDeepModel:
    """Build the model, dropping optimizer state and recording the settings and test error in `details`."""
    details = {
        "settings": settings.to_dict(),
        "epochs": len(state.history),
        "test_mae": state.history[-1].val_loss if state.history else None,
        **asdict(examples.labels),
    }
    return WideDeepModel(settings.spec, state.tensors, details)


class WideDeepRegressor(Estimator):
    """A `pyspark.ml` estimator that fits a `WideDeepModel` to a training set."""

    def __init__(self, settings: TrainingSettings = FULL_SIZE):
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> WideDeepModel:
        with Examples(
            pin(prepare_examples(dataset, self.settings)), self.settings.spec
        ) as examples:
            return finalize_model(fit(examples, self.settings), examples, self.settings)


def _initialize_training_tensors(
    examples: Examples, settings: TrainingSettings
) -> Tensors:
    tensors = initial_tensors(
        settings.spec, settings.hidden_units if settings.deep else None, settings.seed
    )
    if num_layers := layer_count(tensors):
        # Initialize the output bias to the best constant prediction to avoid spending epochs learning it.
        tensors[f"bias_{num_layers}"] += examples.labels.train_median or 0.0
        tensors |= examples.distribution.statistics(tensors)
    return tensors


def _should_stop(history: tuple[EpochMetrics, ...], settings: TrainingSettings) -> bool:
    stops_early = settings.stopping is not None and settings.stopping.is_due(
        [epoch.val_loss for epoch in history]
    )
    return stops_early or len(history) >= settings.max_epochs


def _apply_gradients(
    state: TrainingState,
    gradients: Tensors,
    examples: Examples,
    settings: TrainingSettings,
) -> tuple[Tensors, dict[str, State]]:
    tensors = dict(state.tensors)
    optimizer_state = dict(state.optimizer_state)
    for name, gradient in gradients.items():
        if optimizer := settings.wide if name in WIDE_TENSORS else settings.deep:
            tensors[name], optimizer_state[name] = optimizer.step(
                tensors[name], gradient, optimizer_state.get(name, {})
            )
    if layer_count(tensors) and settings.momentum is None:
        tensors |= examples.distribution.statistics(tensors)
    elif layer_count(tensors):
        tensors |= examples.distribution.moving_statistics(
            state.tensors, settings.momentum
        )
    return tensors, optimizer_state
