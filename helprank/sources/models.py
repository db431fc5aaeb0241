"""Storage for trained models and for checkpoints of unfinished training runs."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from helprank.model.spec import DEFAULT_SPEC, FeatureSpec
from helprank.model.trainer import EpochMetrics, TrainingState
from helprank.model.weights import (
    TABLE_SCHEMA,
    check_shapes,
    collect_tensors,
    table_shapes,
    tensor_table,
    with_saved_widths,
)
from helprank.model.wide_deep import WideDeepModel
from helprank.operators.training_logs import downsample_loss_curves
from helprank.session import run_concurrently
from helprank.sources.folders import Folder
from helprank.sources.snapshots import NameConflictError

_METADATA_FILE = "model.json"


def history_to_df(spark: SparkSession, history: Sequence[EpochMetrics]) -> DataFrame:
    schema = pa.schema(
        {
            name: pa.int32() if name == "epoch" else pa.float64()
            for name in EpochMetrics._fields
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([epoch._asdict() for epoch in history], schema)
    )


class ModelStore:
    """Versioned model storage with one immutable directory per version.

    Each directory contains `weights` and `model.json` (the feature spec and model details). Models trained
    by this library also have the tables `history` (every epoch) and `loss_curve` (every tenth epoch).
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def __contains__(self, version: str) -> bool:
        return (self.folder / version).exists()

    def versions(self) -> list[str]:
        return self.folder.children()

    def save(
        self, version: str, model: WideDeepModel, history: Sequence[EpochMetrics] = ()
    ) -> None:
        """Save a new model version. Raises FileExistsError if the version already exists."""
        spark = self.folder.spark
        tables = {"weights": tensor_table(spark, model.tensors)}
        if history:
            tables["history"] = history_to_df(spark, history).coalesce(1)
            tables["loss_curve"] = downsample_loss_curves(
                tables["history"].select("epoch", "loss", "val_loss")
            )
        self._write(version, model.spec, model.details, tables)

    def ensure(self, version: str, model: WideDeepModel) -> None:
        """Save a model idempotently. Raises NameConflictError if the version contains a different model."""
        if version not in self:
            self.save(version, model)
            return
        saved = self.load(version)
        same_weights = all(
            np.array_equal(saved.tensors.get(name), tensor)
            for name, tensor in model.tensors.items()
        )
        if saved.spec != model.spec or not same_weights:
            raise NameConflictError(
                f"{(self.folder / version).uri} holds another model"
            )

    def save_table(
        self, version: str, weights_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
    ) -> None:
        """Save a model from a DataFrame of tensors. Only the tensor shapes are collected to the driver."""
        shapes = table_shapes(weights_df)
        spec = with_saved_widths(spec, shapes)
        check_shapes(shapes, spec)
        self._write(
            version,
            spec,
            {},
            {"weights": weights_df.to(StructType.fromDDL(TABLE_SCHEMA))},
        )

    def load(self, version: str) -> WideDeepModel:
        location = self._location(version)
        metadata = location.read_json(_METADATA_FILE)
        tensors = collect_tensors(_read_weights(location))
        return WideDeepModel(
            FeatureSpec.from_dict(metadata["spec"]), tensors, metadata["details"]
        )

    def load_table(self, version: str) -> DataFrame:
        """Load a model as a DataFrame of tensors, validating their shapes against the saved spec."""
        location = self._location(version)
        weights_df = _read_weights(location)
        check_shapes(
            table_shapes(weights_df),
            FeatureSpec.from_dict(location.read_json(_METADATA_FILE)["spec"]),
        )
        return weights_df

    def history(self, version: str) -> DataFrame:
        return self.folder.spark.read.parquet((self._location(version) / "history").uri)

    def _write(
        self,
        version: str,
        spec: FeatureSpec,
        details: Mapping,
        tables: Mapping[str, DataFrame],
    ) -> None:
        with (self.folder / version).create() as staging:
            staging.write_json(
                _METADATA_FILE, {"spec": spec.to_dict(), "details": details}
            )
            run_concurrently(
                staging.spark,
                *(
                    partial(_write_single_file, df, staging / name)
                    for name, df in tables.items()
                ),
            )

    def _location(self, version: str) -> Folder:
        if version not in self:
            raise FileNotFoundError(
                f"no model with version {version!r} in {self.folder.uri}"
            )
        return self.folder / version


class TrainingCheckpoint:
    """Checkpoints a training run's weights, optimizer state and history at an interval of `every` epochs."""

    def __init__(self, folder: Folder, every: int):
        self.folder = folder
        self.every = every

    def record(self, state: TrainingState) -> None:
        num_epochs = len(state.history)
        if num_epochs % self.every:
            return
        tensors = dict(state.tensors)
        for name, slots in state.optimizer_state.items():
            tensors |= {f"{name}:{slot}": values for slot, values in slots.items()}
        with (self.folder / f"{num_epochs:08d}").create() as staging:
            staging.write_json("history.json", state.history)
            _write_single_file(
                tensor_table(self.folder.spark, tensors), staging / "weights"
            )

    def latest(self) -> TrainingState | None:
        if not (checkpoints := self.folder.children()):
            return None
        location = self.folder / checkpoints[-1]
        state = TrainingState(
            {},
            {},
            tuple(
                EpochMetrics(*values) for values in location.read_json("history.json")
            ),
        )
        for key, values in collect_tensors(_read_weights(location)).items():
            name, _, slot = key.partition(":")
            if slot:
                state.optimizer_state.setdefault(name, {})[slot] = values
            else:
                state.tensors[name] = values
        return state


def _write_single_file(small_table: DataFrame, location: Folder) -> None:
    small_table.coalesce(1).write.parquet(location.uri)


def _read_weights(location: Folder) -> DataFrame:
    return location.spark.read.schema(TABLE_SCHEMA).parquet((location / "weights").uri)
