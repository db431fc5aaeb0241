"""Model tensors: names, shapes, initialization and conversion to and from DataFrames."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.model.spec import FeatureSpec

Tensors = dict[str, np.ndarray]
Shapes = dict[str, tuple[int, ...]]

TABLE_SCHEMA = "tensor string, row_no int, weights array<double>"
WIDE_TENSORS = ("wide", "wide_bias")
NORM_STATISTICS = ("norm_mean", "norm_variance")

# Every task gets a copy of the weights, so the count is checked up front. The limit corresponds to 256 MB.
MAX_WEIGHTS = 32_000_000


def wide_shapes(spec: FeatureSpec) -> Shapes:
    return {"wide": (1, spec.slot_count), "wide_bias": (1, 1)}


def deep_shapes(spec: FeatureSpec, hidden_units: Sequence[int]) -> Shapes:
    """Return deep tensor shapes: an embedding row per code, a kernel row per unit, and a single output unit."""
    shapes = {
        f"embedding_{feature.name}": (feature.size, feature.width)
        for feature in spec.categoricals
    }
    shapes |= {
        name: (1, spec.deep_width)
        for name in (*NORM_STATISTICS, "norm_scale", "norm_shift")
    }
    widths = [spec.deep_width, *hidden_units, 1]
    for layer in range(1, len(widths)):
        shapes[f"kernel_{layer}"] = (widths[layer], widths[layer - 1])
        shapes[f"bias_{layer}"] = (1, widths[layer])
    return shapes


def layer_count(tensors: Tensors | Shapes) -> int:
    """Return the number of dense layers, or 0 for a wide-only model."""
    return sum(name.startswith("kernel_") for name in tensors)


def shapes_of(tensors: Tensors) -> Shapes:
    return {name: tensor.shape for name, tensor in tensors.items()}


def with_saved_widths(spec: FeatureSpec, shapes: Shapes) -> FeatureSpec:
    """Return a copy of the spec with embedding widths inferred from the tensor shapes."""
    embeddings = (name for name in shapes if name.startswith("embedding_"))
    return spec.with_widths(
        {name.removeprefix("embedding_"): shapes[name][1] for name in embeddings}
    )


def check_shapes(actual: Shapes, spec: FeatureSpec) -> None:
    """Raise ValueError unless the tensor shapes form a complete model for the spec."""
    _check_size(actual)
    expected = wide_shapes(spec)
    if actual.keys() - expected.keys():
        hidden_units = [
            actual.get(f"kernel_{layer}", (0, 0))[0]
            for layer in range(1, layer_count(actual))
        ]
        expected |= deep_shapes(spec, hidden_units)
    mismatches = [
        f"{name} has shape {actual.get(name)} instead of {expected.get(name)}"
        for name in sorted(expected | actual)
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise ValueError(
            f"the tensors do not fit the feature spec: {'; '.join(mismatches)}"
        )


def initial_tensors(
    spec: FeatureSpec, hidden_units: Sequence[int] | None, seed: int
) -> Tensors:
    """Initialize tensors with zero wide weights and biases, Glorot-uniform kernels and roughly unit-norm embeddings.

    If `hidden_units` is None, the model is wide-only.
    """
    shapes = wide_shapes(spec) | (
        {} if hidden_units is None else deep_shapes(spec, hidden_units)
    )
    _check_size(shapes)
    rng = np.random.default_rng(seed)
    tensors = {}
    for name, shape in shapes.items():
        if name.startswith("kernel_"):
            tensors[name] = rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape))
        elif name.startswith("embedding_"):
            tensors[name] = rng.standard_normal(shape).clip(-2, 2) / np.sqrt(shape[1])
        else:
            tensors[name] = (
                np.ones(shape)
                if name in ("norm_scale", "norm_variance")
                else np.zeros(shape)
            )
    return tensors


def tensor_table(spark: SparkSession, tensors: Tensors) -> DataFrame:
    """Convert tensors to a DataFrame with one row per tensor row."""
    rows = [
        (name, row_no, row)
        for name, tensor in tensors.items()
        for row_no, row in enumerate(tensor)
    ]
    names, row_numbers, weights = zip(*rows)
    table = pa.table(
        {
            "tensor": names,
            "row_no": pa.array(row_numbers, pa.int32()),
            "weights": weights,
        }
    )
    return spark.createDataFrame(table)


def table_shapes(weights_df: DataFrame) -> Shapes:
    """Return the tensor shapes in a `tensor_table`; raise ValueError on missing, duplicate or ragged rows."""
    is_matrix = """min(size(weights)) = max(size(weights))
                   AND min(row_no) = 0 AND max(row_no) = count(*) - 1 AND size(collect_set(row_no)) = count(*)"""
    stats = (
        weights_df.groupBy("tensor")
        .agg(F.count("*"), F.max(F.size("weights")), F.expr(is_matrix))
        .collect()
    )
    if not stats:
        raise LookupError("there are no weights for this model; check its version")
    if malformed := sorted(name for name, *_, is_valid in stats if not is_valid):
        raise ValueError(f"tensor {malformed[0]} has missing, repeated or ragged rows")
    return {name: (row_count, width) for name, row_count, width, _ in sorted(stats)}


def collect_tensors(weights_df: DataFrame) -> Tensors:
    """Collect a `tensor_table` to the driver as float64 arrays, after checking its size."""
    shapes = table_shapes(weights_df)
    _check_size(shapes)
    rows = weights_df.select("tensor", "row_no", "weights").toArrow().sort_by("row_no")
    flat = {
        name: pc.list_flatten(rows["weights"].filter(pc.equal(rows["tensor"], name)))
        for name in shapes
    }
    return {
        name: flat[name].to_numpy().astype(np.float64).reshape(shape)
        for name, shape in shapes.items()
    }


def _check_size(shapes: Shapes) -> None:
    if (count := sum(map(math.prod, shapes.values()))) > MAX_WEIGHTS:
        raise ValueError(
            f"{count} weights are too many to send to every task; the limit is {MAX_WEIGHTS}"
        )
