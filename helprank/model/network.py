"""The model in the form that tasks evaluate.

Embedding lookup, normalization and the first dense layer are all linear, so they are folded into one
table per feature: the first layer's input is a sum of a few table rows, and the dense vector of
embeddings is never built. Since it is a sum, it also splits into a user's part and a request's part.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from helprank.model.spec import FeatureSpec
from helprank.model.weights import Tensors, layer_count

Columns = dict[str, np.ndarray]

NORM_EPSILON = 0.001

# BLAS computes the last few rows of a product with other instructions than the rest. Padding every
# product to a multiple of this gives equal inputs bit-equal scores, which the tie rule depends on.
ROW_MULTIPLE = 192

# Rows are processed in chunks whose widest layer holds about this many values, to stay in the cache.
_CHUNK_VALUES = 150_000
_ZEROS_PER_ROW = 8192


@dataclass
class Network:
    """Folded weights. A table is keyed by its code column and indexed by code + 1, so row 0 is zero."""

    wide: dict[str, np.ndarray]
    wide_bias: float
    embedded: dict[str, np.ndarray] = field(default_factory=dict)
    slopes: dict[str, np.ndarray] = field(default_factory=dict)
    moments: dict[str, tuple[float, float]] = field(default_factory=dict)
    bias: np.ndarray = field(default_factory=lambda: np.zeros(1))
    layers: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @property
    def width(self) -> int:
        return max([len(self.bias), *(len(kernel) for kernel, _ in self.layers)])

    @property
    def cost(self) -> int:
        """About how many multiply-adds one pair takes."""
        return self.width + sum(kernel.size for kernel, _ in self.layers)

    @property
    def chunk_rows(self) -> int:
        return padded_length(_CHUNK_VALUES // self.width)

    def wide_sum(self, rows: Columns) -> np.ndarray:
        """The wide weights of whichever features the rows hold, without the bias."""
        total = np.zeros(row_count(rows))
        for column, weights in self.wide.items():
            if column in rows:
                total += weights.take(rows[column] + 1)
        return total

    def first_sum(self, rows: Columns) -> np.ndarray:
        """What the rows' features add to the first layer, as (units, rows), without the bias."""
        total = np.zeros((row_count(rows), len(self.bias)))
        for column, table in self.embedded.items():
            if column in rows:
                total += table.take(rows[column] + 1, axis=0)
        for name, slope in self.slopes.items():
            if name in rows:
                total += np.outer(self.standardized(rows, name), slope)
        return total.T

    def standardized(self, rows: Columns, name: str) -> np.ndarray:
        mean, deviation = self.moments[name]
        return (rows[name] - mean) / deviation

    def activations(self, first: np.ndarray) -> list[np.ndarray]:
        """Every layer's output, given the first layer's sums, which are overwritten."""
        outputs = [first]
        for kernel, bias in self.layers:
            output = kernel @ relu_in_place(outputs[-1])
            output += bias
            outputs.append(output)
        return outputs

    def score(self, pairs: Columns) -> tuple[np.ndarray, np.ndarray]:
        """The wide and the deep score of encoded pairs."""
        deep = [
            self.activations(self.first_sum(pad_rows(chunk)) + self.bias[:, None])[-1][
                0, : row_count(chunk)
            ]
            for chunk in iter_chunks(pairs, self.chunk_rows)
        ]
        return self.wide_bias + self.wide_sum(pairs), np.concatenate(
            deep or [np.zeros(0)]
        )


def fold_weights(spec: FeatureSpec, tensors: Tensors) -> Network:
    """Fold a model's tensors, normalizing by their `norm_mean` and `norm_variance`."""
    by_feature = np.split(tensors["wide"][0], list(spec.first_slots.values())[1:])
    network = Network(
        wide={
            feature.column: np.append(0.0, weights)
            for feature, weights in zip(spec.features, by_feature)
        },
        wide_bias=tensors["wide_bias"].item(),
    )
    if layers := layer_count(tensors):
        mean = tensors["norm_mean"][0]
        deviation = np.sqrt(tensors["norm_variance"][0] + NORM_EPSILON)
        scaled_kernel = tensors["kernel_1"] * tensors["norm_scale"]
        network.bias = (
            tensors["bias_1"][0] + tensors["kernel_1"] @ tensors["norm_shift"][0]
        )
        for position, name in enumerate(spec.numbers):
            network.slopes[name] = scaled_kernel[:, position].copy()
            network.moments[name] = (mean[position], deviation[position])
        for feature, span in zip(spec.categoricals, spec.deep_spans.values()):
            kernel = scaled_kernel[:, span] / deviation[span]
            network.embedded[feature.column] = (
                with_zero_row(tensors[f"embedding_{feature.name}"]) @ kernel.T
            )
            network.bias -= kernel @ mean[span]
        network.layers = [
            (tensors[f"kernel_{layer}"], tensors[f"bias_{layer}"].T)
            for layer in range(2, layers + 1)
        ]
    return network


def relu_in_place(values: np.ndarray) -> np.ndarray:
    """ReLU in place. NumPy compares with a row of zeros several times faster than with a single zero."""
    if not values.flags.forc:
        return np.maximum(values, 0, out=values)
    flat = values.ravel("K")
    odd = values.size % _ZEROS_PER_ROW
    zeros = np.zeros(_ZEROS_PER_ROW)
    for part in (flat[:odd], flat[odd:].reshape(-1, _ZEROS_PER_ROW)):
        np.maximum(part, zeros[: part.shape[-1]], out=part)
    return values


def with_zero_row(embedding: np.ndarray) -> np.ndarray:
    """The embedding indexed by code + 1, with zeros for a value that has no code."""
    return np.vstack([np.zeros(embedding.shape[1]), embedding])


def to_columns(table: pa.Table | pa.RecordBatch, names: list[str]) -> Columns:
    return {name: table[name].to_numpy(zero_copy_only=False) for name in names}


def row_count(rows: Columns) -> int:
    return len(next(iter(rows.values())))


def iter_chunks(rows: Columns, size: int) -> Iterator[Columns]:
    for start in range(0, row_count(rows), size):
        yield {name: values[start : start + size] for name, values in rows.items()}


def padded_length(length: int) -> int:
    return max(1, -(-length // ROW_MULTIPLE)) * ROW_MULTIPLE


def pad_rows(rows: Columns) -> Columns:
    """The rows, repeated cyclically up to a multiple of `ROW_MULTIPLE`."""
    return {
        name: np.resize(values, padded_length(len(values)))
        for name, values in rows.items()
    }
