"""Dense, in-memory reference implementation used to verify the optimized, distributed model."""

import numpy as np
import pandas as pd

from helprank.model.spec import FeatureSpec
from helprank.model.weights import Tensors


class DenseModel:
    def __init__(self, spec: FeatureSpec, pairs: pd.DataFrame):
        self.spec = spec
        self.numbers = pairs[list(spec.numbers)].to_numpy(float)
        self.labels = pairs["label"].to_numpy()
        self.indicators = {
            feature.name: np.equal.outer(
                pairs[feature.column].to_numpy(), np.arange(feature.size)
            ).astype(float)
            for feature in spec.features
        }
        self.wide_inputs = np.hstack(list(self.indicators.values()))

    def deep_inputs(self, tensors: Tensors) -> np.ndarray:
        embeddings = (
            self.indicators[feature.name] @ tensors[f"embedding_{feature.name}"]
            for feature in self.spec.categoricals
        )
        return np.hstack([self.numbers, *embeddings])

    def batch_statistics(self, tensors: Tensors) -> Tensors:
        inputs = self.deep_inputs(tensors)
        return {
            "norm_mean": inputs.mean(axis=0)[None],
            "norm_variance": inputs.var(axis=0)[None],
        }

    def scores(self, tensors: Tensors) -> np.ndarray:
        return self._forward(tensors)[0]

    def loss(self, tensors: Tensors) -> float:
        return np.abs(
            self.scores(tensors | self.batch_statistics(tensors)) - self.labels
        ).mean()

    def gradients(self, tensors: Tensors) -> Tensors:
        tensors = tensors | self.batch_statistics(tensors)
        scores, standardized, activations = self._forward(tensors)
        delta = np.sign(scores - self.labels)[:, None] / len(scores)
        gradients = {
            "wide": delta.T @ self.wide_inputs,
            "wide_bias": delta.sum(axis=0)[None],
        }
        for layer in (4, 3, 2, 1):
            gradients[f"kernel_{layer}"] = delta.T @ activations[layer - 1]
            gradients[f"bias_{layer}"] = delta.sum(axis=0)[None]
            delta = (
                delta
                @ tensors[f"kernel_{layer}"]
                * (activations[layer - 1] > 0 if layer > 1 else 1)
            )
        gradients["norm_shift"] = delta.sum(axis=0)[None]
        gradients["norm_scale"] = (delta * standardized).sum(axis=0)[None]
        delta = (
            delta
            - delta.mean(axis=0)
            - standardized * (delta * standardized).mean(axis=0)
        )
        delta *= tensors["norm_scale"] / np.sqrt(tensors["norm_variance"] + 0.001)
        for name, span in self.spec.deep_spans.items():
            gradients[f"embedding_{name}"] = self.indicators[name].T @ delta[:, span]
        return gradients

    def _forward(
        self, tensors: Tensors
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        standardized = (self.deep_inputs(tensors) - tensors["norm_mean"]) / np.sqrt(
            tensors["norm_variance"] + 0.001
        )
        activations = [standardized * tensors["norm_scale"] + tensors["norm_shift"]]
        for layer in (1, 2, 3):
            activations.append(
                np.maximum(
                    activations[-1] @ tensors[f"kernel_{layer}"].T
                    + tensors[f"bias_{layer}"],
                    0,
                )
            )
        deep = activations[-1] @ tensors["kernel_4"].T + tensors["bias_4"]
        wide = self.wide_inputs @ tensors["wide"].T + tensors["wide_bias"]
        return (wide + deep)[:, 0], standardized, activations


def ftrl_step(w, z, n, g, lr: float = 0.001, l1: float = 5.0):
    z = z + g - (np.sqrt(n + g * g) - np.sqrt(n)) * w / lr
    n = n + g * g
    return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) * lr / np.sqrt(n), z, n
