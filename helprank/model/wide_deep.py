"""The fitted Wide & Deep model and its Spark scoring expressions."""

from collections.abc import Callable, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helprank.functions.encoding import embedding_lookup
from helprank.functions.values import array_literal
from helprank.model.network import NORM_EPSILON, Network, fold_weights
from helprank.model.spec import DEFAULT_SPEC, FeatureSpec
from helprank.model.weights import (
    WIDE_TENSORS,
    Tensors,
    check_shapes,
    collect_tensors,
    layer_count,
    shapes_of,
    with_saved_widths,
)
from helprank.operators.features import encode_rows
from helprank.session import spread

# At or above this many multiply-adds per pair, scoring a row costs far more than shuffling it.
_REPARTITION_THRESHOLD = 50_000


class WideDeepModel(Model):
    """Predicts the rating that a user would give a request (Cheng et al., 2016).

    The score is a linear model over the feature codes plus a ReLU network over their embeddings.
    `details` holds the training settings and evaluation metrics.
    """

    def __init__(
        self, spec: FeatureSpec, tensors: Tensors, details: Mapping | None = None
    ):
        super().__init__()
        check_shapes(shapes_of(tensors), spec)
        self.spec = spec
        self.tensors = tensors
        self.details = dict(details or {})

    @classmethod
    def from_table(
        cls, weights_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
    ) -> "WideDeepModel":
        """Load a model from a tensor table, inferring embedding widths from the tensor shapes."""
        tensors = collect_tensors(weights_df)
        return cls(with_saved_widths(spec, shapes_of(tensors)), tensors)

    @property
    def hidden_units(self) -> tuple[int, ...]:
        return tuple(
            len(self.tensors[f"kernel_{layer}"])
            for layer in range(1, layer_count(self.tensors))
        )

    @cached_property
    def network(self) -> Network:
        return fold_weights(self.spec, self.tensors)

    def wide_only(self) -> "WideDeepModel":
        return WideDeepModel(
            self.spec, {name: self.tensors[name] for name in WIDE_TENSORS}
        )

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add `wide_score`, `deep_score` and their sum `score` to encoded pairs."""
        if self.network.cost >= _REPARTITION_THRESHOLD:
            encoded = spread(encoded)
        scored = encoded.withColumn("_sides", self.side_scores())
        return scored.selectExpr(
            "* EXCEPT (_sides)",
            "_sides.*",
            "_sides.wide_score + _sides.deep_score AS score",
        )

    def score_column(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the score expression for an encoded pair, with optional input column `overrides`."""
        scores = self.side_scores(overrides)
        return scores["wide_score"] + scores["deep_score"]

    def side_scores(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return a struct of an encoded pair's `wide_score` and `deep_score`."""
        columns = {
            name: (overrides or {}).get(name, F.col(name))
            for name in self.spec.model_columns
        }
        if layer_count(self.tensors):
            return self._scorer(*columns.values())
        wide_score = self.wide_sum(columns) + self.network.wide_bias
        return F.struct(wide_score.alias("wide_score"), F.lit(0.0).alias("deep_score"))

    def wide_sum(self, columns: Mapping[str, Column]) -> Column:
        """Sum the wide weights indexed by the encoded columns, excluding the bias."""
        tables = {
            name: table.tolist()
            for name, table in self.network.wide.items()
            if name in columns
        }
        weights = (
            F.get(array_literal(table, "double"), columns[name] + 1)
            for name, table in tables.items()
        )
        return sum(weights, F.lit(0.0))

    def deep_inputs(self) -> Column:
        """Build an encoded pair's dense input vector: numeric features followed by the embeddings."""
        embeddings = (
            embedding_lookup(
                F.col(feature.column), self.tensors[f"embedding_{feature.name}"]
            )
            for feature in self.spec.categoricals
        )
        return F.concat(F.array(*self.spec.numbers).cast("array<double>"), *embeddings)

    def normalized(self, inputs: Column) -> Column:
        """Batch-normalize a `deep_inputs` vector for the first dense layer."""
        mean, variance, scale, shift = (
            array_literal(self.tensors[f"norm_{name}"][0].tolist(), "double")
            for name in ("mean", "variance", "scale", "shift")
        )
        return F.transform(
            inputs,
            lambda value, i: scale[i]
            * (value - mean[i])
            / F.sqrt(variance[i] + NORM_EPSILON)
            + shift[i],
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add a `score` to raw input rows, returning the original columns without imputation."""
        encoded = encode_rows(dataset.withColumn("_row", F.struct("*")), self.spec)
        return self.score(encoded).select("_row.*", "score")

    @cached_property
    def _scorer(self) -> Callable[..., Column]:
        network = self.network
        names = self.spec.model_columns

        @F.arrow_udf("struct<wide_score: double, deep_score: double>")
        def wide_and_deep(*columns: pa.Array) -> pa.Array:
            pairs = {name: column.to_numpy() for name, column in zip(names, columns)}
            return pa.StructArray.from_arrays(
                network.score(pairs), ["wide_score", "deep_score"]
            )

        return wide_and_deep
