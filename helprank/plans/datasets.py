"""Shared datasets derived from the source tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.defaults import CURRENT_MODEL, RUN_TIME
from helprank.functions.stamps import as_utc
from helprank.model.spec import FeatureSpec
from helprank.model.wide_deep import WideDeepModel
from helprank.operators import features, labels, profiles, quality
from helprank.schemas import REQUEST_ID, USER_ID
from helprank.sources.folders import Folder
from helprank.sources.models import ModelStore
from helprank.sources.tables import read_table


@dataclass(frozen=True)
class Datasets:
    """Lazy DataFrames over a directory of source tables. Ages are computed for the year of `run_time`."""

    spark: SparkSession
    source_dir: str
    run_time: datetime = RUN_TIME

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def user_profiles(self) -> DataFrame:
        tables = map(self.table, ("app_users", "interests", "categories"))
        return profiles.user_profiles(*tables, as_utc(self.run_time))

    @cached_property
    def request_profiles(self) -> DataFrame:
        return profiles.request_profiles(
            *map(self.table, ("help_requests", "help_request_categories", "categories"))
        )

    @cached_property
    def inputs(self) -> dict[str, DataFrame]:
        """User and request profiles with the model's column names, keyed by entity ID column."""
        return {
            USER_ID: profiles.select_user_inputs(self.user_profiles),
            REQUEST_ID: profiles.select_request_inputs(self.request_profiles),
        }

    @cached_property
    def ratings(self) -> DataFrame:
        return labels.action_rates(self.table("user_actions"))

    @cached_property
    def training_set(self) -> DataFrame:
        return labels.training_set(
            self.ratings, self.user_profiles, self.request_profiles
        )

    def candidates(self, spec: FeatureSpec) -> tuple[DataFrame, DataFrame]:
        """Return the encoded features for users and for open requests."""
        user_features = features.build_user_features(self.user_profiles, spec)
        return user_features, features.build_open_request_features(
            self.request_profiles, spec
        )

    def encode(self, pairs: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Add encoded feature columns to any DataFrame with user and request IDs."""
        user_features = features.build_user_features(self.user_profiles, spec)
        return features.encode_pairs(
            pairs,
            user_features,
            features.build_request_features(self.request_profiles, spec),
            spec,
        )

    def encoded_pairs(self, spec: FeatureSpec) -> DataFrame:
        """Return the training pairs with their `label` and encoded feature columns."""
        return self.encode(labels.with_label(self.ratings), spec)

    def weighted_sides(self, spec: FeatureSpec) -> dict[str, DataFrame]:
        """Return the raw inputs and pair count (`pairs`) of each user and request in training, keyed by entity ID column.

        Each input belongs to one entity, so pair-level statistics can use these weighted rows and avoid a pair-level join.
        """
        pair_counts = quality.count_pairs_by_value(self.ratings, [USER_ID, REQUEST_ID])
        return {
            entity_key: pair_counts[entity_key].join(
                inputs.select(
                    entity_key, *(field.name for field in spec.inputs_of(entity_key))
                ),
                entity_key,
                "left",
            )
            for entity_key, inputs in self.inputs.items()
        }

    def weights(self, version: str, table: str = "model_weights") -> DataFrame:
        return (
            self.table(table)
            .filter(F.col("model_version") == version)
            .drop("model_version")
        )

    def model(self, version: str = CURRENT_MODEL) -> WideDeepModel:
        """Load a model by version from the `model_weights` table, or from a path such as `<root>/models/<version>`."""
        store_path, _, version = version.rstrip("/").rpartition("/")
        if store_path:
            return ModelStore(Folder(self.spark, store_path)).load(version)
        return WideDeepModel.from_table(self.weights(version))

    def scored_pairs(self, version: str = CURRENT_MODEL) -> DataFrame:
        model = self.model(version)
        return model.score(self.encoded_pairs(model.spec))
