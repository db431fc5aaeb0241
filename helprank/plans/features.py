"""Feature engineering jobs that build model inputs from the training set and profiles."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.defaults import CURRENT_MODEL, RUN_TIME, SEED, TRAIN_FRACTION
from helprank.functions.stamps import format_timestamp
from helprank.model.distribution import InputDistribution
from helprank.model.settings import FULL_SIZE
from helprank.model.spec import (
    AGE_CATEGORY,
    DEFAULT_SPEC,
    GENDER_DISTRICT,
    Cross,
    FeatureSpec,
)
from helprank.operators import features
from helprank.operators.joins import create_literal_df
from helprank.operators.labels import random_split
from helprank.operators.profiles import (
    filter_open_requests,
    select_request_inputs,
    select_user_inputs,
)
from helprank.plans.datasets import Datasets
from helprank.schemas import PAIR_KEYS, REQUEST_ID, USER_ID
from helprank.session import pin
from helprank.sources.warehouse import Warehouse


def model_inputs(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the typed model inputs and label for each training pair, filling nulls with per-type defaults."""
    return features.model_inputs(
        Datasets(spark, source_dir, run_time).training_set, spec
    )


def train_test_split(
    spark: SparkSession,
    source_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each rated pair to 'train' or 'test' using a reproducible random split."""
    split_col = random_split(train_share, seed).alias("split")
    return Datasets(spark, source_dir).ratings.select(
        *PAIR_KEYS, "action_rate", split_col
    )


def encode_features(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Encode the numeric, vocabulary, hashed, bucketized and crossed features of each training pair."""
    encoded_df = (
        Datasets(spark, source_dir, run_time)
        .encoded_pairs(spec)
        .select(*PAIR_KEYS, *spec.model_columns)
    )
    return encoded_df.withColumns(
        {name: F.col(name).cast("double") for name in spec.numbers}
    )


def encode_extra_crosses(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    crosses: tuple[Cross, ...] = (AGE_CATEGORY, GENDER_DISTRICT),
) -> DataFrame:
    """Encode each training pair with feature crosses that are not in the default spec."""
    encoded_df = Datasets(spark, source_dir, run_time).encoded_pairs(
        DEFAULT_SPEC.with_crosses(*crosses)
    )
    return encoded_df.select(*PAIR_KEYS, *(cross.column for cross in crosses))


def wide_slots(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Assemble each training pair's sparse indicator vector for the wide component."""
    encoded_df = Datasets(spark, source_dir, run_time).encoded_pairs(spec)
    return encoded_df.select(
        *PAIR_KEYS, features.active_wide_indices(spec).alias("slots")
    )


def deep_inputs(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Assemble each training pair's dense vector of numeric features and embeddings for the deep component."""
    datasets = Datasets(spark, source_dir, run_time)
    model = datasets.model(version)
    return datasets.encoded_pairs(model.spec).select(
        *PAIR_KEYS, model.deep_inputs().alias("inputs")
    )


def normalized_deep_inputs(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Return each pair's normalized dense vector, as fed to the first layer, to identify poorly scaled inputs."""
    datasets = Datasets(spark, source_dir, run_time)
    model = datasets.model(version)
    return datasets.encoded_pairs(model.spec).select(
        *PAIR_KEYS, model.normalized(model.deep_inputs()).alias("inputs")
    )


def normalization_statistics(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    version: str = CURRENT_MODEL,
    momentum: float = FULL_SIZE.momentum,
) -> DataFrame:
    """Compute each deep input's mean and variance over all training pairs, and its moving statistics after one update."""
    datasets = Datasets(spark, source_dir, run_time)
    model = datasets.model(version)
    features_by_entity = {
        entity_key: pin(
            features.with_codes(df, model.spec, entity_key).select(
                "pairs", *model.spec.side_columns(entity_key)
            )
        )
        for entity_key, df in datasets.weighted_sides(model.spec).items()
    }
    distribution = InputDistribution.of_sides(features_by_entity, model.spec)
    batch_stats = distribution.statistics(model.tensors)
    moving_stats = distribution.moving_statistics(model.tensors, momentum)
    stats_df = create_literal_df(
        spark,
        input_no=np.arange(model.spec.deep_width, dtype=np.int32),
        batch_mean=batch_stats["norm_mean"][0],
        batch_variance=batch_stats["norm_variance"][0],
        moving_mean=moving_stats["norm_mean"][0],
        moving_variance=moving_stats["norm_variance"][0],
    )
    return stats_df.filter(F.lit(distribution.pair_count > 0))


def user_serving_features(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Save each user's imputed inputs and encoded features, excluding PII columns."""
    inputs = select_user_inputs(Datasets(spark, source_dir, run_time).user_profiles)
    encoded_df = features.with_codes(inputs, spec, USER_ID).drop(
        *spec.blank_flags.values()
    )
    return Warehouse(spark, root).save(
        "user-features", format_timestamp(run_time), encoded_df
    )


def request_serving_features(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Save the price, district and encoded features of every open request, and the availability of all requests."""
    warehouse = Warehouse(spark, root)
    timestamp = format_timestamp(run_time)
    inputs = select_request_inputs(Datasets(spark, source_dir).request_profiles)
    warehouse.save(
        "request-availability", timestamp, inputs.select(REQUEST_ID, "is_taken")
    )
    categorical_cols = [feature.column for feature in spec.categoricals_of(REQUEST_ID)]
    encoded_df = features.with_codes(filter_open_requests(inputs), spec, REQUEST_ID)
    return warehouse.save(
        "request-features",
        timestamp,
        encoded_df.select(
            REQUEST_ID, "price", "help_request_district", *categorical_cols
        ),
    )
