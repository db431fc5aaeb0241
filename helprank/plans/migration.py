"""Migrate the legacy single-machine Keras model and CSV snapshots without retraining.

An export is a table (tensor, row_no, weights) in the Keras layout. Tensors have names such as `dense/kernel` (the wide
component), `dense_1/bias`, `batch_normalization/gamma` and `userDistrict_embedding/embedding_weights`. A kernel has one
row per input, with inputs sorted alphabetically by feature column name.

Legacy models use a different hash function for text and crossed features. `imported_model` records this in the
feature spec, so the model can be saved, published and served like any other, including on unseen text values.
A model with a custom hash function can still be scored with `score_with_export`, given a `buckets` lookup table
(feature, text, code) that maps each row of `texts_to_bucket` to its hash bucket.
"""

import re
from collections.abc import Sequence
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.defaults import EXPORTED_MODEL, RUN_TIME
from helprank.functions.encoding import NO_CODE, code_combinations
from helprank.functions.stamps import STAMP_PATTERN
from helprank.model.spec import DEFAULT_SPEC, Cross, Feature, FeatureSpec, Ranges
from helprank.model.weights import collect_tensors, shapes_of, with_saved_widths
from helprank.model.wide_deep import WideDeepModel
from helprank.operators.features import encode_pairs, with_codes
from helprank.operators.joins import (
    broadcast_if_small,
    create_literal_df,
    lookup_join,
    union_all,
)
from helprank.operators.labels import with_label
from helprank.operators.release_log import ReleaseNames
from helprank.plans.datasets import Datasets
from helprank.plans.extract import APP_COLUMNS
from helprank.plans.serving import store_first_pages
from helprank.schemas import PAIR_KEYS
from helprank.session import run_concurrently, pin
from helprank.sources.legacy_snapshots import parse_snapshot, read_records
from helprank.sources.snapshots import SnapshotStore
from helprank.sources.warehouse import Warehouse

# Maps our column names to those used in the legacy CSV headers and tensor names.
LEGACY_NAMES = APP_COLUMNS | {
    "action_rate": "actionRate",
    "user_district": "userDistrict",
    "user_interest": "userInterest",
    "help_request_district": "helpRequestDistrict",
}
_KERAS_TENSORS = {
    "dense/kernel": "wide",
    "dense/bias": "wide_bias",
    "batch_normalization/gamma": "norm_scale",
    "batch_normalization/beta": "norm_shift",
    "batch_normalization/moving_mean": "norm_mean",
    "batch_normalization/moving_variance": "norm_variance",
}


def import_user_snapshot(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Import a legacy UserData_<timestamp>.csv as a Parquet snapshot that a release can reference."""
    warehouse = Warehouse(spark, root)
    return _import_snapshot(warehouse, warehouse.users, path, required=["id"])


def import_request_snapshot(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Import a legacy HelpRequestData_<timestamp>.csv as a Parquet snapshot that a release can reference."""
    warehouse = Warehouse(spark, root)
    return _import_snapshot(
        warehouse, warehouse.requests, path, required=["id", "is_taken"]
    )


def import_training_snapshot(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Import a legacy training CSV as a Parquet snapshot with the same base name, for use in training."""
    warehouse = Warehouse(spark, root)
    return _import_snapshot(warehouse, warehouse.training_sets, path, required=[])


def migrate_release(
    spark: SparkSession,
    weights: DataFrame,
    version: str,
    users_csv: str,
    requests_csv: str,
    root: str,
) -> DataFrame:
    """Import an exported model and both profile snapshots, publish the release, and store each user's first page.

    The release is published last and only once, so a failed import publishes nothing and the job is safe to rerun.
    """
    warehouse = Warehouse(spark, root)
    run_concurrently(
        spark,
        lambda: warehouse.models.ensure(version, imported_model(weights)),
        partial(import_user_snapshot, spark, users_csv, root),
        partial(import_request_snapshot, spark, requests_csv, root),
    )
    release = warehouse.publish_once(
        ReleaseNames(
            version,
            _parse_snapshot_name(users_csv)[0],
            _parse_snapshot_name(requests_csv)[0],
        )
    )
    return store_first_pages(release).withColumn("model_version", F.lit(version))


def imported_model(
    weights: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> WideDeepModel:
    """Build a model from an export, preserving the Keras hash buckets for text and crossed features."""
    return build_model_from_export(weights, spec.with_fingerprints())


def score_imported_model(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    version: str = EXPORTED_MODEL,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Score every training pair with a model from the `model_exports` table, using its original hash buckets."""
    data = Datasets(spark, source_dir, run_time)
    model = imported_model(data.weights(version, "model_exports"), spec)
    return _scores(data.encoded_pairs(model.spec), model)


def texts_to_bucket(
    spark: SparkSession, source_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """List the values an export must map to buckets: distinct hashed texts and crossed codes such as '15:-1'."""
    text_dfs = [
        inputs.unpivot(
            [], [feature.name for feature in spec.hashed_of(side)], "feature", "text"
        )
        for side, inputs in Datasets(spark, source_dir).inputs.items()
    ]
    for cross in spec.crosses:
        combinations = [
            ":".join(map(str, codes))
            for codes in code_combinations(spec.sizes_of(cross))
        ]
        text_dfs.append(
            create_literal_df(
                spark, feature=[cross.name] * len(combinations), text=combinations
            )
        )
    return union_all(text_dfs).filter("text != ''").distinct()


def score_with_export(
    spark: SparkSession,
    source_dir: str,
    weights: DataFrame,
    buckets: DataFrame,
    run_time: datetime = RUN_TIME,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Score every training pair with an exported model and its bucket lookup table.

    Text or crossed features without a valid bucket are treated as missing and counted per pair in `unlisted_count`.
    """
    data = Datasets(spark, source_dir, run_time)
    model = build_model_from_export(weights, spec)
    encoded_sides = []
    for side, inputs in data.inputs.items():
        # Use digests as join keys to avoid shuffling long text values.
        digests = [
            _digest(feature.name).alias(feature.name)
            for feature in spec.hashed_of(side)
        ]
        encoded = with_codes(inputs, spec, side).select(
            side, *spec.side_columns(side), *digests
        )
        for feature in spec.hashed_of(side):
            encoded = _remap_buckets(
                encoded,
                _get_feature_buckets(buckets, feature, _digest("text")),
                feature,
            )
        encoded_sides.append(encoded)
    pairs = encode_pairs(with_label(data.ratings), *encoded_sides, spec)
    for cross in spec.crosses:
        keyed_pairs = pairs.withColumn(
            cross.name, F.concat_ws(":", *(f"{part}_code" for part in cross.parts))
        )
        pairs = _remap_buckets(
            keyed_pairs,
            broadcast_if_small(_get_feature_buckets(buckets, cross, F.col("text"))),
            cross,
        )
    unlisted_flags = (
        F.expr(f"int({name} IS TRUE)")
        for name in pairs.columns
        if name.endswith("_is_unlisted")
    )
    return _scores(
        pairs.withColumn("unlisted_count", sum(unlisted_flags, F.lit(0))),
        model,
        "unlisted_count",
    )


def build_model_from_export(
    weights: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> WideDeepModel:
    """Build a model by converting exported Keras tensors to the `WideDeepModel` layout."""
    name_mapping = _KERAS_TENSORS | {
        f"{_keras_name(feature)}_embedding/embedding_weights": f"embedding_{feature.name}"
        for feature in spec.categoricals
    }
    tensors = {
        name_mapping.get(name)
        or re.sub(r"dense_([0-9]+)/(kernel|bias)", r"\2_\1", name): tensor
        for name, tensor in collect_tensors(weights).items()
    }
    spec = with_saved_widths(spec, shapes_of(tensors))
    wide_order, deep_order = (np.argsort(order) for order in keras_input_order(spec))
    for name, tensor in tensors.items():
        if name == "wide" or name.startswith("kernel_"):
            tensor = tensor.T
        if name == "wide":
            tensor = tensor[:, wide_order]
        elif name == "kernel_1" or name.startswith("norm_"):
            tensor = tensor[:, deep_order]
        tensors[name] = tensor
    return WideDeepModel(spec, tensors)


def keras_input_order(spec: FeatureSpec) -> tuple[list[int], list[int]]:
    """Return the indices of the wide and deep inputs, each in Keras input order."""
    wide = {}
    deep = {name: [index] for index, name in enumerate(spec.numbers)}
    for feature, offset in zip(spec.features, spec.first_slots.values()):
        wide[f"{_keras_name(feature)}_indicator"] = range(offset, offset + feature.size)
    for feature, span in zip(spec.categoricals, spec.deep_spans.values()):
        deep[f"{_keras_name(feature)}_embedding"] = range(span.start, span.stop)
    return tuple(
        [index for name in sorted(columns) for index in columns[name]]
        for columns in (wide, deep)
    )


def _import_snapshot(
    warehouse: Warehouse, store: SnapshotStore, path: str, required: Sequence[str]
) -> DataFrame:
    """Store valid records and quarantine the rest. Raises NameConflictError if the name holds different content."""
    name, timestamp = _parse_snapshot_name(path)
    header = [LEGACY_NAMES.get(column, column) for column in store.schema.names]
    parsed = pin(
        parse_snapshot(
            read_records(warehouse.spark, path), store.schema, header, required
        )
    )
    snapshot = store.ensure(name, parsed.filter("reason IS NULL").select("row.*"))
    warehouse.derive(
        "rejected-records",
        name,
        lambda: parsed.filter("reason IS NOT NULL").drop("row"),
    )
    return snapshot.select(F.lit(timestamp).alias("snapshot_version"), "*")


def _parse_snapshot_name(path: str) -> tuple[str, str]:
    """Return the Parquet snapshot name and the timestamp for a CSV snapshot path."""
    if not (match := re.search(rf"([^/]+_({STAMP_PATTERN}))\.csv/?\Z", path)):
        raise ValueError(f"{path} is not named <table>_<ddMMyyyy_HHmmss>.csv")
    return f"{match[1]}.parquet", match[2]


def _scores(pairs: DataFrame, model: WideDeepModel, *extra_columns: str) -> DataFrame:
    return model.score(pairs).select(
        *PAIR_KEYS, "label", "wide_score", "deep_score", "score", *extra_columns
    )


def _keras_name(feature: Feature) -> str:
    if isinstance(feature, Cross):
        return "_X_".join(
            sorted(LEGACY_NAMES.get(part, part) for part in feature.parts)
        )
    name = LEGACY_NAMES.get(feature.name, feature.name)
    return f"{name}_bucketized" if isinstance(feature, Ranges) else name


def _digest(text_column: str) -> Column:
    return F.unhex(F.sha2(text_column, 256))


def _get_feature_buckets(
    buckets: DataFrame, feature: Feature, key: Column
) -> DataFrame:
    """Return the lowest valid `bucket` per join key, with the key column named after the feature."""
    valid_buckets = buckets.filter(
        (F.col("feature") == feature.name) & F.col("code").between(0, feature.size - 1)
    )
    return valid_buckets.groupBy(key.alias(feature.name)).agg(
        F.min("code").cast("int").alias("bucket")
    )


def _remap_buckets(
    df: DataFrame, bucket_lookup: DataFrame, feature: Feature
) -> DataFrame:
    """Replace a feature's non-missing codes with the exported buckets and flag unmatched rows."""
    code = F.expr(
        f"if({feature.column} = {NO_CODE}, {NO_CODE}, coalesce(bucket, {NO_CODE}))"
    )
    is_unlisted = F.expr(f"{feature.column} != {NO_CODE} AND bucket IS NULL")
    updates = {feature.column: code, f"{feature.name}_is_unlisted": is_unlisted}
    return (
        lookup_join(df, bucket_lookup, feature.name)
        .withColumns(updates)
        .drop(feature.name, "bucket")
    )
