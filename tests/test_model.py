import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from helprank.defaults import CURRENT_MODEL, FULL_SIZE_MODEL
from helprank.functions.encoding import text_hash
from helprank.model import weights
from helprank.model.network import fold_weights
from helprank.model.spec import AGE_CATEGORY, DEFAULT_SPEC, Cross, Hashed, shared_spec
from helprank.model.wide_deep import WideDeepModel
from helprank.operators.features import encode_rows, model_inputs
from helprank.plans import evaluation, migration
from helprank.plans.datasets import Datasets
from helprank.schemas import PAIR_KEYS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.dense_model import DenseModel


def test_default_model_dimensions():
    assert (DEFAULT_SPEC.slot_count, DEFAULT_SPEC.deep_width) == (1348, 1742)
    assert list(DEFAULT_SPEC.first_slots.values()) == [
        0,
        18,
        20,
        38,
        338,
        538,
        738,
        1138,
        1148,
    ]
    tensors = weights.initial_tensors(DEFAULT_SPEC, (1024, 512, 256), seed=0)
    assert sum(tensor.size for tensor in tensors.values()) == 2_725_134


def test_spec_json_round_trip():
    spec = DEFAULT_SPEC.with_crosses(AGE_CATEGORY).with_widths({"title": 7})
    assert type(spec).from_dict(json.loads(json.dumps(spec.to_dict()))) == spec


def test_invalid_specs_are_rejected():
    with pytest.raises(ValueError, match="undefined features.*price"):
        DEFAULT_SPEC.with_crosses(Cross("age_price", ("age", "price"), 10))
    with pytest.raises(ValueError, match="distinct"):
        DEFAULT_SPEC.with_crosses(AGE_CATEGORY, AGE_CATEGORY)
    with pytest.raises(ValueError, match="fitting type.*price"):
        replace(
            DEFAULT_SPEC,
            categoricals=(*DEFAULT_SPEC.categoricals, Hashed("price", 10, 4)),
        )
    with pytest.raises(ValueError, match="differently"):
        shared_spec([DEFAULT_SPEC, replace(DEFAULT_SPEC, numbers=("age",))])


def test_error_reports_missing_input_column(spark, small):
    with pytest.raises(ValueError, match=r"needs input columns \['price'\]"):
        model_inputs(Datasets(spark, small).training_set.drop("price"), DEFAULT_SPEC)


def test_encoding_before_join_matches_encoding_after_join(spark, awkward):
    spec = DEFAULT_SPEC.with_crosses(
        AGE_CATEGORY, Cross("texts", ("user_interest", "title", "gender"), 50)
    )
    datasets = Datasets(spark, awkward)
    columns = [*PAIR_KEYS, *spec.model_columns]
    assert_same_rows(
        datasets.encoded_pairs(spec).select(columns),
        encode_rows(datasets.training_set, spec).select(columns),
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_full_size_model_scores_match_dense_reference(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    datasets = Datasets(spark, source_dir)
    model = datasets.model(FULL_SIZE_MODEL)
    assert model.hidden_units == (1024, 512, 256)
    expected = DenseModel(
        model.spec, datasets.encoded_pairs(model.spec).orderBy(PAIR_KEYS).toPandas()
    ).scores(model.tensors)
    scores = (
        evaluation.score_pairs_full_size(spark, source_dir)
        .orderBy(PAIR_KEYS)
        .toPandas()["score"]
    )
    np.testing.assert_allclose(scores, expected, rtol=1e-9)


@pytest.mark.parametrize("hidden_units", [(16, 8, 4), (33, 7), (300, 200, 100), ()])
def test_scores_are_bitwise_identical_across_batch_sizes_and_positions(hidden_units):
    spec = DEFAULT_SPEC.with_widths(3)
    network = fold_weights(spec, weights.initial_tensors(spec, hidden_units, seed=0))
    batches = [
        {name: np.ones(size, int) for name in spec.model_columns}
        for size in (1, 2, 7, 193, 5001)
    ]
    assert len({score for batch in batches for score in network.score(batch)[1]}) == 1


def test_transform_scores_raw_rows_and_preserves_input_columns(spark, awkward, model):
    pairs_df = Datasets(spark, awkward).training_set
    scored_df = model.transform(pairs_df)
    assert_same_rows(scored_df.drop("score"), pairs_df)
    assert_matches_sql(scored_df.select(*PAIR_KEYS, "score"), "score_pairs", awkward)
    wide_scores_df = (
        model.wide_only()
        .transform(pairs_df)
        .selectExpr(*PAIR_KEYS, "score AS wide_score")
    )
    assert_matches_sql(wide_scores_df, "score_pairs", awkward)


def test_model_save_load_round_trip(spark, small, warehouse):
    spec = DEFAULT_SPEC.with_widths(2).with_crosses(AGE_CATEGORY)
    saved = WideDeepModel(
        spec, weights.initial_tensors(spec, (5, 3), seed=1), {"epochs": 0}
    )
    warehouse.models.save("007", saved)
    loaded = Datasets(spark, small).model(f"{warehouse.root.uri}/models/007")
    assert (loaded.spec, loaded.details, warehouse.models.versions()) == (
        spec,
        saved.details,
        ["007"],
    )
    np.testing.assert_equal(loaded.tensors, saved.tensors)
    with pytest.raises(FileExistsError):
        warehouse.models.save("007", saved)
    with pytest.raises(FileNotFoundError, match="no model with version '7'"):
        warehouse.models.load("7")


@pytest.mark.parametrize(
    ("left_out", "error", "message"),
    [
        ("true", LookupError, "no weights for this model"),
        (
            "tensor = 'embedding_title' AND row_no = 5",
            ValueError,
            "embedding_title has missing",
        ),
        (
            "tensor = 'kernel_2' AND row_no = 7",
            ValueError,
            r"bias_2 has shape \(1, 8\) instead of \(1, 7\)",
        ),
        ("tensor = 'norm_mean'", ValueError, "norm_mean has shape None"),
    ],
)
def test_incomplete_model_is_rejected(spark, small, left_out, error, message):
    with pytest.raises(error, match=message):
        WideDeepModel.from_table(
            Datasets(spark, small).weights(CURRENT_MODEL).where(f"NOT ({left_out})")
        )


def test_oversized_model_is_rejected_before_loading(spark, small, monkeypatch):
    monkeypatch.setattr(weights, "MAX_WEIGHTS", 1_000_000)
    with pytest.raises(ValueError, match="too many"):
        Datasets(spark, small).model(FULL_SIZE_MODEL)


def test_export_with_remapped_buckets_preserves_scores(spark, awkward, model):
    # Synthetic export of the current model, with every hash bucket index shifted up by one.
    spec, exported = model.spec, dict(model.tensors)
    bucket_counts = {
        feature.name: feature.size
        for feature in spec.features
        if isinstance(feature, Hashed | Cross)
    }
    wide_weights = dict(
        zip(
            spec.first_slots,
            np.split(model.tensors["wide"][0], list(spec.first_slots.values())[1:]),
        )
    )
    for name in bucket_counts:
        wide_weights[name] = np.roll(wide_weights[name], 1)
        if name != "cross":
            exported[f"embedding_{name}"] = np.roll(
                exported[f"embedding_{name}"], 1, axis=0
            )
    leading_features = [
        "age",
        "category",
        "description",
        "gender",
        "cross",
        "help_request_district",
    ]
    trailing_features = ["title", "user_district", "user_interest"]
    exported["wide"] = np.concatenate(
        [wide_weights[name] for name in leading_features + trailing_features]
    )[:, None]
    spans = spec.deep_spans
    column_order = np.r_[
        0,
        *(spans[name] for name in leading_features if name in spans),
        1,
        *(spans[name] for name in trailing_features),
    ]
    for name in ("norm_mean", "norm_variance", "norm_scale", "norm_shift", "kernel_1"):
        exported[name] = exported[name][:, column_order]
    exported |= {
        name: tensor.T
        for name, tensor in exported.items()
        if name.startswith("kernel_")
    }

    num_buckets = F.create_map(
        *(F.lit(value) for item in bucket_counts.items() for value in item)
    )[F.col("feature")]
    buckets_df = migration.texts_to_bucket(spark, awkward).withColumn(
        "code", (text_hash(F.col("text")) + 1) % num_buckets
    )
    scored_df = migration.score_with_export(
        spark, awkward, weights.tensor_table(spark, exported), buckets_df
    )
    assert_matches_sql(
        scored_df.where("unlisted_count = 0").drop("unlisted_count"),
        "score_pairs",
        awkward,
    )
