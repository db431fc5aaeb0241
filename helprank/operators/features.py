"""Apply a feature spec to users, requests and pairs."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helprank.functions.encoding import NO_CODE, cross_code
from helprank.functions.values import fill_by_type
from helprank.model.spec import Cross, FeatureSpec, Input
from helprank.operators.joins import lookup_join
from helprank.operators.labels import with_label
from helprank.operators.profiles import (
    filter_open_requests,
    select_request_inputs,
    select_user_inputs,
)
from helprank.schemas import PAIR_KEYS, REQUEST_ID, USER_ID


def fill_inputs(df: DataFrame, inputs: Sequence[Input]) -> DataFrame:
    """Cast each input to its declared type and fill missing values, leaving other columns unchanged."""
    if missing_columns := [
        field.name for field in inputs if field.name not in df.columns
    ]:
        raise ValueError(
            f"the model needs input columns {missing_columns}, but got only {df.columns}"
        )
    return df.withColumns(
        {field.name: fill_by_type(F.col(field.name), field.kind) for field in inputs}
    )


def model_inputs(training_set: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select both ids as strings, the spec's inputs with missing values filled, and the label."""
    id_exprs = [f"string(coalesce({key}, 0)) AS {key}" for key in PAIR_KEYS]
    filled = with_label(fill_inputs(training_set, spec.inputs))
    return filled.selectExpr(*id_exprs, *(field.name for field in spec.inputs), "label")


def with_codes(df: DataFrame, spec: FeatureSpec, side: str) -> DataFrame:
    """Fill missing values in the user or request inputs and add their categorical codes and blank flags."""
    inputs = spec.inputs_of(side)
    codes = {
        feature.column: feature.encode(F.col(feature.name))
        for feature in spec.categoricals_of(side)
    }
    flags = {
        spec.blank_flags[field.name]: F.col(field.name) == ""
        for field in inputs
        if field.name in spec.blank_flags
    }
    return fill_inputs(df, inputs).withColumns(codes | flags)


def side_features(df: DataFrame, spec: FeatureSpec, side: str) -> DataFrame:
    """Encode users or requests, keeping only the id and the model's feature columns."""
    return with_codes(df, spec, side).selectExpr(side, *spec.side_columns(side))


def build_user_features(profiles: DataFrame, spec: FeatureSpec) -> DataFrame:
    return side_features(select_user_inputs(profiles), spec, USER_ID)


def build_request_features(profiles: DataFrame, spec: FeatureSpec) -> DataFrame:
    return side_features(select_request_inputs(profiles), spec, REQUEST_ID)


def build_open_request_features(profiles: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Build features for the recommendation candidates. Taken requests are filtered out before scoring."""
    return build_request_features(filter_open_requests(profiles), spec)


def encode_cross(
    cross: Cross, spec: FeatureSpec, overrides: Mapping[str, Column] | None = None
) -> Column:
    """Encode a feature cross from a pair's encoded columns, applying any column `overrides`."""
    columns = [
        (overrides or {}).get(name, F.col(name)) for name in spec.columns_of(cross)
    ]
    codes = columns[: len(cross.parts)]
    flags = columns[len(cross.parts) :]
    code = cross_code(codes, spec.sizes_of(cross), cross.size, cross.fingerprinted)
    return (
        F.when(reduce(operator.or_, flags), NO_CODE).otherwise(code) if flags else code
    )


def with_crosses(pairs: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add feature crosses to pairs that already have encoded user and request columns."""
    return pairs.withColumns(
        {cross.column: encode_cross(cross, spec) for cross in spec.crosses}
    )


def encode_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Encode rows that contain raw user and request inputs, such as a training snapshot."""
    return with_crosses(
        with_codes(with_codes(df, spec, USER_ID), spec, REQUEST_ID), spec
    )


def encode_pairs(
    pairs: DataFrame, users: DataFrame, requests: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Encode id pairs by joining the `side_features` of users and requests.

    Equivalent to `encode_rows` on the joined profiles, but hashes each string once per profile instead of
    once per pair, and avoids shuffling text columns.
    """
    joined = lookup_join(lookup_join(pairs, users, USER_ID), requests, REQUEST_ID)
    return with_crosses(joined.fillna(spec.missing_values(*spec.inputs)), spec)


def ablate_input(field: Input, spec: FeatureSpec) -> dict[str, Column]:
    """Return the encoded columns, including feature crosses, that change when one input is treated as missing."""
    overrides = {
        name: F.lit(value) for name, value in spec.missing_values(field).items()
    }
    crosses = {
        cross.column: encode_cross(cross, spec, overrides)
        for cross in spec.crosses
        if field.name in cross.parts
    }
    return overrides | crosses


def active_wide_indices(spec: FeatureSpec) -> Column:
    """Return the nonzero indices of an encoded pair's indicator vector, in ascending order."""
    offsets = spec.first_slots
    slots = (
        f"if({feat.column} < 0, {NO_CODE}, {feat.column} + {offsets[feat.name]})"
        for feat in spec.features
    )
    return F.expr(f"array_remove(array({', '.join(slots)}), {NO_CODE})")
