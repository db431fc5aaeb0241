"""Derive labels from actions. A pair's label comes from its highest-rated action, not its latest."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helprank.defaults import ACTION_RATINGS, SEED, TRAIN_FRACTION
from helprank.functions.stamps import as_utc, hour_start
from helprank.functions.values import action_rate
from helprank.operators.joins import DictionaryEncoder, lookup_join
from helprank.operators.profiles import select_request_inputs, select_user_inputs
from helprank.schemas import PAIR_KEYS, REQUEST_ID, TRAINING_SET_SCHEMA, USER_ID

_SPLIT_BUCKETS = 1_000_000
# Below this user count, the extra jobs for dictionary encoding cost more than shuffling the strings.
_FEWEST_USERS_TO_SHORTEN = 50_000


def action_rates(
    actions: DataFrame, rating_by_action: Mapping[str, int] = ACTION_RATINGS
) -> DataFrame:
    """Return the highest rating and the action counts for each pair. Also accepts a streaming DataFrame."""
    return (
        actions.withColumn("rate", action_rate(F.col("action_type"), rating_by_action))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("max(rate) AS action_rate"),
            F.expr("count(*) AS action_count"),
            F.expr("count_if(rate IS NULL) AS unrated_count"),
        )
    )


def with_profiles(pairs: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Left-join the user and request profiles to each pair, leaving nulls where a profile no longer exists.

    Requests are joined last so that their long text columns are never shuffled with the pairs.
    """
    return lookup_join(
        lookup_join(pairs, select_user_inputs(users), USER_ID),
        select_request_inputs(requests),
        REQUEST_ID,
    )


def training_set(
    ratings: DataFrame, users: DataFrame, requests: DataFrame
) -> DataFrame:
    """Join the rated pairs to both profiles without filling missing values."""
    return with_profiles(ratings, users, requests).to(TRAINING_SET_SCHEMA)


def training_set_from_snapshots(
    ratings: DataFrame, users: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build `training_set` from stored users, rescanning them to dictionary-encode strings and shrink the shuffle."""
    if users.count() < _FEWEST_USERS_TO_SHORTEN:
        return training_set(ratings, users, requests)
    inputs = select_user_inputs(users)
    encoder = DictionaryEncoder(
        inputs, [name for name, dtype in inputs.dtypes if dtype == "string"]
    )
    pairs = lookup_join(
        lookup_join(ratings, encoder.shorten(inputs), USER_ID),
        select_request_inputs(requests),
        REQUEST_ID,
    )
    return encoder.restore(pairs).to(TRAINING_SET_SCHEMA)


def with_label(ratings: DataFrame) -> DataFrame:
    """Add the regression target. A pair without a known action counts as a dislike."""
    return ratings.withColumn("label", F.expr("coalesce(double(action_rate), 0)"))


def random_split(train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Assign 'train' or 'test' by hashing the pair, so the split is deterministic across retries and reruns."""
    # xxhash64 skips nulls, so without the null flag (null, 5) and (5, null) would hash to the same bucket.
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.isnull(USER_ID), *PAIR_KEYS), F.lit(_SPLIT_BUCKETS)
    )
    return F.when(bucket < train_fraction * _SPLIT_BUCKETS, "train").otherwise("test")


def arrived_before(cutoff: datetime) -> Column:
    """Return whether an action was ingested before `cutoff`. A null `stored_at` counts as before the cutoff."""
    return F.isnull("stored_at") | (F.col("stored_at") < as_utc(cutoff))


def detect_label_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` ratings that add a pair to `stored` or increase its rating, with a `change_type`.

    A pair inserted by one merge stays 'inserted' when a later merge increases its rating, so the result
    does not depend on how the new actions were batched.
    """
    existing = stored.selectExpr(
        *PAIR_KEYS, "action_rate AS stored_rate", "change_type AS stored_change"
    )
    is_new = F.isnull("stored_change")
    is_raised = F.expr(
        "action_rate > stored_rate OR (action_rate IS NOT NULL AND stored_rate IS NULL)"
    )
    change_type = F.when(
        is_new | (F.col("stored_change") == "inserted"), "inserted"
    ).otherwise("raised")
    return (
        lookup_join(incoming, existing, PAIR_KEYS, match_nulls=True)
        .filter(is_new | is_raised)
        .select(*PAIR_KEYS, "action_rate", change_type.alias("change_type"))
    )


def build_label_history(
    actions: DataFrame, rating_by_action: Mapping[str, int] = ACTION_RATINGS
) -> DataFrame:
    """Build an SCD Type 2 history of each pair's label as seen by hourly runs.

    Actions are pre-aggregated by pair and hour, so each window partition has at most one row per hour
    of the log, regardless of how many actions the pair has.
    """
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("valid_from")
    preceding_hours = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        actions.filter("stored_at IS NOT NULL")
        .groupBy(
            *PAIR_KEYS,
            hour_start(F.col("stored_at"), hours_later=1).alias("valid_from"),
        )
        .agg(
            F.max(action_rate(F.col("action_type"), rating_by_action)).alias(
                "action_rate"
            )
        )
        .withColumns(
            {
                "run_no": F.row_number().over(pair_window),
                "known": F.max("action_rate").over(preceding_hours),
            }
        )
        .filter("run_no = 1 OR greatest(action_rate, known) IS DISTINCT FROM known")
        .select(
            *PAIR_KEYS,
            "valid_from",
            F.lead("valid_from").over(pair_window).alias("valid_to"),
            "action_rate",
        )
    )
