"""Data quality metrics for the source data and for how well the feature spec fits it."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helprank.functions.values import finite_or_null, is_missing
from helprank.model.spec import FeatureSpec, Hashed
from helprank.operators.features import active_wide_indices
from helprank.operators.joins import create_literal_df, union_all
from helprank.operators.ordered import in_blocks, with_running_aggregates
from helprank.session import pin

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def check_referential_integrity(
    links: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """For each foreign key in `links`, count nulls, duplicate rows and values with no `id` in the target table."""
    distinct_rows = links.groupBy(*links.columns).agg(F.count("*").alias("copies"))
    key_counts = (
        distinct_rows.unpivot("copies", list(targets), "column_name", "id")
        .groupBy("column_name", "id")
        .agg(F.expr("sum(copies) AS copies"), F.expr("sum(copies - 1) AS repeats"))
    )
    target_ids = union_all(
        target.selectExpr(f"'{name}' AS column_name", "id", "true AS is_known")
        for name, target in targets.items()
    )
    metrics = {
        "row_count": "sum(copies)",
        "null_rows": "sum(copies) FILTER (WHERE id IS NULL)",
        "dangling_rows": "sum(copies) FILTER (WHERE id IS NOT NULL AND is_known IS NULL)",
        "dangling_ids": "count(id) FILTER (WHERE is_known IS NULL)",
        "repeated_rows": "sum(repeats)",
    }
    return (
        key_counts.join(target_ids, ["column_name", "id"], "left")
        .unionByName(
            create_literal_df(links.sparkSession, column_name=list(targets)),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"coalesce({expr}, 0) AS {name}")
                for name, expr in metrics.items()
            )
        )
    )


def count_pairs_by_value(
    pairs: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Count the `pairs` per distinct value of each column in a single pass."""
    grouped = pairs.groupingSets([[name] for name in columns], *columns)
    grouping_col = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    counts = pin(
        grouped.agg(grouping_col.alias("counted_by"), F.count("*").alias("pairs"))
    )
    return {
        name: counts.filter(F.col("counted_by") == name).select(name, "pairs")
        for name in columns
    }


def weight_by_pair_count(
    pairs: DataFrame, profiles: DataFrame, side: str, how: str = "left"
) -> DataFrame:
    """Count the `pairs` for each user or request id and join its profile.

    Metrics over one side's columns can use these counts as weights instead of joining a profile to every pair.
    """
    return (
        pairs.groupBy(side).agg(F.count("*").alias("pairs")).join(profiles, side, how)
    )


def compute_coverage(
    weighted: DataFrame,
    dtypes: Mapping[str, str],
    vocabularies: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count the pairs with missing, out-of-vocabulary and usable values for each column in `dtypes`."""
    counts = []
    for name, dtype in dtypes.items():
        missing = is_missing(F.col(name), dtype)
        in_vocab = (
            F.col(name).isin(*vocabularies[name])
            if name in vocabularies
            else F.lit(True)
        )
        conditions = {
            "missing_count": missing,
            "unknown_count": ~missing & ~in_vocab,
            "usable_count": ~missing & in_vocab,
        }
        totals = (
            F.sum(F.when(condition, F.col("pairs"))).alias(metric)
            for metric, condition in conditions.items()
        )
        counts.append(F.struct(F.lit(name).alias("input_name"), *totals))
    return (
        weighted.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .fillna(0)
    )


def estimate_text_cardinality(
    weighted: DataFrame, features: Sequence[Hashed]
) -> DataFrame:
    """For each hashed input, count the pairs with a non-empty value and estimate its cardinality with HyperLogLog."""
    counts = (
        f"""struct('{feature.name}' AS input_name, {feature.size} AS bucket_count,
                   coalesce(sum(pairs) FILTER (WHERE {feature.name} != ''), 0) AS pair_count,
                   hll_sketch_estimate(hll_sketch_agg(nullif({feature.name}, ''), {_SKETCH_BITS})) AS distinct_estimate)"""
        for feature in features
    )
    return weighted.selectExpr(f"array({', '.join(counts)}) AS counts").select(
        F.inline("counts")
    )


def compute_weighted_deciles(
    weighted_dfs: Iterable[DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute the nine deciles of each column's finite values, weighting each row by its `pairs` count."""
    values = union_all(
        df.select(
            F.lit(name).alias("input_name"),
            finite_or_null(F.col(name).cast("double")).alias("value"),
            "pairs",
        )
        for df in weighted_dfs
        for name in columns
        if name in df.columns
    )
    counts = (
        values.filter("value IS NOT NULL")
        .groupBy("input_name", "value")
        .agg(F.sum("pairs").alias("pairs"))
    )
    partitioned = in_blocks(counts, ["input_name", "value"])
    totals = partitioned.groupBy("input_name").agg(F.sum("pairs").alias("value_count"))
    cumulative = with_running_aggregates(
        partitioned, ["value"], ["input_name"], up_to=(F.sum, F.col("pairs"))
    )
    deciles = "filter(sequence(1, 9), decile -> decile * value_count BETWEEN 10 * (up_to - pairs) + 1 AND 10 * up_to)"
    # `totals` has only one row per column, so it is safe to broadcast.
    return cumulative.join(F.broadcast(totals), "input_name").selectExpr(
        "input_name",
        f"explode({deciles}) AS decile",
        "value_count",
        "value AS boundary",
    )


def count_bucket_collisions(
    profiles: DataFrame, features: Sequence[Hashed]
) -> DataFrame:
    """For each non-empty hash bucket, count its profiles, distinct values and profiles with its most frequent value."""
    # Group by SHA-256 digest so that shuffle size does not depend on string length.
    entries = (
        F.struct(
            F.lit(feature.name).alias("feature"),
            feature.encode(F.col(feature.name)).alias("code"),
            F.unhex(F.sha2(feature.name, 256)).alias("digest"),
        )
        for feature in features
    )
    counts = (
        profiles.select(F.inline(F.array(*entries)))
        .filter("code >= 0")
        .groupBy("feature", "code", "digest")
        .count()
    )
    return counts.groupBy("feature", "code").agg(
        F.sum("count").alias("profile_count"),
        F.count("*").alias("text_count"),
        F.max("count").alias("top_text_count"),
    )


def compute_slot_support(encoded: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute the count and mean label of the pairs that activate each wide slot, including unused slots."""
    names, codes = zip(
        *(
            (feature.name, code)
            for feature in spec.features
            for code in range(feature.size)
        )
    )
    slots = create_literal_df(
        encoded.sparkSession, slot=range(spec.slot_count), feature=names, code=codes
    )
    slot_stats = (
        encoded.select(
            F.explode_outer(active_wide_indices(spec)).alias("slot"), "label"
        )
        .groupBy("slot")
        .agg(F.count("*").alias("pairs"), F.avg("label").alias("mean_label"))
    )
    return slots.join(slot_stats, "slot", "left").selectExpr(
        "int(slot) AS slot",
        "feature",
        "int(code) AS code",
        "coalesce(pairs, 0) AS pair_count",
        "mean_label",
    )


def compute_serving_skew(
    pairs: DataFrame, profiles: DataFrame, spec: FeatureSpec, side: str
) -> DataFrame:
    """Measure the training-serving skew of each categorical feature.

    `profiles` must contain all profiles of one side with their codes and an `is_served` flag. Skew is the
    total variation distance between the code distributions of the training pairs and the served profiles.
    """
    features = spec.categoricals_of(side)
    counts = (
        weight_by_pair_count(pairs, profiles, side, "full")
        .fillna({feat.column: feat.missing_code for feat in features})
        .unpivot(
            ["pairs", "is_served"],
            [F.col(feat.column).alias(feat.name) for feat in features],
            "feature",
            "code",
        )
        .unionByName(
            create_literal_df(
                pairs.sparkSession, feature=[feat.name for feat in features]
            ),
            allowMissingColumns=True,
        )
        .groupBy("feature", "code")
        .agg(
            F.expr("coalesce(sum(pairs), 0) AS trained"),
            F.count_if("is_served").alias("served"),
        )
    )
    feature_window = Window.partitionBy("feature")
    train_prob, serving_prob = (
        F.try_divide(name, F.sum(name).over(feature_window))
        for name in ("trained", "served")
    )
    return (
        counts.withColumn("gap", F.abs(train_prob - serving_prob))
        .groupBy("feature")
        .agg(
            F.expr("sum(gap) / 2 AS distance"),
            F.expr("sum(served) AS serving_rows"),
            F.expr("sum(if(trained = 0, served, 0)) AS unseen_rows"),
        )
    )
