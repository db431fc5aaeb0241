"""Source data quality reports and feature spec diagnostics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.defaults import RUN_TIME
from helprank.model.spec import DEFAULT_SPEC, FeatureSpec, Vocabulary
from helprank.operators import quality
from helprank.operators.features import with_codes
from helprank.operators.joins import union_all
from helprank.plans.datasets import Datasets
from helprank.schemas import REQUEST_ID, USER_ID

# Junction table -> {foreign key column: table whose `id` it references}.
FOREIGN_KEYS = {
    "interests": {USER_ID: "app_users", "category_id": "categories"},
    "help_request_categories": {
        REQUEST_ID: "help_requests",
        "category_id": "categories",
    },
    "user_actions": {USER_ID: "app_users", REQUEST_ID: "help_requests"},
}


def source_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null, orphaned and duplicate references, which silently produce empty or duplicated features."""
    datasets = Datasets(spark, source_dir)
    reports = []
    for table_name, foreign_keys in FOREIGN_KEYS.items():
        parent_tables = {
            column: datasets.table(parent_name)
            for column, parent_name in foreign_keys.items()
        }
        reports.append(
            quality.check_referential_integrity(
                datasets.table(table_name), parent_tables
            ).select(F.lit(table_name).alias("table_name"), "*")
        )
    return union_all(reports)


def input_coverage(
    spark: SparkSession, source_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count missing and out-of-vocabulary training values before imputation masks them."""
    datasets = Datasets(spark, source_dir)
    vocabularies = {
        feature.name: feature.words
        for feature in spec.categoricals
        if isinstance(feature, Vocabulary)
    }
    pair_counts = quality.count_pairs_by_value(
        datasets.ratings, ["action_rate", USER_ID, REQUEST_ID]
    )
    reports = [
        quality.compute_coverage(pair_counts["action_rate"], {"action_rate": "int"}, {})
    ]
    for entity_key, inputs in datasets.inputs.items():
        input_types = {field.name: field.kind for field in spec.inputs_of(entity_key)}
        reports.append(
            quality.compute_coverage(
                pair_counts[entity_key].join(inputs, entity_key, "left"),
                input_types,
                vocabularies,
            )
        )
    return union_all(reports)


def slot_statistics(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute the support and mean label of each wide slot to identify untrained and predictive slots."""
    return quality.compute_slot_support(
        Datasets(spark, source_dir, run_time).encoded_pairs(spec), spec
    )


def hash_collisions(
    spark: SparkSession, source_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the distinct strings in each hash bucket to assess the spec's bucket counts."""
    inputs_by_entity = Datasets(spark, source_dir).inputs
    return union_all(
        quality.count_bucket_collisions(inputs, spec.hashed_of(entity_key))
        for entity_key, inputs in inputs_by_entity.items()
    )


def train_serve_skew(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compare each encoded feature's distribution between training and serving (all users and open requests)."""
    datasets = Datasets(spark, source_dir, run_time)
    is_served = {USER_ID: F.lit(True), REQUEST_ID: ~F.col("is_taken")}
    reports = []
    for entity_key, inputs in datasets.inputs.items():
        encoded_df = with_codes(inputs, spec, entity_key).withColumn(
            "is_served", is_served[entity_key]
        )
        reports.append(
            quality.compute_serving_skew(datasets.ratings, encoded_df, spec, entity_key)
        )
    return union_all(reports)


def approx_input_cardinality(
    spark: SparkSession, source_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate each hashed input's cardinality in the training set to help choose its bucket count."""
    datasets = Datasets(spark, source_dir)
    return union_all(
        quality.estimate_text_cardinality(
            quality.weight_by_pair_count(datasets.ratings, inputs, entity_key),
            spec.hashed_of(entity_key),
        )
        for entity_key, inputs in datasets.inputs.items()
    )


def approx_bucket_boundaries(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = RUN_TIME,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Estimate the deciles of the numeric training inputs for use as bucket boundaries."""
    return quality.compute_weighted_deciles(
        Datasets(spark, source_dir, run_time).weighted_sides(spec).values(),
        spec.numbers,
    )
