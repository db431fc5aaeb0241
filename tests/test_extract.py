import csv
import uuid
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helprank.operators.labels import random_split, training_set
from helprank.plans import extract, features
from helprank.plans.datasets import Datasets
from helprank.schemas import USER_PROFILE_SCHEMA
from helprank.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.made_up import write_tables


def test_training_set_matches_hand_computed_rows(spark, tmp_path):
    users = [
        (1, "Eastern", date(1979, 12, 31), "Male"),
        (2, "North", date(2004, 1, 1), "Female"),
        (3, None, None, None),
    ]
    actions = [(1, 10, "view"), (1, 10, "commit"), (1, 11, "like"), (1, 11, "dislike")]
    actions += [
        (2, 10, "share"),
        (2, 12, "bookmark"),
        (3, 13, "dislike"),
        (99, 10, "view"),
    ]
    tables = {
        "app_users": [
            (user_id, *[None] * 7, district, None, birth_date, gender)
            for user_id, district, birth_date, gender in users
        ],
        "help_requests": [
            (request_id, None, None, None, None, "label", request_id == 12)
            for request_id in (10, 11, 12, 13)
        ],
        "categories": [(1, "Moving"), (2, "Cooking")],
        "interests": [(1, 1), (1, 2), (2, 9)],
        "help_request_categories": [(10, 1), (11, 2), (11, 2)],
        "user_actions": [(*action, None, None) for action in actions],
    }
    pairs_df = extract.training_set(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(
        pairs_df.select(
            "user_id",
            "help_request_id",
            "action_rate",
            "age",
            "user_interest",
            "category",
        )
    ) == [
        (1, 10, 10, 45, "Cooking,Moving", "Moving"),
        (1, 11, 6, 45, "Cooking,Moving", "Cooking,Cooking"),
        (2, 10, None, 20, None, "Moving"),
        (2, 12, 7, 20, None, None),
        (3, 13, 0, None, None, None),
        (99, 10, 3, None, None, "Moving"),
    ]


def test_extract_resumes_and_preserves_earlier_runs(spark, small, root, warehouse):
    previous_run_time = datetime(2023, 12, 31, 23, tzinfo=UTC)
    extract.hourly_extract(spark, small, root, previous_run_time)
    warehouse.users.write(
        "UserData_01062024_000000.csv", Datasets(spark, small).user_profiles
    )
    for _ in range(2):
        assert_matches_sql(
            extract.hourly_extract(spark, small, root), "hourly_extract", small
        )
    assert warehouse.users.names() == [
        "UserData_01062024_000000.csv",
        "UserData_31122023_230000.csv",
    ]
    max_age, previous_max_age = (
        warehouse.users.read(name).agg(F.max("age")).first()[0]
        for name in warehouse.users.names()
    )
    assert max_age == previous_max_age + 1


def test_csv_snapshot_is_readable_by_standard_parser(spark, awkward, warehouse):
    profiles_df = Datasets(spark, awkward).user_profiles
    warehouse.users.write("users.csv", profiles_df)
    records = []
    for path in Path(warehouse.users.folder.uri, "users.csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == USER_PROFILE_SCHEMA.names
        records += rows
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in profiles_df.collect()
    ]
    assert sorted(records) == sorted(expected)


def test_csv_round_trip_raises_if_snapshot_exists(spark, empty, root):
    extract.csv_snapshot_round_trip(spark, empty, root)
    with pytest.raises(FileExistsError):
        extract.csv_snapshot_round_trip(spark, empty, root)


def test_incremental_upsert_matches_sql_and_is_idempotent(spark, awkward, warehouse):
    datasets = Datasets(spark, awkward)
    table = extract.TrainingTable(warehouse, datasets)
    actions_df = datasets.table("user_actions")
    is_new = F.coalesce(
        F.col("stored_at") >= datetime(2024, 5, 25, tzinfo=UTC), F.lit(False)
    )
    table.load(actions_df.filter(~is_new))
    for batch_filter in (is_new & (F.col("action_type") == "view"), is_new, is_new):
        table.merge(actions_df.filter(batch_filter))
    assert_matches_sql(table.stored.read(), "upsert_training_set", awkward)
    assert spark.read.parquet(f"{table.stored.folder.uri}/commits/commit=3").isEmpty()


def test_random_split_is_unbiased_and_deterministic(spark):
    pairs_df = spark.range(60_000).selectExpr(
        "nullif(id div 3, 0) AS user_id", "nullif(id % 3, 0) AS help_request_id"
    )
    split_df = pairs_df.withColumn("split", random_split())
    counts_df = split_df.groupBy("help_request_id").agg(
        F.count("*"), F.expr("count_if(split = 'train')")
    )
    for _, row_count, train_count in counts_df.collect():
        assert abs(train_count - 0.8 * row_count) <= 2 * row_count**0.5
    assert_same_rows(
        pairs_df.repartition(7).withColumn("split", random_split()), split_df
    )
    assert split_df.filter(
        F.col("split") != random_split(seed=1)
    ).count() == pytest.approx(0.32 * 60_000, rel=0.05)


def test_every_rated_pair_is_assigned_a_split(spark, awkward):
    split_df = features.train_test_split(spark, awkward)
    assert_matches_sql(split_df.drop("split"), "action_rates", awkward)
    assert collect_sorted_rows(split_df.select("split").distinct()) == [
        ("test",),
        ("train",),
    ]


def test_retry_after_source_change_keeps_snapshots_consistent(
    spark, small, awkward, root, warehouse
):
    snapshot_names = extract.SnapshotNames.of("01062024_000000", "csv")
    warehouse.users.write(snapshot_names.users, Datasets(spark, awkward).user_profiles)
    extract.hourly_extract(spark, small, root)
    stored_profiles = warehouse.users.read(
        snapshot_names.users
    ), warehouse.requests.read(snapshot_names.requests)
    expected_df = training_set(Datasets(spark, small).ratings, *stored_profiles)
    assert_same_rows(
        warehouse.training_sets.read(snapshot_names.training_set), expected_df
    )
