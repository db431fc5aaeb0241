"""Tests for the physical plan properties that let the jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from helprank.operators import slices
from helprank.operators.joins import lookup_join
from helprank.operators.ranking import Ranker
from helprank.operators.slices import get_page_entries
from helprank.operators.tiles import TileSize
from helprank.plans import diagnostics, extract, features, serving
from helprank.plans.datasets import Datasets
from helprank.schemas import REQUEST_ID
from helprank.session import session_settings
from tests.faults import inject_failure

LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_lookup_join_splits_skewed_partition_when_lookup_is_grouped_by_join_key(spark):
    skewed_df = spark.range(0, 150_000, 1, 16).selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(150_000).groupBy((F.col("id") % 1000).alias("key")).count()

    def get_max_partition_rows(df) -> int:
        return (
            df.select("*", F.spark_partition_id().alias("task"))
            .toPandas()
            .task.value_counts()
            .max()
        )

    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            get_max_partition_rows(skewed_df.join(lookup_df, "key", "left")) >= 50_000
        )
        assert get_max_partition_rows(lookup_join(skewed_df, lookup_df, "key")) < 10_000


def test_long_ranking_is_spread_across_partitions_when_all_scores_tie(
    spark, small, model
):
    users, requests = Datasets(spark, small).candidates(model.spec)
    ranker = Ranker(model, min_score=-1e9, tile_size=TileSize(queries=10, items=1000))
    profile = ranker.profiles(users).limit(1)
    page_range = profile.selectExpr("*", "0L AS page_start", "6000L AS page_end")
    request_copies = requests.limit(1).withColumn(
        REQUEST_ID, F.expr("explode(sequence(0L, 5999L))")
    )
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        entries = get_page_entries(page_range, ranker.catalogue(request_copies), ranker)
        ranked_pdf = entries.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(ranked_pdf) == 6000
        and (ranked_pdf.position == ranked_pdf[REQUEST_ID]).all()
    )
    assert ranked_pdf.task.value_counts().max() < 2000


@pytest.mark.parametrize(
    "job",
    [
        features.model_inputs,
        features.encode_features,
        features.deep_inputs,
        extract.label_history,
        diagnostics.train_serve_skew,
    ],
)
def test_extraction_and_encoding_use_no_python_udfs(spark, small, plan, job):
    assert not re.search("Python|Arrow|Pandas", plan(job(spark, small)))


@pytest.mark.parametrize(
    "job",
    [
        features.encode_features,
        serving.recommend_stored_users,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_forced_broadcast(
    spark, small, plan, job, release_of
):
    paths = (
        [small, release_of(small).warehouse.root.uri]
        if job is serving.recommend_stored_users
        else [small]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Cartesian|Broadcast|SinglePartition", plan(job(spark, *paths))
        )


def test_deep_pagination_sorts_roughly_one_page_of_rows(
    spark, small, model, monkeypatch
):
    users, requests = Datasets(spark, small).candidates(model.spec)
    ranker = Ranker(model, min_score=-1e9, tile_size=TileSize(queries=10, items=1000))
    page_range = (
        ranker.profiles(users)
        .limit(1)
        .selectExpr("*", "3000L AS page_start", "3020L AS page_end")
    )
    request_copies = requests.limit(1).withColumn(
        REQUEST_ID, F.expr("explode(sequence(0L, 5999L))")
    )
    varied_requests = request_copies.withColumns(
        {
            "title_code": F.expr(f"int({REQUEST_ID} % 300)"),
            "price": F.col(REQUEST_ID) / 10,
        }
    )
    sort_calls = inject_failure(monkeypatch, slices, "in_blocks", on_calls=[])
    assert (
        get_page_entries(page_range, ranker.catalogue(varied_requests), ranker).count()
        == 20
    )
    assert sort_calls[0][0].count() < 60


@pytest.mark.parametrize(
    "job", [features.normalization_statistics, diagnostics.approx_bucket_boundaries]
)
def test_input_statistics_avoid_pair_level_joins(spark, small, monkeypatch, job):
    join_calls = inject_failure(monkeypatch, type(spark.range(1)), "join", on_calls=[])
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        job(spark, small).collect()
    request_join_inputs = [
        left_df for left_df, *_ in join_calls if REQUEST_ID in left_df.columns
    ]
    assert request_join_inputs and all(
        df.toPandas()[REQUEST_ID].is_unique for df in request_join_inputs
    )


def test_scoring_prunes_personal_columns_and_pushes_down_open_request_filter(
    spark, small, model, plan
):
    users, requests = Datasets(spark, small).candidates(model.spec)
    assert (
        "ReadSchema: struct<id:bigint,district:string,date_of_birth:date,gender:string>"
        in plan(users)
    )
    assert re.search(r"PushedFilters: \[.*is_taken", plan(requests))


def test_rankings_are_limited_before_shuffle_and_merged_only_if_needed(
    spark, small, model, plan
):
    users, requests = Datasets(spark, small).candidates(model.spec)
    multi_tile_ranker = Ranker(model, tile_size=TileSize(queries=100, items=10))
    assert re.search(
        r"row_number\(\), 20, Partial",
        plan(multi_tile_ranker.first_pages(users, requests)),
    )
    assert "Window" not in plan(Ranker(model).first_pages(users, requests))
