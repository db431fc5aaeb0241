import itertools
import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from helprank.operators.ordered import as_of_join, in_blocks, with_position
from helprank.operators.release_log import replay_release_log
from helprank.operators.training_logs import find_early_stops
from helprank.schemas import SOURCE_TABLES
from helprank.session import session_settings
from tests.compare import collect_sorted_rows


@pytest.fixture(autouse=True)
def many_small_blocks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield


def test_positions_are_contiguous_across_partitions(spark):
    sort_order = [F.desc(F.col("id") % 2), "id"]
    assert (
        in_blocks(spark.range(500), sort_order).select("block").distinct().count() == 13
    )
    expected = [*range(1, 500, 2), *range(0, 500, 2)]
    assert collect_sorted_rows(
        with_position(spark.range(500), sort_order).select("position", "id")
    ) == list(enumerate(expected))


def test_as_of_join_with_skewed_timestamps(spark):
    events_df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 50, id) AS time")
    states_df = spark.createDataFrame(
        [(10, 1), (50, 3), (50, 2), (200, 4)], "time long, number long"
    )
    joined_rows = collect_sorted_rows(
        as_of_join(events_df, states_df, "time", "number").select(
            "id", "time", "state.number"
        )
    )
    assert len(joined_rows) == 300
    for _, time, number in joined_rows:
        assert number == (
            None if time < 10 else 1 if time < 50 else 3 if time < 200 else 4
        )


@pytest.mark.parametrize("names", ["ab", "aaaab", "abc", "abcdefgh"])
def test_parallel_replay_matches_sequential_replay(spark, names):
    rng = random.Random(names)
    start_time = datetime(2024, 1, 1, tzinfo=UTC)
    release_log = [
        [None if rng.random() < 0.03 else rng.choice(names) for _ in range(3)]
        for _ in range(400)
    ]
    current, release_no, expected = [None] * 3, 0, []
    for call_id, proposed in enumerate(release_log):
        if accepted := all(
            new is not None and new != old for new, old in zip(proposed, current)
        ):
            current, release_no = proposed, release_no + 1
        expected.append((call_id, accepted, current[0], release_no))
    calls = [
        (
            call_id,
            start_time + timedelta(hours=call_id // 150),
            model and f"{model}.zip",
            users,
            requests,
        )
        for call_id, (model, users, requests) in enumerate(release_log)
    ]
    decisions_df = replay_release_log(
        spark.createDataFrame(calls[::-1] + calls[::9], SOURCE_TABLES["release_calls"])
    )
    assert (
        collect_sorted_rows(
            decisions_df.selectExpr(
                "call_id", "decision = 'accepted'", "model_version", "release_no"
            )
        )
        == expected
    )
