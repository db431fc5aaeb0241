"""Streaming recovery tests: each stream is stopped right after writing a batch, so the restart replays that batch."""

import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from helprank.operators.archive import parse_records, rejected_records
from helprank.plans.datasets import Datasets
from helprank.plans.releases import deploy_model
from helprank.sources.tables import read_landing_stream, read_table
from helprank.streaming.archive import RequestAvailability
from helprank.streaming.calls import PageAnswers, union_call_logs
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def arrivals(spark, awkward, tmp_path):
    def make_stream(table_name: str, batches: int = 3):
        source_table = pq.read_table(f"{awkward}/{table_name}.parquet")
        landing_dir = tmp_path / table_name
        landing_dir.mkdir()
        for batch_id in range(batches):
            pq.write_table(
                source_table.take(
                    list(range(batch_id, source_table.num_rows, batches))
                ),
                landing_dir / f"{batch_id}.parquet",
            )
        return read_landing_stream(
            spark, str(landing_dir), table_name, files_per_batch=1
        )

    return make_stream


def drain_with_replay(job, stream_df):
    original_process = job.process

    def process_then_fail_once(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            job.process = original_process
            raise InterruptedError("stopped before the batch was acknowledged")

    job.process = process_then_fail_once
    with pytest.raises(StreamingQueryException, match="acknowledged"):
        job.drain(stream_df)
    return job.drain(stream_df)


def test_request_availability(spark, awkward, warehouse, arrivals):
    job = RequestAvailability(warehouse)
    availability_df = drain_with_replay(job, arrivals("request_archive", batches=4))
    assert_matches_sql(availability_df, "request_availability", awkward)
    records = parse_records(read_table(spark, awkward, "request_archive"))
    assert_same_rows(job.quarantine.read(), rejected_records(records))


def test_each_call_is_served_exactly_once(spark, awkward, warehouse, arrivals):
    deploy_model(Datasets(spark, awkward), warehouse)
    calls = union_call_logs(
        arrivals("page_calls"), arrivals("new_user_calls", batches=2)
    )
    responses = drain_with_replay(PageAnswers(warehouse), calls)
    for call_kind, query_name in (
        ("stored", "recommend_stored_users"),
        ("new", "recommend_new_users"),
    ):
        assert_matches_sql(
            responses.filter(f"call_kind = '{call_kind}'").drop("call_kind"),
            query_name,
            awkward,
        )
