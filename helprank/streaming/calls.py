"""Streaming job that serves page calls as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helprank.operators.calls import prepare_stored_user_calls, prepare_visitor_calls
from helprank.plans.serving import answer_from_release
from helprank.sources.stored_tables import AppendTable
from helprank.sources.warehouse import Warehouse
from helprank.streaming.job import StreamingJob

_ANSWERS_SCHEMA = "call_kind string, call_id bigint, status string, page array<string>, model_version string"


def union_call_logs(
    page_calls_df: DataFrame, new_user_calls_df: DataFrame
) -> DataFrame:
    """Union the two call logs, tagging each row's source in `call_kind`."""
    stored_calls_df = page_calls_df.withColumn("call_kind", F.lit("stored"))
    return stored_calls_df.unionByName(
        new_user_calls_df.withColumn("call_kind", F.lit("new")),
        allowMissingColumns=True,
    )


class PageAnswers(StreamingJob):
    """Serves each call from `union_call_logs` exactly once, using the release that is current at batch start."""

    name = "page-answers"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.answers = AppendTable(
            self.folder / "answers", StructType.fromDDL(_ANSWERS_SCHEMA)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["call_kind", "call_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.answers.has_commit(batch_id):
            return
        release = self.warehouse.current_release()
        spec = release.model.spec
        stored_calls_df = prepare_stored_user_calls(
            batch_df.filter("call_kind = 'stored'"), release.users, spec
        )
        calls_df = stored_calls_df.unionByName(
            prepare_visitor_calls(batch_df.filter("call_kind = 'new'"), spec)
        )
        responses_df = answer_from_release(release, calls_df)
        self.answers.append(
            responses_df.withColumn("model_version", F.lit(release.model_version)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.answers.read().drop("model_version")
