"""Streaming ingestion of request snapshot files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from helprank.operators import archive
from helprank.sources.stored_tables import AppendTable, KeyedTable
from helprank.sources.warehouse import Warehouse
from helprank.streaming.job import StreamingJob

_LATEST_SCHEMA = "id bigint, snapshot_at timestamp, is_taken boolean, price double, record_count bigint"
_REJECTED_SCHEMA = "file_path string, record_no int, reason string, record string"


class RequestAvailability(StreamingJob):
    """Upserts each request's latest availability and price, and quarantines invalid records.

    The latest record is chosen by snapshot timestamp, so files may arrive out of order.
    """

    name = "request-availability"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.quarantine = AppendTable(
            self.folder / "quarantine", StructType.fromDDL(_REJECTED_SCHEMA)
        )
        self._latest = KeyedTable(
            self.folder / "requests", StructType.fromDDL(_LATEST_SCHEMA), ["id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = archive.parse_records(stream_df)
        return parsed_df.drop(
            "snapshot_version", "district", "title", "description", "category"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(archive.rejected_records(batch_df), batch_id)
        valid_df = batch_df.filter("outcome = 'valid'")
        updates_df = valid_df.selectExpr(
            "id", "snapshot_at", "is_taken", "price", "1L AS record_count"
        )
        self._latest.upsert(
            archive.latest_availability(
                updates_df.unionByName(self._latest.matching(updates_df))
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._latest.read()
