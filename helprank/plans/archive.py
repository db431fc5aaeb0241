"""Jobs over the archive of historical request snapshots, which stores one CSV file per row."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helprank.functions.stamps import instant_of
from helprank.operators import archive
from helprank.operators.joins import create_empty_df
from helprank.schemas import REQUEST_PROFILE_SCHEMA
from helprank.sources.snapshots import SnapshotStore
from helprank.sources.stored_tables import AppendTable
from helprank.sources.tables import read_table
from helprank.sources.warehouse import Warehouse

REQUEST_STATE_SCHEMA = (
    StructType(list(REQUEST_PROFILE_SCHEMA))
    .add("first_seen_at", "timestamp")
    .add("last_seen_at", "timestamp")
    .add("is_removed", "boolean")
)


def import_request_archive(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally load new archive files into a typed table and return its valid records.

    The table is partitioned by outcome and version, so a single commit contains the valid records, the
    quarantined records with their reasons, and one header row per file that marks the file as loaded.
    """
    files = _load_archive_files(spark, source_dir)
    records = archive.parse_records(files)
    table_dir = Warehouse(spark, root).root / "request-records"
    table = AppendTable(
        table_dir, records.schema, partition_by=["outcome", "snapshot_version"]
    )
    if table.commits():
        loaded_files = table.read().filter("outcome = 'header'")
        records = archive.parse_records(
            files.join(loaded_files, "file_path", "left_anti")
        )
    table.append(records)
    return archive.valid_records(table.read())


def infer_snapshot_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each snapshot's column types as a reader without a schema would, to detect schema drift."""
    return archive.infer_column_types(_load_archive_files(spark, source_dir))


def snapshot_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the archived snapshots in chronological order, with their file and record counts."""
    return archive.build_snapshot_catalog(
        archive.parse_records(_load_archive_files(spark, source_dir))
    )


def request_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which requests each snapshot added, removed or changed, and which therefore need rescoring."""
    return archive.snapshot_changes(_read_valid_records(spark, source_dir))


def read_snapshot_as_of(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    as_of: datetime = datetime(2024, 1, 20, tzinfo=UTC),
) -> DataFrame:
    """Store the archive by version and read only the latest snapshot at time `as_of`."""
    snapshots = SnapshotStore(
        Warehouse(spark, root).root / "request-versions", REQUEST_PROFILE_SCHEMA
    )
    snapshots.write_versions(_read_valid_records(spark, source_dir), "snapshot_version")
    version = next(reversed(snapshots.versions(until=as_of)), None)
    records = (
        snapshots.read(version)
        if version
        else create_empty_df(spark, REQUEST_PROFILE_SCHEMA)
    )
    return records.select(F.lit(version).cast("string").alias("snapshot_version"), "*")


def merge_request_snapshots(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the archived snapshots sequentially into a table of every request's last known state.

    A snapshot is merged again if late-arriving files have added records since its last merge.
    """
    warehouse = Warehouse(spark, root)
    records = import_request_archive(spark, source_dir, warehouse.root.uri)
    state_table = RequestStateTable(warehouse)
    record_counts = dict(records.groupBy("snapshot_version").count().collect())
    merged_counts = state_table.merged_sizes()
    for version in sorted(record_counts, key=instant_of):
        if merged_counts.get(version) != record_counts[version]:
            state_table.merge(
                version,
                records.filter(F.col("snapshot_version") == version),
                record_counts[version],
            )
    return state_table.read()


class RequestStateTable:
    """The last known state of every request seen in any merged snapshot.

    A snapshot updates nearly every row, so each merge writes a full copy of the table. Each copy is named
    `<number>-<version>-<records>` after the merged snapshot, so an interrupted job resumes from the last complete copy.
    """

    def __init__(self, warehouse: Warehouse):
        self._copies = SnapshotStore(
            warehouse.root / "request-states", REQUEST_STATE_SCHEMA
        )

    def merged_sizes(self) -> dict[str, int]:
        """Return each merged version's record count as of its last merge."""
        name_parts = (name.split("-") for name in self._copies.names())
        return {version: int(size) for _, version, size in name_parts}

    def read(self) -> DataFrame:
        if names := self._copies.names():
            return self._copies.read(names[-1])
        return create_empty_df(self._copies.folder.spark, REQUEST_STATE_SCHEMA)

    def merge(self, version: str, records: DataFrame, size: int) -> None:
        """Upsert one snapshot. Merges are idempotent and can be applied out of order."""
        updates = archive.as_states(
            records.withColumn("snapshot_at", F.lit(instant_of(version)))
        )
        merged = archive.latest_states(
            self.read().drop("is_removed").unionByName(updates)
        )
        latest_snapshot_at = max(map(instant_of, [*self.merged_sizes(), version]))
        name = f"{len(self._copies.names()):08d}-{version}-{size}"
        self._copies.write(
            name,
            merged.withColumn("is_removed", F.col("last_seen_at") < latest_snapshot_at),
        )


def _load_archive_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the archived files, repartitioning if their high compression leaves too few splits to use all cores."""
    files = read_table(spark, source_dir, "request_archive")
    cores = spark.sparkContext.defaultParallelism
    return files.repartition(cores) if files.rdd.getNumPartitions() < cores else files


def _read_valid_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return archive.valid_records(
        archive.parse_records(_load_archive_files(spark, source_dir))
    )
