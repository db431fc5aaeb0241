"""Jobs that extract the training set and the user and request profile snapshots from the app database."""

from collections.abc import Mapping
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helprank.defaults import RUN_TIME
from helprank.functions.stamps import format_timestamp
from helprank.operators import labels
from helprank.operators.joins import union_all
from helprank.plans.datasets import Datasets
from helprank.schemas import (
    DATABASE_TABLES,
    PAIR_KEYS,
    REQUEST_ID,
    TRAINING_SET_SCHEMA,
    USER_ID,
)
from helprank.session import run_concurrently, pin
from helprank.sources.database import Database, SourceTable
from helprank.sources.folders import Folder
from helprank.sources.stored_tables import KeyedTable
from helprank.sources.tables import read_table
from helprank.sources.warehouse import Warehouse

# Layout for a database that uses this library's table and column names. Actions are partitioned by arrival time and
# junction tables by both IDs to avoid skew, since one user or request can account for a large share of the rows.
PLAIN_LAYOUT = {
    "app_users": SourceTable("app_users", ("id",)),
    "interests": SourceTable("interests", (USER_ID, "category_id")),
    "categories": SourceTable("categories", ("id",)),
    "help_requests": SourceTable("help_requests", ("id",)),
    "help_request_categories": SourceTable(
        "help_request_categories", (REQUEST_ID, "category_id")
    ),
    "user_actions": SourceTable("user_actions", ("stored_at",)),
}

# The app database uses case-sensitive identifiers and has no action timestamps.
APP_COLUMNS = {
    USER_ID: "userId",
    REQUEST_ID: "helpRequestId",
    "category_id": "categoryId",
    "action_type": "actionType",
    "display_name": "displayName",
    "date_of_birth": "dateOfBirth",
    "created_at": None,
    "stored_at": None,
}
APP_LAYOUT = {
    "app_users": SourceTable('"User"', ("id",), APP_COLUMNS),
    "interests": SourceTable('"Interest"', (USER_ID, "category_id"), APP_COLUMNS),
    "categories": SourceTable('"Category"', ("id",), APP_COLUMNS),
    "help_requests": SourceTable('"HelpRequest"', ("id",), APP_COLUMNS),
    "help_request_categories": SourceTable(
        '"HelpRequestCategory"', (REQUEST_ID, "category_id"), APP_COLUMNS
    ),
    "user_actions": SourceTable(
        '"UserHelpRequestAction"', (USER_ID, REQUEST_ID), APP_COLUMNS
    ),
}


class SnapshotNames(NamedTuple):
    """Names of the three snapshots written by a run."""

    training_set: str
    users: str
    requests: str

    @classmethod
    def of(cls, version: str, extension: str) -> "SnapshotNames":
        prefixes = "UserHelpRequestActionDataset", "UserData", "HelpRequestData"
        return cls(*(f"{prefix}_{version}.{extension}" for prefix in prefixes))

    @classmethod
    def at(cls, run_time: datetime, extension: str) -> "SnapshotNames":
        return cls.of(format_timestamp(run_time), extension)


def training_set(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Snapshot the highest-rated action for each user-request pair, joined with both profiles."""
    df = Datasets(spark, source_dir, run_time).training_set
    return Warehouse(spark, root).training_sets.ensure(
        SnapshotNames.at(run_time, "parquet").training_set, df
    )


def user_profiles(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Snapshot every user with their age and interests."""
    df = Datasets(spark, source_dir, run_time).user_profiles
    return Warehouse(spark, root).users.ensure(
        SnapshotNames.at(run_time, "parquet").users, df
    )


def request_profiles(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Snapshot every request with its availability and categories."""
    df = Datasets(spark, source_dir, run_time).request_profiles
    return Warehouse(spark, root).requests.ensure(
        SnapshotNames.at(run_time, "parquet").requests, df
    )


def write_snapshots(
    warehouse: Warehouse, names: SnapshotNames, datasets: Datasets, ratings: DataFrame
) -> list[DataFrame]:
    """Write any missing or incomplete snapshots, then read all three back.

    The source may change between a failed run and its retry. Completed snapshots are preserved, and the training set
    is joined to the stored profiles, so all three stay consistent.
    """
    profiles = run_concurrently(
        warehouse.spark,
        partial(warehouse.users.keep_first, names.users, datasets.user_profiles),
        partial(
            warehouse.requests.keep_first, names.requests, datasets.request_profiles
        ),
    )
    training_df = labels.training_set_from_snapshots(ratings, *profiles)
    return [
        warehouse.training_sets.keep_first(names.training_set, training_df),
        *profiles,
    ]


def hourly_extract(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write all three snapshots as CSV with the same timestamp, and report the row and column counts read back."""
    warehouse = Warehouse(spark, root)
    datasets = Datasets(spark, source_dir, run_time)
    names = SnapshotNames.at(run_time, "csv")
    stores = warehouse.training_sets, warehouse.users, warehouse.requests
    return union_all(
        df.select(
            F.lit(store.folder.name).alias("folder"),
            F.lit(name).alias("snapshot_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for store, name, df in zip(
            stores, names, write_snapshots(warehouse, names, datasets, datasets.ratings)
        )
    )


def csv_snapshot_round_trip(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the training set as a new CSV snapshot and return it as the trainer will read it."""
    store = Warehouse(spark, root).training_sets
    name = SnapshotNames.at(run_time, "csv").training_set
    store.write(name, Datasets(spark, source_dir, run_time).training_set)
    return store.read(name)


def land_tables(
    warehouse: Warehouse,
    database: Database,
    run_time: datetime,
    layout: Mapping[str, SourceTable] = APP_LAYOUT,
) -> str:
    """Copy the six source tables to `landed/<timestamp>` and return its URI, which is a valid `source_dir`.

    The tables are committed atomically, so a retry never mixes two extracts. A completed extract is not overwritten.
    """
    landing_dir = warehouse.root / "landed" / format_timestamp(run_time)

    def copy_table(target_dir: Folder, table_name: str, schema: StructType) -> None:
        database.read(warehouse.spark, layout[table_name], schema).write.parquet(
            (target_dir / f"{table_name}.parquet").uri
        )

    with suppress(FileExistsError), landing_dir.create() as staging_dir:
        run_concurrently(
            warehouse.spark,
            *(
                partial(copy_table, staging_dir, *table)
                for table in DATABASE_TABLES.items()
            ),
        )
    return landing_dir.uri


def extract_database(
    spark: SparkSession,
    database: Database,
    root: str,
    run_time: datetime = RUN_TIME,
    layout: Mapping[str, SourceTable] = APP_LAYOUT,
) -> DataFrame:
    """Copy a database to the landing zone, write the three CSV snapshots from it, and return the training snapshot."""
    warehouse = Warehouse(spark, root)
    datasets = Datasets(
        spark, land_tables(warehouse, database, run_time, layout), run_time
    )
    return write_snapshots(
        warehouse, SnapshotNames.at(run_time, "csv"), datasets, datasets.ratings
    )[0]


def land_database(
    spark: SparkSession,
    database: Database,
    root: str,
    run_time: datetime = RUN_TIME,
    layout: Mapping[str, SourceTable] = APP_LAYOUT,
) -> DataFrame:
    """Run `land_tables` and report the row, distinct row and null counts for each table."""
    landing_dir = land_tables(Warehouse(spark, root), database, run_time, layout)

    def compute_table_stats(table_name: str, schema: StructType) -> DataFrame:
        landed_df = read_table(spark, landing_dir, table_name)
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in schema.names
        )
        return (
            landed_df.groupBy(*schema.names)
            .agg(F.count("*").alias("copies"))
            .selectExpr(
                f"'{table_name}' AS table_name",
                "coalesce(sum(copies), 0) AS row_count",
                "count(*) AS distinct_rows",
                f"coalesce(sum(copies * ({null_count_expr})), 0) AS null_cells",
            )
        )

    return union_all(compute_table_stats(*table) for table in DATABASE_TABLES.items())


def action_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the action log into implicit ratings, using the highest-rated action for each user-request pair."""
    return Datasets(spark, source_dir).ratings


def label_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return when each label was created or increased, for point-in-time reconstruction of any hourly run's labels."""
    return labels.build_label_history(read_table(spark, source_dir, "user_actions"))


class TrainingTable:
    """A stored training set that is updated incrementally, without reprocessing earlier actions.

    `change_type` records whether merges 'inserted' a pair, 'raised' its rating or left it 'unchanged'.
    Wide rows with long text columns are written once. Merges look up pairs in a narrow, bucketed copy of the ratings.
    """

    def __init__(self, warehouse: Warehouse, datasets: Datasets):
        schema = StructType(list(TRAINING_SET_SCHEMA)).add("change_type", "string")
        self.stored = KeyedTable(
            warehouse.root / "training-table",
            schema,
            PAIR_KEYS,
            read_whole=True,
            wide_rows=True,
        )
        ratings_schema = StructType(
            [schema[name] for name in (*PAIR_KEYS, "action_rate", "change_type")]
        )
        self._ratings = KeyedTable(
            warehouse.root / "training-ratings", ratings_schema, PAIR_KEYS
        )
        self._data = datasets

    def load(self, actions: DataFrame) -> None:
        """Run the initial load, unless it has already been committed."""
        ratings = labels.action_rates(actions).withColumn(
            "change_type", F.lit("unchanged")
        )
        self.stored.upsert(self._with_profiles(ratings), commit=0)

    def merge(self, actions: DataFrame) -> None:
        """Upsert pairs that are new or have a higher rating, reading only the buckets for the pairs in `actions`."""
        # Replay missing commits into the ratings copy, so a failure between the two writes loses no data.
        for commit in sorted(set(self.stored.commits()) - set(self._ratings.commits())):
            self._ratings.upsert(self.stored.read_commit(commit), commit)
        incoming_ratings = pin(labels.action_rates(actions))
        self.stored.upsert(
            self._with_profiles(
                labels.detect_label_changes(
                    self._ratings.matching(incoming_ratings), incoming_ratings
                )
            )
        )

    def _with_profiles(self, pairs: DataFrame) -> DataFrame:
        return labels.with_profiles(
            pairs, self._data.user_profiles, self._data.request_profiles
        )


def upsert_training_set(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
    cutoff: datetime = datetime(2024, 5, 25, tzinfo=UTC),
) -> DataFrame:
    """Merge actions that arrived at or after `cutoff` into a stored training set built from earlier actions."""
    datasets = Datasets(spark, source_dir, run_time)
    table = TrainingTable(Warehouse(spark, root), datasets)
    actions = datasets.table("user_actions")
    is_before_cutoff = labels.arrived_before(cutoff)
    table.load(actions.filter(is_before_cutoff))
    table.merge(actions.filter(~is_before_cutoff))
    return table.stored.read()
