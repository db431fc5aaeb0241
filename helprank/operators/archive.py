"""Parse, catalog, diff and merge archived CSV snapshots of requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helprank.functions.csv_text import TYPE_PATTERNS, csv_fields, csv_records
from helprank.functions.stamps import STAMP_PATTERN, stamp_time
from helprank.operators.joins import broadcast_if_small, lookup_join
from helprank.operators.ordered import with_running_aggregates
from helprank.schemas import REQUEST_PROFILE_SCHEMA
from helprank.session import pin

HEADER = REQUEST_PROFILE_SCHEMA.names
STATE_COLUMNS = HEADER[1:]
SNAPSHOT_COLUMNS = ["snapshot_version", "snapshot_at"]

_FILE_NAME = rf"(?:\A|/)HelpRequestData_({STAMP_PATTERN})\.csv\z"


def split_records(files: DataFrame) -> DataFrame:
    """Split files into one row per record with its raw text and `fields`; `record_no` 0 is the header.

    `snapshot_version` and `snapshot_at` are parsed from the file name, and are null if it is malformed.
    """

    def with_fields(record: Column) -> Column:
        return F.struct(record.alias("record"), csv_fields(record).alias("fields"))

    # Split fields before the explode so that downstream filters cannot make Spark repeat the parsing.
    records = F.transform(csv_records(F.col("csv_text")), with_fields)
    return (
        files.withColumn("stamp", F.regexp_extract("file_path", _FILE_NAME, 1))
        .withColumn("snapshot_at", stamp_time(F.col("stamp")))
        .withColumn("snapshot_version", F.expr("if(snapshot_at IS NULL, NULL, stamp)"))
        .select(
            "file_path",
            *SNAPSHOT_COLUMNS,
            F.posexplode_outer(records).alias("record_no", "parsed"),
        )
        .selectExpr(
            "file_path",
            *SNAPSHOT_COLUMNS,
            "coalesce(record_no, 0) AS record_no",
            "parsed.*",
        )
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse and validate records, setting `outcome` to 'valid', 'rejected' or 'header' (one per file).

    Only valid rows hold typed values; only rejected rows keep their raw `record` and a `reason`.
    """
    raw = {name: F.get("fields", position) for position, name in enumerate(HEADER)}
    typed = {
        column.name: raw[column.name].try_cast(column.dataType)
        for column in REQUEST_PROFILE_SCHEMA
    }
    reason = (
        F.when(F.isnull("snapshot_at"), "bad_file_name")
        .when(F.size("fields") != len(HEADER), "bad_field_count")
        .when(
            typed["id"].isNull() | ~raw["id"].rlike(TYPE_PATTERNS["integer"]), "bad_id"
        )
        .when(~raw["price"].rlike(TYPE_PATTERNS["double"]), "bad_price")
        .when(
            raw["is_taken"].isNull() | ~raw["is_taken"].rlike(TYPE_PATTERNS["boolean"]),
            "bad_is_taken",
        )
    )
    outcome = (
        F.when(F.col("record_no") == 0, "header")
        .when(F.isnull("reason"), "valid")
        .otherwise("rejected")
    )
    values = [
        F.when(F.col("outcome") == "valid", value).alias(name)
        for name, value in typed.items()
    ]
    return (
        split_records(files)
        .withColumn("reason", F.when(F.col("record_no") > 0, reason))
        .withColumns(
            {
                "outcome": outcome,
                "record": F.when(F.isnotnull("reason"), F.col("record")),
            }
        )
        .select(
            "outcome",
            "file_path",
            *SNAPSHOT_COLUMNS,
            *values,
            "record_no",
            "reason",
            "record",
        )
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("outcome = 'valid'").select(
        "file_path", *SNAPSHOT_COLUMNS, *HEADER
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("outcome = 'rejected'").select(
        "file_path", "record_no", "reason", "record"
    )


def with_snapshot_number(snapshots: DataFrame) -> DataFrame:
    """Add `snapshot_no`, numbering distinct snapshots chronologically from 1."""
    # `with_running_aggregates` reads its input twice, so materialize it to avoid parsing the archive twice.
    by_year = pin(snapshots).withColumn("block", F.year("snapshot_at"))
    numbered = with_running_aggregates(
        by_year, ["snapshot_at"], snapshot_no=(F.sum, F.lit(1))
    )
    return numbered.withColumn("snapshot_no", F.col("snapshot_no").cast("int")).drop(
        "block"
    )


def build_snapshot_catalog(parsed: DataFrame) -> DataFrame:
    """Return one row per snapshot with its sequence number and its file and record counts."""
    count_conditions = {
        "file_count": "outcome = 'header'",
        "valid_records": "outcome = 'valid'",
        "rejected_records": "outcome = 'rejected'",
        "open_records": "NOT is_taken",
    }
    aggregates = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in count_conditions.items()
    )
    snapshots = (
        parsed.filter("snapshot_at IS NOT NULL")
        .groupBy(*SNAPSHOT_COLUMNS)
        .agg(*aggregates)
    )
    return with_snapshot_number(snapshots).select(
        *SNAPSHOT_COLUMNS, "snapshot_no", *count_conditions
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each snapshot."""
    # Headers contribute no values, but ensure that each snapshot has a row for every column.
    cells = (
        split_records(files)
        .filter(f"snapshot_at IS NOT NULL AND size(fields) = {len(HEADER)}")
        .selectExpr(
            "snapshot_version",
            "record_no > 0 AS is_data",
            "posexplode(fields) AS (column_no, field)",
        )
        .withColumn("value", F.expr("if(is_data, field, NULL)"))
    )
    inferred_type = F.when(F.count("value") == 0, "empty")
    for name, pattern in TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(
            F.bool_and(F.col("value").rlike(pattern)), name
        )
    return cells.groupBy(
        "snapshot_version", F.get(F.lit(HEADER), "column_no").alias("column_name")
    ).agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        F.count("value").alias("value_count"),
        F.expr("count_if(is_data AND value IS NULL) AS empty_count"),
    )


def snapshot_changes(records: DataFrame) -> DataFrame:
    """Return the requests added, removed or changed in each snapshot relative to the previous one.

    Snapshot numbers are collected per distinct (id, column, value). This avoids skew: a request with
    many differing records is split across many groups, each with at most one entry per snapshot.
    The id column is tracked like any other, which detects when the request itself is added or removed.
    """
    records = pin(records.select(*SNAPSHOT_COLUMNS, *HEADER))
    snapshots = broadcast_if_small(
        with_snapshot_number(records.select(*SNAPSHOT_COLUMNS).distinct())
    )
    # Adding 0 normalizes -0.0 to 0.0, so that numerically equal prices match as strings.
    string_columns = [
        F.expr(f"string({'price + 0' if name == 'price' else name}) AS _{name}")
        for name in HEADER
    ]
    cells = lookup_join(
        records.drop("snapshot_version"), snapshots, "snapshot_at"
    ).select(
        "id",
        "snapshot_no",
        F.posexplode(F.array(*string_columns)).alias("column_no", "value"),
    )
    events = (
        cells.groupBy("id", "column_no", "value")
        .agg(F.collect_set("snapshot_no").alias("held"))
        .withColumn(
            "held_before", F.transform("held", lambda snapshot_no: snapshot_no + 1)
        )
        .withColumn(
            "came_or_went",
            F.expr(
                "array_except(held, held_before) || array_except(held_before, held)"
            ),
        )
        .withColumn("snapshot_no", F.explode("came_or_went"))
    )
    changes = events.groupBy("snapshot_no", "id").agg(
        F.expr(
            "max(if(array_contains(held, snapshot_no), 'added', 'removed')) FILTER (WHERE column_no = 0) AS moved"
        ),
        F.expr("bit_or(shiftleft(1, column_no)) AS differing"),
    )
    changed_columns = (
        F.when(F.getbit("differing", F.lit(i)) == 1, name)
        for i, name in enumerate(HEADER)
    )
    return lookup_join(
        changes, snapshots.filter("snapshot_no > 1"), "snapshot_no", "inner"
    ).select(
        "snapshot_version",
        "id",
        F.coalesce("moved", F.lit("changed")).alias("change_type"),
        F.when(F.isnull("moved"), F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def as_states(records: DataFrame) -> DataFrame:
    """Convert each valid record to a request state row that `latest_states` can merge."""
    timestamp_exprs = "snapshot_at AS first_seen_at", "snapshot_at AS last_seen_at"
    return records.selectExpr(*HEADER, *timestamp_exprs)


def latest_states(states: DataFrame) -> DataFrame:
    """Deduplicate to the latest full record per request, with first-seen and last-seen timestamps.

    Ties within a snapshot resolve to the greatest record, so row order and duplicates do not affect the result.
    """
    latest = F.max(F.struct("last_seen_at", *STATE_COLUMNS)).alias("latest")
    merged = states.groupBy("id").agg(
        latest, F.min("first_seen_at").alias("first_seen_at")
    )
    return merged.select(
        "id",
        *(f"latest.{name}" for name in STATE_COLUMNS),
        "first_seen_at",
        "latest.last_seen_at",
    )


def latest_availability(df: DataFrame) -> DataFrame:
    """Return the latest `snapshot_at`, `is_taken` and `price`, and the total `record_count`, per request `id`."""
    latest = F.max(F.struct("snapshot_at", "is_taken", "price")).alias("latest")
    merged = df.groupBy("id").agg(latest, F.sum("record_count").alias("record_count"))
    return merged.select("id", "latest.*", "record_count")
