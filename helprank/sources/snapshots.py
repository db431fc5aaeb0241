"""Named, immutable table snapshots stored as CSV or Parquet."""

import operator
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helprank.defaults import PARQUET_CODEC
from helprank.functions.stamps import as_utc, instant_of
from helprank.session import run_concurrently
from helprank.sources.folders import Folder

# RFC 4180 quoting. Records end in LF because with CRLF, Spark would also rewrite line breaks inside fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of records per file.
_CSV_RECORDS_PER_FILE = 500_000


class NameConflictError(FileExistsError):
    """The name is already used by an artifact built from different input or settings."""


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Compare two DataFrames by row count and sum of row hashes, which ignores order and avoids shuffling rows."""

    def compute_checksum(df: DataFrame) -> Row:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).first()

    return operator.eq(
        *run_concurrently(
            left.sparkSession,
            partial(compute_checksum, left),
            partial(compute_checksum, right),
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers. Nulls and empty strings are both written as empty fields."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_CSV_RECORDS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with headers, inferring types only if no schema is given.

    A header or value that does not match the schema raises an error instead of silently producing nulls.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, charToEscapeQuoteEscaping='"', mode="FAILFAST"
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.schema(schema).csv(path, enforceSchema=False)


class SnapshotStore:
    """Snapshot storage for one table. Names ending in `.csv` are stored as CSV, all others as Parquet.

    Writes are atomic, and existing snapshots are never overwritten.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def __contains__(self, name: str) -> bool:
        return (self.folder / name).exists()

    def names(self) -> list[str]:
        return self.folder.children()

    def read(self, name: str) -> DataFrame:
        location = self.folder / name
        if not location.exists():
            raise FileNotFoundError(f"no snapshot {name!r} in {self.folder.uri}")
        if name.endswith(".csv"):
            return read_csv(location.spark, location.uri, self.schema)
        return location.spark.read.schema(self.schema).parquet(location.uri)

    def write(self, name: str, df: DataFrame) -> None:
        """Write a new snapshot. Raises FileExistsError if the name is in use."""
        with (self.folder / name).create() as staging:
            if name.endswith(".csv"):
                write_csv(df.to(self.schema), staging.uri)
            else:
                df.to(self.schema).write.parquet(staging.uri, compression=PARQUET_CODEC)

    def ensure(self, name: str, df: DataFrame) -> DataFrame:
        """Write a snapshot idempotently and read it back. Raises NameConflictError if the stored rows differ."""
        try:
            self.write(name, df)
        except FileExistsError:
            if not self.holds(name, df):
                raise NameConflictError(
                    f"{(self.folder / name).uri} holds other rows; choose another name or time"
                ) from None
        return self.read(name)

    def keep_first(self, name: str, df: DataFrame) -> DataFrame:
        """Write a snapshot if it does not exist and read it back (first write wins)."""
        with suppress(FileExistsError):
            self.write(name, df)
        return self.read(name)

    def holds(self, name: str, df: DataFrame) -> bool:
        """Return whether the stored snapshot matches what writing `df` would produce."""
        df = df.to(self.schema)
        return have_same_rows(
            self.read(name), df.replace("", None) if name.endswith(".csv") else df
        )

    def write_versions(self, df: DataFrame, version_col: str) -> None:
        """Write one snapshot per value of `version_col` in a single pass, skipping existing versions."""
        new_df = df.filter(~F.col(version_col).isin(self.names())).select(
            version_col, *self.schema.names
        )
        with self.folder.scratch() as staging:
            new_df.write.partitionBy(version_col).parquet(staging.uri)
            for partition in staging.children():
                (staging / partition).move_to(
                    self.folder / partition.removeprefix(f"{version_col}=")
                )

    def versions(self, until: datetime | None = None) -> list[str]:
        """List snapshot versions from oldest to newest, optionally limited to those at or before `until`."""
        versions = sorted(self.names(), key=instant_of)
        return [
            version
            for version in versions
            if until is None or instant_of(version) <= as_utc(until)
        ]
