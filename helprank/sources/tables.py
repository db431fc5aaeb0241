"""Readers for the source tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from helprank.schemas import SOURCE_TABLES


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(
        f"{source_dir}/{name}.parquet"
    )


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read CSV files as raw text, returning one `request_archive` row per file."""
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files_df.selectExpr("_metadata.file_path", "value AS csv_text")


def read_landing_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table from the Parquet files in a landing directory."""
    reader = spark.readStream.schema(SOURCE_TABLES[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files that are more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(landing_dir)
