"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.session import session_settings, get_shared_dir
from helprank.sources.folders import Folder

Stage = Callable[[DataFrame], DataFrame]


def staged(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as a new Parquet table in `folder` (default: the shared directory) and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table is compressed,
    has a known size and supports column pruning. Upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a version of `staged` that writes temporary tables, which are deleted when the context exits."""
    with Folder(spark, get_shared_dir(spark)).scratch() as scratch_dir:
        yield partial(staged, folder=scratch_dir.uri)


def task_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key at full parallelism, for work that is compute-heavy relative to its input size."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `rows`, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
