"""Order-dependent operations on data that may be too large to sort in a single task.

Running aggregates use a parallel prefix scan: rows are range-partitioned into blocks, each block is scanned
independently, and the scan across blocks reads only one summary row per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helprank.session import pin

_MERGE_FUNCTIONS = {
    F.sum: lambda prefix, local: F.coalesce(prefix, F.lit(0)) + local,
    F.min: F.least,
    F.max: F.greatest,
}


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group with a zero-based `position`.

    Filtering on the raw row number lets Spark apply the per-group limit before the shuffle.
    """
    ranked = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"position <= {n}").withColumn(
        "position", F.expr("position - 1")
    )


def in_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows into similarly sized partitions, adding the partition id as `block`.

    The result is pinned because range boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return pin(sorted_df.withColumn("block", F.spark_partition_id()))


def with_running_aggregates(
    partitioned: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add running aggregates within each `by` group, each specified as `name=(F.sum, F.min or F.max, value)`.

    `partitioned` must have a `block` column that is non-decreasing when sorted by `order`.
    """
    keys = [*by, "block"]
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_aggs = []
    prefix_columns = {}
    running_columns = {}
    for name, (agg_func, value) in aggregates.items():
        prefix_col = f"_carried_{name}"
        block_aggs.append(agg_func(value).alias(prefix_col))
        prefix_columns[prefix_col] = agg_func(prefix_col).over(preceding_blocks)
        running_columns[name] = _MERGE_FUNCTIONS[agg_func](
            F.col(prefix_col), agg_func(value).over(running_window)
        )
    block_prefixes = (
        partitioned.groupBy(*keys).agg(*block_aggs).withColumns(prefix_columns)
    )
    # Every block has a summary row; the left join is only there to stop Spark from broadcasting `partitioned`.
    return (
        partitioned.join(block_prefixes, keys, "left")
        .withColumns(running_columns)
        .drop(*prefix_columns)
    )


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a bigint `position` column with the zero-based global row number, sorted by `order`."""
    numbered = with_running_aggregates(
        in_blocks(df, order), order, position=(F.sum, F.lit(1))
    )
    return numbered.withColumn("position", F.col("position") - 1).drop("block")


def as_of_join(
    events: DataFrame, states: DataFrame, time_col: str, sequence_col: str
) -> DataFrame:
    """Add the latest state at or before each event's `time_col` as a `state` struct, or null if there is none.

    Ties between states with the same timestamp go to the highest `sequence_col`. Events are salted with
    a row hash so that even a single hot timestamp is distributed across tasks.
    """
    value_columns = [
        name for name in states.columns if name not in (time_col, sequence_col)
    ]
    timeline = events.withColumn("_draw", F.xxhash64(*events.columns)).unionByName(
        states.select(
            time_col, F.struct(time_col, sequence_col, *value_columns).alias("state")
        ),
        allowMissingColumns=True,
    )
    order = [time_col, F.asc_nulls_first("_draw")]
    forward_filled = with_running_aggregates(
        in_blocks(timeline, order), order, state=(F.max, F.col("state"))
    )
    return forward_filled.filter("_draw IS NOT NULL").drop("_draw", "block")
