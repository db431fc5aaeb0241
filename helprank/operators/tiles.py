"""Cogroup queries and items into bounded tiles without materializing their cross join."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helprank.model.network import Network
from helprank.session import run_concurrently, pin

_MAX_TASKS = 100_000
_MAX_WAVES = 3
_PAIRS_PER_WAVE = 1_000_000_000
_MAX_QUERIES = 65_536
_MAX_ITEMS = 524_288
_MAX_LAYER_VALUES = 2**23
_MAX_MULTIPLY_ADDS = 2**43


@dataclass(frozen=True)
class TileSize:
    """The number of queries and items that a task holds in memory at a time."""

    queries: int
    items: int

    @classmethod
    def for_network(cls, network: Network) -> "TileSize":
        """Return the largest tile size that needs only tens of megabytes per side and minutes to recompute on failure.

        A task processes its queries in small batches, so the number of pairs does not affect its memory usage.
        """
        items = min(_MAX_ITEMS, _MAX_LAYER_VALUES // network.width)
        return cls(
            min(
                _MAX_QUERIES,
                items,
                math.ceil(_MAX_MULTIPLY_ADDS / (items * network.cost)),
            ),
            items,
        )


class Pinned(NamedTuple):
    """One materialized side of a tiling, with its row count or total row weight."""

    rows: DataFrame
    total: int

    @classmethod
    def of(cls, df: "DataFrame | Pinned", weight: Column | int = 1) -> "Pinned":
        if isinstance(df, Pinned):
            return df
        pinned = pin(df)
        return cls(pinned, pinned.agg(F.sum(F.lit(weight))).first()[0] or 0)


class Tiling:
    """A grid of tiles that covers each query-item pair exactly once.

    Both inputs must be deduplicated. They are counted and partitioned into blocks on all columns, so a
    skewed value cannot overload a tile. Neither is broadcast or collected. Use `query_weight` to count a
    memory-intensive query as several.
    """

    def __init__(
        self,
        queries: DataFrame | Pinned,
        items: DataFrame | Pinned,
        size: TileSize,
        query_weight: Column | int = 1,
    ):
        spark = (queries.rows if isinstance(queries, Pinned) else queries).sparkSession
        self._query_load = F.lit(query_weight)
        (self.queries, query_count), (self.items, self.item_count) = run_concurrently(
            spark, lambda: Pinned.of(queries, query_weight), lambda: Pinned.of(items)
        )
        # Tile runtimes vary, so split large workloads into a few tiles per core.
        cores = spark.sparkContext.defaultParallelism
        waves = min(
            _MAX_WAVES, 1 + query_count * self.item_count // (cores * _PAIRS_PER_WAVE)
        )
        self.item_blocks = max(1, math.ceil(self.item_count / size.items))
        min_query_blocks = min(query_count, math.ceil(waves * cores / self.item_blocks))
        self.query_blocks = max(
            1, math.ceil(query_count / size.queries), min_query_blocks
        )
        self.tile_count = self.query_blocks * self.item_blocks

    def apply(
        self,
        summarize: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        within: Sequence[str] = (),
        query_order: Sequence[str] = (),
        item_order: Sequence[str] = (),
    ) -> DataFrame:
        """Apply `summarize` to each tile's queries and items.

        With `within`, only rows that match on those columns are cogrouped. With `query_order`, queries are
        range-partitioned by those columns instead of hash-partitioned. `item_order` does the same for items
        and must uniquely identify each item.
        """

        def process_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
            if queries.num_rows == 0 or items.num_rows == 0:
                return pa.table({})
            return summarize(queries.drop_columns("_tile"), items.drop_columns("_tile"))

        queries, query_block = self.queries, _block_id(self.queries, self.query_blocks)
        if query_order:
            other_cols = [name for name in queries.columns if name not in query_order]
            queries = queries.repartitionByRange(
                self.query_blocks, *query_order, *other_cols
            )
            # Heavy queries stay hash-partitioned so that they cannot skew a single range.
            query_block = F.when(self._query_load > 1, query_block).otherwise(
                F.spark_partition_id()
            )
        items, item_block = self.items, _block_id(self.items, self.item_blocks)
        if item_order and self.item_blocks > 1:
            items, item_block = (
                items.repartitionByRange(self.item_blocks, *item_order),
                F.spark_partition_id(),
            )
        query_tile_ids = F.sequence(
            query_block * self.item_blocks, (query_block + 1) * self.item_blocks - 1
        )
        item_tile_ids = F.sequence(
            item_block, F.lit(self.tile_count - 1), F.lit(self.item_blocks)
        )
        tiles = self._copied(queries, query_tile_ids, within).cogroup(
            self._copied(items, item_tile_ids, within)
        )
        return tiles.applyInArrow(process_tile, schema)

    def _copied(
        self, df: DataFrame, tile_ids: Column, within: Sequence[str]
    ) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both cogroup sides derive from the same table.
        df = df.toDF(*df.columns)
        # An explicit partition count prevents AQE from coalescing tiles that are small but slow.
        replicated = df.withColumn("_tile", F.explode(tile_ids))
        num_tasks = min(self.tile_count, _MAX_TASKS)
        partitioned = (
            replicated.repartition(num_tasks, "_tile", *within)
            if within
            else replicated.repartitionById(num_tasks, "_tile")
        )
        return partitioned.groupBy("_tile", *within)


def _block_id(df: DataFrame, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.lit(num_blocks)).cast("int")
