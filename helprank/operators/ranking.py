"""Exact rankings of requests for users, or of users for requests.

A *query* is a distinct encoded profile, optionally with extra columns. Ids never affect a score, so
each profile is ranked once for all rows that share it. Each tile prunes the pairs that provably cannot
appear on a page and emits only its local top-k items, and a window merges those partial results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helprank.defaults import MIN_SCORE, PAGE_SIZE
from helprank.model.network import to_columns
from helprank.model.pairwise import PairScores, TopK
from helprank.model.pruning import select_top_items
from helprank.model.screening import should_screen, iter_screened_scores
from helprank.model.wide_deep import WideDeepModel
from helprank.operators.joins import lookup_join
from helprank.operators.ordered import top_n_per_group
from helprank.operators.tiles import Pinned, TileSize, Tiling
from helprank.schemas import REQUEST_ID, USER_ID
from helprank.session import run_concurrently

# Maps a tile's queries, its items sorted by id, and their scores to per-query output columns.
TileSummarizer = Callable[[pa.Table, pa.Table, PairScores], Sequence[pa.Array]]

# A query that emits more entries than this per tile is weighted as several, which bounds the tile's output size.
_ENTRIES_PER_QUERY = 256
MAX_INLINE_IDS = 256


def meets_min_score(min_score: float = MIN_SCORE) -> Column:
    """Check that `score` is high enough to recommend. Spark sorts NaN above every number, so it is excluded."""
    return (F.col("score") >= min_score) & ~F.isnan("score")


def ranking_order(item_col: str) -> list[Column]:
    """Return the sort keys for a ranking: score descending, then id ascending."""
    return [F.desc("score"), F.asc(item_col)]


def top_k_entries(entries: Column, item_col: str, size: int = PAGE_SIZE) -> Column:
    """Return the top `size` entries of an array of (id, score) structs, in ranking order."""
    keyed = F.transform(
        entries,
        lambda entry: F.struct(-entry["score"], entry[item_col], entry.alias("entry")),
    )
    return F.slice(F.sort_array(keyed), 1, size)["entry"]


@dataclass(frozen=True)
class ItemCatalog:
    """Items preprocessed for reuse across rankings.

    Items with identical features tie, so each such group is scored once, on one processor. Each row of `groups` holds
    the features, the lowest id, the `members` count and the lowest member `ids`: all of them if the items fit in one
    tile, otherwise up to `MAX_INLINE_IDS`. `members` maps every item to its `leader`, the lowest id in its group.
    """

    groups: Pinned
    members: DataFrame
    item_count: int
    fits_one_tile: bool


class GroupMembers:
    """Lookup of the inline member ids for a tile's item groups."""

    def __init__(self, groups: pa.Table):
        id_lists = groups["ids"].combine_chunks()
        self._ids = id_lists.flatten().to_numpy()
        self._counts = id_lists.value_lengths().to_numpy()
        self._starts = np.cumsum(self._counts) - self._counts

    def ranked(
        self, groups: np.ndarray, scores: np.ndarray, limit: int | None = None
    ) -> TopK:
        """Return the ids and scores of the top `limit` members of the given groups, in ranking order."""
        counts = (
            self._counts[groups]
            if limit is None
            else np.minimum(self._counts[groups], limit)
        )
        indices = np.arange(counts.sum()) + np.repeat(
            self._starts[groups] - np.cumsum(counts) + counts, counts
        )
        ids = self._ids[indices]
        scores = np.repeat(scores, counts)
        order = np.lexsort((ids, -scores))[:limit]
        return ids[order], scores[order]


@dataclass(frozen=True)
class Ranker:
    """Ranks the side identified by `item` for the other side, the owners. Both inputs are `side_features`."""

    model: WideDeepModel
    item: str = REQUEST_ID
    min_score: float = MIN_SCORE
    tile_size: TileSize | None = None

    @property
    def owner(self) -> str:
        return USER_ID if self.item == REQUEST_ID else REQUEST_ID

    @property
    def profile(self) -> list[str]:
        """The columns that make up a query's profile."""
        return self.model.spec.side_columns(self.owner)

    @property
    def neighbourly_order(self) -> list[str]:
        """Sort keys that cluster profiles sharing score upper bounds: crossed columns first, highest cardinality last."""
        spec = self.model.spec
        code_cols = [
            feature.column
            for feature in sorted(
                spec.categoricals_of(self.owner), key=lambda f: f.size
            )
        ]
        return list(dict.fromkeys([*spec.crossed_columns(self.owner), *code_cols]))

    def profiles(self, owners: DataFrame) -> DataFrame:
        return owners.select(*self.profile).distinct()

    def catalogue(self, items: DataFrame | ItemCatalog) -> ItemCatalog:
        """Build a catalog for rankings of any depth. `items` is read several times, so it should be materialized."""
        if isinstance(items, ItemCatalog):
            return items
        item_count = items.count()
        group_cols = self.model.spec.side_columns(self.item)
        if fits_one_tile := item_count <= self._size.items:
            groups = self._lowest_ids(items, self._size.items).withColumn(
                "members", F.size("ids")
            )
        else:
            groups = self._lowest_ids(items, MAX_INLINE_IDS).join(
                self._group_sizes(items).drop(self.item), group_cols
            )
        pinned = Pinned.of(groups)
        members = lookup_join(
            items,
            pinned.rows.select(*group_cols, F.col(self.item).alias("leader")),
            group_cols,
        )
        return ItemCatalog(
            pinned, members.select("leader", self.item), item_count, fits_one_tile
        )

    def first_pages(
        self,
        owners: DataFrame,
        items: DataFrame | ItemCatalog,
        size: int = PAGE_SIZE,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Return each owner's top items as rows of owner id, item id, `position` and `score`."""
        return self.page_rows(self.with_pages(owners, items, size, within))

    def page_rows(self, pages: DataFrame) -> DataFrame:
        """Explode `page` into one row per owner and entry."""
        # With an inner explode, Spark would evaluate each page a second time just to check that it is not empty.
        entries = pages.selectExpr(
            self.owner, "posexplode_outer(page) AS (position, entry)"
        )
        return entries.filter("position IS NOT NULL").select(
            self.owner, "position", "entry.*"
        )

    def with_pages(
        self,
        owners: DataFrame,
        items: DataFrame | ItemCatalog,
        size: int = PAGE_SIZE,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Rank the items for each distinct profile and join the pages back to the owners."""
        return self.attach(owners, self.top(self.profiles(owners), items, size, within))

    def attach(self, owners: DataFrame, pages: DataFrame) -> DataFrame:
        """Join each owner to the `page` for its profile, defaulting to an empty array."""
        return lookup_join(owners, pages, self.profile).withColumn(
            "page", F.expr("coalesce(page, array())")
        )

    def top(
        self,
        queries: DataFrame,
        items: DataFrame | ItemCatalog,
        size: int = PAGE_SIZE,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Return each query with a `page` of its top item ids and scores. Queries with empty pages may be omitted.

        An optional `depth` column limits a query to fewer than `size` items. With `within`, a query ranks only the
        items that match it on those columns.
        """
        if isinstance(items, ItemCatalog) and size > MAX_INLINE_IDS:
            raise ValueError(
                f"a catalogue gives pages of at most {MAX_INLINE_IDS} entries"
            )
        item_col, min_score = self.item, self.min_score

        def select_top_k(
            tile_queries: pa.Table, groups: pa.Table, scores: PairScores
        ) -> list[pa.Array]:
            depths = (
                tile_queries["depth"].to_numpy()
                if "depth" in tile_queries.column_names
                else np.full(len(tile_queries), size)
            )
            # Requests are too dissimilar to share score upper bounds.
            top_groups = select_top_items(
                scores, depths, min_score, similar=item_col == REQUEST_ID
            )
            members = GroupMembers(groups)
            return list(
                map(
                    as_lists,
                    zip(
                        *(
                            members.ranked(*top_k, depth)
                            for top_k, depth in zip(top_groups, depths)
                        )
                    ),
                )
            )

        groups = (
            items.groups
            if isinstance(items, ItemCatalog)
            else self._lowest_ids(items, size, within)
        )
        pinned, groups = run_concurrently(
            queries.sparkSession,
            partial(Pinned.of, queries),
            partial(Pinned.of, groups),
        )
        order = (
            self.neighbourly_order
            if item_col == REQUEST_ID
            and should_screen(self.model.network, groups.total)
            else ()
        )
        summary_ddl = f"{item_col} array<bigint>, score array<double>"
        tile_results = self.scan(
            pinned, groups, select_top_k, summary_ddl, within=within, order=order
        )
        pages = tile_results.select(
            *queries.columns, F.arrays_zip(item_col, "score").alias("page")
        )
        if groups.total <= self._size.items:
            return pages
        merged = top_n_per_group(
            pages.select(*queries.columns, F.inline("page")),
            queries.columns,
            ranking_order(item_col),
            size,
        )
        page = top_k_entries(
            F.collect_list(F.struct(item_col, "score")), item_col, size
        )
        return merged.groupBy(*queries.columns).agg(page.alias("page"))

    def counts(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return each query's `eligible_count` of items that meet the threshold, and its `best_score`."""
        min_score = self.min_score

        def count_eligible(
            _: pa.Table, groups: pa.Table, scores: PairScores
        ) -> list[pa.Array]:
            group_sizes = groups["members"].to_numpy()
            counts = np.zeros(scores.query_count, np.int64)
            max_scores = np.zeros(scores.query_count)
            for query, num_above, indices, row in iter_screened_scores(
                scores, group_sizes, min_score, min_score, head=1
            ):
                counts[query], max_scores[query] = (
                    num_above + group_sizes[indices] @ (row >= min_score),
                    row.max(),
                )
            return [pa.array(counts), pa.array(max_scores)]

        tile_results = self.scan(
            queries,
            self._group_sizes(items),
            count_eligible,
            "eligible bigint, highest double",
        )
        aggregates = F.sum("eligible").alias("eligible_count"), F.max("highest").alias(
            "best_score"
        )
        return tile_results.groupBy(*queries.columns).agg(*aggregates)

    def scan(
        self,
        queries: DataFrame | Pinned,
        items: DataFrame | Pinned,
        summarize: TileSummarizer,
        summary_ddl: str,
        entries: Column | None = None,
        within: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Score every tile and return one row per query and tile, with the query and summary columns.

        `entries` is the maximum number of items in a query's summary, for summaries that can be large. With
        `order`, queries are range-partitioned into tiles by those columns.
        """
        network = self.model.network
        spec = self.model.spec
        item_col = self.item
        profile_cols = self.profile
        query_weight = (
            1
            if entries is None
            else F.ceil(F.least(entries, F.lit(self._size.items)) / _ENTRIES_PER_QUERY)
        )
        tiling = Tiling(queries, items, self._size, query_weight)
        schema = StructType([*tiling.queries.schema, *StructType.fromDDL(summary_ddl)])

        def score_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
            sorted_items = items.sort_by(item_col)
            scores = PairScores(
                network,
                spec,
                to_columns(queries, profile_cols),
                to_columns(sorted_items, spec.side_columns(item_col)),
            )
            return pa.table(
                [*queries.columns, *summarize(queries, sorted_items, scores)],
                names=schema.names,
            )

        def get_code_cols(side: str) -> list[str]:
            return [
                feature.column
                for feature in sorted(spec.categoricals_of(side), key=lambda f: -f.size)
            ]

        # Related profiles must share a tile. Sorting by the highest-cardinality code first gives tiles a similar mix.
        if not order and should_screen(network, tiling.item_count):
            order = get_code_cols(self.owner)
        return tiling.apply(
            score_tile,
            schema,
            within,
            order,
            [*get_code_cols(USER_ID), USER_ID] if item_col == USER_ID else (),
        )

    def _lowest_ids(
        self, items: DataFrame, max_ids: int, within: Sequence[str] = ()
    ) -> DataFrame:
        """Group items by features, keeping each group's lowest id and its `max_ids` lowest `ids`."""
        group_cols = [*within, *self.model.spec.side_columns(self.item)]
        item_col = self.item
        ids = F.sort_array(F.collect_list(F.col(item_col).cast("bigint"))).alias("ids")
        return (
            top_n_per_group(items, group_cols, [item_col], max_ids)
            .groupBy(*group_cols)
            .agg(F.min(item_col).alias(item_col), ids)
        )

    def _group_sizes(self, items: DataFrame) -> DataFrame:
        """Group items by features, keeping each group's lowest id and its `members` count."""
        grouped = items.groupBy(*self.model.spec.side_columns(self.item))
        return grouped.agg(
            F.min(self.item).alias(self.item), F.count("*").alias("members")
        )

    @property
    def _size(self) -> TileSize:
        return self.tile_size or TileSize.for_network(self.model.network)


def as_lists(rows: Sequence[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)]), np.concatenate(rows)
    )
