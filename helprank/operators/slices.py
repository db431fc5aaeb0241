"""Pagination of user rankings at any depth, with Python slice semantics.

A *span* is a distinct profile with a `page_start` and a `page_end`. Output per span is roughly bounded by its width.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helprank.model.pairwise import PairScores
from helprank.model.screening import iter_screened_scores
from helprank.operators.joins import lookup_join
from helprank.operators.ordered import in_blocks, with_running_aggregates
from helprank.operators.ranking import (
    MAX_INLINE_IDS,
    ItemCatalog,
    GroupMembers,
    Ranker,
    as_lists,
    ranking_order,
)
from helprank.session import run_concurrently, pin

BOUND_COLUMNS = ["page_start", "page_end"]

# Deep pages are located using a score histogram with this bin width. Out-of-range scores fall into the last bin.
_SCORE_BIN_WIDTH = 1 / 1024
_MAX_SCORE_BIN = 16_383
# Much larger than any floating-point difference in a score between processors.
_ROUNDING_TOLERANCE = 1e-6


def slice_page(ids: Column) -> Column:
    """Slice an array from `page_start` (inclusive) to `page_end` (exclusive)."""
    start, stop = (
        _resolve_bound(bound_col, F.size(ids)) for bound_col in BOUND_COLUMNS
    )
    return F.slice(ids, start + 1, F.greatest(stop - start, F.lit(0)))


def slice_rankings(
    spans: DataFrame, catalogue: ItemCatalog, ranker: Ranker
) -> DataFrame:
    """Return each span with its `page` of item ids. Empty pages may be omitted. `spans` is read several times."""
    # Pages near the top are sliced from a single top-k list per profile.
    is_shallow = F.expr(f"page_start >= 0 AND page_end BETWEEN 0 AND {MAX_INLINE_IDS}")

    def get_shallow_pages() -> DataFrame:
        depths = (
            spans.filter(is_shallow)
            .groupBy(*ranker.profile)
            .agg(F.max("page_end").alias("depth"))
        )
        top_items = ranker.top(depths, catalogue, MAX_INLINE_IDS).drop("depth")
        # With an inner join on this many columns, Spark would spend seconds inferring filters.
        pages = lookup_join(spans.filter(is_shallow), top_items, ranker.profile)
        return pages.withColumn("page", slice_page(F.col("page")[ranker.item]))

    def get_deep_pages() -> DataFrame:
        slice_fn = (
            _slice_single_tile if catalogue.fits_one_tile else _slice_across_tiles
        )
        return slice_fn(spans.filter(~is_shallow), catalogue, ranker)

    shallow_pages, deep_pages = run_concurrently(
        spans.sparkSession, get_shallow_pages, get_deep_pages
    )
    return shallow_pages.unionByName(deep_pages)


def _slice_single_tile(
    spans: DataFrame, catalogue: ItemCatalog, ranker: Ranker
) -> DataFrame:
    """Slice pages locally, from either end of the ranking, when every tile holds all items."""
    min_score = ranker.min_score
    item_count = catalogue.item_count

    def slice_tile(
        tile_queries: pa.Table, groups: pa.Table, scores: PairScores
    ) -> list[pa.Array]:
        members = GroupMembers(groups)
        pages = [None] * len(tile_queries)
        starts, ends = (
            tile_queries[bound_col].to_numpy().clip(-item_count, item_count)
            for bound_col in BOUND_COLUMNS
        )
        from_top = (starts >= 0) & (ends >= 0)
        from_end = (starts < 0) & ((ends < 0) | (ends == item_count))
        head = np.select([from_top, from_end], [ends, 0], item_count)
        tail = np.where(from_end, -starts, 0)
        for query, _, indices, row in iter_screened_scores(
            scores, groups["members"].to_numpy(), min_score, min_score, head, tail
        ):
            is_eligible = row >= min_score
            pages[query] = members.ranked(indices[is_eligible], row[is_eligible])[0][
                starts[query] : ends[query]
            ].copy()
        return [as_lists(pages)]

    return ranker.scan(
        spans,
        catalogue.groups,
        slice_tile,
        "page array<bigint>",
        entries=_max_page_size(catalogue),
    )


def _slice_across_tiles(
    spans: DataFrame, catalogue: ItemCatalog, ranker: Ranker
) -> DataFrame:
    entries = get_page_entries(spans, catalogue, ranker)
    page = F.sort_array(F.collect_list(F.struct("position", ranker.item)))[ranker.item]
    return entries.groupBy(*spans.columns).agg(page.alias("page"))


def get_page_entries(
    spans: DataFrame, catalogue: ItemCatalog, ranker: Ranker
) -> DataFrame:
    """Return one row per span and page item, with its `position`, for a ranking split across tiles.

    Each tile emits only the groups within the span's score range and counts the items above that range. The items
    in range are then ranked in blocks, so that even a very large tie is distributed across tasks.
    """
    item_col = ranker.item
    min_score = ranker.min_score
    span_cols = spans.columns
    # The spans are joined to counts derived from them, so both reads must see the same rows.
    spans = pin(spans)

    def filter_score_range(
        tile_queries: pa.Table, groups: pa.Table, scores: PairScores
    ) -> list[pa.Array]:
        leader_ids = groups[item_col].to_numpy()
        group_sizes = groups["members"].to_numpy()
        results = [None] * len(tile_queries)
        low = np.maximum(tile_queries["low"].to_numpy(), min_score)
        high = tile_queries["high"].to_numpy()
        for query, num_above, indices, row in iter_screened_scores(
            scores, group_sizes, low, high
        ):
            in_range = np.flatnonzero((row >= low[query]) & (row <= high[query]))
            results[query] = (
                num_above + group_sizes[indices] @ (row > high[query]),
                leader_ids[indices[in_range]],
                row[in_range],
            )
        num_above, range_ids, range_scores = zip(*results)
        return [pa.array(num_above), as_lists(range_ids), as_lists(range_scores)]

    summary_ddl = "above bigint, leaders array<bigint>, scores array<double>"
    tile_results = pin(
        ranker.scan(
            _compute_score_bounds(spans, catalogue, ranker),
            catalogue.groups,
            filter_score_range,
            summary_ddl,
            _max_page_size(catalogue),
        )
    )
    offsets = tile_results.groupBy(*span_cols).agg(F.sum("above").alias("above"))
    groups = lookup_join(tile_results.drop("above"), offsets, span_cols).selectExpr(
        *span_cols,
        "first",
        "stop",
        "above",
        "inline(arrays_zip(leaders, scores)) AS (leader, score)",
    )
    entries = lookup_join(catalogue.members, groups, "leader", "inner")
    order = ranking_order(item_col)
    ranked = with_running_aggregates(
        in_blocks(entries, [*span_cols, *order]),
        order,
        span_cols,
        rank=(F.sum, F.lit(1)),
    )
    page_entries = ranked.withColumn("position", F.expr("above + rank - 1")).filter(
        "position >= first AND position < stop"
    )
    return page_entries.select(*span_cols, "position", item_col)


def _compute_score_bounds(
    spans: DataFrame, catalogue: ItemCatalog, ranker: Ranker
) -> DataFrame:
    """Return non-empty spans with their positions (`first`, `stop`) and enclosing score range (`low`, `high`)."""
    min_score = ranker.min_score
    profile_cols = ranker.profile

    def build_histograms(
        tile_queries: pa.Table, groups: pa.Table, scores: PairScores
    ) -> list[pa.Array]:
        group_sizes = groups["members"].to_numpy()
        results = [None] * len(tile_queries)
        head = tile_queries["head"].to_numpy()
        tail = tile_queries["tail"].to_numpy()
        for query, num_between, indices, row in iter_screened_scores(
            scores, group_sizes, min_score, min_score, head, tail
        ):
            eligible_scores = row[row >= min_score]
            counts = group_sizes[indices[row >= min_score]]
            if num_between:
                # No page boundary falls between head and tail, so those items can be counted in the head's last bin.
                counts[np.argsort(eligible_scores)[-head[query]]] += num_between
            bins = np.clip(
                np.floor(eligible_scores / _SCORE_BIN_WIDTH),
                -_MAX_SCORE_BIN,
                _MAX_SCORE_BIN,
            ).astype(np.int64)
            unique_bins, bin_indices = np.unique(bins, return_inverse=True)
            results[query] = unique_bins, np.bincount(bin_indices, counts).astype(
                np.int64
            )
        return list(map(as_lists, zip(*results)))

    from_top = (
        F.expr(
            f"if({bound_col} BETWEEN 0 AND {catalogue.item_count - 1}, {bound_col}, 0)"
        )
        for bound_col in BOUND_COLUMNS
    )
    from_end = -F.greatest(
        F.least(*BOUND_COLUMNS, F.lit(0)), F.lit(-catalogue.item_count)
    )
    depths = (F.max(F.greatest(*from_top)) + 1).alias("head"), (
        F.max(from_end) + 1
    ).alias("tail")
    summary_ddl = "steps array<bigint>, counts array<bigint>"
    max_entries = F.expr(f"least(head + tail, {_MAX_SCORE_BIN})")
    tile_histograms = ranker.scan(
        spans.groupBy(*profile_cols).agg(*depths),
        catalogue.groups,
        build_histograms,
        summary_ddl,
        max_entries,
    )
    histograms = (
        tile_histograms.selectExpr(
            *profile_cols, "inline(arrays_zip(steps, counts)) AS (step, items)"
        )
        .groupBy(*profile_cols, "step")
        .agg(F.sum("items").alias("items"))
        .withColumn(
            "up_to",
            F.sum("items").over(
                Window.partitionBy(*profile_cols).orderBy(F.desc("step"))
            ),
        )
        .groupBy(*profile_cols)
        .agg(
            F.max("up_to").alias("length"),
            F.sort_array(F.collect_list(F.struct("up_to", "step"))).alias("steps"),
        )
    )

    def get_bin_at(position: Column) -> Column:
        return F.get(
            "steps.step",
            F.size(
                F.filter("steps.up_to", lambda running_total: running_total <= position)
            ),
        )

    positions = dict(
        zip(
            ("first", "stop"),
            (_resolve_bound(bound_col, F.col("length")) for bound_col in BOUND_COLUMNS),
        )
    )
    resolved_spans = (
        lookup_join(spans, histograms, profile_cols)
        .withColumns(positions)
        .filter("first < stop")
    )
    min_bin = get_bin_at(F.col("stop") - 1)
    max_bin = get_bin_at(F.col("first"))
    low = F.when(
        min_bin > -_MAX_SCORE_BIN, min_bin * _SCORE_BIN_WIDTH - _ROUNDING_TOLERANCE
    ).otherwise(-np.inf)
    high = F.when(
        max_bin < _MAX_SCORE_BIN, (max_bin + 1) * _SCORE_BIN_WIDTH + _ROUNDING_TOLERANCE
    ).otherwise(np.inf)
    return resolved_spans.select(
        *spans.columns, "first", "stop", low.alias("low"), high.alias("high")
    )


def _resolve_bound(bound_col: str, length: Column) -> Column:
    """Convert a slice bound to an absolute position in a ranking of the given length."""
    return F.when(
        F.col(bound_col) < 0, F.greatest(length + F.col(bound_col), F.lit(0))
    ).otherwise(F.least(bound_col, length))


def _max_page_size(catalogue: ItemCatalog) -> Column:
    """Return an upper bound on the number of entries in a span's page."""
    same_sign = F.expr("(page_start < 0) = (page_end < 0)")
    width = F.when(same_sign, F.expr("page_end - page_start"))
    return width.when(F.expr("page_start < 0"), -F.col("page_start")).otherwise(
        catalogue.item_count
    )
