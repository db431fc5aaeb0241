"""Prune a tile's pairs using approximate scores with error bounds, so only candidates need exact scoring.

Each cluster's leader is scored first, and its members only against the items that remain undecided. Approximate
scores never appear in results: they only prove which side of a threshold a score is on. NaNs are never pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from helprank.model.neighbours import iter_candidate_neighbourhoods, should_shortlist
from helprank.model.network import ROW_MULTIPLE, Network
from helprank.model.pairwise import PairScores
from helprank.model.rough import RowClusters, ApproximateScores

# Below this item count, scoring every item costs no more than screening.
MIN_ITEMS = 3000
# Error bounds loosen with every unit, so wider networks prune too few pairs.
_MAX_NETWORK_WIDTH = 64
_MAX_TABLE_SIZE = 65_536
_MIN_LANES = 1024


class ScreenedScores(NamedTuple):
    """Exact `scores` of a query's candidate `items`, and the total weight of other items `above` its score range."""

    query: int
    above: int
    items: np.ndarray
    scores: np.ndarray


def should_screen(network: Network, item_count: int) -> bool:
    return item_count >= MIN_ITEMS and network.width <= _MAX_NETWORK_WIDTH


def try_approximate_scores(tile: PairScores) -> ApproximateScores | None:
    """Return the tile's approximate scores, or None if they would not save work."""
    if (
        should_screen(tile.network, tile.item_count)
        and (approx := ApproximateScores(tile)).is_sharp
    ):
        return approx
    return None


def iter_candidate_groups(
    approx: ApproximateScores,
    top_ks: np.ndarray,
    min_score: float,
    group_similar: bool = True,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query groups, each with the ascending indexes of items that may be in any member's top k.

    With `group_similar`, similar queries first prune most items jointly. Other queries prune within their cluster.
    """

    def pruning_threshold(row: np.ndarray, k: int, margin: float) -> float:
        return float(max(_top_k_lower_bound(row, k) - margin, min_score) - margin)

    def refine_candidates(group: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        if len(candidates) <= ROW_MULTIPLE:
            return candidates
        if len(group) * len(candidates) > _MAX_TABLE_SIZE:
            per_query = zip(
                approx.rows(group, candidates), top_ks[group], approx.errors[group]
            )
            return candidates[
                ~np.all(
                    [
                        row < pruning_threshold(row, k, error)
                        for row, k, error in per_query
                    ],
                    axis=0,
                )
            ]
        scores = approx.table(group, candidates)
        errors = approx.errors[group, None]
        thresholds = (
            np.fmax(
                _top_k_lower_bound(scores, top_ks[group].max())[:, None] - errors,
                min_score,
            )
            - errors
        )
        return candidates[~(scores < thresholds).all(axis=0)]

    queries, items = (
        RowClusters(approx.tile.network, side)
        for side in (approx.tile.queries, approx.tile.items)
    )
    members = list(queries)
    pending_ids = np.arange(len(queries.leaders))
    if group_similar and should_shortlist(top_ks, len(items.leaders)):
        is_bounded = np.array(
            [np.isfinite(approx.errors[cluster]).all() for cluster in members]
        )
        for group, shortlist in iter_candidate_neighbourhoods(
            approx, queries.members(pending_ids[is_bounded]), items, top_ks, min_score
        ):
            yield group, refine_candidates(group, items.members(shortlist))
        pending_ids = pending_ids[~is_bounded]
    item_radii = items.reach.astype(np.float32)
    for cluster_id, row in zip(
        pending_ids, approx.rows(queries.leaders[pending_ids], items.leaders)
    ):
        cluster = members[cluster_id]
        threshold = pruning_threshold(
            row,
            top_ks[cluster].max(),
            queries.reach[cluster_id] + approx.errors[cluster].max(),
        )
        row += item_radii
        yield cluster, refine_candidates(
            cluster, items.members(np.flatnonzero(~(row < threshold)))
        )


def iter_screened_scores(
    tile: PairScores,
    weights: np.ndarray,
    low: np.ndarray | float,
    high: np.ndarray | float,
    head: np.ndarray | int = 0,
    tail: np.ndarray | int = 0,
) -> Iterator[ScreenedScores]:
    """Yield exact scores for each query, in arbitrary order, covering at least the requested items.

    These are the items scoring from `low` to `high`, the top `head` items, and the bottom `tail` items above `high`.
    """
    item_indexes = np.arange(tile.item_count)
    if (approx := try_approximate_scores(tile)) is None:
        yield from (
            ScreenedScores(query, 0, item_indexes, row)
            for query, row in enumerate(tile.rows())
        )
        return
    low, high, head, tail = (
        np.broadcast_to(limit, tile.query_count) for limit in (low, high, head, tail)
    )

    def screen(
        queries: np.ndarray, row: np.ndarray, radius: float, items: _WeightedItems
    ) -> tuple[int, np.ndarray]:
        margin = radius + approx.errors[queries].max()
        is_above = row > float(high[queries].max() + margin)
        is_below = row < float(low[queries].min() - margin)
        if k := tail[queries].max():
            is_above &= row > float(
                2 * margin - _top_k_lower_bound(-row.compress(is_above), k)
            )
        is_pruned = is_above | is_below
        if k := head[queries].max():
            is_pruned &= row < float(_top_k_lower_bound(row, k) - 2 * margin)
        return items.total(is_above & is_pruned), items.indexes.take(
            np.flatnonzero(~is_pruned)
        )

    clusters = RowClusters(tile.network, tile.queries)
    all_items = _WeightedItems(item_indexes, weights)
    for cluster, radius, row in zip(
        clusters, clusters.reach, approx.rows(clusters.leaders, item_indexes)
    ):
        cluster_above, candidates = screen(cluster, row, radius, all_items)
        results = [(0, candidates)]
        if len(cluster) > 1:
            remaining = _WeightedItems(candidates, weights)
            results = (
                screen(query, row, 0.0, remaining)
                for query, row in zip(
                    cluster[:, None], approx.rows(cluster, candidates)
                )
            )
        for query, (above, items) in zip(cluster, results):
            yield ScreenedScores(
                query,
                cluster_above + above,
                items,
                next(tile.rows(np.array([query]), items)),
            )


class _WeightedItems:
    """A weighted subset of items. Counting is much faster than summing, so only weights other than 1 are summed."""

    def __init__(self, indexes: np.ndarray, weights: np.ndarray):
        self.indexes = indexes
        self._others = np.flatnonzero(weights.take(indexes) != 1)
        self._surplus = weights[indexes[self._others]] - 1

    def total(self, mask: np.ndarray) -> int:
        return np.count_nonzero(mask) + self._surplus @ mask.take(self._others)


def _top_k_lower_bound(rows: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th largest value, or -infinity if the row has too few values."""
    lanes, (*batch_shape, length) = max(_MIN_LANES, 4 * int(k)), rows.shape
    if length >= 2 * lanes:
        rows = np.fmax.reduce(
            rows[..., : length // lanes * lanes].reshape(*batch_shape, -1, lanes),
            axis=-2,
        )
    if not 0 < k <= length:
        return np.full(batch_shape, -np.inf)
    return np.partition(np.fmax(rows, -np.inf), -k)[..., -k].astype(float)
