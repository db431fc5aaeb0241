"""Candidate pruning for neighbourhoods of similar queries, with one pass shared by any number of queries.

A shortlist of a representative query's top items gives each nearby query a *lower bound* on its k-th best score. The
network's gradient bounds limit how far a query can outscore the representative on any item, so the representative's
approximate scores prune most items. The queries are then split recursively, and each subgroup continues with a closer
representative and only the remaining candidates.

Where the gradient bounds are too loose, a more expensive test is used. Queries that differ only in one categorical
code and in their numeric features lie in a low-dimensional ellipsoid, over which the network is almost linear. One
pass over the items then gives a tight *upper bound* on every pair's score, and an item is pruned if its upper bound
is below the lower bound for every query.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from helprank.model.pairwise import group_equal_keys
from helprank.model.rough import RowClusters, ApproximateScores

_QUERIES_PER_REPRESENTATIVE = 512
_FAVOURITES_PER_ENTRY = 12
_FEWEST_FAVOURITES = 384
# With fewer items than this per shortlist entry, computing the lower bounds costs more than it saves.
_ITEMS_PER_SHORTLIST_ENTRY = 16
_ITEMS_PER_CHUNK = 2048
_ITEMS_PER_PROBE = 512
# NumPy copies rows that are shorter than its buffer before it broadcasts over them.
_BUFFER_VALUES = 256

# For this few queries or pairs, approximating every score is cheaper than splitting the group further.
_SMALLEST_GROUP, _FEWEST_SPLIT_PAIRS = 2, 60_000
_MOST_PARTS, _QUERIES_PER_PART = 8, 24
_CLUSTERING_STEPS = 5

# Try upper bounds if the representative prunes less than this fraction of the items for the median query.
_FAIR_SHARE = 0.3
# A neighbourhood's upper bounds cost about as much as the approximate scores for this many queries.
_UPPER_BOUND_COST = 16
# With fewer pairs than this, approximating their scores is cheaper than sampling their upper bounds.
_MIN_PAIRS = 150_000
# With more queries than this, comparing bounds per query costs more than deferring the item to the subgroups.
_MAX_COMPARED = 256
_FITTING_STEPS = 4
# Axes shorter than this fraction of the longest are dropped and covered by the error margin.
_FLATNESS_TOLERANCE = 1e-5
_MIN_RADIUS = 1e-6


def should_shortlist(top_ks: np.ndarray, item_count: int) -> bool:
    return _ITEMS_PER_SHORTLIST_ENTRY * _shortlist_size(top_ks) <= item_count


def iter_candidate_neighbourhoods(
    approx: ApproximateScores,
    queries: np.ndarray,
    item_clusters: RowClusters,
    top_ks: np.ndarray,
    min_score: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small query groups, each with the IDs of the item clusters that may hold any member's top items.

    The queries' error bounds must be finite, and there must be enough items to satisfy `should_shortlist`.
    """
    tile = approx.tile
    leader_order = item_clusters.leaders.argsort()
    leaders = item_clusters.leaders[leader_order]
    radii = item_clusters.reach[leader_order].astype(np.float32)
    points = np.ascontiguousarray(tile.query_first.T)
    lower_bounds = np.full(tile.query_count, float(min_score))
    cluster_ids = np.empty(tile.item_count, np.intp)
    cluster_ids[leaders] = leader_order

    def prune_group(
        group: np.ndarray, candidates: np.ndarray, scores: np.ndarray, wide: np.ndarray
    ) -> Iterator[tuple]:
        """Prune the candidates recursively, given their approximate `scores` for the group's first query."""
        thresholds = lower_bounds[group] - approx.leads(group, group[0])
        keep_mask = ~(scores < thresholds.min())
        if (
            len(group) <= _SMALLEST_GROUP
            or len(group) * np.count_nonzero(keep_mask) <= _FEWEST_SPLIT_PAIRS
        ):
            yield group, cluster_ids.take(candidates.compress(keep_mask))
            return
        if (
            len(group) * len(candidates) > _MIN_PAIRS
            and (scores < np.median(thresholds)).mean() < _FAIR_SHARE
        ):
            keep_mask &= _upper_bound_mask(
                approx, group, lower_bounds[group], candidates, wide.take(candidates)
            )
        candidates = candidates.compress(keep_mask)
        scores = scores.compress(keep_mask)
        subgroups = _cluster_points(
            points[group], min(_MOST_PARTS, 2 + len(group) // _QUERIES_PER_PART)
        )
        for subgroup in sorted(
            subgroups, key=lambda subgroup: thresholds[subgroup].min()
        ):
            keep_indexes = np.flatnonzero(~(scores < thresholds[subgroup].min()))
            members = _sort_by_centroid_distance(group[subgroup], points)
            candidates = candidates.take(keep_indexes)
            scores = scores.take(keep_indexes)
            yield from prune_group(
                members,
                candidates,
                approx.row(members[0], candidates, wide.take(candidates)),
                wide,
            )

    def split_by(group: np.ndarray, keys: Sequence[np.ndarray]) -> list[np.ndarray]:
        order, starts, _ = group_equal_keys([key[group] for key in keys], len(group))
        return np.split(group[order], starts)[1:]

    tables = tile.network.embedded
    columns_by_cardinality = sorted(
        (name for name in tables if name in tile.queries),
        key=lambda name: len(tables[name]),
    )
    shared_codes = [tile.queries[name] for name in columns_by_cardinality[:-1]]
    cross_groups = split_by(queries, tile.kinds_of(np.arange(tile.query_count)))
    groups_by_cross_key = [
        [
            group
            for bucket in split_by(cross_group, shared_codes)
            for group in _group_similar_queries(bucket, points)
        ]
        for cross_group in cross_groups
    ]
    representative_scores = approx.rows(
        np.array(
            [group[0] for groups in groups_by_cross_key for group in groups], np.intp
        ),
        leaders,
    )
    for groups in groups_by_cross_key:
        wide = np.empty(tile.item_count, np.float32)
        wide[leaders] = approx.wide(tile.kinds_of(groups[0][0]), leaders) + radii
        for group, scores in zip(groups, representative_scores):
            lower_bounds[group] = np.fmax(
                lower_bounds[group],
                _score_lower_bounds(approx, group, top_ks[group], leaders, scores),
            )
            yield from prune_group(group, leaders, scores + radii, wide)


def _upper_bound_mask(
    approx: ApproximateScores,
    group: np.ndarray,
    lower_bounds: np.ndarray,
    items: np.ndarray,
    wide: np.ndarray,
) -> np.ndarray | bool:
    """Return a mask of the items that may reach any query's lower bound, or True if filtering is not worth its cost."""
    if len(group) <= _UPPER_BOUND_COST or not approx.layers:
        return True
    bound_filter = UpperBoundFilter(approx, group, lower_bounds)
    sample = slice(None, None, len(items) // _ITEMS_PER_PROBE + 1)
    pruned_fraction = (
        1 - bound_filter.reach(approx.item_first(items[sample]), wide[sample]).mean()
    )
    # An item that is not pruned here costs either an approximate score per query or an upper bound per subgroup.
    if pruned_fraction * min(len(group), 2.5 * _UPPER_BOUND_COST) <= _UPPER_BOUND_COST:
        return True
    return bound_filter.reach(approx.item_first(items), wide)


class UpperBoundFilter:
    """Filter for items that may reach any query's lower bound. Queries need equal cross keys and finite error bounds.

    Each unit's input is a centre, plus a linear function of the query's ellipsoid coordinates, plus a bounded error.
    Over that range its ReLU lies between two parallel lines, so its output has the same form (Singh et al., 2018).
    """

    def __init__(
        self, approx: ApproximateScores, queries: np.ndarray, lower_bounds: np.ndarray
    ):
        query_first = approx.tile.query_first[:, queries]
        self._layers = approx.layers
        centre, axes, coords = _fit_bounding_ellipsoid(query_first)
        maxima = query_first.max(axis=1, keepdims=True)
        residual = (
            np.abs(query_first - centre - axes @ coords).max(axis=1, keepdims=True)
            + _MIN_RADIUS
        )
        radius = (maxima - query_first.min(axis=1, keepdims=True)) / 2 + residual
        # Relaxations and radii are rounded like the approximate scores, but their sums can double in every layer.
        magnitudes = np.abs(axes).sum(axis=1) + radius[:, 0]
        rounding_error = 2 ** len(self._layers) * (
            approx.errors[queries].max()
            + approx.relative_error * approx.gain @ magnitudes
        )
        offsets = (
            approx.tile.query_wide[queries]
            - lower_bounds
            + rounding_error
            + approx.gain @ residual[:, 0]
        )
        self._rules_out = np.abs(offsets).max() < np.sqrt(np.finfo(np.float32).max)
        if not self._rules_out:
            return
        offsets += approx.relative_error * np.abs(offsets).max()
        offset_slopes = np.linalg.lstsq(coords.T, offsets - offsets.mean())[0]
        self._best_lead = float(
            (offsets - offset_slopes @ coords).max()
            + approx.relative_error * np.abs(offset_slopes).sum()
        )
        kernel = self._layers[0][0]
        self._centre, self._top, self._radius = np.float32(
            [centre, maxima + residual, radius]
        )
        self._tilt = np.float32(offset_slopes[:, None])
        self._places = np.float32(np.column_stack([coords.T, offsets]))
        self._axes_kernel = np.float32(kernel * axes.T[:, None]).reshape(
            -1, len(query_first)
        )
        self._gap_kernel = np.vstack([kernel, np.abs(kernel)]) * self._radius.T

    def reach(self, item_first: np.ndarray, item_wide: np.ndarray) -> np.ndarray:
        """Return a mask of the items that may reach a lower bound. Items with a NaN upper bound are kept."""
        keep_mask = np.ones(len(item_wide), bool)
        # Exiting `errstate` restores the previous buffer size.
        with np.errstate(over="ignore", invalid="ignore"):
            np.setbufsize(_BUFFER_VALUES)
            for start in (
                range(0, len(item_wide), _ITEMS_PER_CHUNK) if self._rules_out else ()
            ):
                chunk = slice(start, start + _ITEMS_PER_CHUNK)
                intercepts, slopes = self._planes(item_first[:, chunk])
                intercepts += item_wide[chunk]
                # Most items can be pruned for the whole ellipsoid. Only the rest are checked per query.
                is_candidate = ~(
                    intercepts + _l2_norm(slopes + self._tilt) + self._best_lead < 0
                )
                if len(self._places) <= _MAX_COMPARED:
                    indexes = np.flatnonzero(is_candidate)
                    query_terms = self._places @ np.vstack(
                        [
                            slopes.take(indexes, axis=1),
                            np.ones(len(indexes), np.float32),
                        ]
                    )
                    is_candidate[indexes] = ~(
                        intercepts[indexes] + query_terms.max(axis=0) < 0
                    )
                keep_mask[chunk] = is_candidate
        return keep_mask

    def _planes(self, item_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's deep-score upper bound as an intercept at the ellipsoid's centre and a slope per axis."""
        item_count, (kernel, bias) = item_first.shape[1], self._layers[0]
        slope = item_first + self._top
        slope *= 0.5 / self._radius
        gap = _clip_slope_and_get_half_gap(slope)
        centre = item_first + self._centre
        centre *= slope
        shift, error = (self._gap_kernel @ gap).reshape(2, -1, item_count)
        centre = kernel @ centre + shift + bias
        axes = (self._axes_kernel @ slope).reshape(-1, len(kernel), item_count)
        gap *= self._radius
        relaxations = [(None, gap)]
        for kernel, bias in self._layers[1:]:
            radius = _l2_norm(axes) + error + _MIN_RADIUS
            slope = 0.5 * (centre / radius + 1)
            gap = _clip_slope_and_get_half_gap(slope) * radius
            axes *= slope
            centre = kernel @ (slope * centre + gap) + bias
            axes = kernel @ axes
            error = np.abs(kernel) @ (slope * error + gap)
            relaxations.append((slope, gap))

        # A backward pass lets a unit's error cancel across its paths to the output, which `error` cannot capture.
        intercepts = centre[0]
        gradient = np.ones((1, 1), np.float32)
        for (kernel, _), (slope, gap) in zip(
            reversed(self._layers), reversed(relaxations)
        ):
            gradient = kernel.T @ gradient
            gap *= np.abs(gradient)
            intercepts += np.ones(len(gap), np.float32) @ gap
            gradient = gradient if slope is None else gradient * slope
        return intercepts, axes[:, 0]


def _clip_slope_and_get_half_gap(slope: np.ndarray) -> np.ndarray:
    """Clip the slope to [0, 1] in place and return half the gap between the bounding lines, per unit of radius."""
    np.maximum(slope, np.zeros(slope.shape[1], np.float32), out=slope)
    np.minimum(slope, np.ones(slope.shape[1], np.float32), out=slope)
    gap = 1 - slope
    gap *= slope
    return gap


def _l2_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("a...,a...->...", vectors, vectors))


def _fit_bounding_ellipsoid(
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the centre and axes of a small ellipsoid enclosing the columns, and their coordinates in the unit ball."""
    weights = np.ones(points.shape[1])
    for _ in range(_FITTING_STEPS):
        weights /= weights.sum()
        centre = points @ weights[:, None]
        offsets = points - centre
        variances, directions = np.linalg.eigh(offsets * weights @ offsets.T)
        is_significant = variances > max(
            _FLATNESS_TOLERANCE**2 * variances[-1], _MIN_RADIUS**2
        )
        directions = directions[:, is_significant]
        stddevs = np.sqrt(variances[is_significant])
        coords = (directions / stddevs).T @ offsets
        # Upweight outer points so that the ellipsoid fits the boundary rather than the dense interior.
        weights *= 1 + (distances := _l2_norm(coords)) ** 2
    scale = max(distances.max(), 1)
    return centre, directions * stddevs * scale, coords / scale


def _group_similar_queries(queries: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    """Group nearby queries. Each group starts with its representative, the query closest to its centroid."""
    query_points = points[queries]
    if len(queries) > _QUERIES_PER_REPRESENTATIVE:
        return [
            group
            for cluster in bisect_cluster(queries, query_points)
            for group in _group_similar_queries(cluster, points)
        ]
    return [_sort_by_centroid_distance(queries, points)]


def _sort_by_centroid_distance(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    query_points = points[queries]
    return queries[_l2_norm((query_points - query_points.mean(axis=0)).T).argsort()]


def _cluster_points(points: np.ndarray, max_clusters: int) -> list[np.ndarray]:
    """Split the point indexes into 2 to `max_clusters` k-means clusters. Farthest-point seeding isolates outliers."""
    points = points - points.mean(axis=0)
    squared_norms = (points**2).sum(axis=1)
    distances = np.inf
    seeds = [squared_norms.argmax()]
    while len(seeds) < max_clusters:
        distances = np.minimum(
            distances,
            squared_norms - points @ (2 * points[seeds[-1]]) + squared_norms[seeds[-1]],
        )
        seeds.append(distances.argmax())
    centroids = points[seeds]
    for _ in range(_CLUSTERING_STEPS):
        membership = np.arange(max_clusters)[:, None] == (
            (centroids**2).sum(axis=1) - points @ (2 * centroids.T)
        ).argmin(axis=1)
        membership = membership[membership.any(axis=1)]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return (
        list(map(np.flatnonzero, membership))
        if len(membership) > 1
        else np.array_split(np.arange(len(points)), 2)
    )


def _shortlist_size(top_ks: np.ndarray) -> int:
    return max(_FEWEST_FAVOURITES, _FAVOURITES_PER_ENTRY * int(top_ks.max()))


def _score_lower_bounds(
    approx: ApproximateScores,
    group: np.ndarray,
    top_ks: np.ndarray,
    items: np.ndarray,
    representative_scores: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on each query's exact k-th best score from the representative's shortlist, or -infinity."""
    shortlist_size = _shortlist_size(top_ks)
    scores = np.sort(
        np.fmax(
            approx.table(
                group,
                items[
                    np.argpartition(-representative_scores, shortlist_size)[
                        :shortlist_size
                    ]
                ],
            ),
            -np.inf,
        )
    )
    return scores[np.arange(len(group)), -top_ks.clip(1)] - approx.errors[group]


def bisect_cluster(group: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    """Split the group with a few iterations of 2-means, falling back to two halves if either cluster is empty."""
    split_values = points[:, points.var(axis=0).argmax()]
    in_first = split_values > split_values.mean()
    for _ in range(4):
        if in_first.any() and not in_first.all():
            first_centroid = points[in_first].mean(axis=0)
            second_centroid = points[~in_first].mean(axis=0)
            in_first = (points - (first_centroid + second_centroid) / 2) @ (
                first_centroid - second_centroid
            ) > 0
    clusters = [group[in_first], group[~in_first]]
    return clusters if all(map(len, clusters)) else np.array_split(group, 2)
