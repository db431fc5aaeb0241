"""Finding each query's best items in a tile exactly, while scoring only a small share of its pairs.

Most tiles are narrowed down by `screening`. What follows serves those whose sums single precision cannot resolve.

A few queries' favourite items give every query a *floor*: a score that its page is known to reach. For
a group of similar queries, one pass over the items then gives a *ceiling* on each pair's score, and only
items whose ceiling reaches some member's floor are scored. The more profiles there are, the closer they
lie and the less is left. The group is then split, and its parts go on with the remaining items alone.
Groups too loose for this to pay are scored in full.
"""

from collections.abc import Iterator

import numpy as np

from helprank.model.neighbours import two_clusters
from helprank.model.network import ROW_MULTIPLE, Network
from helprank.model.pairwise import PairScores, Pick, best
from helprank.model.screening import contenders, estimates

# With fewer items than this, finding the floors and groups costs more than it saves.
FEWEST_ITEMS = 12_000
# Ceilings loosen with every unit. In networks wider than this they rule out too little to repay their cost.
_WIDEST_NETWORK = 64

_SCOUTS = 32
_LARGEST_GROUP = 1024
_ITEMS_PER_CHUNK = 4096
_ITEMS_PER_PROBE = 512

# The ceilings for a group cost about as much as scoring this many of its queries.
_CEILING_COST = 7
# In the same unit, the cost of comparing them with one query's floor.
_COMPARISON_COST = 1 / 30

# Far above any relative floating-point error.
_MARGIN = 1e-9


def pays_to_prune(network: Network, item_count: int) -> bool:
    return item_count >= FEWEST_ITEMS and network.width <= _WIDEST_NETWORK


def best_items(
    tile: PairScores, depths: np.ndarray, min_score: float, similar: bool = True
) -> list[Pick]:
    """`best` of every query's scores, to that query's depth. Only `similar` queries share ceilings."""
    if rough := estimates(tile):
        groups = _pooled(contenders(rough, depths, min_score, similar))
    elif (
        similar
        and pays_to_prune(tile.network, tile.item_count)
        and tile.query_count > 4 * _SCOUTS
    ):
        groups = _groups_with_contenders(tile, _floors(tile, depths, min_score))
    else:
        return [best(row, depth, min_score) for row, depth in zip(tile.rows(), depths)]
    picks = [None] * tile.query_count
    for group, items in groups:
        for query, row in zip(group, tile.rows(group, items)):
            chosen, scores = best(row, depths[query], min_score)
            picks[query] = items[chosen], scores
    return picks


def deep_ceiling(
    network: Network, query_first: np.ndarray, item_first: np.ndarray
) -> np.ndarray:
    """An upper bound on the deep score of each query and item, from their sums in the first layer.

    Over the range that a unit's input takes within the queries, its ReLU lies between two parallel
    lines. Replacing every ReLU by the line that can only raise the output leaves a linear function of
    the query (Weng et al., 2018).
    """
    slopes, offsets = _ceiling_lines(network, query_first, item_first)
    return query_first.T @ slopes + offsets


def _ceiling_lines(
    network: Network, query_first: np.ndarray, item_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each item, the slopes and the offset of its `deep_ceiling` as a function of the query."""
    low, high = (
        item_first + bound(query_first, axis=1, keepdims=True)
        for bound in (np.min, np.max)
    )
    magnitude = np.abs(item_first).max(axis=0) + np.abs(query_first).max()
    lines = []
    for kernel, bias in network.layers:
        most = np.maximum(high, 0)
        below_zero = np.minimum(low, 0)
        lines.append((most / (most - below_zero + np.finfo(float).tiny), below_zero))
        least = low - below_zero
        middle = kernel / 2 @ (most + least) + bias
        radius = np.abs(kernel) / 2 @ (most - least)
        low, high = middle - radius, middle + radius
        magnitude = magnitude * np.abs(kernel).sum(axis=1).max() + np.abs(bias).max()

    # The offset starts with a margin far above any floating-point error at this magnitude.
    slopes = np.ones((1, item_first.shape[1]))
    offset = _MARGIN * (1 + magnitude)
    for (kernel, bias), (slope, below_zero) in zip(
        reversed(network.layers), reversed(lines)
    ):
        offset += bias[:, 0] @ slopes
        slopes = kernel.T @ slopes * slope
        offset -= np.einsum("ui,ui->i", np.maximum(slopes, 0), below_zero)
    return slopes, offset + np.einsum("ui,ui->i", slopes, item_first)


def _floors(tile: PairScores, depths: np.ndarray, min_score: float) -> np.ndarray:
    scouts = tile.rows(_evenly_spaced(tile.query_count, _SCOUTS))
    favourites = np.unique(
        np.concatenate([best(row, 2 * depths.max(), -np.inf)[0] for row in scouts])
    )
    pages = (
        best(row, depth, min_score)[1]
        for row, depth in zip(tile.rows(items=favourites), depths)
    )
    return np.array(
        [
            scores[-1] if len(scores) == depth else min_score
            for scores, depth in zip(pages, depths)
        ]
    )


def _groups_with_contenders(
    tile: PairScores, floors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the queries again and again. An item that is ruled out for a group is never looked at for its parts.

    A group takes its ceilings only if a probe of a few items shows that this is cheaper than leaving it to the parts.
    """
    query_wide, item_wide = tile.wide_factors()

    def contend(group: np.ndarray, some: np.ndarray) -> np.ndarray:
        query_first = tile.query_first[:, group]
        used = np.flatnonzero(query_wide[:, group].any(axis=1))
        slopes, offsets = _ceiling_lines(
            tile.network, query_first, tile.item_first.take(some, axis=1)
        )
        left = np.vstack(
            [
                query_first,
                query_wide[np.ix_(used, group)],
                np.ones(len(group)),
                -floors[group],
            ]
        )
        right = np.vstack(
            [slopes, item_wide[np.ix_(used, some)], offsets, np.ones(len(some))]
        )
        margin = _MARGIN * np.abs(left).max(axis=1) @ np.abs(right)
        # Written so that a ceiling that overflowed to NaN keeps its item.
        return ~((left.T @ right).max(axis=0) + margin < 0)

    pending = [(np.arange(tile.query_count), np.arange(tile.item_count))]
    loose = []
    while pending:
        group, items = pending.pop()
        if _CEILING_COST < len(group) <= _LARGEST_GROUP:
            cost = _CEILING_COST + _COMPARISON_COST * len(group)
            ruled_out = (
                1
                - contend(
                    group, items[_evenly_spaced(len(items), _ITEMS_PER_PROBE)]
                ).mean()
            )
            if ruled_out * min(len(group), cost + _CEILING_COST) > cost:
                chunks = np.split(
                    items, range(_ITEMS_PER_CHUNK, len(items), _ITEMS_PER_CHUNK)
                )
                items = items[
                    np.concatenate([contend(group, chunk) for chunk in chunks])
                ]
        if len(group) > 2 * _CEILING_COST and len(items) > _ITEMS_PER_PROBE:
            pending += [
                (part, items)
                for part in two_clusters(group, tile.query_first[:, group].T)
            ]
        elif len(items) < tile.item_count:
            yield group, items
        else:
            loose.append(group)
    if loose:
        yield np.concatenate(loose), np.arange(tile.item_count)


def _pooled(
    groups: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join successive groups of queries while their items fit the padding that each would be scored with anyway."""
    queries, items = [], np.zeros(0, np.intp)
    for group, wanted in groups:
        joint = np.union1d(items, wanted)
        if queries and len(joint) > ROW_MULTIPLE:
            yield np.concatenate(queries), items
            queries, joint = [], wanted
        queries.append(group)
        items = joint
    if queries:
        yield np.concatenate(queries), items


def _evenly_spaced(count: int, wanted: int) -> np.ndarray:
    return np.linspace(0, count - 1, wanted).astype(int)
