"""Scoring one tile of queries against items inside a task. Either side may be the users."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np

from helprank.functions.encoding import NO_CODE, cross_bucket
from helprank.model.network import Columns, Network, padded_length, row_count
from helprank.model.spec import Cross, FeatureSpec

# The indexes of some items in ranked order, and their scores.
Pick = tuple[np.ndarray, np.ndarray]

# `best` deals the scores into this many lanes to find a cheap floor.
_LANES = 192

# Wide scores are computed for this many chunks of queries at once.
_STRIPE = 4


class PairScores:
    """The scores of some queries for some items, which are addressed by their indexes.

    Each side's share of the wide sum and of the first layer is computed once; only the later layers
    are computed per pair, a cache-sized chunk at a time.
    """

    def __init__(
        self, network: Network, spec: FeatureSpec, queries: Columns, items: Columns
    ):
        self.network = network
        self.queries = queries
        self.items = items
        self.query_first = network.first_sum(queries) + network.bias[:, None]
        self.item_first = np.ascontiguousarray(network.first_sum(items))
        self.query_wide = network.wide_bias + network.wide_sum(queries)
        self.item_wide = network.wide_sum(items)
        self._crosses = [
            _cross_weights(network, spec, cross, queries, items)
            for cross in spec.crosses
        ]

    @property
    def query_count(self) -> int:
        return len(self.query_wide)

    @property
    def item_count(self) -> int:
        return len(self.item_wide)

    @property
    def largest_cross_sum(self) -> float:
        return sum(np.abs(weights).max() for weights, _, _ in self._crosses)

    def kinds_of(self, query: int) -> tuple[int, ...]:
        return tuple(query_kinds[query] for _, query_kinds, _ in self._crosses)

    def wide_for(self, kinds: tuple[int, ...], items: np.ndarray) -> np.ndarray:
        """What the items add to the `query_wide` of any query of these kinds."""
        scores = self.item_wide.take(items)
        for kind, (weights, _, item_kinds) in zip(kinds, self._crosses):
            scores += weights[kind].take(item_kinds.take(items))
        return scores

    def wide(self, queries: np.ndarray, items: np.ndarray | slice) -> np.ndarray:
        scores = np.add.outer(self.query_wide[queries], self.item_wide[items])
        for weights, query_kinds, item_kinds in self._crosses:
            scores += weights[query_kinds[queries]].take(item_kinds[items], axis=1)
        return scores

    def wide_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """A column for each query and one for each item, whose dot product is the pair's wide score."""
        queries = [self.query_wide, np.ones(self.query_count)]
        items = [np.ones(self.item_count), self.item_wide]
        for weights, query_kinds, item_kinds in self._crosses:
            queries.append(np.arange(len(weights))[:, None] == query_kinds)
            items.append(weights[:, item_kinds])
        return np.vstack(queries), np.vstack(items)

    def rows(
        self, queries: np.ndarray | None = None, items: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """For each of the queries in turn, its scores for the items; by default all. NaN becomes -infinity."""
        queries = np.arange(self.query_count) if queries is None else queries
        items = np.arange(self.item_count) if items is None else items
        filled = np.resize(items, padded_length(len(items)))
        item_first = self.item_first.take(filled, axis=1)

        chunk = self.network.chunk_rows
        width = padded_length(len(filled) // math.ceil(len(filled) / chunk))
        height = max(1, chunk // width)
        for top in range(0, len(queries), _STRIPE * height):
            stripe = queries[top : top + _STRIPE * height]
            scores = self.wide(stripe, filled)
            query_first = self.query_first[:, stripe]
            for row, column in itertools.product(
                range(0, len(stripe), height), range(0, len(filled), width)
            ):
                rows = slice(row, row + height)
                columns = slice(column, column + width)
                first = np.add(
                    query_first[:, rows, None], item_first[:, None, columns], order="C"
                )
                deep = self.network.activations(first.reshape(len(first), -1))[-1]
                scores[rows, columns] += deep.reshape(first.shape[1:])
            yield from np.fmax(scores, -np.inf, out=scores)[:, : len(items)]

    def diagonal(self) -> np.ndarray:
        """The score of query i for item i, by the same arithmetic as `rows`."""
        scores = self.query_wide + self.item_wide
        for weights, query_kinds, item_kinds in self._crosses:
            scores += weights[query_kinds, item_kinds]
        for start in range(0, len(scores), self.network.chunk_rows):
            pairs = np.arange(start, min(start + self.network.chunk_rows, len(scores)))
            filled = np.resize(pairs, padded_length(len(pairs)))
            first = np.add(
                self.query_first[:, filled], self.item_first[:, filled], order="C"
            )
            scores[pairs] += self.network.activations(first)[-1][0, : len(pairs)]
        return np.fmax(scores, -np.inf)


def best(scores: np.ndarray, depth: int, min_score: float) -> Pick:
    """The first `depth` of the scores that reach `min_score`, highest first; ties go to the lower index."""
    if depth <= _LANES <= len(scores):
        # Each lane's maximum is another item's score, so at least `depth` items reach this floor.
        maxima = (
            scores[: len(scores) // _LANES * _LANES].reshape(-1, _LANES).max(axis=0)
        )
        min_score = max(min_score, np.partition(maxima, -depth)[-depth])
    kept = np.flatnonzero(scores >= min_score)
    kept = kept[np.argsort(-scores[kept], kind="stable")[:depth]]
    return kept, scores[kept]


def equal_runs(
    keys: Sequence[np.ndarray], count: int, then_by: Sequence[np.ndarray] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of `count` rows that puts equal keys in runs, where each run starts in it, and each row's run."""
    order = np.lexsort([*then_by, *reversed(keys), np.zeros(count, bool)])
    is_first = np.arange(count) == 0
    runs = np.empty(count, np.intp)
    for key in keys:
        ordered = key[order]
        is_first[1:] |= ordered[1:] != ordered[:-1]
    runs[order] = is_first.cumsum() - 1
    return order, np.flatnonzero(is_first), runs


def _cross_weights(
    network: Network, spec: FeatureSpec, cross: Cross, queries: Columns, items: Columns
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A cross's weight for each kind of query and kind of item, and the kind of each query and item."""
    names = spec.columns_of(cross)
    parts = len(cross.parts)

    def code(values: dict[str, int]) -> int:
        if any(values[flag] for flag in names[parts:]):
            return NO_CODE
        return cross_bucket(
            [values[name] for name in names[:parts]], cross.size, cross.fingerprinted
        )

    (query_values, query_kinds), (item_values, item_kinds) = _kinds(
        queries, names
    ), _kinds(items, names)
    codes = np.array(
        [[code(query | item) for item in item_values] for query in query_values]
    )
    return network.wide[cross.column][codes + 1], query_kinds, item_kinds


def _kinds(rows: Columns, names: list[str]) -> tuple[list[dict[str, int]], np.ndarray]:
    """The distinct values that rows have in those of `names` that they hold, and which one each row has."""
    held = [name for name in names if name in rows]
    order, starts, kinds = equal_runs([rows[name] for name in held], row_count(rows))
    return [
        {name: int(rows[name][row]) for name in held} for row in order[starts]
    ], kinds
