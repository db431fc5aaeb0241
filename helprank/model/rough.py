"""Fast approximate scores for a tile, each with a guaranteed error bound."""

import itertools
import math
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np

from helprank.model.network import Columns, Network, row_count
from helprank.model.pairwise import PairScores, group_equal_keys

# Queries per batch and items per chunk, sized so that all their activations fit in the CPU cache.
_STRIPE = 8
_CHUNK = 512

# On the rating scale, approximate scores with a larger error than this prune too little.
_COARSEST_ERROR = 0.05
# Items with this many times the typical magnitude are not approximated, so they don't inflate the error bounds.
_OUTLIER_FACTOR = 8
# Within this range float32 neither overflows nor underflows a weight to zero.
_SMALLEST_GAIN, _LARGEST_SUM = 1e-6, 1e12

# Within a cluster, each numeric feature can change a score by at most this much.
_ROW_CLUSTER_SPAN = 1.5
_MAX_ACTIVATION_PATTERNS = 4096


class ApproximateScores:
    """A tile's scores in float32. Each is within its query's `errors` of the exact score, or NaN if unknown.

    `gain` bounds the change in any score per unit change in each first-layer pre-activation.
    """

    def __init__(self, tile: PairScores):
        self.tile = tile
        self.layers = [
            (kernel.astype(np.float32), bias.astype(np.float32))
            for kernel, bias in tile.network.layers
        ]
        # The rounding error of an n-term sum is at most n * eps / 2 times the absolute sum. Use eps for headroom.
        gain = np.ones(1)
        base_magnitude = 1 + tile.largest_cross_sum
        rounding_steps = 6
        for kernel, bias in reversed(tile.network.layers):
            base_magnitude += gain @ np.abs(bias[:, 0])
            gain = np.maximum(gain @ np.abs(kernel), _SMALLEST_GAIN)
            rounding_steps = rounding_steps + kernel.shape[1] + 2
        query_magnitudes = (
            gain @ np.abs(tile.query_first) + np.abs(tile.query_wide) + base_magnitude
        )
        item_magnitudes = np.nan_to_num(
            gain @ np.abs(tile.item_first) + np.abs(tile.item_wide), nan=np.inf
        )
        self._known_queries = query_magnitudes <= _LARGEST_SUM
        self._known_items = item_magnitudes <= min(
            _LARGEST_SUM,
            _OUTLIER_FACTOR * (base_magnitude + np.median(item_magnitudes)),
        )
        magnitudes = np.where(
            self._known_queries, query_magnitudes, np.inf
        ) + item_magnitudes[self._known_items].max(initial=0)
        self.gain = gain
        self.relative_error = rounding_steps * float(np.finfo(np.float32).eps)
        self.errors = self.relative_error * magnitudes
        self._item_rows = np.zeros(tile.item_first.T.shape, np.float32)
        np.copyto(self._item_rows, tile.item_first.T, where=self._known_items[:, None])

    @property
    def is_sharp(self) -> bool:
        return np.median(self.errors) <= _COARSEST_ERROR

    def rows(self, queries: np.ndarray, items: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's approximate item scores. The buffer is reused, so later rows overwrite earlier ones."""
        padded_items = np.resize(items, (max(1, -(-len(items) // _CHUNK)), 1, _CHUNK))
        chunks = _allocate_aligned(
            len(padded_items), 1, self._item_rows.shape[1], _CHUNK
        )
        for start in range(0, len(padded_items), _STRIPE):
            chunk_slice = slice(start, start + _STRIPE)
            chunks[chunk_slice] = self._item_rows.take(
                padded_items[chunk_slice], axis=0
            ).swapaxes(2, 3)
        get_wide_scores = lru_cache(32)(lambda cross_keys: self.wide(cross_keys, items))
        scores = np.empty((min(len(queries), _STRIPE), padded_items.size), np.float32)
        for batch_start in range(0, len(queries), _STRIPE):
            batch = queries[batch_start : batch_start + _STRIPE]
            query_first = np.where(
                self._known_queries[batch], self.tile.query_first[:, batch], np.nan
            )
            offsets = (
                self._deep(query_first, chunks, scores[: len(batch)])
                + self.tile.query_wide[batch]
            )
            for query, row, offset in zip(
                batch, scores[:, : len(items)], offsets.tolist()
            ):
                row += get_wide_scores(self.tile.kinds_of(query))
                row += offset
                yield row

    def table(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return `rows` as one matrix, for queries with equal cross keys and too few items to justify chunking."""
        query_first = np.where(
            self._known_queries[queries], self.tile.query_first[:, queries], np.nan
        ).astype(np.float32)
        item_first = self.item_first(items)
        scores = np.empty((len(queries), len(items)))
        zeros = np.zeros((self.tile.network.width, len(items)), np.float32)
        batch_size = _STRIPE * _CHUNK // len(items) + 1
        for start in range(0, len(queries), batch_size):
            values = np.add(
                query_first.T[start : start + batch_size, :, None],
                item_first,
                order="C",
            )
            for kernel, bias in self.layers:
                values = kernel @ np.maximum(
                    values, zeros[: kernel.shape[1]], out=values
                )
                values += bias
            scores[start : start + batch_size] = values[:, 0]
        return (
            scores
            + self.wide(self.tile.kinds_of(queries[0]), items)
            + self.tile.query_wide[queries, None]
        )

    def row(self, query: int, items: np.ndarray, item_wide: np.ndarray) -> np.ndarray:
        """Approximate one query's scores from `item_wide` without repacking items. Its error bound must be finite."""
        scores = item_wide + float(self.tile.query_wide[query])
        chunk_size = min(len(items) + 1, _STRIPE * _CHUNK)
        query_first = np.tile(
            self.tile.query_first[:, query].astype(np.float32), (chunk_size, 1)
        )
        zeros = np.zeros(chunk_size * self.tile.network.width, np.float32)
        for start in range(0, len(items), chunk_size):
            values = self._item_rows.take(items[start : start + chunk_size], axis=0)
            values = np.add(values, query_first[: len(values)], out=values).T
            for kernel, bias in self.layers:
                flat = values.ravel("K")
                np.maximum(flat, zeros[: flat.size], out=flat)
                values = kernel @ values
                values += bias
            scores[start : start + chunk_size] += values[0]
        return scores

    def leads(self, queries: np.ndarray, representative: int) -> np.ndarray:
        """Bound how far each query's exact score for any item can exceed the representative's approximate score.

        All queries, including the representative, must have equal cross keys and finite error bounds.
        """
        deltas = (
            self.tile.query_first.T[queries] - self.tile.query_first[:, representative]
        ).astype(np.float32)
        deltas_by_sign = np.hstack([np.maximum(deltas, 0), np.maximum(-deltas, 0)])
        max_increases = [
            (deltas_by_sign[start : start + _CHUNK] @ self._steepest).max(axis=1)
            for start in range(0, len(deltas_by_sign), _CHUNK)
        ]
        # Rounding the increase adds at most one error bound for each query, and the representative's score one more.
        margins = self.errors[queries] + 2 * self.errors[representative]
        return (
            np.concatenate(max_increases)
            + (self.tile.query_wide[queries] - self.tile.query_wide[representative])
            + margins
        )

    @cached_property
    def _steepest(self) -> np.ndarray:
        """Non-dominated columns of bounds on how fast a score can increase as each pre-activation rises or falls."""
        low, high = _gradient_bounds(self.tile.network)
        rates = np.hstack([high, -low]).astype(np.float32)
        rates = np.ascontiguousarray(rates[np.argsort(-rates.sum(axis=1))].T)
        keep_mask = np.ones(rates.shape[1], bool)
        for column in range(len(keep_mask)):
            if keep_mask[column]:
                keep_mask[column + 1 :] &= (
                    rates[:, column + 1 :] > rates[:, column, None]
                ).any(axis=0)
        return rates.compress(keep_mask, axis=1)

    def item_first(self, items: np.ndarray) -> np.ndarray:
        """Return the items' contribution to the first-layer pre-activations, as (units, items)."""
        return np.ascontiguousarray(self._item_rows.take(items, axis=0).T)

    def wide(self, cross_keys: tuple[int, ...], items: np.ndarray) -> np.ndarray:
        """Return the tile's `wide_for` scores, with NaN for items that are not approximated."""
        return np.where(
            self._known_items[items], self.tile.wide_for(cross_keys, items), np.nan
        ).astype(np.float32)

    def _deep(
        self, offsets: np.ndarray, chunks: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Fill `scores` with the deep scores minus a per-query offset, and return those offsets.

        Using relu(x + offset) = max(x, -offset) + offset avoids adding query pre-activations and biases per pair.
        """
        chunks_per_pass = min(len(chunks), _STRIPE // len(scores))
        layer_buffers = []
        inputs = _allocate_aligned(chunks_per_pass, len(scores), len(offsets), _CHUNK)
        for kernel, bias in self.tile.network.layers:
            thresholds = _allocate_aligned(*inputs.shape)
            outputs = _allocate_aligned(
                chunks_per_pass, len(scores), len(kernel), _CHUNK
            )
            thresholds[:] = -offsets.T[:, :, None].astype(np.float32)
            layer_buffers.append(
                (kernel.astype(np.float32), thresholds, inputs, outputs)
            )
            offsets, inputs = kernel @ offsets + bias, outputs
        scores_by_chunk = scores.reshape(len(scores), -1, 1, _CHUNK).swapaxes(0, 1)
        for start in (
            *range(0, len(chunks) - chunks_per_pass, chunks_per_pass),
            len(chunks) - chunks_per_pass,
        ):
            values = chunks[start : start + chunks_per_pass]
            for kernel, thresholds, inputs, outputs in layer_buffers:
                values = np.matmul(
                    kernel, np.maximum(values, thresholds, out=inputs), out=outputs
                )
            scores_by_chunk[start : start + chunks_per_pass] = values
        return offsets[0]


class RowClusters:
    """Clusters of query or item rows with equal categorical codes and similar numeric features.

    Against any row of the other side, a member's score is within the cluster's radius (`reach`) of its leader's score.
    """

    def __init__(self, network: Network, rows: Columns):
        num_rows = row_count(rows)
        numeric_columns = [name for name in network.slopes if name in rows]
        coords = [
            network.standardized(rows, name)
            * lipschitz_bound(network, network.slopes[name])
            for name in numeric_columns
        ]
        order, starts, group_ids = group_equal_keys(
            [rows[name] for name in rows if name not in numeric_columns], num_rows
        )
        buckets = [
            (coord - np.minimum.reduceat(coord[order], starts)[group_ids])
            // _ROW_CLUSTER_SPAN
            for coord in coords
        ]
        self._order, self._starts, cluster_ids = group_equal_keys(
            [group_ids, *buckets], num_rows, then_by=coords
        )
        self._sizes = np.diff(self._starts, append=num_rows)
        self.leaders = self._order[self._starts + self._sizes // 2]
        distances = sum(
            (np.abs(coord - coord[self.leaders[cluster_ids]]) for coord in coords),
            np.zeros(num_rows),
        )
        self.reach = np.maximum.reduceat(distances[self._order], self._starts)

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(np.split(self._order, self._starts[1:]))

    def members(self, cluster_ids: np.ndarray) -> np.ndarray:
        """Return the row indexes of the given clusters in ascending order."""
        sizes = self._sizes[cluster_ids]
        positions = np.arange(sizes.sum()) + np.repeat(
            self._starts[cluster_ids] - np.cumsum(sizes) + sizes, sizes
        )
        return np.sort(self._order[positions])


def lipschitz_bound(network: Network, direction: np.ndarray) -> float:
    """Bound the change in any deep score when the first-layer pre-activations shift by `direction`."""
    endpoints = np.stack([bound * direction for bound in _gradient_bounds(network)])
    return max(
        endpoints.max(axis=0).sum(axis=1).max(),
        -endpoints.min(axis=0).sum(axis=1).min(),
    )


def _gradient_bounds(network: Network) -> tuple[np.ndarray, np.ndarray]:
    """Return paired rows of lower and upper bounds on the gradient with respect to the first-layer pre-activations.

    Every gradient lies within at least one pair. A gradient depends only on which units are active. Working back from
    the output, activation patterns are enumerated while there are few of them; other layers use interval bounds.
    """
    low = high = np.ones((1, 1))
    for layer, (kernel, _) in reversed(list(enumerate(network.layers))):
        positive, negative, unit_count = (
            np.maximum(kernel, 0),
            np.minimum(kernel, 0),
            kernel.shape[1],
        )
        low, high = low @ positive + high @ negative, high @ positive + low @ negative
        if layer and len(low) * 2**unit_count <= _MAX_ACTIVATION_PATTERNS:
            patterns = np.array(list(itertools.product((0, 1), repeat=unit_count)))
            low, high = (
                (bound[:, None] * patterns).reshape(-1, unit_count)
                for bound in (low, high)
            )
        else:
            low, high = np.minimum(low, 0), np.maximum(high, 0)
    return low, high


def _allocate_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialized float32 array aligned to a cache line, where SIMD instructions are fastest."""
    buffer = np.empty(math.prod(shape) + 16, np.float32)
    start = -buffer.ctypes.data % 64 // 4
    return buffer[start : start - 16].reshape(shape)
