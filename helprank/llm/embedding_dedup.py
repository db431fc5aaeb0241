"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar 2002) and connected components."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helprank.llm.batches import Ragged, apply_sliced
from helprank.llm.buckets import assign_tiles, map_tiles, iter_candidate_pairs
from helprank.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from helprank.llm.frames import staged
from helprank.operators.joins import lookup_join

_VALUES_PER_BLOCK = 1 << 21


@dataclass(frozen=True)
class Hyperplanes:
    """Random-hyperplane LSH with `tables` hash tables, each keyed by the signs of `bits` random projections."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float
    ) -> "Hyperplanes":
        """Choose enough bits to keep buckets small and enough tables to reach `recall` for pairs at `threshold`."""
        bits = min(max(16, num_vectors.bit_length() - 4), 31)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            math.ceil(math.log1p(-recall) / math.log1p(-min(collision_prob, recall))),
        )

    def signatures(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's LSH signature, with one key per hash table."""
        matrix = _to_scaled_matrix(vectors)
        # Sample one dimension at a time, so the hyperplanes for a shorter vector are a prefix of a longer vector's.
        planes = np.random.default_rng(self.seed).standard_normal(
            (matrix.shape[1], self.tables, self.bits)
        )
        bit_weights = 1 << np.arange(self.bits, dtype=np.int32)
        keys = np.stack(
            [
                (matrix @ planes[:, table] > 0) @ bit_weights
                for table in range(self.tables)
            ],
            axis=1,
        )
        return Ragged.of_lengths(
            keys.ravel(), np.full(len(keys), self.tables)
        ).to_lists()


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    part_rows: int = 1024,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row, ignoring other columns.

    Two vectors with the same label and dimension are linked if they share a bucket in any hash table and their cosine
    similarity, in double precision, is at least `threshold`. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs with higher probability. `n_links` counts the other directly linked rows,
    `component_id` is the smallest id in the connected component, and `kept` flags the rows with that id.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Repeated rows count as duplicates of each other. Empty input returns an empty result.

    Identical vectors are deduplicated before comparison, and vectors are shuffled only to non-singleton buckets.
    Skewed buckets are split into tiles of about `2 * part_rows` rows. Each tile returns link counts and a spanning
    forest instead of every matching pair.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.expr("vec_id IS NOT NULL AND label IS NOT NULL")
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    group = F.xxhash64("label", F.size(vector))
    content_key = F.struct(
        group.alias("group"),
        F.xxhash64(vector).alias("high"),
        F.xxhash64(group, vector).alias("low"),
    )
    keyed = embeddings.select(
        F.col("vec_id").cast("long"),
        vector,
        F.when(is_valid, content_key).alias("content"),
    )

    by_content = keyed.filter("content IS NOT NULL").groupBy("content")
    agg_exprs = (
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first(vector).alias("embedding"),
    )
    unique_vectors = staged(by_content.agg(*agg_exprs))
    max_group_size = (
        unique_vectors.groupBy("content.group").count().agg(F.max("count")).first()[0]
        or 0
    )
    edges = staged(
        _find_similarity_edges(
            unique_vectors,
            Hyperplanes.sized_for(max_group_size, threshold, recall),
            threshold,
            part_rows,
        )
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(edges.filter("root < node"))
    node_stats = (
        unique_vectors.drop("embedding")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
    )
    component_id = F.coalesce("root", "node", "vec_id")
    return lookup_join(keyed.drop("embedding"), node_stats, "content").select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_similarity_edges(
    unique_vectors: DataFrame, planes: Hyperplanes, threshold: float, part_rows: int
) -> DataFrame:
    """Return (node, root, links) for the linked vectors in each batch of tiles."""
    keys = apply_sliced(planes, Hyperplanes.signatures, "embedding", "array<int>")
    signatures = staged(
        unique_vectors.select("node", "content.group", keys.alias("keys"))
    )
    entries = signatures.select(
        "node", "group", F.posexplode("keys").alias("table", "key")
    )
    entries = entries.select(
        "node", "table", F.xxhash64("group", "table", "key").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    tiled = assign_tiles(
        staged(lookup_join(entries, shared_buckets, "bucket", "left_semi")),
        "node",
        part_rows,
    )
    vectors = unique_vectors.select("node", "copies", "embedding").join(
        signatures.select("node", "keys"), "node"
    )
    return map_tiles(
        tiled.join(vectors, "node"),
        partial(_verified, threshold=threshold),
        f"{EDGE_SCHEMA}, links long",
    )


def _verified(tiles: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    matrix = _to_scaled_matrix(tiles["embedding"])
    table_ids = tiles["table"].to_numpy()
    copy_counts = tiles["copies"].to_numpy()
    keys = Ragged.of_lists(tiles["keys"]).values.reshape(len(tiles), -1)
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    union_find = UnionFind(tiles["node"].to_numpy())
    link_counts = np.zeros(len(union_find.nodes), np.int64)
    for left, right in iter_candidate_pairs(
        tiles, block=_VALUES_PER_BLOCK // (matrix.shape[1] + keys.shape[1])
    ):
        # Process each pair only in the first hash table where it collides, so it is verified and counted once.
        is_first_collision = (keys[left] == keys[right]).argmax(axis=1) == table_ids[
            left
        ]
        left = left[is_first_collision]
        right = right[is_first_collision]
        similarities = np.einsum("ij,ij->i", matrix[left], matrix[right]) / np.sqrt(
            squared_norms[left] * squared_norms[right]
        )
        left = left[similarities >= threshold]
        right = right[similarities >= threshold]
        union_find.link(left, right)
        np.add.at(link_counts, union_find.node_of_row[left], copy_counts[right])
        np.add.at(link_counts, union_find.node_of_row[right], copy_counts[left])
    return pa.record_batch(
        {"node": union_find.nodes, "root": union_find.roots, "links": link_counts}
    ).filter(link_counts > 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    ragged = Ragged.of_lists(vectors)
    value_mask = np.arange(ragged.lengths.max()) < ragged.lengths[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = ragged.values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
