"""Pack documents into training sequences with an island-model grouping genetic algorithm.

Only documents longer than a sequence are split (Ding et al. 2024). Pieces shorter than a sequence are sorted by
length and assigned round-robin to shards of bounded size, so all shards get the same length distribution. Several
islands optimize each shard in separate tasks. Between epochs, a shuffle migrates each island's best packing to the
next island.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helprank.llm.batches import Ragged, broadcast_cached, slice_batches
from helprank.llm.bin_evolution import Island
from helprank.llm.frames import repartition_by_keys, staged
from helprank.llm.tokens import TextEncoder
from helprank.operators.ordered import with_position

_POPULATION_SCHEMA = (
    "shard long, island int, lengths array<int>, packings array<binary>"
)


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most `capacity` tokens.

    A shard stops early once its packing is provably optimal. Otherwise, an island's epoch ends after at least
    `children_per_epoch` consecutive children yield no improvement.
    """

    capacity: int = 2048
    shard_pieces: int = 16_384
    islands: int = 4
    population: int = 6
    epochs: int = 3
    children_per_epoch: int = 30
    seed: int = 0

    def cut(self, docs: DataFrame, encoder: TextEncoder) -> DataFrame:
        """Tokenize and split each (doc_id, text) row into (doc_id, piece, start, length, ids) rows.

        Only a document's first piece can be shorter than `capacity`. `ids` holds little-endian uint32 values. A null
        or empty text yields only the EOS token. Rows with duplicate or null ids are processed like any other, and
        other input columns are ignored.
        """
        get_encoder = broadcast_cached(encoder)
        capacity = self.capacity

        def split_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                ids = get_encoder().encode(batch["text"])
                piece_counts = -(-ids.lengths // capacity)
                row_indices = np.repeat(np.arange(len(batch)), piece_counts)
                piece_indices = (
                    np.arange(len(row_indices))
                    - (np.cumsum(piece_counts) - piece_counts)[row_indices]
                )
                ends = (
                    ids.lengths[row_indices]
                    - (piece_counts[row_indices] - 1 - piece_indices) * capacity
                )
                lengths = np.minimum(ends, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": Ragged.of_lengths(ids.values, lengths).to_bytes(),
                    }
                )

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInArrow(
            split_partition,
            "doc_id long, piece int, start long, length long, ids binary",
        )

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Assign each (doc_id, piece, length, ...) row a `sequence_id` and an `offset` within that sequence.

        Pieces are contiguous from offset 0. Existing columns with these two names are overwritten, and all others
        are preserved. Duplicate rows are placed separately, and empty input returns an empty result. Raises
        ValueError unless all lengths are between 1 and `capacity`.
        """
        record = F.struct("*").alias("whole")
        rows = staged(
            pieces.select(
                "doc_id",
                "piece",
                "length",
                record,
                F.monotonically_increasing_id().alias("row"),
            )
        )
        is_invalid = ~F.coalesce(
            F.col("length").between(1, self.capacity), F.lit(False)
        )
        num_invalid, num_short = rows.agg(
            F.count_if(is_invalid), F.count_if(F.col("length") < self.capacity)
        ).first()
        if num_invalid:
            raise ValueError(
                f"{num_invalid} pieces do not have a length from 1 to {self.capacity}"
            )

        ranked = staged(
            with_position(
                rows.drop("whole"), ["length", "doc_id", "piece", "row"]
            ).drop("doc_id", "piece")
        )
        shards = max(1, math.ceil(num_short / self.shard_pieces))
        assignments = self._place(
            ranked.filter(F.col("length") < self.capacity), shards
        )
        packed = rows.select("row", "whole").join(
            ranked.join(assignments, "position", "left"), "row", "left"
        )
        record = F.col("whole").withField(
            "sequence_id", F.coalesce("sequence_id", "position")
        )
        return packed.select(
            F.inline(
                F.array(record.withField("offset", F.coalesce("offset", F.lit(0))))
            )
        )

    def _place(self, short_pieces: DataFrame, shards: int) -> DataFrame:
        """Return (position, sequence_id, offset) for each piece. `position` must be its zero-based rank by length."""
        lengths = F.sort_array(F.collect_list(F.col("length").cast("int"))).alias(
            "lengths"
        )
        sharded = short_pieces.groupBy((F.col("position") % shards).alias("shard")).agg(
            lengths
        )
        island = F.explode(F.sequence(F.lit(0), F.lit(self.islands - 1))).alias(
            "island"
        )
        populations = sharded.select(
            "shard",
            island,
            "lengths",
            F.array().cast("array<binary>").alias("packings"),
        )
        for epoch in range(self.epochs):
            by_island = repartition_by_keys(populations, "shard", "island").groupBy(
                "shard", "island"
            )
            populations = by_island.applyInArrow(self._epoch(epoch), _POPULATION_SCHEMA)

        def assign_sequences(candidates: pa.Table) -> pa.Table:
            island = self._restore(candidates, self.epochs)
            best_packing = island.members[0][1]
            order = np.argsort(best_packing, kind="stable")
            positions = order * shards + candidates["shard"][0].as_py()
            starts = np.cumsum(island.lengths[order]) - island.lengths[order]
            first_piece_indices = np.searchsorted(
                best_packing[order], best_packing[order]
            )
            offsets = starts - starts[first_piece_indices]
            return pa.table(
                {
                    "position": positions,
                    "sequence_id": positions[first_piece_indices],
                    "offset": offsets,
                }
            )

        elites = populations.withColumn("packings", F.slice("packings", 1, 1))
        return elites.groupBy("shard").applyInArrow(
            assign_sequences, "position long, sequence_id long, offset long"
        )

    def _epoch(self, epoch: int) -> Callable[[pa.Table], pa.Table]:
        """Return a function that evolves one island and emits its population, plus its best packing for the next."""

        def evolve_island(island_rows: pa.Table) -> pa.Table:
            island = self._restore(island_rows, epoch)
            if not island.members:
                island.found()
            island.evolve(self.children_per_epoch)
            island_id = island_rows["island"][0].as_py()
            packings = [packing.tobytes() for _, packing in island.members]
            return pa.table(
                {
                    "shard": island_rows["shard"].take([0, 0]),
                    "island": pa.array(
                        [island_id, (island_id + 1) % self.islands], pa.int32()
                    ),
                    "lengths": [island.lengths.astype(np.int32)] * 2,
                    "packings": [packings, packings[:1]],
                }
            )

        return evolve_island

    def _restore(self, rows: pa.Table, epoch: int) -> Island:
        """Deserialize an island. The result is independent of row order, so task retries are deterministic."""
        seed = [
            self.seed,
            rows["shard"][0].as_py(),
            min(rows["island"].to_pylist()),
            epoch,
        ]
        lengths = rows["lengths"][0].values.to_numpy().astype(np.int64)
        island = Island(
            lengths, self.capacity, self.population, np.random.default_rng(seed)
        )
        for packing in sorted(
            packing for packings in rows["packings"].to_pylist() for packing in packings
        ):
            island.admit(np.frombuffer(packing, np.int32))
        return island


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its `ids`, `doc_ids` and document start `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    by_sequence = packed.groupBy("sequence_id").agg(pieces)
    return by_sequence.select(
        "sequence_id", ids, "pieces.doc_id", "pieces.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")
