import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helprank.llm import queries
from helprank.llm.bin_evolution import UNPLACED, Island, best_fit
from helprank.llm.packing import SequencePacker, assemble_sequences
from helprank.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def pieces_of():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))

    def tokenize_and_split(text: str | None, capacity: int) -> list[np.ndarray]:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        return np.split(ids, range(len(ids) % capacity or capacity, len(ids), capacity))

    return tokenize_and_split


def assert_contiguous(packed: pd.DataFrame, capacity: int) -> None:
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == end_offsets - ordered.length).all() and (
        end_offsets <= capacity
    ).all()


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assignments = np.array([0, 5, UNPLACED, UNPLACED, UNPLACED], np.int32)
    assert best_fit(
        np.array([5, 7, 3, 6, 4]), assignments, np.array([2, 3, 4]), 10
    ).tolist() == [0, 1, 1, 2, 2]


def test_crossover_assigns_each_item_once_within_bin_capacity():
    rng = np.random.default_rng(0)
    lengths = rng.integers(20, 60, 200)
    island = Island(lengths, 100, 6, rng)
    island.found()
    for _ in range(200):
        child = island.crossover(island.members[0][1], island.members[-1][1])
        bin_loads = np.bincount(child, lengths)
        assert len(child) == 200 and bin_loads.min() > 0 and bin_loads.max() <= 100
        island.admit(child)


def test_island_model_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = np.random.default_rng(1).integers(400, 1000, 300)
    baseline_bins = (
        best_fit(
            lengths, np.full(300, UNPLACED, np.int32), np.argsort(-lengths), 2048
        ).max()
        + 1
    )
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, int(length)) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    packer = SequencePacker(shard_pieces=150, children_per_epoch=300)
    packed, repacked = (
        packer.pack(df).orderBy("doc_id").toPandas()
        for df in (pieces_df, pieces_df.repartition(7))
    )
    assert_contiguous(packed, 2048)
    assert packed.sequence_id.nunique() < baseline_bins and packed.equals(repacked)


def test_default_search_closes_a_third_of_the_gap_to_lower_bound(spark):
    lengths = np.random.default_rng(1).integers(400, 1000, 2000)
    baseline_bins = (
        best_fit(
            lengths, np.full(2000, UNPLACED, np.int32), np.argsort(-lengths), 2048
        ).max()
        + 1
    )
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, int(length)) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    packed = SequencePacker().pack(pieces_df).toPandas()
    assert_contiguous(packed, 2048)
    assert len(packed) == 2000
    assert (
        packed.sequence_id.nunique()
        <= baseline_bins - (baseline_bins - lengths.sum() / 2048) / 3
    )


def test_layout_matches_reference_token_ids_and_minimizes_sequence_count(
    spark, small, sample_texts, pieces_of
):
    packed = queries.packing_layout(spark, small).orderBy("doc_id", "piece").toPandas()
    expected = [
        [
            doc_id,
            piece_index,
            sum(map(len, pieces[:piece_index])),
            len(ids),
            zlib.crc32(ids),
        ]
        for doc_id, text in sorted(sample_texts.items())
        for pieces in [pieces_of(text, 2048)]
        for piece_index, ids in enumerate(pieces)
    ]
    assert (
        packed[["doc_id", "piece", "start", "length", "ids_crc32"]].to_numpy().tolist()
        == expected
    )
    assert_contiguous(packed, 2048)
    assert packed.sequence_id.nunique() == -(-packed.length.sum() // 2048)


def test_pack_and_assemble_preserve_edge_case_rows(spark, pieces_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "twice")] * 2,
        (51, random_text(random.Random(0), 20_000)),
    ]
    rows += [(60 + extra, " a" * (63 + extra)) for extra in (0, 1, 64)]
    packer = SequencePacker(capacity=64)
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"), end_id=0)
    pieces_df = with_conflicting_columns(
        packer.cut(make_documents(spark, rows), encoder)
    ).withColumn("offset", F.lit("extra"))
    actual = [
        (str(doc_id), piece.tobytes())
        for _, ids, doc_ids, offsets in assemble_sequences(packer.pack(pieces_df))
        .where("length(ids) <= 4 * 64")
        .collect()
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    ]
    assert sorted(actual) == sorted(
        (str(doc_id), ids.tobytes())
        for doc_id, text in rows
        for ids in pieces_of(text, 64)
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert SequencePacker().pack(spark.createDataFrame([], PIECES_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        SequencePacker().pack(
            spark.createDataFrame(
                [(1, 0, length) for length in (None, 0, 5, 2049)], PIECES_SCHEMA
            )
        )
