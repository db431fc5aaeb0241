import random

import pytest
from pyspark.sql import functions as F

from helprank.llm.scaled_sketch import (
    ScaledSketch,
    containment,
    merge,
    jaccard_similarity,
    to_hex,
)
from tests.compare import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, random_text

UNSAMPLED_SKETCH = ScaledSketch(fraction=1)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def test_sketch_keeps_all_hashes_below_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b c d e a B c d e",
        random_text(random.Random(0), 50_000),
    ]
    sketches = (
        UNSAMPLED_SKETCH.of("text"),
        ScaledSketch().of("text"),
        ScaledSketch().downsample(UNSAMPLED_SKETCH.of("text")),
    )
    actual = (
        make_documents(spark, list(enumerate(texts)))
        .select(*sketches, to_hex(sketches[1]))
        .collect()
    )
    for text, (full, scaled, downsampled, hex_string) in zip(texts, actual):
        assert len(full) == len(shingles(text))
        assert scaled == downsampled == sorted(value for value in full if value < 2**57)
        assert hex_string == "".join(f"{value:015x}" for value in scaled)


def test_containment_detects_passage_in_much_longer_text(spark):
    rng, sketcher = random.Random(1), ScaledSketch()
    shared_text = random_text(rng, 750)
    unique_text = random_text(rng, 250)
    short_text = f"{shared_text} {unique_text}"
    long_text = f"{random_text(rng, 100_000)} {shared_text}"
    pair_df = spark.createDataFrame(
        [(short_text, long_text)], "a string, b string"
    ).select(sketcher.of("a"), sketcher.of("b"))
    estimates = (
        containment("a", "b"),
        jaccard_similarity("a", "b"),
        sketcher.distinct_shingles(merge("a", "b")),
    )
    containment_score, jaccard_score, union_size = (
        pair_df.toDF("a", "b").select(*estimates).first()
    )
    assert containment_score == pytest.approx(0.75, abs=0.1) and jaccard_score < 0.01
    assert union_size == pytest.approx(
        len(shingles(short_text) | shingles(long_text)), rel=0.03
    )


def test_corpus_containment_is_exact_without_sampling(spark):
    corpus_df = make_documents(
        spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "u v w x y"), (2, None)]
    )
    docs_df = make_documents(
        spark,
        [(None, "u v w x y"), *[(7, "b c d e f g")] * 2, (8, "other words"), (9, None)],
    )
    assert collect_sorted_rows(UNSAMPLED_SKETCH.contained_in(docs_df, corpus_df)) == [
        (None, 1, 1),
        (7, 2, 0.5),
        (8, 1, 0),
        (9, 0, None),
    ]
    assert collect_sorted_rows(
        UNSAMPLED_SKETCH.merged(corpus_df, "doc_id").groupBy("doc_id").count()
    ) == [(None, 1), (1, 2)]
    assert UNSAMPLED_SKETCH.contained_in(docs_df.limit(0), corpus_df.limit(0)).isEmpty()


def test_empty_sketches_have_jaccard_one_and_null_containment(spark):
    empty = UNSAMPLED_SKETCH.of(F.lit(""))
    assert tuple(
        spark.range(1)
        .select(jaccard_similarity(empty, empty), containment(empty, empty))
        .first()
    ) == (1.0, None)
