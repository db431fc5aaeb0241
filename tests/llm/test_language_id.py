import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helprank.llm import queries
from helprank.llm.language_id import LanguageIdentifier, context_counts
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.traffic import measure_shuffle_bytes

ORDER = 3
SYLLABLES = {"aa": "ba ko mi ru", "bb": "sch ü ei ba"}


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    rows = [
        (random_text(rng, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    return [*rows, rows[0], (None, "aa"), ("", "cc"), ("b", "bb"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def labelled(spark, examples):
    return with_conflicting_columns(
        spark.createDataFrame(examples, "text string, lang string")
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled, ORDER)


def reference_code_length(training_texts: list[str], text: str) -> float:
    """Return the code length in bits from a naive, byte-by-byte implementation of PPM method C with exclusion."""

    def iter_contexts(text: str):
        data = b"\xff" * ORDER + text.encode()
        for pos in range(ORDER, len(data)):
            yield [data[pos - length : pos] for length in range(ORDER, -1, -1)], data[
                pos
            ]

    next_byte_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        step for example in training_texts for step in iter_contexts(example)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in (
            next_byte_counts[context]
            for context in contexts
            if context in next_byte_counts
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts.get(byte) or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_code_lengths_match_reference(identifier, examples, monkeypatch, window):
    monkeypatch.setattr("helprank.llm.language_id.SLICE_SIZE", window)
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 60, "ba ko sch ü x")]
    corpora = [
        [text for text, label in examples if label == lang and text]
        for lang in SYLLABLES
    ]
    expected = [
        [reference_code_length(corpus, text or "") for corpus in corpora]
        for text in texts
    ]
    np.testing.assert_allclose(
        identifier.code_lengths(pa.array(texts)), expected, rtol=1e-10
    )


@pytest.mark.parametrize("context", [b"bak", b"xko", b"xyz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(identifier, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(-identifier.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(
        1
    )


def test_identify_uses_full_text_and_returns_undetermined_without_letters(
    spark, identifier
):
    rng = random.Random(2)
    mostly_bb_text = random_text(rng, 3000, SYLLABLES["aa"]) + random_text(
        rng, 400_000, SYLLABLES["bb"]
    )
    texts = ["bako miru", mostly_bb_text, None, "", "12 ... 😀"]
    predictions = (
        make_documents(spark, list(enumerate(texts)))
        .select(identifier.identify("text"))
        .toArrow()[0]
        .to_pylist()
    )
    assert [(pred["lang"], round(pred["score"])) for pred in predictions] == [
        ("aa", 1),
        ("bb", 1),
        *[("und", 0)] * 3,
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [("same", "zz"), ("same", "yy")], "text string, lang string"
    )
    assert tied_df.select(LanguageIdentifier.fit(tied_df).identify("text")).first()[0][
        :2
    ] == ("yy", 0.5)


def test_trees_respect_max_grams(labelled):
    trees = LanguageIdentifier.fit(labelled, ORDER, max_grams=50).trees
    assert (
        list(trees) == ["aa", "bb"]
        and 20 < sum(len(tree.grams) for tree in trees.values()) <= 50
    )


def test_max_grams_preserves_code_lengths_of_broadcast_ngrams(labelled, identifier):
    for lang, pruned_tree in LanguageIdentifier.fit(
        labelled, ORDER, max_grams=50
    ).trees.items():
        np.testing.assert_allclose(
            pruned_tree.gram_bits,
            identifier.trees[lang].code_lengths(pruned_tree.grams),
            rtol=1e-12,
        )


@pytest.mark.parametrize("order, max_grams", [(ORDER, 50), (6, 0), (1, 10), (0, 4)])
def test_stored_and_in_memory_trees_give_same_predictions(
    spark, labelled, order, max_grams
):
    multi_window_text = random_text(random.Random(1), 60, "ba ko sch ü x") * 8000
    texts = [*EDGE_CASE_TEXTS, "ba", "ba", "bako miru", multi_window_text]
    docs_df = make_documents(spark, [*enumerate(texts), (None, "schei"), (0, None)])
    bounded_model = LanguageIdentifier.fit(labelled, order, max_grams)
    full_model = LanguageIdentifier.fit(labelled, order)
    actual, expected = (
        model.with_guess(docs_df, "found").orderBy("doc_id").collect()
        for model in (bounded_model, full_model)
    )
    assert [(*row[:-1], row.found.lang) for row in actual] == [
        (*row[:-1], row.found.lang) for row in expected
    ]
    metrics = (
        np.array([row.found[1:] for row in rows], float) for rows in (actual, expected)
    )
    np.testing.assert_allclose(*metrics, rtol=1e-9)
    with pytest.raises(ValueError, match="with_guess"):
        bounded_model.identify("text")


def test_context_counts_are_exact_and_shuffle_few_bytes_per_count(spark):
    # Synthetic texts of random letters, one per partition.
    texts = [
        "".join(random.Random(seed).choices("abcdefghijklmnop", k=100_000))
        for seed in range(16)
    ]
    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(text, "aa") for text in texts], 16),
        ["text", "lang"],
    )
    padded = [b"\xff" * ORDER + text.encode() for text in texts]
    actual = []
    partition_counts = [
        Counter(int.from_bytes(data[pos : pos + ORDER + 1]) for pos in range(100_000))
        for data in padded
    ]
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(context_counts(docs_df, ORDER).collect())
    )
    assert sorted(actual) == sorted(
        ("aa", *entry) for entry in sum(partition_counts, Counter()).items()
    )
    assert 0 < shuffle_bytes < 3 * sum(map(len, partition_counts))


def test_empty_training_set_predicts_undetermined(labelled):
    prediction_col = LanguageIdentifier.fit(labelled.limit(0)).identify("text")
    assert labelled.select(prediction_col).first()[0] == ("und", 0.0, None)


def test_predicts_language_of_held_out_documents(spark, medium):
    predictions = queries.language_predictions(spark, medium).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(
        pq.read_table(f"{medium}/documents.parquet").to_pandas()
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.97 and predictions.score.between(0, 1).all()
