import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helprank.llm import queries
from helprank.llm.toxicity import (
    FtrlState,
    ToxicityModel,
    ToxicitySettings,
    hashed_features,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


def features(text: str) -> set[int]:
    return set(hashed_features(pa.array([text]))[1])


def test_features_ignore_case_and_punctuation_and_do_not_span_documents():
    assert features("Ëa, “BB” cc!") == features("ëa bb cc")
    texts = [*EDGE_CASE_TEXTS, "aa bb cc dd ee"]
    row_indices, hashes = hashed_features(pa.array(texts))
    assert [set(hashes[row_indices == i]) for i in range(len(texts))] == [
        features(text or "") for text in texts
    ]


def test_skip_gram_ignores_intervening_words():
    shared = features("aa bb cc") & features("aa xx cc")
    assert len(shared - features("aa") - features("cc")) == 1


def test_ftrl_update_matches_published_algorithm():
    settings = ToxicitySettings(alpha=0.2, beta=0.5, l1=0.4, l2=0.1)
    rng = np.random.default_rng(0)
    state = FtrlState(settings, np.zeros(6), np.zeros(6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(50):
        indices, values, label = (
            rng.permutation(6)[:3],
            rng.random(3),
            rng.random() < 0.5,
        )
        denominators = [(0.5 + n[i] ** 0.5) / 0.2 + 0.1 for i in range(6)]
        w = [
            0 if abs(z[i]) <= 0.4 else -(z[i] - np.sign(z[i]) * 0.4) / denominators[i]
            for i in range(6)
        ]
        error = (
            1 / (1 + np.exp(-sum(w[i] * x for i, x in zip(indices, values)))) - label
        )
        for i, gradient in zip(indices, error * values):
            z[i] += gradient - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.2 * w[i]
            n[i] += gradient**2
        state.learn(indices, values, label, offset=0)
    np.testing.assert_allclose([state.z, state.n], [z, n])


def test_learns_synthetic_insults_across_shards_with_edge_case_rows(spark):
    # Synthetic insults: a unigram and a skip-gram whose two words are toxic only when one closely precedes the other.
    rng = random.Random(1)

    def make_text(variant: int) -> str:
        phrase = [
            "zorp",
            f"you {random_text(rng, 1)} blick",
            "you",
            "blick",
            "blick you",
        ][variant]
        return f"{random_text(rng, 15)} {phrase} {random_text(rng, 15)}"

    rows = [(doc_id, make_text(doc_id % 5)) for doc_id in range(600)]
    rows += [*rows[:50], (None, "zorp"), *enumerate(EDGE_CASE_TEXTS, 1000)]
    labels = [
        *((doc_id, int(doc_id % 5 < 2)) for doc_id in range(600)),
        (0, None),
        (None, 1),
        (1000, 0),
        (9999, 1),
        (1, 1),
    ]
    settings = ToxicitySettings(shard_examples=200)
    fitted_model = ToxicityModel.fit(
        make_documents(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        settings,
    )
    model = ToxicityModel.from_table(fitted_model.to_table(spark).repartition(2))
    assert len(model.weights) < 60

    long_clean_text = random_text(rng, 100_000, "qua wex")
    eval_texts = [
        *map(make_text, range(5)),
        f"{long_clean_text} ZORP!",
        long_clean_text,
        *EDGE_CASE_TEXTS,
    ]
    scores = (
        make_documents(spark, list(enumerate(eval_texts)))
        .select(model.score("text"))
        .toArrow()[0]
        .to_numpy()
    )
    assert np.flatnonzero(scores >= 0.3).tolist() == [0, 1, 5] and (scores > 0).all()


def test_learns_rare_insult_among_many_frequent_features(spark):
    # The synthetic insult occurs in fewer toxic texts than each of the filler's 280,000 features.
    filler = " ".join(f"w{i}" for i in range(70_000))
    toxic = [
        *(f"{filler} blick {i}" for i in range(7)),
        *(f"zorp {i}" for i in range(6)),
    ]
    clean = [*(f"{filler} {i}" for i in range(7)), *(f"hello {i}" for i in range(6))]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))],
        LABELS_SCHEMA,
    )
    model = ToxicityModel.fit(
        make_documents(spark, list(enumerate(toxic + clean))), labels_df
    )
    toxic_row, clean_row = (
        make_documents(spark, [(0, "zorp"), (1, "hello")])
        .select(model.score("text"))
        .collect()
    )
    assert toxic_row[0] > clean_row[0] + 0.1


def test_empty_training_set_predicts_non_toxic(spark):
    model = ToxicityModel.fit(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert make_documents(spark, [(1, "any text")]).select(model.score("text")).first()[
        0
    ] == pytest.approx(0.1)


def test_held_out_recall_and_false_positive_rate_meet_targets(spark, large):
    predictions = queries.toxicity_scores(spark, large).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (
        len(predictions) == 10_000
        and (predictions.predicted == (predictions.score >= 0.3)).all()
    )
    held_out = predictions[predictions.held_out].merge(
        pq.read_table(f"{large}/labels.parquet").to_pandas()
    )
    recall, false_positive_rate = (
        held_out[held_out.toxic == label].predicted.mean() for label in (1, 0)
    )
    assert recall >= 0.85 and false_positive_rate <= 0.01
