import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from helprank.llm import queries
from helprank.llm.token_store import TokenStore
from helprank.llm.tokens import TextEncoder, tokenizer_file
from tests.compare import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, random_text


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_file("word_bpe_49k.json"), end_id=1)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture
def trained_on(monkeypatch) -> list[bytes]:
    """Capture the samples passed to `zstandard.train_dictionary` during the test."""
    captured_samples = []
    original_train = zstandard.train_dictionary

    def record_and_train(size: int, samples: list[bytes], **options):
        captured_samples.extend(samples)
        return original_train(size, samples, **options)

    monkeypatch.setattr(zstandard, "train_dictionary", record_and_train)
    return captured_samples


def test_report_matches_reference_token_ids_in_document_order(
    spark, small, sample_texts, ids_of
):
    ids_by_doc = {doc_id: ids_of(text) for doc_id, text in sorted(sample_texts.items())}
    offsets = itertools.accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    assert (
        collect_sorted_rows(
            queries.token_store_round_trip(spark, small).drop("stored_bytes")
        )
        == expected
    )


def test_edge_case_rows_round_trip(spark, tmp_path, encoder, ids_of):
    rows = [
        (None, "no id"),
        (-5, random_text(random.Random(0), 400_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(99, "twice")] * 2,
    ]
    root = tmp_path / "a store"
    store = TokenStore.write(make_documents(spark, rows[::-1]), str(root), encoder)
    # Simulate an orphaned file from a lost task attempt.
    (root / "data" / "part-000000-lost.zst").write_bytes(b"half a frame")
    offsets = itertools.accumulate((len(ids_of(text)) for _, text in rows), initial=0)
    expected = [
        (doc_id, offset, ids_of(text).tobytes())
        for (doc_id, text), offset in zip(rows, offsets)
    ]
    assert collect_sorted_rows(store.read().drop("size")) == expected
    requested_df = make_documents(spark, [(doc_id, None) for doc_id in (3, 5, 6, 1234)])
    assert collect_sorted_rows(store.read(requested_df).drop("size")) == [
        row for row in expected if row[0] in (3, 5, 6)
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(requested_df, str(root), encoder)


def test_short_document_compresses_to_single_frame_requiring_matching_dictionary(
    spark, root, encoder, ids_of
):
    rng = random.Random(1)
    texts = [random_text(rng, 20) for _ in range(2000)]
    index = (
        TokenStore.write(
            make_documents(spark, list(enumerate(texts))), root, encoder, 8192
        )
        .index()
        .collect()
    )
    size_without_dictionary = sum(
        len(zstandard.compress(ids_of(text).astype("<u2"))) for text in texts
    )
    assert sum(entry.size for entry in index) < 0.8 * size_without_dictionary

    dictionary_path = Path(root, "dictionary.bin")
    entry = index[777]
    frame = Path(root, "data", entry.file).read_bytes()[
        entry.offset : entry.offset + entry.size
    ]
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary_path.read_bytes())
    )
    assert (
        decompressor.decompress(frame)
        == ids_of(texts[entry.doc_id]).astype("<u2").tobytes()
    )

    dictionary_path.write_bytes(dictionary_path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="hash"):
        TokenStore(spark, root)


def test_dictionary_training_does_not_truncate_long_documents(
    spark, root, encoder, ids_of, trained_on
):
    texts = [random_text(random.Random(seed), 5000) for seed in range(8)]
    TokenStore.write(make_documents(spark, list(enumerate(texts))), root, encoder, 8192)
    encoded_docs = [ids_of(text).astype("<u2").tobytes() for text in texts]
    assert sum(map(len, trained_on)) == sum(map(len, encoded_docs))
    assert all(encoded_doc.endswith(tuple(trained_on)) for encoded_doc in encoded_docs)


def test_sampling_respects_byte_limit_without_prefix_bias(
    spark, root, encoder, ids_of, trained_on
):
    text = random_text(random.Random(0), 100_000)
    TokenStore.write(
        make_documents(spark, [(1, text)]), root, encoder, 8192, sample_bytes=50_000
    )
    encoded_doc = ids_of(text).astype("<u2").tobytes()
    assert 45_000 < sum(map(len, trained_on)) <= 50_000
    assert max(map(encoded_doc.index, trained_on)) > len(encoded_doc) / 2


def test_empty_input_creates_empty_store(spark, root, encoder):
    assert (
        TokenStore.write(make_documents(spark, []), root, encoder).read().count() == 0
    )
