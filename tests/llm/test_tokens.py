import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from helprank.llm.tokens import TextEncoder, WordCache, tokenizer_file
from tests.llm.made_up import EDGE_CASE_TEXTS

FRAGMENTS = st.sampled_from(
    [*"  \n\r\t.,'s1aZéà́\x85\xa0  　▁", "the", "ing", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=40).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return TextEncoder(path, end_id=7), Tokenizer.from_file(path)


def assert_same_ids(
    encoder: TextEncoder, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist() == expected
    )


def test_cached_word_encoding_matches_full_text_encoding(encoders, sample_texts):
    assert encoders[0].splits_words
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        list(sample_texts.values()),
        EDGE_CASE_TEXTS,
    ):
        assert_same_ids(*encoders, texts)


@given(texts=TEXTS)
@settings(max_examples=150, deadline=None, database=None)
def test_encode_matches_reference_tokenizer(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_encoding_is_correct_after_full_cache_resets(encoders, monkeypatch):
    monkeypatch.setattr(encoders[0], "_cache", WordCache(most_bytes=1))
    for texts in (["one two"], ["two three"]):
        assert_same_ids(*encoders, texts)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_file("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    encoder = TextEncoder(str(path), end_id=7)
    assert not encoder.splits_words
    assert_same_ids(encoder, Tokenizer.from_file(str(path)), EDGE_CASE_TEXTS)
