import hashlib
import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from helprank.llm import queries
from helprank.llm.piece_codec import PieceCodec
from helprank.llm.tokens import tokenizer_file
from tests.compare import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, random_text
from tests.llm.test_tokens import TEXTS

IDS = st.lists(
    st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([1, 2, 259, 28_705]),
    max_size=12,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@given(texts=TEXTS)
@settings(max_examples=150, deadline=None, database=None)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode_batch(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


@given(lists=st.lists(IDS, min_size=1, max_size=4))
@settings(max_examples=300, deadline=None, database=None)
def test_decode_matches_sentencepiece(codec, library, lists):
    expected = [library.decode(ids) if ids else "" for ids in lists]
    assert (
        codec.decode_batch(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


def test_control_token_interrupts_multibyte_character(codec, library):
    pieces = (
        "<s>",
        "</s>",
        "<unk>",
        "▁a",
        "<0xC2>",
        "<0xE2>",
        "<0x80>",
        "<0xFE>",
        "<0xFF>",
    )
    id_lists = [
        list(ids)
        for ids in itertools.product(map(library.piece_to_id, pieces), repeat=5)
    ]
    assert codec.decode_batch(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(id_lists)


def test_edge_case_texts_and_long_words_round_trip(spark, codec, library):
    long_word = random_text(random.Random(0), 30_000, "th e in er an").replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        long_word[:1000],
        " " * 50_001,
        f"a{' ' * 777}b",
    ]
    encoded_df = make_documents(spark, list(enumerate(texts))).withColumn(
        "ids", codec.encode("text")
    )
    for text, (ids, decoded) in zip(
        texts, encoded_df.select("ids", codec.decode("ids")).collect(), strict=True
    ):
        assert ids == library.encode(
            text or "", add_eos=True
        ) and decoded == library.decode(ids)
    assert encoded_df.filter("doc_id < 0").select("ids").collect() == []


def test_decode_skips_null_and_out_of_range_ids(spark, codec):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 272, 99_999],)], "ids array<int>"
    )
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        "",
        "the",
    ]


def test_report_digests_match_sentencepiece(spark, small, sample_texts, library):
    def compute_count_and_digests(text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        outputs = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    expected = sorted(
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sample_texts.items()
    )
    assert collect_sorted_rows(queries.piece_round_trip(spark, small)) == expected
