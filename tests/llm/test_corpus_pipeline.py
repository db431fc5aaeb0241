import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from helprank.llm.frames import staged
from tests.llm.made_up import random_text, with_conflicting_columns
from tests.llm.test_packing import assert_contiguous

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
FOOTER = "bako miru telan sorba komi rute lansor"


@pytest.fixture
def corpus(tmp_path):
    def write_corpus(docs: list[tuple], labels: list[tuple]) -> str:
        for name, schema, rows in (
            ("documents", DOCUMENTS_SCHEMA, docs),
            ("labels", LABELS_SCHEMA, labels),
        ):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_documents(spark, corpus):
    # "zorp" is a synthetic toxic term.
    rng = random.Random(0)
    texts = {
        doc_id: random_text(rng, 80) + (" zorp" if doc_id % 4 == 0 else "")
        for doc_id in range(120)
    }
    texts |= {200: None, 201: "", 202: "1234 5678", 203: "陪診搬屋" * 20}
    texts |= {
        300: f"{random_text(rng, 9000)}\n{FOOTER}",
        301: f"{random_text(rng, 50)}\n{FOOTER}!",
        302: texts[1],
    }
    texts |= {400: texts[2].replace(" ", "  ", 5)}
    docs = [
        (doc_id, text, "aa" if doc_id < 100 else None, None)
        for doc_id, text in texts.items()
    ]
    source_dir = corpus(
        [*docs, docs[3]], [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)]
    )
    dropped_ids_by_stage = [set(range(0, 120, 4)), {200, 201, 202, 203}, {302}, {400}]

    filtered_df = input_df = with_conflicting_columns(
        spark.read.parquet(f"{source_dir}/documents.parquet")
    )
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        filtered_df = staged(stage(spark, filtered_df, source_dir))
        rows = {row.doc_id: row for row in filtered_df.collect()}
        assert (
            filtered_df.dtypes == input_df.dtypes
            and texts.keys() - rows.keys() == expected
        ), name
        texts = {doc_id: row.text for doc_id, row in rows.items()}
    assert (
        FOOTER in texts[300]
        and FOOTER not in texts[301]
        and rows[301].n_chars == len(texts[301])
    )

    packed = corpus_pipeline.STAGES[-1][1](spark, filtered_df, source_dir).toPandas()
    assert (
        sorted(packed[packed.piece == 0].doc_id) == sorted(texts)
        and packed.piece.max() > 0
    )
    assert_contiguous(packed, 2048)


def test_empty_corpus_produces_no_sequences(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).count() == 0
