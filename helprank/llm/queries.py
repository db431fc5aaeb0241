"""Queries that apply the corpus operators to the `documents`, `labels` and `embeddings` tables in a directory."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.llm import embedding_dedup, simhash
from helprank.llm.language_id import LanguageIdentifier
from helprank.llm.line_dedup import LineDeduplicator
from helprank.llm.packing import SequencePacker
from helprank.llm.piece_codec import PieceCodec
from helprank.llm.token_store import TokenStore
from helprank.llm.tokens import TextEncoder, tokenizer_file
from helprank.llm.toxicity import ToxicityModel
from helprank.session import get_shared_dir

TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 25% marked `held_out` are excluded from training."""
    docs = read_corpus_table(spark, source_dir, "documents")
    held_out = _in_fold(2, 4)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, source_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with context trees. The 20% marked `held_out` are excluded from training."""
    docs = read_corpus_table(spark, source_dir, "documents")
    held_out = _in_fold(0, 5)
    identifier = LanguageIdentifier.fit(docs.filter(~held_out))
    predictions = identifier.with_guess(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return LineDeduplicator().deduplicate(
        read_corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    components = simhash.near_duplicates(
        read_corpus_table(spark, source_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's edges and connected component within its label (cosine similarity >= 0.93)."""
    return embedding_dedup.find_near_duplicates(
        read_corpus_table(spark, source_dir, "embeddings")
    )


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with byte-level BPE (EOS id 0), split them to fit a sequence, and checksum each piece."""
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    return SequencePacker().cut(docs, encoder).withColumn("ids_crc32", F.crc32("ids"))


def packing_layout(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence id and offset."""
    pieces = sequence_pieces(
        read_corpus_table(spark, source_dir, "documents"), tokenizer_dir
    )
    return SequencePacker().pack(pieces.drop("ids"))


def piece_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its SentencePiece ids and decoded text."""
    codec = PieceCodec(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    result = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return result.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store in the shared directory, read them back, and return per-document stats."""
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    root = f"{get_shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    stored_docs = TokenStore.write(
        read_corpus_table(spark, source_dir, "documents"), root, encoder
    ).read()
    return stored_docs.selectExpr(
        "doc_id",
        "start",
        "length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "size AS stored_bytes",
    )
