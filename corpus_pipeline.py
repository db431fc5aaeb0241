"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), and all but the last return the columns of `docs`. Null texts are kept by the
toxicity stage and dropped by the language stage. Duplicate rows remain until the near-duplicate stage removes them.
Extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.llm import simhash
from helprank.llm.frames import staged, unique_column_name
from helprank.llm.language_id import LanguageIdentifier
from helprank.llm.line_dedup import LineDeduplicator
from helprank.llm.packing import SequencePacker
from helprank.llm.queries import TOXICITY_THRESHOLD, read_corpus_table, sequence_pieces
from helprank.llm.toxicity import ToxicityModel

MIN_LANGUAGE_SCORE = 0.65
# A text is unidentified if even the best-matching language model cannot encode it in fewer bits than its raw bytes.
MAX_BITS_PER_BYTE = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the `labels` table and drop documents that score as toxic."""
    model = ToxicityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the `lang` column and drop documents without a confident prediction."""
    temp_col = unique_column_name(docs, "guess")
    predicted_df = LanguageIdentifier.fit(docs).with_guess(docs, temp_col)
    prediction = F.col(temp_col)
    is_confident = (prediction["score"] >= MIN_LANGUAGE_SCORE) & (
        prediction["bits_per_byte"] < MAX_BITS_PER_BYTE
    )
    return predicted_df.filter(is_confident).drop(temp_col)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents that contain only such lines."""
    return (
        LineDeduplicator()
        .drop_repeats(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token `ids` and sequence position, for `packing.assemble_sequences`."""
    return SequencePacker().pack(sequence_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
