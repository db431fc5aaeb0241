"""Test data for the corpus operators. All texts, including the malformed ones, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "\0",
        "a",
        "one two",
        "12 34 ... !?",
        "  outer  and   inner spaces ",
        "tab\tand\r\nbreak",
    ),
    *(
        "It's Ünïcödé, ΟΔΟΣ. İ ﬁ é",
        "陪診 搬屋　😀😀",
        "no-break   space  x",
        "▁mark ▁▁ here",
    ),
    *(
        "before <|endoftext|> after<s></s>",
        "� \U0010ffff \x7f\x85 \x1c x",
        " " * 3000,
        "ab" * 2000,
    ),
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "score bucket tile side count row whole rest kept lines line keys version wanted node root content length "
    "position fingerprint component_id toxic draw shard ids guess file"
).split()


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi ru te lan sor"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test for column name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
