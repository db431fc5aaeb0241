"""Helpers for skew-tolerant joins, unions and small literal DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helprank.session import pin

# Spark bitmaps have a fixed number of bits. At the broadcast limit, they total 40 MB.
_BITMAP_BITS = 32_768
_MAX_BROADCAST_BITMAPS = 10_000

# These limits on entry count and entry size cap a DictionaryEncoder's strings at 32 MB.
_MOST_SIGNS = 200_000
_MAX_BYTES_PER_DICTIONARY_ENTRY = 160


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` table with few rows per key.

    Adaptive query execution broadcasts the lookup table if its runtime size allows, and otherwise splits
    each skewed partition of `df` across tasks. Splitting requires both sides to come directly from a
    shuffle, which is not the case for a side just grouped or joined on the same key. Adding the key hash
    to the join condition forces a new shuffle on both sides. Key types must match on both sides.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = [f"_table_{key}" for key in keys]
    equality_op = "<=>" if match_nulls else "="
    keys_match = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in zip(keys, aliases)
        )
    )
    hashes_match = F.hash(*keys) == F.hash(*aliases)
    return df.join(
        lookup.withColumnsRenamed(dict(zip(keys, aliases))),
        hashes_match & keys_match,
        how,
    ).drop(*aliases)


def broadcast_if_small(narrow_df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Pin a DataFrame whose size Spark cannot estimate, and add a broadcast hint if it has at most `max_rows` rows."""
    pinned = pin(narrow_df)
    return F.broadcast(pinned) if pinned.count() <= max_rows else pinned


class DictionaryEncoder:
    """Dictionary-encode a set of string columns as a single id to reduce shuffle size.

    The most frequent value combinations are assigned ids and broadcast. All other rows keep their original strings.
    """

    def __init__(self, df: DataFrame, texts: Sequence[str]):
        self._texts = list(texts)
        eligible = df.filter(
            F.octet_length(F.concat_ws("", *texts)) <= _MAX_BYTES_PER_DICTIONARY_ENTRY
        )
        frequent = (
            eligible.groupBy(*texts).count().orderBy(F.desc("count")).limit(_MOST_SIGNS)
        )
        self._signs = F.broadcast(
            pin(frequent.select(*texts, F.monotonically_increasing_id().alias("_sign")))
        )

    def shorten(self, df: DataFrame) -> DataFrame:
        joined = lookup_join(df, self._signs, self._texts, match_nulls=True)
        return joined.withColumns(
            {name: F.when(F.isnull("_sign"), F.col(name)) for name in self._texts}
        )

    def restore(self, df: DataFrame) -> DataFrame:
        joined = df.join(
            self._signs.select("_sign", F.struct(*self._texts).alias("_listed")),
            "_sign",
            "left",
        )
        decoded_columns = {
            name: F.coalesce(name, F.col("_listed")[name]) for name in self._texts
        }
        return joined.withColumns(decoded_columns).drop("_sign", "_listed")


def exclude_keys(parquet_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a Parquet scan that have no null-safe match in `keys`.

    An anti-join would shuffle entire rows. This shuffles only the keys to build deletion bitmaps with one bit per
    stored row, then broadcasts the bitmaps. Entire rows are shuffled only if there are too many bitmaps to broadcast.
    """
    bitmap_keys = ["_file", "_run"]
    indexed = parquet_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        f"_metadata.row_index div {_BITMAP_BITS} AS _run",
        f"int(_metadata.row_index % {_BITMAP_BITS}) AS _place",
    )
    matches = lookup_join(
        indexed.select(*keys.columns, *bitmap_keys, "_place"),
        keys,
        keys.columns,
        "left_semi",
        match_nulls=True,
    )
    bitmaps = matches.groupBy(*bitmap_keys).agg(
        F.bitmap_construct_agg("_place").alias("_marks")
    )
    deletion_bit = "bit_get(int(conv(hex(substring(_marks, int(_place div 8) + 1, 1)), 16, 10)), _place % 8)"
    joined = indexed.join(
        broadcast_if_small(bitmaps, _MAX_BROADCAST_BITMAPS), bitmap_keys, "left"
    )
    return joined.filter(f"{deletion_bit} IS DISTINCT FROM 1").select(
        *parquet_df.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from literal values, such as the groups a report must include even when empty."""
    return spark.createDataFrame(pa.table(columns))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
