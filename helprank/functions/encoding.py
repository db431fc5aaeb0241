"""Feature encoders that map inputs to small integer codes.

All run within whole-stage codegen, except the `fingerprinted` hashes, which only imported models need.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from helprank.functions.fingerprint import cross_fingerprints, text_fingerprints
from helprank.functions.values import array_literal

# Sentinel for empty strings and out-of-vocabulary values. It maps to no weight.
NO_CODE = -1

# At most 15 hex digits are guaranteed to fit in a signed 64-bit integer.
_HASH_DIGITS = 15

_MAX_PRECOMPUTED_COMBINATIONS = 4096


def text_hash(text: Column) -> Column:
    """Return a prefix of the text's MD5 digest as a bigint, reproducible in any SQL engine."""
    return F.conv(F.substring(F.md5(text), 1, _HASH_DIGITS), 16, 10).cast("bigint")


def vocabulary_code(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return the text's zero-based index in `vocabulary`, or `NO_CODE` if it is absent."""
    return F.coalesce(
        F.array_position(array_literal(vocabulary, "string"), text).cast("int") - 1,
        F.lit(NO_CODE),
    )


def hash_code(text: Column, num_buckets: int, fingerprinted: bool = False) -> Column:
    """Hash the whole text into a bucket, without trimming, tokenizing or case folding."""
    bucket = (
        _text_fingerprint_bucket(text, num_buckets)
        if fingerprinted
        else (text_hash(text) % num_buckets).cast("int")
    )
    return F.when(text != "", bucket).otherwise(NO_CODE)


def range_code(value: Column, boundaries: Sequence[float]) -> Column:
    """Bucketize a value by counting the ascending `boundaries` that are less than or equal to it."""
    code = F.when(value < boundaries[0], 0)
    for index, boundary in enumerate(boundaries[1:], start=1):
        code = code.when(value < boundary, index)
    return code.when(value >= boundaries[-1], len(boundaries))


def cross_code(
    codes: Sequence[Column],
    sizes: Sequence[int],
    num_buckets: int,
    fingerprinted: bool = False,
) -> Column:
    """Hash a feature cross, formatted like '15:-1', into a bucket. `sizes` holds each feature's cardinality.

    Low-cardinality crosses use a precomputed lookup table to avoid hashing every row.
    """
    if math.prod(size + 1 for size in sizes) > _MAX_PRECOMPUTED_COMBINATIONS:
        if fingerprinted:
            return _cross_fingerprint_bucket(codes, num_buckets)
        return (text_hash(F.concat_ws(":", *codes)) % num_buckets).cast("int")
    index = codes[0] + 1
    for code, size in zip(codes[1:], sizes[1:]):
        index = index * (size + 1) + code + 1
    lookup = [
        cross_bucket(combination, num_buckets, fingerprinted)
        for combination in code_combinations(sizes)
    ]
    return F.get(array_literal(lookup, "int"), index)


def code_combinations(sizes: Sequence[int]) -> Iterator[tuple[int, ...]]:
    return itertools.product(*(range(NO_CODE, size) for size in sizes))


def cross_bucket(
    codes: Sequence[int], num_buckets: int, fingerprinted: bool = False
) -> int:
    """Compute `cross_code` in Python for a single combination of codes."""
    if fingerprinted:
        return cross_fingerprints(np.array(codes)[:, None]).item() % num_buckets
    digest = hashlib.md5(":".join(map(str, codes)).encode(), usedforsecurity=False)
    return int(digest.hexdigest()[:_HASH_DIGITS], 16) % num_buckets


def embedding_lookup(code: Column, embeddings: np.ndarray) -> Column:
    """Return the embedding for `code` as an array of doubles, or a zero vector for `NO_CODE`."""
    padded = np.vstack([np.zeros(embeddings.shape[1]), embeddings])
    return F.get(array_literal(padded.tolist(), "array<double>"), code + 1)


def _text_fingerprint_bucket(text: Column, num_buckets: int) -> Column:
    @F.arrow_udf("int")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(texts) % num_buckets, pa.int32())

    return hash_texts(text)


def _cross_fingerprint_bucket(codes: Sequence[Column], num_buckets: int) -> Column:
    @F.arrow_udf("int")
    def hash_crosses(*columns: pa.Array) -> pa.Array:
        return pa.array(
            cross_fingerprints([column.to_numpy() for column in columns]) % num_buckets,
            pa.int32(),
        )

    return hash_crosses(*codes)
