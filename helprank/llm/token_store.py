"""On-disk token storage, with each document compressed independently using a shared zstandard dictionary.

    dictionary.bin   trained on serialized token id arrays; empty if there were too few samples
    data/*.zst       one zstandard frame of little-endian token ids per document, in ascending doc_id order
    index/           Parquet: each frame's doc_id, partition, file, offset, size, token count and token offset
                     within its partition
    parts/           Parquet: each partition's global token offset
    manifest.json    the token dtype, the EOS id and the dictionary's SHA-256; written last

A short document has too little context to compress well on its own. The dictionary supplies that context, and
reading one document still costs only one seek and one small frame.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helprank.llm.batches import (
    SLICE_SIZE,
    Ragged,
    apply_sliced,
    bounded_spans,
    broadcast_cached,
    slice_batches,
)
from helprank.llm.frames import repartition_by_keys, task_count
from helprank.llm.tokens import ID_TYPE, TextEncoder
from helprank.operators.joins import lookup_join
from helprank.sources.folders import Folder

_INDEX_SCHEMA = "doc_id long, part int, file string, offset long, size long, n_tokens long, start_in_part long"
_SAMPLE_CHUNK_BYTES = 4096


class TokenStore:
    """An on-disk token store. Its root must be accessible to both Spark and PyArrow from every executor."""

    def __init__(self, spark: SparkSession, root: str):
        """Open an existing store. Raises ValueError if the dictionary's checksum does not match the manifest."""
        self.spark = spark
        self.root = Folder(spark, root).qualified_uri
        self.manifest = json.loads(_read_bytes(f"{self.root}/manifest.json"))
        self.dictionary = _read_bytes(f"{self.root}/dictionary.bin")
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary of {root} does not have the hash in its manifest"
            )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        root: str,
        encoder: TextEncoder,
        dictionary_bytes: int = 112 << 10,
        sample_docs: int = 4000,
        level: int = 3,
        sample_bytes: int = 4000 * _SAMPLE_CHUNK_BYTES,
    ) -> "TokenStore":
        """Tokenize each (doc_id, text) row and write it to a new store at `root`; other columns are ignored.

        The dictionary is trained on up to `sample_bytes` of token chunks, sampled from any position in about
        `sample_docs` documents. A null text is stored as only the EOS token, duplicate rows are preserved, null ids
        sort first, and empty input produces an empty store.

        Each task attempt writes its own file, and only files listed in the index committed by Spark are ever read,
        so task failures and retries are safe.
        """
        spark = docs.sparkSession
        folder = Folder(docs.sparkSession, root)
        if folder.exists():
            raise FileExistsError(f"{root} already exists")
        root, texts = folder.qualified_uri, docs.select(
            F.col("doc_id").cast("long"), "text"
        )
        id_type = "<u2" if encoder.id_count <= 1 << 16 else ID_TYPE
        chunks = _sample_chunks(texts, encoder, id_type, sample_docs, sample_bytes)
        dictionary = _train_dictionary(chunks, dictionary_bytes, level)
        with _open_output_stream(f"{root}/dictionary.bin") as file:
            file.write(dictionary)

        get_encoder = broadcast_cached(encoder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compressor = zstandard.ZstdCompressor(
                level,
                _load_dictionary(dictionary),
                write_checksum=True,
                write_dict_id=False,
            )
            return _write_frames(batches, root, get_encoder(), id_type, compressor)

        sort_keys = "doc_id", F.xxhash64("text")
        sorted_texts = texts.repartitionByRange(
            task_count(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{root}/index"
        )

        totals = (
            spark.read.schema(_INDEX_SCHEMA)
            .parquet(f"{root}/index")
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("ids"))
        )
        partition_offset = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
        totals.select("part", partition_offset.alias("part_start")).write.parquet(
            f"{root}/parts"
        )
        digest = hashlib.sha256(dictionary).hexdigest()
        with _open_output_stream(f"{root}/manifest.json") as file:
            file.write(
                json.dumps(
                    {
                        "id_type": id_type,
                        "end_id": encoder.end_id,
                        "dictionary_sha256": digest,
                    }
                ).encode()
            )
        return cls(spark, root)

    def index(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, file, offset, size), where `start` is the document's global token offset."""
        frames = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.root}/index")
        partitions = self.spark.read.schema("part int, part_start long").parquet(
            f"{self.root}/parts"
        )
        start = F.expr("part_start + start_in_part").alias("start")
        return lookup_join(frames, partitions, "part").select(
            "doc_id", start, "n_tokens", "file", "offset", "size"
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return (doc_id, start, size, ids) for all documents, or for those in `doc_ids`, reading only their frames.

        `size` is the compressed frame size in bytes, and `ids` holds little-endian uint32 values.
        """
        index = (
            self.index()
            if doc_ids is None
            else self.index().join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        )
        reader = partial(
            _read_frames,
            root=self.root,
            dictionary=self.dictionary,
            id_type=self.manifest["id_type"],
        )
        sorted_index = repartition_by_keys(index, "file").sortWithinPartitions(
            "file", "offset"
        )
        return sorted_index.mapInArrow(
            reader, "doc_id long, start long, size long, ids binary"
        )


def _sample_chunks(
    texts: DataFrame,
    encoder: TextEncoder,
    id_type: str,
    sample_docs: int,
    sample_bytes: int,
) -> list[bytes]:
    """Return distinct serialized token chunks from sampled documents, in hash order, up to `sample_bytes` in total."""

    def to_chunks(encoder: TextEncoder, texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        chunk_size = _SAMPLE_CHUNK_BYTES
        rows = (
            row.tobytes() for row in Ragged(ids.values.astype(id_type), ids.offsets)
        )
        chunks = [
            [
                row[start : start + chunk_size]
                for start in range(0, len(row), chunk_size)
            ]
            for row in rows
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    sampled = texts.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(texts.count(), 1))) < sample_docs
    )
    chunks = sampled.select(
        F.explode(apply_sliced(encoder, to_chunks, "text", "array<binary>")).alias(
            "ids"
        )
    ).distinct()
    training_chunks = []
    for (chunk,) in chunks.orderBy(F.xxhash64("ids")).toLocalIterator():
        if (sample_bytes := sample_bytes - len(chunk)) < 0:
            break
        training_chunks.append(bytes(chunk))
    return training_chunks


def _train_dictionary(chunks: list[bytes], size: int, level: int) -> bytes:
    try:
        return (
            zstandard.train_dictionary(size, chunks, k=128, d=6, level=level).as_bytes()
            if chunks
            else b""
        )
    except zstandard.ZstdError:
        # Training fails with too few samples. Frames compressed without a dictionary are still valid.
        return b""


def _write_frames(
    batches: Iterator[pa.RecordBatch],
    root: str,
    encoder: TextEncoder,
    id_type: str,
    compressor: zstandard.ZstdCompressor,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to a single file and yield their index rows."""
    slices = slice_batches(batches, "text")
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex[:12]}.zst"
    bytes_written = 0
    tokens_written = 0
    with _open_output_stream(f"{root}/data/{file_name}") as file:
        for batch in chain([first_slice], slices):
            ids = encoder.encode(batch["text"])
            frames = [
                compressor.compress(row)
                for row in Ragged(ids.values.astype(id_type), ids.offsets)
            ]
            sizes = np.fromiter(map(len, frames), np.int64)
            file.write(b"".join(frames))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": bytes_written + np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "n_tokens": ids.lengths,
                    "start_in_part": tokens_written + ids.offsets[:-1],
                }
            )
            bytes_written += int(sizes.sum())
            tokens_written += len(ids.values)


def _read_frames(
    batches: Iterator[pa.RecordBatch], root: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    for batch in batches:
        for start, stop in bounded_spans(batch["n_tokens"].to_numpy(), SLICE_SIZE):
            index = batch.slice(start, stop - start)
            tokens = Ragged.of_bytes(
                pa.array(
                    map(decompressor.decompress, _fetch_frames(index, root)),
                    pa.binary(),
                ),
                id_type,
            )
            ids = Ragged(tokens.values.astype(ID_TYPE), tokens.offsets).to_bytes()
            yield index.select(["doc_id", "start", "size"]).append_column("ids", ids)


def _fetch_frames(index: pa.RecordBatch, root: str) -> Iterator[np.ndarray]:
    """Yield the frames referenced by the index rows, coalescing contiguous frames in a file into a single read."""
    rows = zip(*(index[column].to_pylist() for column in ("file", "offset", "size")))
    for file_name, file_rows in groupby(rows, itemgetter(0)):
        offsets, sizes = np.array([row[1:] for row in file_rows]).T
        gaps = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
        file_system, path = _resolve_uri(f"{root}/data/{file_name}")
        with file_system.open_input_file(path) as file:
            for run_offsets, run_sizes in zip(
                np.split(offsets, gaps), np.split(sizes, gaps)
            ):
                data = file.read_at(int(run_sizes.sum()), int(run_offsets[0]))
                yield from Ragged.of_lengths(np.frombuffer(data, np.uint8), run_sizes)


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _open_output_stream(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)


def _read_bytes(uri: str) -> bytes:
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_file(path) as file:
        return file.read()
