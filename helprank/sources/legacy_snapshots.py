"""Read legacy single-machine CSV snapshots, which use CRLF delimiters, camelCase headers and ages such as 45.0."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from helprank.functions.csv_text import TYPE_PATTERNS, csv_fields
from helprank.session import pin

_RECORD_DELIMITER = "\r\n"
_INTEGER_PATTERN = r"\A(-?[0-9]++)(?:\.0++)?\z"
# Regex that a field of each type must match. The first capture group is the value to cast.
_CAST_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": rf"({TYPE_PATTERNS['double']}|\A(?:nan|-?inf)\z)",
    "boolean": f"({TYPE_PATTERNS['boolean']})",
    "date": r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?)?\z",
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into (file_path, is_header, record), in parallel even for a single file.

    Spark's CSV reader cannot split files with multiline fields. Instead, the text is split at every CRLF, and a
    running count of fragments with an odd number of quotes identifies splits inside a quoted field. Only fragments
    of multiline records are shuffled for reassembly. All other records stay in their input partition.
    """
    fragments = spark.read.text(path, lineSep=_RECORD_DELIMITER).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "value",
        "(octet_length(value) - octet_length(replace(value, '\"', ''))) % 2 AS is_odd",
    )
    preceding_blocks = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Small enough to broadcast: one row per file block, and the driver already holds a list of those blocks.
    blocks = fragments.groupBy("file_path", "block").agg(
        F.count("*").alias("number"), F.sum("is_odd").alias("odds")
    )
    offsets = {
        name: F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0))
        for name in ("number", "odds")
    }
    with_offsets = fragments.join(
        F.broadcast(blocks.withColumns(offsets)), ["file_path", "block"], "left"
    )
    with_counts = pin(
        with_offsets.mapInArrow(_accumulate_fragment_counts, with_offsets.schema)
    )
    is_complete_record = F.expr("is_odd = 0 AND odds % 2 = 0")

    # A multiline record spans from one fragment with an odd quote count to the next.
    multiline_groups = with_counts.filter(~is_complete_record).groupBy(
        "file_path", F.expr("(odds + 1) div 2")
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("number", "value")))["value"],
        _RECORD_DELIMITER,
    )
    records = with_counts.filter(is_complete_record).select(
        "file_path", "number", "value"
    )
    records = records.union(
        multiline_groups.agg(
            F.min("number").alias("number"), record_text.alias("value")
        ).select(*records.columns)
    )
    return records.selectExpr("file_path", "number = 1 AS is_header", "value AS record")


def parse_snapshot(
    records: DataFrame,
    schema: StructType,
    header: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    """Parse records into (file_path, row, reason, record), with a typed `row` if valid and a `reason` if not.

    Raises ValueError if a file does not begin with `header`.
    """
    invalid_header = records.filter(
        F.col("is_header") & (csv_fields(F.col("record")) != F.lit(list(header)))
    ).first()
    if invalid_header:
        raise ValueError(
            f"{invalid_header.file_path} does not begin with the header {','.join(header)}"
        )

    raw_values = {
        name: F.get("fields", index) for index, name in enumerate(schema.names)
    }
    parsed_values = {
        field.name: _parse_field(raw_values[field.name], field) for field in schema
    }
    reason = F.when(F.size("fields") != len(schema), "bad_field_count")
    for name, value in parsed_values.items():
        reason = reason.when(
            value.isNull() & (raw_values[name].isNotNull() | F.lit(name in required)),
            f"bad_{name}",
        )
    row = F.struct(*(value.alias(name) for name, value in parsed_values.items()))
    tokenized = records.filter("NOT is_header").withColumn(
        "fields", csv_fields(F.col("record"))
    )
    is_valid = F.isnull("reason")
    return tokenized.withColumn("reason", reason).select(
        "file_path",
        F.when(is_valid, row).alias("row"),
        "reason",
        F.when(~is_valid, F.col("record")).alias("record"),
    )


def _accumulate_fragment_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert `number` and `odds` from totals over preceding blocks to running totals that include each fragment."""
    current_block = None
    totals = np.zeros(2, np.int64)
    for batch in batches:
        file_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
        offsets = batch["block"].to_numpy()
        starts = np.flatnonzero(
            np.diff(file_ids, prepend=-1) | np.diff(offsets, prepend=-1)
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            chunk = batch[start:stop]
            if (
                block_key := (chunk["file_path"][0].as_py(), offsets[start])
            ) != current_block:
                current_block = block_key
                totals = np.array(
                    [chunk["number"][0].as_py(), chunk["odds"][0].as_py()], np.int64
                )
            counts = totals[:, None] + np.cumsum(
                [np.ones(len(chunk), np.int64), chunk["is_odd"].to_numpy()], axis=1
            )
            totals = counts[:, -1]
            yield pa.record_batch(
                dict(zip(chunk.column_names, chunk.columns))
                | {"number": counts[0], "odds": counts[1]}
            )


def _parse_field(raw_value: Column, field: StructField) -> Column:
    pattern = _CAST_PATTERNS.get(field.dataType.simpleString())
    return (
        F.regexp_extract(raw_value, pattern, 1).try_cast(field.dataType)
        if pattern
        else raw_value
    )
