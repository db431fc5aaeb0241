import random

from helprank.session import session_settings
from helprank.sources.legacy_snapshots import read_records
from tests.traffic import measure_shuffle_bytes


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    # Synthetic records of random hex digits; every 50th record has line breaks in two fields.
    rng, expected, actual = random.Random(0), [], []
    for name in ("a.csv", "b.csv"):
        texts = (
            rng.randbytes(200).hex() if row_id % 50 else '"x\r\n\r\n""y","\r\nz"'
            for row_id in range(2000)
        )
        records = [
            "id,text",
            *(f"{row_id},{text}" for row_id, text in enumerate(texts)),
        ]
        (tmp_path / name).write_bytes(
            "".join(f"{record}\r\n" for record in records).encode()
        )
        expected += [(name, record == "id,text", record) for record in records]
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with session_settings(
        spark, small_partition_settings | {"spark.sql.files.openCostInBytes": "0"}
    ):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: actual.extend(read_records(spark, str(tmp_path)).collect())
        )
    assert sorted(
        (path[-5:], is_header, record) for path, is_header, record in actual
    ) == sorted(expected)
    assert 0 < shuffle_bytes < (tmp_path / "a.csv").stat().st_size / 10
